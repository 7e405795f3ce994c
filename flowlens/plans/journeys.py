"""Journey jobs over the tracker export and the app event table.

The question: what do clients do in the three steps after they boot the app?
Each job reads the raw tracker export (text stored as bytes), decodes it and
runs one stage of the flow from :mod:`flowlens.operators.journeys`; the last
stages return the weighted links and layered nodes a flow diagram is drawn from.

The ``*_SQL`` constants state the same results in plain SQL over the raw tables
(DuckDB dialect); tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import journeys as J
from flowlens.plans.common import load, save_table, tracker_events

ANCHOR = "boot"
PAYMENT = "pay_success"
SESSION_GAP_MINUTES = 30
DEPTH = 3
LONG_DEPTH = 5
RUN_LENGTHS = (2, 3, 5)
APP_SEQUENCE = J.EventSequence(
    by=("app_name", "client_id"), event="event_name", time="event_time", tiebreak="event_id", copies=True
)


def tracker_export_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tracker export with ``clid`` and ``event_name`` decoded from UTF-8 bytes."""
    return tracker_events(spark, base_dir).select("row_id", "clid", "event_name", "derived_tstamp")


def previous_event_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tracker row with its client's previous event and whether either is the anchor."""
    events = tracker_events(spark, base_dir)
    flagged = J.with_previous_event(events, J.TRACKER, ANCHOR)
    return flagged.select("row_id", "clid", "event_name", "former_event", "is_target", "former_target")


def collapsed_event_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracker rows left after runs of one event collapse to their first row."""
    collapsed = J.collapse_repeats(tracker_events(spark, base_dir), J.TRACKER)
    return collapsed.select("row_id", "clid", "event_name", "derived_tstamp")


def _context(spark: SparkSession, base_dir: str, depth: int = DEPTH) -> DataFrame:
    collapsed = J.collapse_repeats(tracker_events(spark, base_dir), J.TRACKER)
    return J.anchor_context(collapsed, J.TRACKER, depth, ordered=True)


def anchor_proximity_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collapsed rows flagged when they lie one, two or three steps after a boot."""
    flagged = J.proximity_flags(_context(spark, base_dir), J.TRACKER, ANCHOR, DEPTH)
    return flagged.select("row_id", "clid", "event_name", "is_1_near", "is_2_near", "is_3_near", "is_target_near")


def anchor_window_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boot rows and their three followers, labelled ``is_target`` or ``near_target``."""
    flagged = J.proximity_flags(_context(spark, base_dir), J.TRACKER, ANCHOR, DEPTH)
    labelled = J.label_anchor_window(flagged, J.TRACKER, ANCHOR)
    return labelled.select("row_id", "clid", "event_name", "derived_tstamp", "label")


def near_anchor_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of adjacent follower events inside a boot window."""
    runs = J.follower_runs(_context(spark, base_dir), J.TRACKER, ANCHOR, DEPTH, [2])
    return runs.select("start_row_id", "clid", F.col("steps")[0].alias("step_1"), F.col("steps")[1].alias("step_2"))


def event_sequence_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often clients go through each run of two, three and five events within five steps after a boot."""
    runs = J.follower_runs(_context(spark, base_dir, LONG_DEPTH), J.TRACKER, ANCHOR, LONG_DEPTH, RUN_LENGTHS)
    # Counting per client first keeps the number of distinct clients a plain count.
    per_client = runs.groupBy("length", "steps", "clid").agg(F.count(F.lit(1)).alias("runs"))
    counts = per_client.groupBy("length", "steps").agg(F.sum("runs").alias("occurrences"), F.count(F.lit(1)).alias("clients"))
    steps = [F.get("steps", F.lit(k)).alias(f"step_{k + 1}") for k in range(max(RUN_LENGTHS))]
    return counts.select("length", *steps, "occurrences", "clients")


def journey_links_with_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted links of the boot flow when only repeated boots collapse, so repeated views stay visible."""
    return J.flow_links(J.journey_paths(tracker_events(spark, base_dir), J.TRACKER, ANCHOR, DEPTH, only=ANCHOR))


def anchor_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per complete three-step path after a boot, nodes suffixed by layer."""
    return J.anchor_paths(_context(spark, base_dir), J.TRACKER, ANCHOR, DEPTH)


def journey_flow_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted links of the boot flow graph, written as a table."""
    paths = J.journey_paths(tracker_events(spark, base_dir), J.TRACKER, ANCHOR, DEPTH)
    return save_table(J.flow_links(paths), "journey_flow_links")


def journey_flow_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layered nodes of the boot flow graph, written as a table."""
    paths = J.journey_paths(tracker_events(spark, base_dir), J.TRACKER, ANCHOR, DEPTH)
    return save_table(J.flow_nodes(paths), "journey_flow_nodes")


def journey_links_before_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted links of the three steps that lead to each successful payment.

    The same collapse as the boot flow, read backwards from ``pay_success``:
    a path is the three collapsed events before a payment, none of them a
    payment, then the payment itself.
    """
    events = tracker_events(spark, base_dir)
    collapsed = J.collapse_repeats(events, J.TRACKER)
    context = J.anchor_context(collapsed, J.TRACKER, DEPTH, ordered=True)
    return J.flow_links(J.lead_up_paths(context, J.TRACKER, PAYMENT, DEPTH))


def session_flow_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boot flow links of paths that stay in one visit: each step within 30 minutes of the one before."""
    collapsed = J.collapse_repeats(tracker_events(spark, base_dir), J.TRACKER)
    context = J.anchor_context(collapsed, J.TRACKER, DEPTH, with_time=True, ordered=True)
    return J.flow_links(J.session_paths(context, J.TRACKER, ANCHOR, DEPTH, SESSION_GAP_MINUTES))


def journey_links_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boot flow links when each client's first event is kept by the collapse."""
    paths = J.journey_paths(tracker_events(spark, base_dir), J.TRACKER, ANCHOR, DEPTH, keep_first=True)
    return J.flow_links(paths)


def app_journey_links_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boot flow links per app from the app event table, repeated deliveries removed first."""
    events = (
        load(spark, base_dir, "app_events")
        .select("event_id", "app_name", "client_id", "event_name", "event_time")
        .where(F.col("event_time").isNotNull())
    )
    paths = J.journey_paths(events, APP_SEQUENCE, ANCHOR, DEPTH)
    return J.flow_links(paths, group_by=("app_name",))


_DECODED = """
decoded AS (
    SELECT row_id, decode(clid) AS clid, decode(event_name) AS event_name, derived_tstamp
    FROM tracker_export
)"""

_COLLAPSED = (
    _DECODED
    + """,
previous AS (
    SELECT *, lag(event_name) OVER w AS prev_name, lag(row_id) OVER w AS prev_id
    FROM decoded WINDOW w AS (PARTITION BY clid ORDER BY derived_tstamp, row_id)
),
collapsed AS (
    SELECT row_id, clid, event_name, derived_tstamp FROM previous
    WHERE prev_id IS NOT NULL AND event_name IS NOT NULL AND prev_name IS NOT NULL AND event_name <> prev_name
)"""
)

_CONTEXT = (
    _COLLAPSED
    + """,
context AS (
    SELECT *,
        lag(event_name, 1) OVER w AS p1, lag(event_name, 2) OVER w AS p2, lag(event_name, 3) OVER w AS p3,
        lead(event_name, 1) OVER w AS n1, lead(event_name, 2) OVER w AS n2, lead(event_name, 3) OVER w AS n3
    FROM collapsed WINDOW w AS (PARTITION BY clid ORDER BY derived_tstamp, row_id)
),
flags AS (
    SELECT row_id, clid, event_name, derived_tstamp,
        CASE WHEN p1 = 'boot' THEN 1 ELSE 0 END AS is_1_near,
        CASE WHEN p2 = 'boot' THEN 1 ELSE 0 END AS is_2_near,
        CASE WHEN p3 = 'boot' THEN 1 ELSE 0 END AS is_3_near,
        CASE WHEN p1 = 'boot' OR p2 = 'boot' OR p3 = 'boot' THEN 1 ELSE 0 END AS is_target_near
    FROM context
),
labelled AS (
    SELECT row_id, clid, event_name, derived_tstamp,
        CASE WHEN event_name = 'boot' THEN 'is_target' ELSE 'near_target' END AS label
    FROM flags WHERE event_name = 'boot' OR is_target_near = 1
),
paths AS (
    SELECT row_id AS anchor_row_id, clid,
        [event_name, n1 || '_2', n2 || '_3', n3 || '_4'] AS path,
        event_name AS s1, n1 || '_2' AS s2, n2 || '_3' AS s3, n3 || '_4' AS s4
    FROM context
    WHERE event_name = 'boot' AND n1 IS NOT NULL AND n2 IS NOT NULL AND n3 IS NOT NULL
      AND n1 <> 'boot' AND n2 <> 'boot' AND n3 <> 'boot'
)"""
)

TRACKER_EXPORT_DECODE_SQL = "WITH" + _DECODED + "\nSELECT * FROM decoded"

PREVIOUS_EVENT_FLAGS_SQL = (
    "WITH"
    + _DECODED
    + """
SELECT row_id, clid, event_name,
    lag(event_name) OVER w AS former_event,
    CASE WHEN event_name = 'boot' THEN 1 ELSE 0 END AS is_target,
    CASE WHEN lag(row_id) OVER w IS NULL THEN NULL
         WHEN lag(event_name) OVER w = 'boot' THEN 1 ELSE 0 END AS former_target
FROM decoded WINDOW w AS (PARTITION BY clid ORDER BY derived_tstamp, row_id)"""
)

COLLAPSED_EVENT_RUNS_SQL = "WITH" + _COLLAPSED + "\nSELECT * FROM collapsed"

ANCHOR_PROXIMITY_FLAGS_SQL = (
    "WITH" + _CONTEXT + "\nSELECT row_id, clid, event_name, is_1_near, is_2_near, is_3_near, is_target_near FROM flags"
)

ANCHOR_WINDOW_LABELS_SQL = "WITH" + _CONTEXT + "\nSELECT * FROM labelled"

NEAR_ANCHOR_SEQUENCES_SQL = (
    "WITH"
    + _CONTEXT
    + """,
pairs AS (
    SELECT row_id, clid, event_name, label,
        lead(event_name) OVER w AS next_name, lead(label) OVER w AS next_label
    FROM labelled WINDOW w AS (PARTITION BY clid ORDER BY derived_tstamp, row_id)
)
SELECT row_id AS start_row_id, clid, event_name AS step_1, next_name AS step_2
FROM pairs WHERE label = 'near_target' AND next_label = 'near_target'"""
)

ANCHOR_PATHS_SQL = "WITH" + _CONTEXT + "\nSELECT anchor_row_id, clid, path FROM paths"

JOURNEY_FLOW_LINKS_SQL = (
    "WITH"
    + _CONTEXT
    + """,
links AS (
    SELECT s1 AS source, s2 AS target FROM paths
    UNION ALL SELECT s2, s3 FROM paths
    UNION ALL SELECT s3, s4 FROM paths
)
SELECT source, target, CAST(count(*) AS BIGINT) AS value FROM links GROUP BY source, target"""
)

JOURNEY_LINKS_BEFORE_PAYMENT_SQL = (
    "WITH"
    + _CONTEXT
    + """,
lead_up AS (
    SELECT p3 || '_1' AS s1, p2 || '_2' AS s2, p1 || '_3' AS s3, event_name AS s4 FROM context
    WHERE event_name = 'pay_success' AND p1 IS NOT NULL AND p2 IS NOT NULL AND p3 IS NOT NULL
      AND p1 <> 'pay_success' AND p2 <> 'pay_success' AND p3 <> 'pay_success'
),
links AS (
    SELECT s1 AS source, s2 AS target FROM lead_up
    UNION ALL SELECT s2, s3 FROM lead_up
    UNION ALL SELECT s3, s4 FROM lead_up
)
SELECT source, target, CAST(count(*) AS BIGINT) AS value FROM links GROUP BY source, target"""
)

SESSION_FLOW_LINKS_SQL = (
    "WITH"
    + _COLLAPSED
    + """,
timed AS (
    SELECT event_name, derived_tstamp AS t0,
        lead(event_name, 1) OVER w AS n1, lead(event_name, 2) OVER w AS n2, lead(event_name, 3) OVER w AS n3,
        lead(derived_tstamp, 1) OVER w AS t1, lead(derived_tstamp, 2) OVER w AS t2, lead(derived_tstamp, 3) OVER w AS t3
    FROM collapsed WINDOW w AS (PARTITION BY clid ORDER BY derived_tstamp, row_id)
),
session_paths AS (
    SELECT event_name AS s1, n1 || '_2' AS s2, n2 || '_3' AS s3, n3 || '_4' AS s4 FROM timed
    WHERE event_name = 'boot' AND n1 IS NOT NULL AND n2 IS NOT NULL AND n3 IS NOT NULL
      AND n1 <> 'boot' AND n2 <> 'boot' AND n3 <> 'boot'
      AND t1 <= t0 + INTERVAL 30 MINUTE AND t2 <= t1 + INTERVAL 30 MINUTE AND t3 <= t2 + INTERVAL 30 MINUTE
),
links AS (
    SELECT s1 AS source, s2 AS target FROM session_paths
    UNION ALL SELECT s2, s3 FROM session_paths
    UNION ALL SELECT s3, s4 FROM session_paths
)
SELECT source, target, CAST(count(*) AS BIGINT) AS value FROM links GROUP BY source, target"""
)

JOURNEY_FLOW_NODES_SQL = (
    "WITH"
    + _CONTEXT
    + """
SELECT DISTINCT * FROM (
    SELECT 1 AS layer, s1 AS name FROM paths
    UNION ALL SELECT 2, s2 FROM paths
    UNION ALL SELECT 3, s3 FROM paths
    UNION ALL SELECT 4, s4 FROM paths
)"""
)

JOURNEY_LINKS_KEEP_FIRST_SQL = (
    "WITH"
    + _DECODED
    + """,
previous AS (
    SELECT *, lag(event_name) OVER w AS prev_name, lag(row_id) OVER w AS prev_id
    FROM decoded WINDOW w AS (PARTITION BY clid ORDER BY derived_tstamp, row_id)
),
collapsed AS (
    SELECT * FROM previous
    WHERE (prev_id IS NULL AND event_name IS NOT NULL)
       OR (event_name IS NOT NULL AND prev_name IS NOT NULL AND event_name <> prev_name)
),
context AS (
    SELECT *, lead(event_name, 1) OVER w AS n1, lead(event_name, 2) OVER w AS n2, lead(event_name, 3) OVER w AS n3
    FROM collapsed WINDOW w AS (PARTITION BY clid ORDER BY derived_tstamp, row_id)
),
paths AS (
    SELECT event_name AS s1, n1 || '_2' AS s2, n2 || '_3' AS s3, n3 || '_4' AS s4 FROM context
    WHERE event_name = 'boot' AND n1 IS NOT NULL AND n2 IS NOT NULL AND n3 IS NOT NULL
      AND n1 <> 'boot' AND n2 <> 'boot' AND n3 <> 'boot'
),
links AS (
    SELECT s1 AS source, s2 AS target FROM paths
    UNION ALL SELECT s2, s3 FROM paths
    UNION ALL SELECT s3, s4 FROM paths
)
SELECT source, target, CAST(count(*) AS BIGINT) AS value FROM links GROUP BY source, target"""
)

APP_JOURNEY_LINKS_BY_APP_SQL = """
WITH events AS (
    SELECT event_id, app_name, client_id, event_name, event_time FROM app_events
    WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_id) = 1
),
previous AS (
    SELECT *, lag(event_name) OVER w AS prev_name, lag(event_id) OVER w AS prev_id
    FROM events WINDOW w AS (PARTITION BY app_name, client_id ORDER BY event_time, event_id)
),
collapsed AS (
    SELECT * FROM previous
    WHERE prev_id IS NOT NULL AND event_name IS NOT NULL AND prev_name IS NOT NULL AND event_name <> prev_name
),
context AS (
    SELECT *, lead(event_name, 1) OVER w AS n1, lead(event_name, 2) OVER w AS n2, lead(event_name, 3) OVER w AS n3
    FROM collapsed WINDOW w AS (PARTITION BY app_name, client_id ORDER BY event_time, event_id)
),
paths AS (
    SELECT app_name, event_name AS s1, n1 || '_2' AS s2, n2 || '_3' AS s3, n3 || '_4' AS s4 FROM context
    WHERE event_name = 'boot' AND n1 IS NOT NULL AND n2 IS NOT NULL AND n3 IS NOT NULL
      AND n1 <> 'boot' AND n2 <> 'boot' AND n3 <> 'boot'
),
links AS (
    SELECT app_name, s1 AS source, s2 AS target FROM paths
    UNION ALL SELECT app_name, s2, s3 FROM paths
    UNION ALL SELECT app_name, s3, s4 FROM paths
)
SELECT app_name, source, target, CAST(count(*) AS BIGINT) AS value FROM links GROUP BY app_name, source, target"""

EVENT_SEQUENCE_COUNTS_SQL = (
    "WITH"
    + _COLLAPSED
    + """,
near AS (
    SELECT clid, derived_tstamp, row_id, event_name,
        event_name <> 'boot' AND coalesce(bool_or(event_name = 'boot') OVER (
            PARTITION BY clid ORDER BY derived_tstamp, row_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), false) AS follows
    FROM collapsed
),
windows AS (
    SELECT clid, length, list(event_name) OVER w2 AS two, list(follows) OVER w2 AS two_ok, list(event_name) OVER w3 AS three,
        list(follows) OVER w3 AS three_ok, list(event_name) OVER w5 AS five, list(follows) OVER w5 AS five_ok
    FROM near, (VALUES (2), (3), (5)) AS lengths(length)
    WINDOW w2 AS (PARTITION BY clid, length ORDER BY derived_tstamp, row_id ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING),
        w3 AS (PARTITION BY clid, length ORDER BY derived_tstamp, row_id ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING),
        w5 AS (PARTITION BY clid, length ORDER BY derived_tstamp, row_id ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
runs AS (
    SELECT clid, length, CASE length WHEN 2 THEN two WHEN 3 THEN three ELSE five END AS steps,
        CASE length WHEN 2 THEN two_ok WHEN 3 THEN three_ok ELSE five_ok END AS ok
    FROM windows
)
SELECT length, steps[1] AS step_1, steps[2] AS step_2, steps[3] AS step_3, steps[4] AS step_4, steps[5] AS step_5,
    count(*) AS occurrences, count(DISTINCT clid) AS clients
FROM runs WHERE len(steps) = length AND list_bool_and(ok) GROUP BY ALL"""
)

JOURNEY_LINKS_WITH_REPEATS_SQL = (
    "WITH"
    + _DECODED
    + """,
previous AS (
    SELECT *, lag(event_name) OVER w AS prev_name, lag(row_id) OVER w AS prev_id
    FROM decoded WINDOW w AS (PARTITION BY clid ORDER BY derived_tstamp, row_id)
),
kept AS (
    SELECT * FROM previous WHERE prev_id IS NOT NULL AND NOT coalesce(event_name = 'boot' AND prev_name = 'boot', false)
),
context AS (
    SELECT event_name, lead(event_name, 1) OVER w AS n1, lead(event_name, 2) OVER w AS n2, lead(event_name, 3) OVER w AS n3
    FROM kept WINDOW w AS (PARTITION BY clid ORDER BY derived_tstamp, row_id)
),
paths AS (SELECT * FROM context WHERE event_name = 'boot' AND n1 <> 'boot' AND n2 <> 'boot' AND n3 <> 'boot'),
links AS (
    SELECT 'boot' AS source, n1 || '_2' AS target FROM paths
    UNION ALL SELECT n1 || '_2', n2 || '_3' FROM paths
    UNION ALL SELECT n2 || '_3', n3 || '_4' FROM paths
)
SELECT source, target, count(*) AS value FROM links GROUP BY source, target"""
)
