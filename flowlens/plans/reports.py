"""Reports over several tables: the monthly product overview and an analyst's own SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import journeys as J
from flowlens.operators import metrics as M
from flowlens.plans.common import load, tracker_events
from flowlens.sources.files import run_sql

#: How often each event follows another; reads a table named ``event_table``, whose ``former_event`` is the client's event before.
TRANSITIONS = """
SELECT former_event, event_name, transitions, clients,
       transitions / CAST(sum(transitions) OVER (PARTITION BY former_event) AS DOUBLE) AS share
FROM (
    SELECT former_event, event_name, count(*) AS transitions, count(DISTINCT clid) AS clients
    FROM event_table
    WHERE former_event IS NOT NULL AND event_name IS NOT NULL
    GROUP BY former_event, event_name
) AS counted
"""


def event_transition_report(spark: SparkSession, base_dir: str, query: str = TRANSITIONS) -> DataFrame:
    """Run SQL text over the decoded tracker events, named ``event_table``; by default how often each event follows another.

    Its column ``former_event`` has each client's event before, so a text that counts transitions needs
    no window over a client's whole history.
    """
    events = J.with_previous_event(tracker_events(spark, base_dir), J.TRACKER).drop("is_target", "former_target")
    return run_sql(spark, query, event_table=events)


def aarrr_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acquisition, activation, retention, referral and revenue of every month with events."""
    events = load(spark, base_dir, "app_events").where(F.col("event_time").isNotNull())
    did = [F.coalesce(F.bool_or(F.col("event_name") == name), F.lit(False)).alias(flag) for name, flag in (("product_view", "viewed"), ("share", "shared"))]
    active = events.groupBy("client_id", F.trunc("event_time", "month").alias("month")).agg(*did)
    months = active.groupBy("month").agg(F.count(F.lit(1)).alias("active"), F.count_if("shared").alias("referrers"))
    next_month = F.add_months("month", 1).alias("month")
    retained = active.join(active.select("client_id", next_month), ["client_id", "month"]).groupBy("month").agg(F.count(F.lit(1)).alias("retained"))
    before = months.select(next_month, F.col("active").alias("before"))
    joined = load(spark, base_dir, "client_profiles").select("client_id", F.trunc("first_seen", "month").alias("month"))
    acquired = joined.join(active, ["client_id", "month"], "left").groupBy("month").agg(F.count(F.lit(1)).alias("acquired"), F.count_if("viewed").alias("activated"))
    paid = M.paid_only(load(spark, base_dir, "purchases")).groupBy(F.trunc("paid_at", "month").alias("month"))
    revenue = paid.agg(F.count_distinct("client_id").alias("payers"), F.sum("amount").alias("revenue"))
    for part in (retained, before, acquired, revenue):
        months = months.join(part, "month", "left")
    counts = {name: F.coalesce(name, F.lit(0)).alias(name) for name in ("acquired", "activated", "retained", "payers")}
    return months.select(
        F.date_format("month", "yyyy-MM").alias("month"), counts["acquired"], counts["activated"], "active", counts["retained"],
        F.when(F.col("before").isNotNull(), F.coalesce("retained", F.lit(0)) / F.col("before")).alias("retention"),
        "referrers", counts["payers"], F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


EVENT_TRANSITION_REPORT_SQL = f"""
WITH event_table AS (
    SELECT decode(clid) AS clid, decode(event_name) AS event_name,
        lag(decode(event_name)) OVER (PARTITION BY clid ORDER BY derived_tstamp, row_id) AS former_event
    FROM tracker_export
) {TRANSITIONS}"""

AARRR_OVERVIEW_SQL = """
WITH timed AS (SELECT client_id, event_name, strftime(event_time, '%Y-%m') AS month,
                      year(event_time) * 12 + month(event_time) AS n
               FROM app_events WHERE event_time IS NOT NULL),
people AS (SELECT DISTINCT client_id, month, n FROM timed),
paid AS (SELECT client_id, amount, strftime(paid_at, '%Y-%m') AS month FROM purchases
         WHERE lower(trim(status)) = 'paid' AND amount IS NOT NULL),
profiles AS (SELECT client_id, strftime(first_seen, '%Y-%m') AS month FROM client_profiles),
months AS (SELECT month, n, count(*) AS active FROM people GROUP BY month, n)
SELECT m.month,
       (SELECT count(*) FROM profiles p WHERE p.month = m.month) AS acquired,
       (SELECT count(DISTINCT p.client_id) FROM profiles p JOIN timed t USING (client_id, month)
        WHERE p.month = m.month AND t.event_name = 'product_view') AS activated,
       m.active,
       (SELECT count(*) FROM people a JOIN people b ON a.client_id = b.client_id AND b.n = a.n - 1 WHERE a.n = m.n) AS retained,
       (SELECT count(*) FROM people a JOIN people b ON a.client_id = b.client_id AND b.n = a.n - 1 WHERE a.n = m.n)
           / (SELECT CAST(active AS DOUBLE) FROM months e WHERE e.n = m.n - 1) AS retention,
       (SELECT count(DISTINCT client_id) FROM timed t WHERE t.month = m.month AND t.event_name = 'share') AS referrers,
       (SELECT count(DISTINCT client_id) FROM paid p WHERE p.month = m.month) AS payers,
       (SELECT coalesce(sum(amount), 0) FROM paid p WHERE p.month = m.month) AS revenue
FROM months m
"""
