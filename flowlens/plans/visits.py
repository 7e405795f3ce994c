"""Visit analysis jobs: events that lead to payments, typical ways through the app, errors that drive clients away.

Each function takes ``(spark, base_dir)``. The ``*_SQL`` constants state the same results in plain SQL
(DuckDB dialect); tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import visits as V
from flowlens.plans.common import load

GOAL = "pay_success"


def _steps(spark: SparkSession, base_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Usable events under their standard names, each with its place in its visit."""
    events = load(spark, base_dir, "app_events").withColumn("event_name", F.lower(F.trim("event_name")))
    return V.visit_events(events.where("event_name <> ''"), "client_id", "event_time", "event_id", "event_name", GOAL, keep)


def payment_event_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event, the chance that it leads to a payment, and the share of payments lost if it no longer happened."""
    return V.goal_effects(_steps(spark, base_dir), "event_name", GOAL).withColumnRenamed("goal_chance", "payment_chance")


def visit_event_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered event patterns that at least a tenth of all visits contain."""
    return V.visit_patterns(_steps(spark, base_dir), "client_id", ["event_time", "event_id"], "event_name", 0.1)


def error_exits_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per app and tracker version, errors, clients hit, and how often a visit ends with an error or another event."""
    error = F.col("event_name") == "error_report"
    events = _steps(spark, base_dir, ["app_name", "sensor_version"])
    return events.groupBy("app_name", "sensor_version").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(error).alias("errors"),
        F.count_distinct(F.when(error, F.col("client_id"))).alias("clients_hit"),
        F.avg(F.when(error, F.col("last").cast("double"))).alias("error_exit_share"),
        F.avg(F.when(~error, F.col("last").cast("double"))).alias("other_exit_share"),
    )


_PLACED = """clean AS (
    SELECT DISTINCT ON (event_id) * REPLACE (lower(trim(event_name)) AS event_name) FROM app_events
    WHERE event_time IS NOT NULL AND trim(event_name) <> ''
),
placed AS (
    SELECT *, coalesce(lead(event_time) OVER w > event_time + INTERVAL 30 MINUTE, true) AS last,
        coalesce(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE, true) AS first
    FROM clean WINDOW w AS (PARTITION BY client_id ORDER BY event_time, event_id)
)"""

ERROR_EXITS_BY_VERSION_SQL = f"""
WITH {_PLACED}
SELECT app_name, sensor_version, count(*) AS events, count(*) FILTER (event_name = 'error_report') AS errors,
    count(DISTINCT client_id) FILTER (event_name = 'error_report') AS clients_hit,
    avg(last::INT) FILTER (event_name = 'error_report') AS error_exit_share,
    avg(last::INT) FILTER (event_name <> 'error_report') AS other_exit_share
FROM placed GROUP BY ALL"""

VISIT_EVENT_PATTERNS_SQL = f"""
WITH RECURSIVE {_PLACED},
numbered AS (
    SELECT *, sum(first::INT) OVER (PARTITION BY client_id ORDER BY event_time, event_id) AS visit_no FROM placed
),
visits AS (
    SELECT row_number() OVER () AS visit, list(event_name ORDER BY event_time, event_id) AS names
    FROM numbered GROUP BY client_id, visit_no
),
steps AS (
    SELECT visit, n AS pos, names[n] AS name FROM visits, range(1, len(names) + 1) r(n)
    WHERE n = 1 OR names[n] <> names[n - 1]
),
found AS (
    SELECT visit, name AS pattern, 1 AS length, min(pos) AS pos, 1::BIGINT AS visits FROM steps GROUP BY visit, name
    UNION ALL
    SELECT * FROM (
        SELECT visit, pattern, length, pos, count(*) OVER (PARTITION BY pattern) AS visits FROM (
            SELECT f.visit, f.pattern || ' > ' || s.name AS pattern, f.length + 1 AS length, min(s.pos) AS pos
            FROM found f JOIN steps s ON s.visit = f.visit AND s.pos > f.pos GROUP BY ALL
        )
    ) WHERE visits >= 0.1 * (SELECT count(*) FROM visits)
)
SELECT pattern, length, visits, visits / (SELECT count(*) FROM visits) AS share FROM found WHERE length > 1 GROUP BY ALL"""
