"""Exploration jobs over the tracked app events.

Profiles, projections, filters, grouped statistics, bins, series and quick
looks that an analyst runs on a fresh event extract. Each function takes
``(spark, base_dir)``; the ``*_SQL`` constants state the same result in plain
SQL over the raw tables (DuckDB dialect) and tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import columns as C
from flowlens.operators import approx, explore, ordering, profile
from flowlens.plans.common import load, save_table, tracker_events
from flowlens.sources.schemas import APP_EVENTS, EXPLORATION_COLUMNS

SIZE_EDGES = [-10, 1, 10, 10000]
SIZE_LABELS = ["small", "medium", "large"]
WINDOW_START = "2024-04-01 00:00:00"
WINDOW_END = "2024-04-01 12:00:00"


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "app_events")


def _sized(events: DataFrame) -> DataFrame:
    return events.withColumn("size_bin", C.cut(C.nan_to_null("duration"), SIZE_EDGES, SIZE_LABELS))


def platform_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, min, max and sum of durations per platform."""
    return explore.group_stats(_events(spark, base_dir), ["platform"], "duration", prefix="duration")


def platform_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of events per platform, ranked from most to least frequent."""
    return explore.value_counts(_events(spark, base_dir), "platform")


def duration_size_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's duration labelled small, medium or large by right-closed bins."""
    return _sized(_events(spark, base_dir)).select("event_id", "duration", "size_bin")


def platform_size_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Platform against duration size bin, zero-filled."""
    return explore.crosstab(_sized(_events(spark, base_dir)), "platform", "size_bin", SIZE_LABELS)


def event_duration_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of recorded durations per platform and event name."""
    events = _events(spark, base_dir)
    return explore.group_count(events, ["platform", "event_name"], C.nan_to_null("duration"), "duration_count")


def distinct_event_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct event names, compared exactly."""
    return explore.distinct_values(_events(spark, base_dir), "event_name")


def hourly_event_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event count and duration statistics per hour, the data behind a line chart."""
    return explore.time_series(_events(spark, base_dir), "event_time", "duration", "hour")


def duration_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width duration bins with their counts, the data behind a histogram."""
    return explore.histogram(_events(spark, base_dir), "duration", bins=10)


def event_window_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of a time window with the eight exploration columns, stored as a table.

    The schema is declared and the time filter reaches the Parquet scan, so
    only row groups that can hold the window are read.
    """
    events = load(spark, base_dir, "app_events", declared=True)
    start = F.lit(WINDOW_START).cast("timestamp_ntz")
    end = F.lit(WINDOW_END).cast("timestamp_ntz")
    window = events.where(F.col("event_time").between(start, end)).select(*EXPLORATION_COLUMNS)
    return save_table(window, "event_window_extract")


def event_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, type, position and non-missing count of every column."""
    return profile.profile(_events(spark, base_dir))


def event_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values (null, or NaN for floats) per column."""
    return profile.null_counts(_events(spark, base_dir))


def event_table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column count of the event table."""
    return profile.shape(_events(spark, base_dir))


def event_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client, time, event name and platform of every event."""
    return _events(spark, base_dir).select("client_id", "event_time", "event_name", "platform")


def event_derived_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """A long-view flag, a month key and a constant source tag per event."""
    return _events(spark, base_dir).select(
        "event_id",
        "duration",
        C.threshold_flag("duration", 100).alias("long_view"),
        C.month_key("event_time").alias("month_key"),
        F.lit("app").alias("source"),
    )


def event_column_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event without the device name and tracker version."""
    return _events(spark, base_dir).drop("device_name", "sensor_version")


def platform_membership_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events from the iOS and Android platforms."""
    return _events(spark, base_dir).where(F.col("platform").isin("iOS", "Android"))


def event_predicate_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web events from tracker versions at or above js-0.6.5 (text order), plus error reports."""
    events = _events(spark, base_dir)
    keep = ((F.col("platform") == "Web") & (F.col("sensor_version") >= "js-0.6.5")) | (
        F.col("event_name") == "error_report"
    )
    return events.where(keep).select("event_id", "platform", "sensor_version", "event_name")


def event_name_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event names with underscores shown as spaces."""
    return _events(spark, base_dir).select(
        "event_id", "event_name", C.replace_text("event_name", "_", " ").alias("display_name")
    )


def event_category_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """A coarse category per event from ordered conditions, the first true one winning."""
    name = F.col("event_name")
    category = C.case_when(
        [
            (name == "boot", "start"),
            (name.isin("home_view", "search", "product_view"), "browse"),
            (name.isin("add_cart", "checkout", "pay_success"), "transact"),
            (C.threshold_flag("duration", 100) == 1, "dwell"),
        ],
        "other",
    )
    return _events(spark, base_dir).select("event_id", "event_name", category.alias("category"))


def event_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five events in time order."""
    events = _events(spark, base_dir).select("event_id", "client_id", "event_time", "event_name")
    order = [F.col("event_time").asc_nulls_last(), F.col("event_id").asc()]
    return ordering.head(events, order, 5).select("pos", "event_id", "client_id", "event_time", "event_name")


def longest_views_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five events with the longest recorded duration."""
    events = _events(spark, base_dir).where(F.col("duration").isNotNull() & ~F.isnan("duration"))
    order = [F.col("duration").desc(), F.col("event_id").asc()]
    top = ordering.top_k(events.select("event_id", "client_id", "event_name", "duration"), order, 5)
    return top.select("rank_pos", "event_id", "client_id", "event_name", "duration")


def event_tracker_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """App events and decoded tracker events in one table, matched by column name."""
    app = _events(spark, base_dir).select(
        "client_id", "event_time", "event_name", "platform", F.lit("app").alias("source")
    )
    tracker = tracker_events(spark, base_dir).select(
        F.col("clid").alias("client_id"),
        F.col("derived_tstamp").alias("event_time"),
        "event_name",
        F.lit("tracker").alias("source"),
    )
    return explore.union_all(app, tracker).select("client_id", "event_time", "event_name", "platform", "source")


def approx_distinct_clients_by_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct clients per day and event name, exact for small groups."""
    events = _events(spark, base_dir).where(F.col("event_time").isNotNull() & F.col("event_name").isNotNull())
    daily = events.select(F.to_date("event_time").alias("day"), "event_name", "client_id")
    return approx.approx_distinct(daily, ["day", "event_name"], "client_id", "approx_clients", rsd=0.01)


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of duration per platform."""
    return approx.approx_quantiles(
        _events(spark, base_dir), ["platform"], "duration", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )


def approx_heavy_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients producing more than one percent of all events."""
    return approx.heavy_hitters(_events(spark, base_dir).select("client_id"), "client_id", 0.01)


_CLEAN_DURATION = "CASE WHEN isnan(duration) THEN NULL ELSE duration END"

PLATFORM_DURATION_STATS_SQL = f"""
SELECT platform, count(d) AS value_count, avg(d) AS mean_duration, min(d) AS min_duration,
       max(d) AS max_duration, coalesce(sum(d), 0) AS sum_duration
FROM (SELECT platform, {_CLEAN_DURATION} AS d FROM app_events)
WHERE platform IS NOT NULL GROUP BY platform"""

PLATFORM_SHARE_SQL = """
SELECT platform, count(*) AS row_count,
       count(*) / sum(count(*)) OVER () AS share,
       100.0 * count(*) / sum(count(*)) OVER () AS percent,
       CAST(row_number() OVER (ORDER BY count(*) DESC, platform) AS INTEGER) AS rank_pos
FROM app_events WHERE platform IS NOT NULL GROUP BY platform"""

_SIZE_BIN = """CASE WHEN isnan(duration) THEN NULL
     WHEN duration > -10 AND duration <= 1 THEN 'small'
     WHEN duration > 1 AND duration <= 10 THEN 'medium'
     WHEN duration > 10 AND duration <= 10000 THEN 'large' END"""

DURATION_SIZE_BINS_SQL = f"SELECT event_id, duration, {_SIZE_BIN} AS size_bin FROM app_events"

PLATFORM_SIZE_CROSSTAB_SQL = f"""
SELECT platform,
       count(*) FILTER (WHERE b = 'small') AS small,
       count(*) FILTER (WHERE b = 'medium') AS medium,
       count(*) FILTER (WHERE b = 'large') AS large
FROM (SELECT platform, {_SIZE_BIN} AS b FROM app_events)
WHERE platform IS NOT NULL AND b IS NOT NULL GROUP BY platform"""

EVENT_DURATION_COUNTS_SQL = f"""
SELECT platform, event_name, count({_CLEAN_DURATION}) AS duration_count
FROM app_events WHERE platform IS NOT NULL AND event_name IS NOT NULL GROUP BY platform, event_name"""

DISTINCT_EVENT_NAMES_SQL = "SELECT DISTINCT event_name FROM app_events"

HOURLY_EVENT_SERIES_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS event_count, count(d) AS duration_count,
       avg(d) AS mean_duration, coalesce(sum(d), 0) AS sum_duration
FROM (SELECT event_time, {_CLEAN_DURATION} AS d FROM app_events WHERE event_time IS NOT NULL)
GROUP BY 1"""

DURATION_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_CLEAN_DURATION} AS d FROM app_events),
b AS (SELECT min(d) AS lo, max(d) AS hi, (max(d) - min(d)) / 10 AS w FROM v),
bins AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(10)),
placed AS (
    SELECT CASE WHEN b.w = 0 THEN 1
                ELSE (SELECT max(bins.bin) FROM bins WHERE v.d >= b.lo + (bins.bin - 1) * b.w) END AS bin
    FROM v, b WHERE v.d IS NOT NULL
)
SELECT bins.bin, b.lo + (bins.bin - 1) * b.w AS lower_edge, b.lo + bins.bin * b.w AS upper_edge,
       (SELECT count(*) FROM placed WHERE placed.bin = bins.bin) AS value_count
FROM bins, b WHERE b.lo IS NOT NULL"""

EVENT_WINDOW_EXTRACT_SQL = f"""
SELECT {", ".join(EXPLORATION_COLUMNS)} FROM app_events
WHERE event_time BETWEEN TIMESTAMP '{WINDOW_START}' AND TIMESTAMP '{WINDOW_END}'"""

EVENT_TABLE_SHAPE_SQL = "SELECT count(*) AS row_count, 10 AS column_count FROM app_events"

EVENT_PROJECTION_SQL = "SELECT client_id, event_time, event_name, platform FROM app_events"

EVENT_DERIVED_COLUMNS_SQL = """
SELECT event_id, duration,
       CASE WHEN duration >= 100 AND NOT isnan(duration) THEN 1 ELSE 0 END AS long_view,
       strftime(event_time, '%Y-%m') AS month_key, 'app' AS source
FROM app_events"""

EVENT_COLUMN_DROP_SQL = """
SELECT event_id, client_id, event_time, event_name, platform, app_name, duration, received_at FROM app_events"""

PLATFORM_MEMBERSHIP_FILTER_SQL = "SELECT * FROM app_events WHERE platform IN ('iOS', 'Android')"

EVENT_PREDICATE_FILTER_SQL = """
SELECT event_id, platform, sensor_version, event_name FROM app_events
WHERE (platform = 'Web' AND sensor_version >= 'js-0.6.5') OR event_name = 'error_report'"""

EVENT_NAME_REPLACE_SQL = "SELECT event_id, event_name, replace(event_name, '_', ' ') AS display_name FROM app_events"

EVENT_CATEGORY_CASE_SQL = """
SELECT event_id, event_name,
       CASE WHEN event_name = 'boot' THEN 'start'
            WHEN event_name IN ('home_view', 'search', 'product_view') THEN 'browse'
            WHEN event_name IN ('add_cart', 'checkout', 'pay_success') THEN 'transact'
            WHEN duration >= 100 AND NOT isnan(duration) THEN 'dwell'
            ELSE 'other' END AS category
FROM app_events"""

EVENT_HEAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time ASC NULLS LAST, event_id) - 1 AS INTEGER) AS pos,
       event_id, client_id, event_time, event_name
FROM app_events ORDER BY event_time ASC NULLS LAST, event_id LIMIT 5"""

LONGEST_VIEWS_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY duration DESC, event_id) AS INTEGER) AS rank_pos,
       event_id, client_id, event_name, duration
FROM app_events WHERE duration IS NOT NULL AND NOT isnan(duration)
ORDER BY duration DESC, event_id LIMIT 5"""

EVENT_TRACKER_UNION_SQL = """
SELECT client_id, event_time, event_name, platform, 'app' AS source FROM app_events
UNION ALL
SELECT decode(clid), derived_tstamp, decode(event_name), NULL, 'tracker' FROM tracker_export"""



def _per_column_sql(value: str) -> str:
    parts = []
    for i, field in enumerate(APP_EVENTS.fields):
        c = field.name
        is_missing = f"{c} IS NULL" + (f" OR isnan({c})" if field.dataType.simpleString() == "double" else "")
        count = f"count(*) FILTER (WHERE {is_missing})" if value == "missing" else f"count(*) FILTER (WHERE NOT ({is_missing}))"
        meta = "" if value == "missing" else f", {i} AS position, '{field.dataType.simpleString()}' AS data_type"
        parts.append(f"SELECT '{c}' AS column_name{meta}, {count} AS {value} FROM app_events")
    return "\nUNION ALL\n".join(parts)


EVENT_COLUMN_PROFILE_SQL = _per_column_sql("non_missing")

EVENT_NULL_COUNTS_SQL = _per_column_sql("missing")
