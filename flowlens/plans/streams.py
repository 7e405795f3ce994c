"""Streaming jobs: keep clean tables and live aggregates current as feed files arrive.

Each job reads one table folder as a stream, runs until it has caught up with
the files present (``availableNow``) and returns the table it maintains. Its
checkpoint and output live in a stable folder under the shared work folder,
so calling the job again resumes from saved progress: files already taken are
not read again and nothing is lost or counted twice. A long-running
deployment passes ``available_now=False`` and a trigger ``interval`` instead:
the call then returns once the query is stopped, and the tables are kept
current with every micro-batch until then.

Where rows are appended as they come, repeated deliveries are removed by
Spark's streaming deduplication on the event key, whose state (one entry per
key) is spread over the state-store partitions and survives restarts with the
checkpoint. Hourly counts and journey links need no such state: they drop
repeats when they compute a part of their table anew.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import truncate_ntz
from flowlens.operators import clauses as CL
from flowlens.operators import journeys as J
from flowlens.operators import sentiment as S
from flowlens.plans.comments import COMMENT_CLAUSE_TABLE_SQL
from flowlens.plans.journeys import JOURNEY_FLOW_LINKS_SQL
from flowlens.plans.labels import hand_label_load
from flowlens.sources import decode_binary
from flowlens.streaming import feeds

ANCHOR = "boot"
DEPTH = 3
LATE_AFTER = "24 hours"
CLIENT_GROUPS = 64


def _ingest(spark: SparkSession, base_dir: str, job: str, rows: DataFrame, available_now: bool,
            interval: str | None) -> str:
    folder = feeds.job_folder(spark, job, base_dir)
    feeds.run_until_caught_up(lambda: feeds.append_to_table(rows, folder, job, available_now, interval))
    return folder


def event_stream_ingest(
    spark: SparkSession, base_dir: str, available_now: bool = True, interval: str | None = None
) -> DataFrame:
    """The clean event table: every delivered event once, all columns unchanged."""
    feed = feeds.table_feed(spark, base_dir, "app_events")
    folder = _ingest(spark, base_dir, "event_stream_ingest", feed.dropDuplicates(["event_id"]), available_now, interval)
    return feeds.read_appended(spark, folder)


def stream_hourly_event_counts(
    spark: SparkSession, base_dir: str, available_now: bool = True, interval: str | None = None
) -> DataFrame:
    """Hourly events and distinct clients per event name, deliveries over 24 hours late cut off.

    Only the hours that new events fall into are counted anew, from the stored events of those hours.
    """
    feed = feeds.table_feed(spark, base_dir, "app_events")
    on_time = feed.where(
        F.col("event_time").isNotNull()
        & (F.col("received_at") <= F.col("event_time") + F.expr(f"INTERVAL {LATE_AFTER}"))
    )
    start = truncate_ntz("event_time", "hour")
    number = F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), start)
    rows = on_time.select("event_id", start.alias("hour_start"), "event_name", "client_id", number.alias("hour"))

    def count(hours: DataFrame) -> DataFrame:
        return hours.groupBy("hour", "hour_start", "event_name").agg(
            F.count_distinct("event_id").alias("event_count"), F.count_distinct("client_id").alias("clients")
        )

    job = "stream_hourly_event_counts"
    folder = feeds.job_folder(spark, job, base_dir)
    feeds.run_until_caught_up(lambda: feeds.keep_parts_current(rows, folder, job, "hour", count, available_now, interval))
    return feeds.read_parts(spark, folder, "hour_start timestamp_ntz, event_name string, event_count long, clients long")


def stream_campaign_revenue(
    spark: SparkSession, base_dir: str, available_now: bool = True, interval: str | None = None
) -> DataFrame:
    """Daily paid revenue and payment count per campaign, updated by a streaming aggregation."""
    feed = feeds.table_feed(spark, base_dir, "purchases")
    paid = feed.where((F.lower(F.trim(F.col("status"))) == "paid") & F.col("amount").isNotNull())
    totals = paid.groupBy(F.to_date("paid_at").alias("day"), "campaign").agg(
        F.count(F.lit(1)).alias("paid_count"), F.sum("amount").alias("revenue")
    )
    job = "stream_campaign_revenue"
    folder = feeds.job_folder(spark, job, base_dir)
    feeds.run_until_caught_up(
        lambda: feeds.upsert_versions(totals, folder, job, ["day", "campaign"], available_now, interval)
    )
    empty = spark.createDataFrame([], "day date, campaign string, paid_count bigint, revenue double")
    return feeds.read_latest(spark, f"{folder}/table", empty)


def stream_comment_clauses(
    spark: SparkSession, base_dir: str, available_now: bool = True, interval: str | None = None
) -> DataFrame:
    """Clause rows of newly submitted comments, appended as the comments arrive."""
    feed = feeds.table_feed(spark, base_dir, "comments")
    folder = _ingest(spark, base_dir, "stream_comment_clauses", CL.clause_table(feed), available_now, interval)
    return feeds.read_appended(spark, folder)


def stream_comment_sentiment(
    spark: SparkSession, base_dir: str, available_now: bool = True, interval: str | None = None
) -> DataFrame:
    """Clauses of newly submitted comments with the sentiment that the saved model gives them.

    The first run trains the model on all hand labels and saves it beside the stream's progress.
    Later runs load that model, so equal clauses get equal labels whenever they arrive.
    """
    job = "stream_comment_sentiment"
    models = f"{feeds.job_folder(spark, job, base_dir)}/models"
    if feeds.latest_version(spark, models) is None:
        fitted = S.fit(S.linear_pipeline(), hand_label_load(spark, base_dir), "comment")
        feeds.save_version(spark, models, fitted.save)
    model = PipelineModel.load(feeds.latest_version(spark, models))
    clauses = CL.clause_table(feeds.table_feed(spark, base_dir, "comments")).where(F.col("clause").isNotNull())
    folder = _ingest(spark, base_dir, job, S.predict_stream(model, clauses, "clause", out="label"), available_now, interval)
    return feeds.read_appended(spark, folder)


def stream_journey_links(
    spark: SparkSession, base_dir: str, available_now: bool = True, interval: str | None = None
) -> DataFrame:
    """Boot flow links over every tracker row received so far.

    Rows may arrive out of order, so a late row can change paths that were already counted. Clients are
    divided into ``CLIENT_GROUPS`` groups, and the links of the groups with new rows are computed anew.
    """
    feed = decode_binary(feeds.table_feed(spark, base_dir, "tracker_export"), ["clid", "event_name"])
    rows = feed.withColumn("client_group", F.pmod(F.xxhash64("clid"), F.lit(CLIENT_GROUPS)).cast("int"))
    by_group = replace(J.TRACKER, by=("client_group", "clid"))

    def link(groups: DataFrame) -> DataFrame:
        paths = J.journey_paths(groups.dropDuplicates(["row_id"]), by_group, ANCHOR, DEPTH)
        # A group can lose its last link, so each has a row without one.
        blank = groups.select("client_group").distinct().selectExpr("client_group", "NULL AS source", "NULL AS target", "0L AS value")
        return J.flow_links(paths, ["client_group"]).unionByName(blank)

    job = "stream_journey_links"
    folder = feeds.job_folder(spark, job, base_dir)
    feeds.run_until_caught_up(lambda: feeds.keep_parts_current(rows, folder, job, "client_group", link, available_now, interval))
    links = feeds.read_parts(spark, folder, "source string, target string, value long")
    return links.where("source IS NOT NULL").groupBy("source", "target").agg(F.sum("value").alias("value"))


_ONE_PER_EVENT = "SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1"

EVENT_STREAM_INGEST_SQL = _ONE_PER_EVENT

STREAM_HOURLY_EVENT_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, event_name, count(*) AS event_count,
       count(DISTINCT client_id) AS clients
FROM ({_ONE_PER_EVENT})
WHERE event_time IS NOT NULL AND received_at <= event_time + INTERVAL 24 HOUR
GROUP BY 1, 2"""

STREAM_CAMPAIGN_REVENUE_SQL = """
SELECT CAST(paid_at AS DATE) AS day, campaign, count(*) AS paid_count, sum(amount) AS revenue
FROM purchases WHERE lower(trim(status)) = 'paid' AND amount IS NOT NULL GROUP BY 1, 2"""

STREAM_COMMENT_CLAUSES_SQL = COMMENT_CLAUSE_TABLE_SQL

STREAM_JOURNEY_LINKS_SQL = JOURNEY_FLOW_LINKS_SQL
