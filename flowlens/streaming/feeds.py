"""Structured Streaming building blocks: table feeds, exactly-once sinks and versioned result tables.

A feed is any streaming DataFrame; :func:`table_feed` reads the Parquet files
of one table as they land in a folder, so a producer that drops new files
there is picked up by the next trigger. Progress lives in a checkpoint folder
under the shared work folder (``spark.checkpoint.dir``); a query started again
with the same checkpoint resumes where it stopped, with no loss and no repeats.

Two sinks cover the jobs:

* :func:`append_to_table` uses Spark's file sink, whose commit log makes each
  micro-batch land exactly once, for row tables such as a clean event table.
* :func:`upsert_versions` keeps a small aggregate table current from an
  update-mode aggregation. Each micro-batch writes a complete new version
  folder named by its batch id; readers take the newest finished version.
  A batch that is run again after a failure writes its own folder again under
  a fresh name, with the same content, so nothing is ever overwritten.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.session import ensure_checkpoint_dir

VERSION_PREFIX = "v="
DONE_MARKER = "_SUCCESS"


def table_feed(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``.

    The table is ``table.parquet``, either a folder of part files, to which new ones are added, or
    one file, beside which new ones land as ``table-ANYTHING.parquet``. The schema is taken from the files present now and then fixed, as a
    streaming source requires.
    """
    fs, own = _fs(spark, f"{folder.rstrip('/')}/{table}.parquet")
    is_folder = fs.exists(own) and fs.getFileStatus(own).isDirectory()
    folder, pattern = (own.toString(), "*.parquet") if is_folder else (folder, f"{table}{{,-*}}.parquet")
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder under the shared work folder for one job over one source.

    The same job over the same source always gets the same folder, so a rerun
    finds its checkpoint and resumes.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{ensure_checkpoint_dir(spark)}/streams/{job}/{tag}"


def _start(writer, available_now: bool, interval: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def append_to_table(
    rows: DataFrame, folder: str, name: str, available_now: bool = True, interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to the Parquet table ``folder/table`` exactly once, checkpointed in ``folder``."""
    writer = (
        rows.writeStream.queryName(name)
        .format("parquet")
        .option("path", f"{folder}/table")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, available_now, interval)


def read_appended(spark: SparkSession, folder: str) -> DataFrame:
    """The rows committed so far by :func:`append_to_table` (partial batches are never seen)."""
    return spark.read.parquet(f"{folder}/table")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def latest_version(spark: SparkSession, table: str) -> str | None:
    """The newest finished version folder of a versioned table, or None before the first."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith(VERSION_PREFIX):
            continue
        if not fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), DONE_MARKER)):
            continue
        batch = int(name[len(VERSION_PREFIX):].split("-")[0])
        if best is None or batch > best[0]:
            best = (batch, status.getPath().toString())
    return None if best is None else best[1]


def save_version(spark: SparkSession, table: str, save: Callable[[str], None]) -> None:
    """Let ``save`` write a first version into a new folder of ``table``, which counts once it is complete."""
    path = f"{table}/{VERSION_PREFIX}{0:012d}-{uuid.uuid4().hex}"
    save(path)
    fs, marker = _fs(spark, f"{path}/{DONE_MARKER}")
    fs.create(marker).close()


def read_latest(spark: SparkSession, table: str, empty: DataFrame) -> DataFrame:
    """The newest finished version of ``table``; ``empty`` (with the schema) before the first."""
    path = latest_version(spark, table)
    return empty if path is None else spark.read.parquet(path)


def upsert_versions(
    updates: DataFrame, folder: str, name: str, key: Sequence[str], available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``folder/table`` equal to the current result of an update-mode aggregation.

    Each micro-batch carries the groups whose values changed, with their full
    current values. They replace the rows of the same key (nulls in the key
    match each other) in the newest version, and the result becomes the next
    version. The table is one row per group, so it stays small.
    """
    table = f"{folder}/table"

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = latest_version(batch.sparkSession, table)
        merged = batch
        if newest is not None:
            previous = batch.sparkSession.read.parquet(newest)
            same_key = F.lit(True)
            for k in key:
                same_key = same_key & previous[k].eqNullSafe(batch[k])
            merged = previous.join(batch, same_key, "left_anti").unionByName(batch)
        merged.write.mode("errorifexists").parquet(f"{table}/{VERSION_PREFIX}{batch_id:012d}-{uuid.uuid4().hex}")

    writer = (
        updates.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(merge)
    )
    return _start(writer, available_now, interval)


def keep_parts_current(
    rows: DataFrame, folder: str, name: str, part: str, result: Callable[[DataFrame], DataFrame], available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``folder/table`` equal to ``result`` of all rows so far, computing only the parts that new rows touch.

    Each micro-batch adds its rows to ``folder/rows``, in a folder per value of the integer column
    ``part``. Then ``result`` is given all rows of the touched parts, and what it returns replaces these
    parts of the table. It must keep ``part`` and give each part a row at least. Both writes can be
    repeated, so a batch that is run again after a failure changes nothing.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def replace(found: DataFrame, table: str, *by: str) -> None:
            found.write.partitionBy(*by).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{folder}/{table}")

        if batch.isEmpty():
            return
        replace(batch.withColumn("_batch", F.lit(batch_id)), "rows", part, "_batch")
        stored = spark.read.parquet(f"{folder}/rows")
        touched = [r[0] for r in stored.where(F.col("_batch") == batch_id).select(part).distinct().collect()]
        replace(result(stored.where(F.col(part).isin(touched)).drop("_batch")), "table", part)

    writer = rows.writeStream.queryName(name).option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(refresh)
    return _start(writer, available_now, interval)


def read_parts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table kept by :func:`keep_parts_current`, with the columns of ``schema``; empty before the first batch."""
    empty = spark.createDataFrame([], schema)
    fs, path = _fs(spark, f"{folder}/table")
    return spark.read.parquet(f"{folder}/table").select(*empty.columns) if fs.exists(path) else empty


def run_until_caught_up(start: Callable[[], StreamingQuery]) -> None:
    """Start a query that stops by itself once the feed is drained, and wait for it."""
    query = start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")
