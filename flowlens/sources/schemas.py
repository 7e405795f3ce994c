"""Declared schemas of the product tables, used wherever a reader must not infer types."""

from __future__ import annotations

from pyspark.sql import types as T

APP_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("sensor_version", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# The eight columns an exploration extract works with.
EXPLORATION_COLUMNS = [
    "client_id",
    "event_time",
    "event_name",
    "platform",
    "device_name",
    "app_name",
    "sensor_version",
    "duration",
]

TRACKER_EXPORT = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("clid", T.BinaryType()),
        T.StructField("event_name", T.BinaryType()),
        T.StructField("derived_tstamp", T.TimestampNTZType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("paid_at", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("campaign", T.StringType()),
    ]
)

COMMENTS = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
)

CLAUSE_LABELS = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("clause_pos", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("label", T.IntegerType()),
    ]
)

BY_TABLE = {
    "app_events": APP_EVENTS,
    "tracker_export": TRACKER_EXPORT,
    "purchases": PURCHASES,
    "comments": COMMENTS,
    "clause_labels": CLAUSE_LABELS,
}
