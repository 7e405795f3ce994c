"""Streaming jobs resume after a stop with no loss and no repeats.

A feed folder is built here and filled in two drops; the second repeats some
events of the first. Each drop is followed by a run that stops once it has
caught up, as a job restarted after a stop would.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
from pathlib import Path

from pyspark.sql import functions as F

from flowlens.plans import streams as ST
from flowlens.streaming import feeds

EVENTS = (
    "event_id long, client_id string, event_time timestamp_ntz, event_name string, platform string, "
    "device_name string, app_name string, sensor_version string, duration double, received_at timestamp_ntz"
)


def _event(i, client, minutes, name, late_hours=0.0, duration=1.0):
    t = dt.datetime(2024, 3, 1, 10) + dt.timedelta(minutes=minutes)
    received = t + dt.timedelta(hours=late_hours, seconds=5)
    return (i, client, t, name, "web", None, "app", "1.0", duration, received)


def _drop(spark, folder, name, rows):
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.parquet(f"{folder}/tmp-{name}")
    part = next(p for p in (folder / f"tmp-{name}").iterdir() if p.suffix == ".parquet")
    part.rename(folder / f"app_events-{name}.parquet")


def test_ingest_and_hourly_counts_resume_without_loss_or_repeats(spark, tmp_path):
    first = [
        _event(1, "a", 0, "boot"),
        _event(1, "a", 0, "boot"),  # repeated delivery in the same drop
        _event(2, "a", 5, "home_view", duration=float("nan")),
        _event(3, "b", 70, "home_view", late_hours=30),  # too late for the hourly counts
        (4, "c", None, "boot", "web", None, "app", "1.0", None, dt.datetime(2024, 3, 1, 12)),
    ]
    _drop(spark, tmp_path, "1", first)
    assert ST.event_stream_ingest(spark, str(tmp_path)).count() == 4

    second = [_event(2, "a", 5, "home_view", duration=float("nan")), _event(5, "b", 20, "home_view"), _event(6, "c", 80, None)]
    _drop(spark, tmp_path, "2", second)
    ingested = ST.event_stream_ingest(spark, str(tmp_path))
    assert sorted(r.event_id for r in ingested.collect()) == [1, 2, 3, 4, 5, 6]
    assert ingested.where(F.isnan("duration")).count() == 1

    counts = {(r.hour_start.hour, r.event_name): (r.event_count, r.clients) for r in
              ST.stream_hourly_event_counts(spark, str(tmp_path)).collect()}
    assert counts == {(10, "boot"): (1, 1), (10, "home_view"): (2, 2), (11, None): (1, 1)}
    again = ST.stream_hourly_event_counts(spark, str(tmp_path)).collect()
    assert len(again) == 3


PURCHASES = "purchase_id long, client_id string, paid_at timestamp_ntz, amount double, status string, campaign string"


def _drop_purchases(spark, folder, name, rows):
    spark.createDataFrame(rows, PURCHASES).coalesce(1).write.parquet(f"{folder}/tmp-{name}")
    part = next(p for p in (folder / f"tmp-{name}").iterdir() if p.suffix == ".parquet")
    part.rename(folder / f"purchases-{name}.parquet")


def test_campaign_revenue_merges_later_payments_into_earlier_groups(spark, tmp_path):
    day = dt.datetime(2024, 3, 1, 9)
    first = [
        (1, "a", day, 10.0, "paid", "spring"),
        (2, "b", day, 5.0, " Paid ", None),  # null campaign is its own group
        (3, "c", day, 7.0, "refunded", "spring"),
        (4, "d", day, None, "paid", "spring"),  # no amount: not counted
    ]
    _drop_purchases(spark, tmp_path, "1", first)
    ST.stream_campaign_revenue(spark, str(tmp_path))
    second = [
        (5, "a", day + dt.timedelta(hours=2), 1.5, "PAID", "spring"),
        (6, "e", day + dt.timedelta(days=1), 2.0, "paid", None),
        (7, "f", day, 4.0, "paid", None),
    ]
    _drop_purchases(spark, tmp_path, "2", second)
    got = {(r.day.day, r.campaign): (r.paid_count, r.revenue) for r in ST.stream_campaign_revenue(spark, str(tmp_path)).collect()}
    assert got == {(1, "spring"): (2, 11.5), (1, None): (2, 9.0), (2, None): (1, 2.0)}


def _files(folder):
    return {p.parent.name: p.name for p in folder.rglob("table/*/*.parquet")}


def test_a_small_batch_rewrites_only_the_hours_it_touches(spark, tmp_path):
    folder = feeds.job_folder(spark, "stream_hourly_event_counts", str(tmp_path))
    _drop(spark, tmp_path, "1", [_event(k, "a", 60 * k, "boot") for k in range(5)])
    ST.stream_hourly_event_counts(spark, str(tmp_path))
    before = _files(Path(folder))
    _drop(spark, tmp_path, "2", [_event(9, "b", 65, "boot"), _event(2, "a", 120, "boot")])  # a new event and a repeated one
    got = ST.stream_hourly_event_counts(spark, str(tmp_path)).orderBy("hour_start").collect()
    assert [(r.event_count, r.clients) for r in got] == [(1, 1), (2, 2), (1, 1), (1, 1), (1, 1)]
    after = _files(Path(folder))
    assert len(before) == len(after) == 5 and sum(before[k] != after[k] for k in before) == 2


def test_journey_links_follow_late_rows(spark, tmp_path):
    def drop(name, rows):
        df = spark.createDataFrame([(i, c, e, dt.datetime(2024, 3, 1, 10, m)) for i, c, e, m in rows], "row_id long, clid string, event_name string, derived_tstamp timestamp_ntz")
        df = df.selectExpr("row_id", "cast(clid AS binary) clid", "cast(event_name AS binary) event_name", "derived_tstamp")
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/tracker_export.parquet")
        return {(r.source, r.target): r.value for r in ST.stream_journey_links(spark, str(tmp_path)).collect()}

    path = [(k, "x", e, 10 + k) for k, e in enumerate(["open", "boot", "a", "b", "c"])]
    other = [(10 + r[0], "y", *r[2:]) for r in path]
    assert drop("1", path + other[:3]) == {("boot", "a_2"): 1, ("a_2", "b_3"): 1, ("b_3", "c_4"): 1}
    assert drop("2", other[2:])[("boot", "a_2")] == 2  # with one row that came before
    # x now goes from boot by z and a to another boot, so only the path of y is complete.
    late = drop("3", [(20, "x", "boot", 12), (21, "x", "z", 11)])
    assert late == {("boot", "a_2"): 1, ("a_2", "b_3"): 1, ("b_3", "c_4"): 1}


def test_a_running_stream_keeps_its_table_current_until_it_is_stopped(spark, tmp_path):
    _drop(spark, tmp_path, "1", [_event(1, "a", 0, "boot")])
    folder, result = Path(feeds.job_folder(spark, "stream_hourly_event_counts", str(tmp_path))), []
    job = threading.Thread(target=lambda: result.append(ST.stream_hourly_event_counts(spark, str(tmp_path), False, "1 second").count()))
    job.start()
    deadline = time.monotonic() + 120
    for name, hours in (("2", 2), ("3", 3)):
        _drop(spark, tmp_path, name, [_event(hours, "a", 60 * hours, "boot")])
        while len(_files(folder)) < hours and time.monotonic() < deadline:
            time.sleep(0.2)
    assert len(_files(folder)) == 3
    for query in spark.streams.active:
        query.stop()
    job.join(60)
    assert result == [3]
