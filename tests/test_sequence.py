"""Dense index and neighbour lookups, including bucket borders and a hot key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowlens.operators.journeys import EventSequence, anchor_paths, anchor_context, collapse_repeats, flow_links
from flowlens.operators.sequence import dense_index, in_order, neighbours
from flowlens.plans.journeys import app_journey_links_by_app


def _events(spark, n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # one key holds about half of the rows, as a test client would
        key = "hot" if rng.random() < 0.5 else f"k{rng.randrange(12)}"
        rows.append((i, key, rng.randrange(50), rng.choice(["a", "b", "boot", None])))
    return spark.createDataFrame(rows, "id long, key string, t int, name string")


def test_dense_index_is_a_permutation_in_order(spark):
    df = _events(spark)
    got = dense_index(df, ["t", "id"], "g", num_partitions=5)
    expected = df.withColumn("r", F.row_number().over(Window.orderBy("t", "id")) - 1)
    joined = got.join(expected, "id")
    assert joined.where("g != r").count() == 0
    assert got.count() == df.count()


@pytest.mark.parametrize(("rows", "parts", "batch"), [(400, 3, 10000), (400, 90, 10000), (400, 7, 2), (9, 6, 1), (0, 3, 10)])
def test_neighbours_cross_partition_and_batch_borders(spark, rows, parts, batch):
    # many partitions hold fewer rows than a lookup reaches, and some none
    df = _events(spark, rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = neighbours(in_order(df, ["key", "t", "id"], parts), ["key"], ["id"], [-3, -1, 1, 2]).checkpoint()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    w = Window.partitionBy("key").orderBy("t", "id")
    ref = df.select(
        "id",
        F.lag("id", 3).over(w).alias("r_m3"),
        F.lag("id", 1).over(w).alias("r_m1"),
        F.lead("id", 1).over(w).alias("r_p1"),
        F.lead("id", 2).over(w).alias("r_p2"),
    )
    j = got.join(ref, "id")
    bad = j.where(
        ~F.col("prev3.id").eqNullSafe(F.col("r_m3"))
        | ~F.col("prev1.id").eqNullSafe(F.col("r_m1"))
        | ~F.col("next1.id").eqNullSafe(F.col("r_p1"))
        | ~F.col("next2.id").eqNullSafe(F.col("r_p2"))
    )
    assert bad.count() == 0
    assert got.count() == df.count()


def _journey_fixture(spark):
    # Made-up event histories covering the collapse and path rules.
    histories = {
        "u1": ["open", "boot", "a", "b", "c", "d"],
        "u2": ["boot", "a", "b", "c"],
        "u3": ["open", "boot", "boot", "a", "a", "b", "a"],
        "u4": ["open", "boot", "a", "boot", "b", "c", "d"],
        "u5": ["open", "boot", "a", "b"],
        "u6": ["open", "boot", "a", None, "b", "c", "d"],
        "u7": ["boot"],
    }
    rows = []
    rid = 0
    for user, names in histories.items():
        for t, name in enumerate(names):
            rows.append((rid, user, t, name))
            rid += 1
    return spark.createDataFrame(rows, "row_id long, clid string, ts int, event_name string")


SEQ = EventSequence(by=("clid",), event="event_name", time="ts", tiebreak="row_id")


def _links(spark, keep_first=False, parts=3):
    df = _journey_fixture(spark)
    collapsed = collapse_repeats(df, SEQ, keep_first=keep_first, num_partitions=parts)
    ctx = anchor_context(collapsed, SEQ, 3, ordered=True)
    paths = anchor_paths(ctx, SEQ, "boot", 3)
    return paths, {(r.source, r.target): r.value for r in flow_links(paths).collect()}


def test_journey_fixture_links(spark):
    paths, links = _links(spark)
    assert collapse_repeats(_journey_fixture(spark), SEQ).count() == 25
    assert links == {
        ("boot", "a_2"): 3,
        ("boot", "b_2"): 1,
        ("a_2", "b_3"): 2,
        ("a_2", "c_3"): 1,
        ("b_2", "c_3"): 1,
        ("b_3", "a_4"): 1,
        ("b_3", "c_4"): 1,
        ("c_3", "d_4"): 2,
    }
    assert paths.count() == 4


def test_journey_keep_first_adds_opening_boot(spark):
    paths, links = _links(spark, keep_first=True)
    assert paths.count() == 5
    assert links[("boot", "a_2")] == 4


def test_every_layer_sums_to_path_count(spark):
    paths, links = _links(spark, parts=12)
    n = paths.count()
    for layer in (2, 3, 4):
        assert sum(v for (s, t), v in links.items() if t.endswith(f"_{layer}")) == n


def test_session_paths_cut_at_the_gap(spark):
    import datetime as dt

    from flowlens.operators.journeys import TRACKER, anchor_context, collapse_repeats, session_paths

    t0 = dt.datetime(2024, 3, 1, 8)

    def rows(client, start_id, gaps):
        names = ["open", "boot", "a", "b", "c"]
        out, t = [], t0
        for i, name in enumerate(names):
            t = t + dt.timedelta(seconds=gaps[i])
            out.append((start_id + i, client, name, t))
        return out

    data = (
        rows("kept", 0, [0, 60, 1800, 1800, 1800])  # every step exactly 30 minutes after the one before
        + rows("cut", 10, [0, 60, 60, 60, 1801])  # the last step one second too late
    )
    df = spark.createDataFrame(data, "row_id long, clid string, event_name string, derived_tstamp timestamp_ntz")
    context = anchor_context(collapse_repeats(df, TRACKER), TRACKER, 3, with_time=True)
    got = [(r.clid, list(r.path)) for r in session_paths(context, TRACKER, "boot", 3, 30).collect()]
    assert got == [("kept", ["boot", "a_2", "b_3", "c_4"])]


def test_repeated_deliveries_are_dropped_in_the_sorted_partitions(spark, tmp_path, monkeypatch):
    # Made-up histories; every other event is delivered three times, and one delivery has no time.
    histories = {("shop", "u1"): ["open", "boot", "a", "a", "b", "c"], ("shop", "u2"): ["boot", "a", "b", "c"], ("blog", "u1"): ["open", "boot", "a", None, "b", "boot", "a", "b", "c"]}
    events = [(app, client, t, name) for (app, client), names in histories.items() for t, name in enumerate(names)]
    rows = [(i, *event) for i, event in enumerate(events) for _ in range(1 + 2 * (i % 2))] + [(99, "shop", "u1", None, "boot")]
    df = spark.createDataFrame(rows, "event_id long, app_name string, client_id string, t int, event_name string")
    df = df.withColumn("event_time", F.expr("timestamp_ntz'2024-03-01 00:00:00' + make_dt_interval(0, 0, t)"))
    df.repartition(3).write.parquet(f"{tmp_path}/app_events.parquet")
    stored, checkpoint = [], type(df).checkpoint

    def noted(table, *args):
        stored.append(table._jdf.queryExecution().executedPlan().toString())
        return checkpoint(table, *args)

    monkeypatch.setattr(type(df), "checkpoint", noted)
    got = {tuple(r) for r in app_journey_links_by_app(spark, str(tmp_path)).collect()}
    assert got == {(app, *link, 1) for app in ("shop", "blog") for link in (("boot", "a_2"), ("a_2", "b_3"), ("b_3", "c_4"))}
    assert sum(plan.count("Exchange ") for plan in stored) == 1
