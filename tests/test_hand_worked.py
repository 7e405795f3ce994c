"""Results worked out by hand for small tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowlens.functions.randomness import entropy, ngram_repetition
from flowlens.functions.text import word_pairs
from flowlens.operators import spread
from flowlens.operators import journeys as J
from flowlens.operators.approx import heavy_hitters
from flowlens.operators.clauses import collocations
from flowlens.operators.metrics import cohort_ltv, funnel, kpi_rollup, rfm, sessions, weekly_retention
from flowlens.operators.sentiment import embed_with
from flowlens.plans import labels, streams
from flowlens.session import fresh_output_path
from flowlens.sources.files import read_csv, write_csv


def test_csv_keeps_outer_white_space(spark):
    rows = [(" lead", "trail "), ("   ", "a b"), (None, "")]
    df = spark.createDataFrame(rows, "project string, comment string")
    path = write_csv(df, fresh_output_path(spark, "csv"))
    assert {tuple(r) for r in read_csv(spark, path, df.schema).collect()} == set(rows)


def test_funnel_with_ties_copies_and_steps_out_of_order(spark):
    events = [
        ("a", 1, "boot"), ("a", 1, "boot"), ("a", 1, "cart"), ("a", 5, "pay"),  # a tie counts, a copy changes nothing
        ("b", 3, "boot"), ("b", 2, "cart"), ("b", 9, "pay"),  # the cart came before the boot
        ("c", 1, "boot"), ("c", 4, "cart"), ("c", 3, "pay"), ("c", None, "pay"),
        ("d", 1, "cart"),
    ]
    df = spark.createDataFrame(events, "client string, at int, event string")
    got = [tuple(r) for r in funnel(df, "client", "at", "event", ["boot", "cart", "pay"]).orderBy("step").collect()]
    assert got == [(1, "boot", 3, 1.0), (2, "cart", 2, pytest.approx(2 / 3)), (3, "pay", 1, pytest.approx(1 / 3))]


def test_keys_above_a_share_of_all_rows(spark):
    df = spark.createDataFrame([(k,) for k in "aaaabbbc"] + [(None,)] * 2, "key string")
    assert [tuple(r) for r in heavy_hitters(df, "key", 0.3).collect()] == [("a", 4)]


def test_a_vector_of_the_wrong_length_stops_the_job(spark):
    def make_encoder():
        return lambda texts: np.zeros((len(texts), 3), dtype=np.float32)

    df = spark.createDataFrame([("x",)], "text string")
    assert embed_with(df, "text", make_encoder, 3).first().embedding == [0.0, 0.0, 0.0]
    with pytest.raises(PySparkException, match="must return 4 numbers"):
        embed_with(df, "text", make_encoder, 4).collect()


def test_a_stream_reads_part_files_added_to_a_table_folder(spark, tmp_path):
    def pay(purchase: int, amount: float) -> None:
        row = spark.sql(f"SELECT {purchase}L purchase_id, 'c' client_id, timestamp_ntz'2024-03-01 10:00:00' paid_at, {amount}D amount, 'paid' status, 'x' campaign")
        row.write.mode("append").parquet(f"{tmp_path}/purchases.parquet")

    pay(1, 2.0)
    assert [r.revenue for r in streams.stream_campaign_revenue(spark, str(tmp_path)).collect()] == [2.0]
    pay(2, 3.5)
    assert [(r.paid_count, r.revenue) for r in streams.stream_campaign_revenue(spark, str(tmp_path)).collect()] == [(2, 5.5)]


def test_neighbouring_words_share_no_character(spark):
    df = spark.createDataFrame([("环境不错",), ("服务好",), ("nice view 很好",), ("one",), ("",), (None,)], "text string")
    got = [r[0] and [tuple(p) for p in r[0]] for r in df.select(word_pairs("text")).collect()]
    assert got == [[("环境", "不错")], [], [("nice", "view"), ("view", "很好")], [], [], None]


def test_phrases_by_likelihood_ratio(spark):
    texts = ["good view"] * 15 + ["bad road"] * 15 + ["view the sea"] * 20 + ["good 7 road"] * 9
    pairs = spark.createDataFrame([("p", t) for t in texts], "project string, text string").select("project", F.inline(word_pairs("text")))
    stops = spark.createDataFrame([("the",)], "term string")
    got = {(r.w1, r.w2): (r.pair_count, r.llr) for r in collocations(pairs, stops, ["project"]).collect()}
    # Two pairs of 15 that never mix: 2 * (15 ln 2 + 15 ln 2). No pair reaches across "the" or the number.
    assert got == {pair: (15, pytest.approx(60 * math.log(2))) for pair in (("good", "view"), ("bad", "road"))}


def test_runs_of_several_lengths_after_an_anchor(spark):
    names = ["start", "boot", "a", "b", "c", "d", "boot", "a"]
    df = spark.createDataFrame([("x", n, i, i) for i, n in enumerate(names)], "clid string, event_name string, derived_tstamp int, row_id int")
    context = J.anchor_context(J.collapse_repeats(df), depth=3)
    got = {(r.start_row_id, tuple(r.steps)) for r in J.follower_runs(context, depth=3, lengths=[2, 3]).collect()}
    assert got == {(2, ("a", "b")), (3, ("b", "c")), (2, ("a", "b", "c"))}  # d is four steps away


def test_only_repeated_anchors_collapse(spark):
    names = ["start", "boot", "boot", "a", "a", None, None, "boot"]
    df = spark.createDataFrame([("x", n, i, i) for i, n in enumerate(names)], "clid string, event_name string, derived_tstamp int, row_id int")
    assert sorted(r.row_id for r in J.collapse_repeats(df, only="boot").collect()) == [1, 3, 4, 5, 6, 7]


def test_randomness_scores(spark):
    df = spark.createDataFrame([("aabb",), ("aaaa",), ("abcd",), ("abcabc",)], "text string")
    got = [tuple(r) for r in df.select(entropy("text"), ngram_repetition("text")).collect()]
    # Of their trigrams none repeats, both are aaa, none repeats, and abc makes two of four.
    assert got == [(1.0, 0.0), (0.0, 1.0), (2.0, 0.0), (pytest.approx(math.log2(3)), 0.5)]


def test_visits_end_after_more_than_half_an_hour(spark):
    rows = [
        (1, "a", "23:50:00", "boot"), (1, "a", "23:50:00", "boot"), (2, "a", "23:59:00", None),  # one repeated delivery
        (3, "b", "10:00:00", "boot"), (4, "b", "10:30:00", "pay"), (5, "b", "11:00:01", "boot"), (6, "b", "11:31:01", None),
        (7, "b", None, "pay"),
    ]
    df = spark.createDataFrame(rows, "id int, client string, at string, event string")
    df = df.withColumn("at", F.expr("to_timestamp_ntz('2024-03-01 ' || at)"))
    night = spark.sql("SELECT 8 id, 'a' client, timestamp_ntz'2024-03-02 00:29:00' at, 'pay' event")
    got = sessions(df.unionByName(night), "client", "at", "id", "event", "pay").orderBy("client", "visit_no").collect()
    assert [(r.client, r.visit_no, f"{r.start_time:%H:%M:%S}", f"{r.end_time:%H:%M:%S}", *r[4:]) for r in got] == [
        ("a", 1, "23:50:00", "00:29:00", 3, "boot", "pay", True),  # exactly 30 minutes, across midnight
        ("b", 1, "10:00:00", "10:30:00", 2, "boot", "pay", True),
        ("b", 2, "11:00:01", "11:00:01", 1, "boot", "boot", False),
        ("b", 3, "11:31:01", "11:31:01", 1, None, None, False),
    ]


def test_tasks_of_visits_follow_the_number_of_events(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    df = spark.range(70).selectExpr("id", "'c' || id % 9 AS client", "timestamp_ntz'2024-03-01 00:00:00' + make_dt_interval(0, id) AS at", "'view' AS event")
    got = sessions(df, "client", "at", "id", "event", "pay")
    assert got.rdd.getNumPartitions() == 7 and got.count() == 70


def test_weekly_cohorts(spark):
    days = [("a", "03-04"), ("a", "03-10"), ("a", "03-18"), ("b", "03-10"), ("b", "03-11"), ("c", "03-11"), ("c", None)]
    df = spark.createDataFrame(days, "client string, day string").select("client", F.expr("to_timestamp_ntz('2024-' || day || ' 23:00:00')").alias("at"))
    got = [(f"{r.cohort_week:%m-%d}", *r[1:]) for r in weekly_retention(df, "client", "at").orderBy("cohort_week", "week_offset").collect()]
    # 4, 11 and 18 March 2024 are Mondays.
    assert got == [("03-04", 0, 2, 2, 1.0), ("03-04", 1, 1, 2, 0.5), ("03-04", 2, 1, 2, 0.5), ("03-11", 0, 1, 1, 1.0)]


def test_scores_of_recency_frequency_and_money(spark):
    paid = [("a", 1, 0.1), ("a", 2, 0.2), ("b", 2, 0.3), ("c", 9, 5.0), ("d", 5, 1.0), ("e", 5, 2.0), ("f", 31, 0.3), ("f", 31, None)]
    rows = [(c, day, amount, " Paid") for c, day, amount in paid] + [("g", 30, 9.0, "refunded")]
    df = spark.createDataFrame(rows, "client string, day int, amount double, status string")
    df = df.withColumn("paid_at", F.expr("make_timestamp_ntz(2024, 5, day, 12, 0, 0)"))
    got = [tuple(r) for r in rfm(df, "client", "2024-06-01").orderBy("client").collect()]
    # Six clients in five groups: the first group has two. 0.1 + 0.2 ties with 0.3, so the client decides.
    assert got == [
        ("a", 30, 2, 0.3, 2, 5, 3), ("b", 30, 1, 0.3, 1, 5, 2), ("c", 23, 1, 5.0, 5, 4, 5),
        ("d", 27, 1, 1.0, 4, 3, 4), ("e", 27, 1, 2.0, 3, 2, 5), ("f", 1, 1, 0.3, 5, 1, 1),
    ]


def test_revenue_per_client_of_a_month(spark):
    seen = spark.sql("SELECT * FROM VALUES ('a', timestamp_ntz'2023-12-31 23:00:00'), ('b', timestamp_ntz'2023-12-01 00:00:00'), ('c', timestamp_ntz'2024-02-01 00:00:00') AS t(client_id, first_seen)")
    paid = [("a", "2024-01-01", 4.0, "paid"), ("a", "2024-03-05", 2.0, "PAID"), ("b", "2024-03-01", 1.0, "paid"), ("b", "2024-03-01", 9.0, "refunded"), ("c", "2024-01-31", 5.0, "paid")]
    df = spark.createDataFrame(paid, "client_id string, day string, amount double, status string").withColumn("paid_at", F.col("day").cast("timestamp_ntz"))
    got = [tuple(r) for r in cohort_ltv(seen, df).orderBy("cohort_month", "month_offset").collect()]
    assert got == [("2023-12", 0, 2, 0.0, 0.0, 0.0), ("2023-12", 1, 2, 4.0, 4.0, 2.0), ("2023-12", 2, 2, 0.0, 4.0, 2.0), ("2023-12", 3, 2, 3.0, 7.0, 3.5)]


def test_totals_keep_missing_keys_apart(spark):
    rows = [("x", "web", "a", 1.0), ("x", None, "a", 2.0), ("y", None, "b", float("nan")), ("y", None, "a", None)]
    df = spark.createDataFrame(rows, "app string, platform string, client string, seconds double")
    got = {tuple(r) for r in kpi_rollup(df, ["app", "platform"], "client", "seconds").collect()}
    assert got == {
        (0, None, None, 4, 2, 3.0), (1, "x", None, 2, 1, 3.0), (1, "y", None, 2, 2, 0.0),
        (2, "x", "web", 1, 1, 1.0), (2, "x", None, 1, 1, 2.0), (2, "y", None, 2, 2, 0.0),
    }


def test_streamed_sentiment_matches_hand_labels_and_resumes(spark, sf_dir):
    got = streams.stream_comment_sentiment(spark, sf_dir)
    again = streams.stream_comment_sentiment(spark, sf_dir)
    assert again.count() == got.count() == got.select("comment_id", "clause_pos").distinct().count()
    assert got.groupBy("clause").agg(F.countDistinct("label").alias("n")).where("n > 1").isEmpty()
    hand = labels.hand_label_load(spark, sf_dir).select("comment_id", "clause_pos", F.col("label").alias("hand"))
    assert got.join(hand, ["comment_id", "clause_pos"]).agg(F.avg((F.col("hand") == F.col("label")).cast("int"))).first()[0] > 0.8


def test_monthly_sentiment_counts_every_clause_of_a_project(spark, sf_dir):
    got = labels.project_sentiment_trend(spark, sf_dir)
    assert got.where("positive + neutral + negative <> clauses or abs(net) > 1").isEmpty()
    assert got.agg(F.sum("clauses")).first()[0] == labels.clause_label_completion(spark, sf_dir).where("project is not null").count()
