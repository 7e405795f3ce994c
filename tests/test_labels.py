"""Hand labels, classifiers, label completion and term weights.

Term weights are checked against a plain-Python count over the same rows;
classifiers against held-out accuracy; the CSV hand-off by an exact round trip
of rows built here with nulls, empty text, commas, quotes and Chinese text.
"""

from __future__ import annotations

import collections
import math
import os

import duckdb
import pytest
import regex
from pyspark.sql import functions as F

from flowlens.operators import sentiment as S
from flowlens.plans import labels as L
from flowlens.sources import read_csv, write_csv
from flowlens.sources.schemas import CLAUSE_LABELS

KEY = ["comment_id", "clause_pos"]
TOKEN = regex.compile(r"\p{Han}+|[[\p{L}\p{N}_']--\p{Han}]+", flags=regex.V1)


def _settled_python(base):
    rows = duckdb.sql(f"SELECT DISTINCT * FROM read_parquet('{base}/clause_labels.parquet')").fetchall()
    by_key = collections.defaultdict(list)
    for r in rows:
        if r[5] in (0, 1, 2):
            by_key[(r[0], r[1])].append(r)
    # among agreeing rows of a key the job takes the smallest by city, project, comment, nulls first
    def pick(r):
        return tuple((v is not None, v or "") for v in r[2:5])

    return {k: min(v, key=pick) for k, v in by_key.items() if len({r[5] for r in v}) == 1}


def _tokens(text):
    out = []
    for run in TOKEN.findall(text.lower()):
        if regex.fullmatch(r"\p{Han}{2,}", run):
            out.extend(run[i : i + 2] for i in range(len(run) - 1))
        else:
            out.append(run)
    return out


def _weights_python(clauses, stops, top=200):
    counts = collections.defaultdict(collections.Counter)
    for project, text in clauses:
        for tok in _tokens(text):
            term = tok[:-2] if tok.endswith("'s") else tok
            if term and not term.isdigit() and term not in stops:
                counts[project][term] += 1
    out = {}
    for project, c in counts.items():
        folded = collections.Counter()
        for term, n in c.items():
            short = term[:-1]
            folded[short if term.endswith("s") and len(term) > 1 and short in c else term] += n
        ranked = sorted(folded.items(), key=lambda kv: (-kv[1], kv[0]))[:top]
        biggest = ranked[0][1]
        for rank, (term, n) in enumerate(ranked, 1):
            out[(project, term)] = (n, n / biggest, rank)
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize(("sentiment", "job"), [(1, L.project_term_weights), (2, L.negative_term_weights)])
def test_project_term_weights_match_a_plain_count(spark, data_root, which, sentiment, job):
    base = os.path.join(data_root, which)
    settled = _settled_python(base)
    chosen = [(r[3].strip(), r[4]) for r in settled.values() if r[5] == sentiment and r[3] is not None]
    stops = {t for (t,) in duckdb.sql(f"SELECT lower(term) FROM read_parquet('{base}/stop_terms.parquet')").fetchall()}
    expected = _weights_python(chosen, stops)
    got = {(r.project, r.term): (r.term_count, r.weight, r.term_rank) for r in job(spark, base).collect()}
    assert got.keys() == expected.keys()
    for k, (n, w, rank) in expected.items():
        assert got[k][0] == n and got[k][2] == rank and math.isclose(got[k][1], w), k


def test_settle_and_quarantine_on_odd_rows(spark):
    rows = [
        (1, 0, "a", "p", "好", 1),
        (1, 0, "a", "p", "好", 1),  # exact repeat counts once
        (1, 1, "a", "p", "差", 2),
        (1, 1, "a", "p", "差", 0),  # conflicting label: key dropped
        (2, 0, None, None, "一般", None),  # null label only: key dropped
        (2, 1, "b", "q", "很好", 9),
        (2, 1, "b", "q", "很好", 1),  # invalid row ignored, valid one kept
        (3, 0, "c", None, "", 0),
    ]
    df = spark.createDataFrame(rows, CLAUSE_LABELS)
    got = {(r.comment_id, r.clause_pos): r.label for r in S.settle_labels(df, KEY).collect()}
    assert got == {(1, 0): 1, (2, 1): 1, (3, 0): 0}
    rejected = collections.Counter(r.reason for r in S.rejected_labels(df, KEY).collect())
    assert rejected == {"conflicting_label": 2, "invalid_label": 2}


def test_hand_label_load_keeps_one_row_per_key(spark, sf_dir):
    df = L.hand_label_load(spark, sf_dir)
    assert df.count() == df.select(*KEY).distinct().count() == len(_settled_python(sf_dir))
    assert df.where(~F.col("label").isin(0, 1, 2)).count() == 0


def test_csv_round_trip_is_exact(spark, tmp_path):
    rows = [
        (1, 0, "北京", "栖云苑", "环境不错，价格“实惠”", 1),
        (2, 1, None, "", 'say "hi", ok', None),
        (3, 2, "", None, "line\nbreak", 0),
        (3, 2, "", None, "line\nbreak", 0),
        (4, 3, "x", "y", "😀 emoji", 2),
    ]
    df = spark.createDataFrame(rows, CLAUSE_LABELS)
    path = write_csv(df, str(tmp_path / "labels"), bom=True)
    back = read_csv(spark, path, CLAUSE_LABELS)
    assert back.columns == [f.name for f in CLAUSE_LABELS.fields]
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def _accuracy(df):
    rows = df.collect()
    hits = sum(r.label == r.predicted for r in rows)
    majority = max(collections.Counter(r.label for r in rows).values())
    return hits / len(rows), majority / len(rows)


@pytest.mark.parametrize("job", [L.sentiment_linear_holdout, L.sentiment_boosted_holdout])
def test_holdout_accuracy(spark, sf_dir, job):
    accuracy, majority = _accuracy(job(spark, sf_dir))
    assert accuracy >= 0.8 and accuracy > majority


def test_training_rows_of_one_task_are_bounded(spark):
    class Recorder:
        def fit(self, train):
            return [r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect()]

    rows = spark.range(35_000).selectExpr("'good view' AS comment", "id % 3 AS label")
    tasks = S.fit(Recorder(), rows, "comment")
    assert sum(tasks) == 35_000 and max(tasks) < 12_000


def test_embedding_shape_and_equal_texts(spark, sf_dir):
    df = L.clause_embedding(spark, sf_dir)
    clauses = L.CL.clause_table(L.load(spark, sf_dir, "comments")).where("clause IS NOT NULL")
    assert df.count() == clauses.count()
    sizes = df.select(F.size("embedding").alias("d")).distinct().collect()
    assert len(sizes) == 1 and 16 <= sizes[0].d <= 4096
    assert df.where(F.exists("embedding", lambda x: x.isNull() | F.isnan(x))).count() == 0
    per_text = clauses.join(df, KEY).groupBy("clause").agg(F.countDistinct("embedding").alias("n"))
    assert per_text.where("n > 1").count() == 0


def test_completion_shares_and_end_to_end_weights(spark, sf_dir):
    completed = L.clause_label_completion(spark, sf_dir)
    settled = L.hand_label_load(spark, sf_dir)
    clauses = L.CL.clause_table(L.load(spark, sf_dir, "comments")).where("clause IS NOT NULL")
    assert completed.count() == clauses.count()
    assert completed.where(~F.col("label").isin(0, 1, 2)).count() == 0
    manual = completed.where("label_source = 'manual'").select(*KEY, "label")
    assert manual.count() == settled.join(clauses, KEY, "left_semi").count()
    assert manual.exceptAll(settled.select(*KEY, "label")).count() == 0

    shares = L.S.class_shares(completed, "label", "label_source").collect()
    assert math.isclose(sum(r.manual_share for r in shares), 1.0)
    assert math.isclose(sum(r.total_share for r in shares), 1.0)

    end = L.sentiment_term_weights_end_to_end(spark, sf_dir).collect()
    hand = {(r.project, r.term): r.term_count for r in L.project_term_weights(spark, sf_dir).collect()}
    by_project = collections.defaultdict(list)
    for r in end:
        by_project[r.project].append(r)
        if (r.project, r.term) in hand:
            assert r.term_count >= hand[(r.project, r.term)]
    for rows in by_project.values():
        rows.sort(key=lambda r: r.term_rank)
        assert len(rows) <= 200 and rows[0].term_rank == 1 and rows[0].weight == 1.0
        assert all(0 < b.weight <= a.weight for a, b in zip(rows, rows[1:]))


def test_collocations_do_not_overlap(spark, sf_dir):
    df = L.project_collocations(spark, sf_dir)
    rows = df.collect()
    assert rows and len({(r.project, r.w1, r.w2) for r in rows}) == len(rows)
    assert all(r.llr > 30 for r in rows)


def test_caller_encoder_and_segmenter_plug_in(spark):
    import numpy as np

    from flowlens.operators import clauses as CL

    rows = [(1, 0, "环境不错"), (1, 1, "环境不错"), (2, 0, "too noisy"), (3, 0, None)]
    df = spark.createDataFrame(rows, "comment_id long, clause_pos int, clause string")

    def make_encoder():
        # a stand-in encoder made up for the test: text length and count of spaces
        def encode(texts):
            return np.array([[len(t), t.count(" ")] + [0.0] * 14 for t in texts], dtype=np.float32)

        return encode

    vectors = {(r.comment_id, r.clause_pos): r.embedding for r in S.embed_with(df, "clause", make_encoder, 16).collect()}
    assert vectors[(1, 0)] == vectors[(1, 1)] and vectors[(2, 0)][:2] == [9.0, 1.0]
    assert vectors[(3, 0)] is None

    tokens = CL.segment_with(df, KEY, lambda: str.split).collect()
    assert sorted((r.comment_id, r.clause_pos, r.token_pos, r.token) for r in tokens) == [
        (1, 0, 0, "环境不错"), (1, 1, 0, "环境不错"), (2, 0, 0, "too"), (2, 0, 1, "noisy"),
    ]


def test_plural_folding_is_one_level(spark):
    from flowlens.operators import clauses as CL

    rows = [("p", "glas", 1), ("p", "glass", 2), ("p", "glasss", 3), ("p", "views", 4), ("q", "view", 5),
            ("q", "s", 6), ("q", "views", 7)]
    counts = spark.createDataFrame(rows, "project string, term string, term_count long")
    got = {(r.project, r.term): r.term_count for r in CL.fold_plurals(counts, ["project"]).collect()}
    # "views" folds only where "view" occurs in the same project; "s" never folds
    assert got == {("p", "glas"): 3, ("p", "glass"): 3, ("p", "views"): 4, ("q", "view"): 12, ("q", "s"): 6}
