"""Jobs whose result has no SQL statement: tokens, samples, splits, approximate aggregates, personas.

Tokens are checked against a plain-Python tokenizer; samples and splits by
their exact sizes, disjointness and repeatability; approximate aggregates by
the error bounds they promise against exact counts computed here.
"""

from __future__ import annotations

import collections
import math
import os

import duckdb
import pytest
import regex

from flowlens.operators import ordering
from flowlens.plans import comments as C
from flowlens.plans import exploration as E
from flowlens.plans import product as P

TOKEN = regex.compile(r"\p{Han}+|[[\p{L}\p{N}_']--\p{Han}]+", flags=regex.V1)
KEEP = "a-zA-Z0-9一-龥，。！：；“”‘’（）《》、·【】—\\-"


def _clauses_python(base):
    rows = duckdb.sql(f"SELECT comment_id, comment FROM read_parquet('{base}/comments.parquet')").fetchall()
    out = {}
    for cid, text in rows:
        if text is None:
            continue
        cleaned = regex.sub(f"[^{KEEP}]", "", text)
        pieces = [p for p in regex.split("[，。！、]", cleaned) if p]
        for pos, piece in enumerate(pieces):
            out[(cid, pos)] = piece
    return out


def _tokens(text):
    out = []
    for run in TOKEN.findall(text.lower()):
        if regex.fullmatch(r"\p{Han}{2,}", run):
            out.extend(run[i : i + 2] for i in range(len(run) - 1))
        else:
            out.append(run)
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_clause_tokens_and_terms_match_a_plain_tokenizer(spark, data_root, which):
    base = os.path.join(data_root, which)
    clauses = _clauses_python(base)
    stops = {t for (t,) in duckdb.sql(f"SELECT lower(term) FROM read_parquet('{base}/stop_terms.parquet')").fetchall()}
    expected_tokens, expected_terms = set(), set()
    for (cid, pos), text in clauses.items():
        for i, tok in enumerate(_tokens(text)):
            expected_tokens.add((cid, pos, i, tok))
            term = tok[:-2] if tok.endswith("'s") else tok
            if term and not term.isdigit() and term not in stops:
                expected_terms.add((cid, pos, i, term))
    got_tokens = {tuple(r) for r in C.clause_tokens(spark, base).collect()}
    got_terms = {tuple(r) for r in C.clause_terms_filtered(spark, base).collect()}
    assert got_tokens == expected_tokens
    assert got_terms == expected_terms


def test_exact_size_samples_repeat_whatever_the_partitioning(spark, sf_dir):
    purchases = spark.read.parquet(f"{sf_dir}/purchases.parquet")
    n = purchases.count()
    first = {r.purchase_id for r in P.purchase_sample_fraction(spark, sf_dir).collect()}
    assert len(first) == round(0.1 * n)
    again = ordering.sample_fraction(purchases.repartition(7), ["purchase_id"], 0.1, seed=42)
    assert {r.purchase_id for r in again.collect()} == first

    picked = C.comment_spot_check(spark, sf_dir).collect()
    assert len(picked) == 1
    ids = {r.comment_id for r in spark.read.parquet(f"{sf_dir}/comments.parquet").select("comment_id").collect()}
    assert picked[0].comment_id in ids


def test_sample_n_on_a_table_smaller_than_n(spark):
    df = spark.createDataFrame([(i,) for i in range(3)], "k long")
    assert ordering.sample_n(df, ["k"], 5).count() == 3
    assert ordering.sample_n(df, ["k"], 0).count() == 0


def test_labelling_split_and_export_agree(spark, sf_dir):
    split = C.clause_labelling_split(spark, sf_dir).collect()
    n = len(_clauses_python(sf_dir))
    assert len(split) == n == len({(r.comment_id, r.clause_pos) for r in split})
    sides = collections.Counter(r.side for r in split)
    assert sides["predict"] == math.ceil(0.9 * n) and sides["label"] == n - math.ceil(0.9 * n)
    exported = {(r.comment_id, r.clause_pos, r.comment) for r in C.comment_clause_export(spark, sf_dir).collect()}
    assert exported == {(r.comment_id, r.clause_pos, r.clause) for r in split if r.side == "label"}


def test_approximate_aggregates_keep_their_bounds(spark, sf_dir):
    events = f"read_parquet('{sf_dir}/app_events.parquet')"
    exact = dict(
        ((d, e), c)
        for d, e, c in duckdb.sql(
            f"SELECT CAST(event_time AS DATE), event_name, count(DISTINCT client_id) FROM {events} "
            "WHERE event_time IS NOT NULL AND event_name IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    approx = {(r.day, r.event_name): r.approx_clients for r in E.approx_distinct_clients_by_event(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, c in exact.items():
        assert approx[k] == c if c < 20 else abs(approx[k] - c) <= 0.05 * c, k

    values = collections.defaultdict(list)
    for platform, d in duckdb.sql(
        f"SELECT platform, duration FROM {events} WHERE platform IS NOT NULL AND duration IS NOT NULL "
        "AND NOT isnan(duration)"
    ).fetchall():
        values[platform].append(d)
    rows = {r.platform: r for r in E.approx_duration_quantiles(spark, sf_dir).collect()}
    assert rows.keys() == values.keys()
    for platform, vs in values.items():
        vs.sort()
        n = len(vs)
        assert rows[platform].n == n
        for q, got in ((0.5, rows[platform].p50), (0.9, rows[platform].p90), (0.99, rows[platform].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and any(abs(r - target) <= 0.01 * n for r in ranks), (platform, q)

    counts = dict(duckdb.sql(f"SELECT client_id, count(*) FROM {events} GROUP BY 1").fetchall())
    total = sum(counts.values())
    heavy = {r.client_id: r.est_events for r in E.approx_heavy_clients(spark, sf_dir).collect()}
    assert {c for c, k in counts.items() if k > 0.01 * total} <= heavy.keys()
    for client, est in heavy.items():
        assert counts[client] > 0.005 * total and abs(est - counts[client]) <= 0.005 * total


def test_personas_cover_every_client_once(spark, sf_dir):
    personas = P.client_personas_kmeans(spark, sf_dir)
    rows = personas.select("client_id", "persona").collect()
    assert len(rows) == len({r.client_id for r in rows})
    assert {r.persona for r in rows} <= set(range(5))


def test_custom_function_sees_every_value(spark, sf_dir):
    got = {r.comment_id: r.value for r in C.custom_column_function(spark, sf_dir).collect()}
    expected = {
        cid: (None if text is None else C.ascii_share(text))
        for cid, text in duckdb.sql(f"SELECT comment_id, comment FROM read_parquet('{sf_dir}/comments.parquet')").fetchall()
    }
    assert got == expected
