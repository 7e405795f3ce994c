"""Removal of repeated bytes against a brute-force version; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from flowlens.llm.suffix_dedup import MATCH_BYTES, common_prefixes, remove_repeated_bytes, suffix_array


def test_suffix_order_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(60):
        parts = [bytes(rng.choices(b"ab\0", k=rng.randint(1, 60))) for _ in range(3)]
        text = b"".join(rng.choices(parts, k=rng.randint(1, 9)))
        order = suffix_array(np.frombuffer(text, dtype=np.uint8))
        suffixes = [text[i:] for i in order.tolist()]
        assert suffixes == sorted(suffixes)
        shared = common_prefixes(np.frombuffer(text, dtype=np.uint8), order, 50)
        assert shared[1:].tolist() == [min(50, len(os.path.commonprefix(pair))) for pair in zip(suffixes, suffixes[1:])]


def _left(texts: list[str | None]) -> list[tuple]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(hash(t[i : i + MATCH_BYTES]) for t in raw for i in range(len(t) - MATCH_BYTES + 1))
    rows = []
    for text in raw:
        keep = np.ones(len(text) + 1, dtype=bool)
        for i in range(len(text) - MATCH_BYTES + 1):
            if seen[hash(text[i : i + MATCH_BYTES])] > 1:
                keep[i : i + MATCH_BYTES] = False
        spans = int((keep[:-1] & ~keep[1:]).sum()) + (not keep[0])
        kept = bytes(b for b, k in zip(text, keep) if k)
        rows.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_stretches", [2048, 2])
def test_repeated_bytes_match_brute_force(spark, shard_stretches):
    rng = random.Random(2)

    def prose(n: int) -> str:
        return "".join(rng.choices("abcdefgh é好", k=n))

    shared, almost = prose(900), prose(399)
    texts = [None, "", "short", shared, shared, prose(500) + shared[:450] + prose(500), shared[200:] + prose(30), almost, "x" + almost.replace("é", "e")]
    texts += ["=" * 5000, "=" * 401, "ab" * 300, prose(40) * 12, prose(30000), prose(3000) + shared[100:700] + shared[300:800], shared[:300] * 2]
    texts += [prose(200) + shared[:350] + prose(200) for _ in range(12)]  # one string, many surroundings
    rows = [(i if i % 5 else None, t, "x", 0) for i, t in enumerate(texts)] + [(3, shared, "x", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, name string, a int").repartition(3)
    got = remove_repeated_bytes(df, shard_stretches=shard_stretches).collect()
    expected = [(r[0], *left) for r, left in zip(rows, _left([r[1] for r in rows]))]
    assert Counter(map(tuple, got)) == Counter(expected)


def test_no_texts_give_no_rows(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
