"""Shared passages against a brute-force version; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from flowlens.llm.substring_dedup import MIN_WORDS, repeated_passages


def _shared(texts: list[str | None]) -> Counter:
    spans, owners = defaultdict(list), defaultdict(set)
    for i, text in enumerate(texts):
        words = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text or "")]
        for k in range(len(words) - MIN_WORDS + 1):
            a, b = words[k][0], words[k + MIN_WORDS - 1][1]
            owners[text[a:b]].add(i)
            spans[i].append((a, b))
    found = Counter()
    for i, own in spans.items():
        for is_copy in (False, True):
            end, start = -1, 0
            for a, b in [s for s in own if len(owners[texts[i][slice(*s)]]) > 1 and (min(owners[texts[i][slice(*s)]]) != i) == is_copy] + [(10**9, 0)]:
                if a > end:
                    if end >= 0:
                        found[i, start, end, is_copy] += 1
                    start = a
                end = b
    return found


def test_passages_match_brute_force_with_repeated_and_missing_ids(spark):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghijklm", k=rng.randint(1, 7))) for _ in range(4000)]

    def prose(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    pool = [prose(rng.randint(45, 120)) for _ in range(12)]
    texts = [" ".join(prose(rng.randint(0, 90)) + rng.choice(pool) + prose(rng.randint(0, 90)) + rng.choice(pool)[:60]) for _ in range(80)]
    texts += [texts[0], texts[0], None, "", "a b " * 200, "a b " * 150]
    ids = [i // 2 for i in range(len(texts) - 8)] + [None] * 8  # two texts share each id, the last have none
    df = spark.createDataFrame([(d, t, i) for i, (d, t) in enumerate(zip(ids, texts))], "doc_id long, text string, doc int").coalesce(1)
    got = Counter(tuple(r) for r in repeated_passages(df).collect())
    expected = Counter()
    for (i, *rest), n in _shared(texts).items():
        expected[ids[i], *rest] += n
    assert got == expected and len(got) > 100
