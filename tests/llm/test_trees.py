"""Conversation openings and dataset manifests against plain Python; all turns and rows are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from flowlens.llm.merkle_manifest import manifest_versions, row_digest
from flowlens.llm.prefix_trie import SpillingQueue, prefix_trie


def _trie(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, rows = {}, []
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[:-1] == n and m for m in members) for n in below)
        saved = sum((len(members[n]) - 1) * len(re.findall("[^\x20\x09-\x0d]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if tuple(talks[c]) == node)
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize(("stretch_turns", "queue_items"), [(4096, 1 << 18), (3, 2)])
def test_openings_match_a_plain_trie(spark, stretch_turns, queue_items):
    rng = random.Random(5)
    talks = {c: [(rng.choice("ua"), rng.choice(["hi", "how are you", ""])) for _ in range(rng.randint(0, 9))] for c in range(60)}
    talks |= {100 + c: talks[7] for c in range(40)} | {200: [("u", "word " * 5000)] * 30, 201: []}
    rows = [(c, None, None, None, "x", 1) for c in talks]  # names conversations, also those without a turn
    rows += [(c, i, r or None, t or None, "x", 2) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 0, "u", "lost", "x", 3)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, conv string, depth int").repartition(5)
    got = prefix_trie(df, stretch_turns=stretch_turns, queue_items=queue_items)
    assert sorted(tuple(r) for r in got.collect()) == _trie(talks)


def test_turns_of_equal_number_are_ordered_by_role_and_text(spark):
    df = spark.createDataFrame([(1, 0, "u", "b"), (1, 0, "u", "a"), (1, 0, "a", "c"), (1, 0, "a", "c")], "conv_id long, turn int, role string, text string")
    ordered = spark.createDataFrame([(1, 0, "a", "c"), (1, 1, "a", "c"), (1, 2, "u", "a"), (1, 3, "u", "b")], df.schema)
    assert sorted(map(tuple, prefix_trie(df).collect())) == sorted(map(tuple, prefix_trie(ordered).collect()))


def test_no_conversations_give_no_openings(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_a_queue_gives_items_in_order_although_it_spills():
    rng, queue, waiting = random.Random(3), SpillingQueue(8), []
    for level in range(40):
        for _ in range(rng.randint(0, 30)):
            item = (level + 1, rng.randint(0, 3), rng.randint(-9, 9))
            queue.push(item)
            waiting.append(item)
        for key in range(4):
            due = sorted(i for i in waiting if i[:2] == (level, key))
            assert list(queue.pop((level, key))) == due
        waiting = [i for i in waiting if i[0] > level]


def _sha(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_sha(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "a": 1, "b": 64, "c": 65, "é": 200}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 211, group, f"{group}{i}", i % 5 == 0, "x") for group, size in sizes.items() for i in range(size)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, changed boolean, tree string").repartition(3)
    leaves = df.select("*", row_digest("doc_id", "text").alias("leaf"), row_digest("doc_id", "text", "changed").alias("other"))
    leaves = leaves.selectExpr("doc_id", "lang", "tree", "leaf", "if(changed, other, leaf) AS at")
    got = manifest_versions(leaves, "doc_id", "lang", "leaf", "at").collect()
    trees = {g: _levels([_sha(f"{len(str(i))}:{i}{len(t.encode())}:{t}") for i, h, t, *_ in sorted(rows, key=lambda r: r[0]) if h == g]) for g in sizes}
    top = _levels([levels[-1][0] for levels in trees.values()])
    assert len(got) == len(rows)
    for row in got:
        levels = trees[row.lang]
        assert (row.subroot, row.root) == (levels[-1][0], top[-1][0])
        at, siblings = levels[0].index(row.leaf), []
        for level, i in [(tree[k], i >> k) for tree, i in ((levels, at), (top, list(trees).index(row.lang))) for k in range(len(tree) - 1)]:
            siblings += level[i ^ 1 : (i ^ 1) + 1]
        assert row.siblings == siblings
        changed = next(r[3] for r in rows if r[0] == row.doc_id and r[1] == row.lang)
        assert row.verified == (not changed) == (row.version[-1] == row.root)


def test_manifest_of_odd_rows(spark):
    df = spark.createDataFrame([(None, None, None), (1, None, ""), (1, None, "")], "id long, g string, v string")
    leaves = df.select("id", "g", row_digest("id", "v").alias("leaf"))
    got = manifest_versions(leaves, "id", "g", "leaf", "leaf").collect()
    assert [r.verified for r in got] == [True] * 3
    assert {r.leaf for r in got} == {_sha("--"), _sha("1:1", "0:")}
    assert manifest_versions(leaves.limit(0), "id", "g", "leaf", "leaf").count() == 0
