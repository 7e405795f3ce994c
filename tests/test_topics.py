"""Topics of comments, on made-up texts with planted topics and on the comment table."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from flowlens.operators.topics import text_topics
from flowlens.plans import comments


def test_planted_topics_are_found(spark):
    rng = random.Random(5)
    planted = [[f"{name}{i}" for i in range(8)] for name in ("price", "noise", "garden")]
    texts = {n: rng.choices(planted[n % 3], k=12) for n in range(600)}
    texts[600] = texts[0]
    terms = spark.createDataFrame([(n, t) for n, words in texts.items() for t in words], "id int, term string")
    got = {r.id: r for r in text_topics(terms, "id", topics=3).collect()}
    assert set(got) == set(texts) and got[600].topic == got[0].topic
    mains = [Counter(got[n].topic for n in texts if n % 3 == k).most_common(1)[0] for k in range(3)]
    assert len({topic for topic, _ in mains}) == 3 and sum(n for _, n in mains) >= 0.95 * len(texts)
    for k, (topic, _) in enumerate(mains):
        leading = next(r.topic_terms for r in got.values() if r.topic == topic)
        assert set(leading[:8]) == set(planted[k])
    assert all(1 / 3 <= r.share <= 1 for r in got.values())


def test_no_terms_give_no_topics(spark):
    none = spark.createDataFrame([], "id int, term string")
    assert text_topics(none, "id").collect() == []


def test_comments_share_terms_with_their_topic(spark, sf_dir):
    got = comments.comment_topics(spark, sf_dir).checkpoint()
    terms = comments.clause_terms_filtered(spark, sf_dir).select("comment_id", "term").distinct().checkpoint()
    assert got.count() == terms.select("comment_id").distinct().count()
    assert got.groupBy("topic").count().agg(F.max("count")).first()[0] <= got.count() / 2
    leading = got.select(F.col("topic").alias("other"), "topic_terms").distinct()
    assert leading.count() == leading.select("other").distinct().count()
    hits = terms.join(got.select("comment_id", "topic"), "comment_id").join(leading, F.array_contains("topic_terms", F.col("term")))
    own, others = hits.agg(F.count_if(F.col("topic") == F.col("other")), F.count_if(F.col("topic") != F.col("other"))).first()
    assert own > others / (leading.count() - 1)
