"""Words learned from texts without spaces, and clause vectors from an encoder."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators.words import divide, learn_words, word_divider
from flowlens.plans import labels


def test_words_of_a_made_up_language(spark):
    rng = random.Random(7)
    letters = iter(rng.sample([chr(c) for c in range(0x4E00, 0x5E00)], 200))
    language = ["".join(next(letters) for _ in range(rng.choice([2, 3]))) for _ in range(50)]
    texts = [("".join(rng.choices(language, k=rng.randint(3, 6))), i) for i in range(2000)] + [(None, -1), ("", -2), ("ok 7's", -3)]
    df = spark.createDataFrame(texts, "text string, n int")
    words = word_divider(learn_words(df, "text"))(df, "text").collect()
    joined = Counter()
    for r in words:
        joined[r.token] += 1
    assert sum(joined[w] for w in language) >= 0.98 * (sum(joined.values()) - 2)
    assert joined["ok"] == joined["7's"] == 1
    whole = {n: t for t, n in texts}
    assert all(r.token in whole[r.n] for r in words)


def test_a_run_is_divided_into_its_most_probable_words():
    words = {w: np.log(p) for w, p in {"a": 0.1, "b": 0.1, "ab": 0.05, "abc": 0.001, "c": 0.2}.items()}
    assert divide(words, "abcx") == ["ab", "c", "x"]
    assert divide({}, "xy") == ["x", "y"] and divide(words, "") == []


def test_word_clouds_show_words_instead_of_fragments(spark, data_root):
    base = f"{data_root}/sf0.1"
    got = labels.project_word_weights(spark, base).cache()
    terms = {r.term for r in got.select("term").distinct().collect()}
    assert terms and not terms & {"性价", "价比", "比高"}
    assert got.groupBy("project").agg(F.max("weight").alias("w"), F.count("*").alias("n")).where("w <> 1 or n > 200").isEmpty()
    pairs = labels.project_term_weights(spark, base).select("project", "term", F.col("term_count").alias("n"))
    both = got.join(pairs, ["project", "term"]).where(~F.col("term").rlike(r"\p{IsHan}"))
    assert both.count() > 0 and both.where("term_count <> n").isEmpty()


def test_encoder_and_lexical_vectors_on_held_out_clauses(spark, sf_dir):
    got = labels.clause_embedding_with_encoder(spark, sf_dir).cache()
    assert got.count() == labels.clause_embedding(spark, sf_dir).count()
    assert got.where(f"size(embedding) <> {labels.ENCODER_DIM} or exists(embedding, x -> x is null or isnan(x))").isEmpty()
    held = [(r.label, r.encoder_label, r.lexical_label) for r in got.where("label is not null").collect()]
    common = Counter(x[0] for x in held).most_common(1)[0][1] / len(held)
    assert sum(x[0] == x[1] for x in held) / len(held) > max(common, 0.8)
    assert sum(x[0] == x[2] for x in held) / len(held) >= 0.8
    assert got.where("comment_id % 2 = 0 and label is not null").isEmpty()


def test_an_encoder_of_the_wrong_length_stops_the_job(spark, sf_dir):
    comments, settled = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("comments", "clause_labels"))
    with pytest.raises(Exception, match="must return 5 numbers"):
        labels.encoded_clauses(comments, settled, lambda: lambda texts: np.zeros((len(texts), 4), dtype=np.float32), 5)
