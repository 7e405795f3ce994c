"""The stages of the corpus pipeline, one after the other, on the table with nulls and repeated texts."""

from __future__ import annotations

import random

import corpus_pipeline
from flowlens.llm.exact_dedup import exact_duplicates
from flowlens.session import fresh_output_path


def test_stages_keep_the_columns_and_take_effect(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = fresh_output_path(spark, "stage")
        stage(spark, docs, odd_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and len(set(counts)) == len(counts)
    assert exact_duplicates(docs).where("not kept").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_repeated_rows_and_rows_without_id_are_dropped_one_by_one(spark, odd_dir):
    rng = random.Random(4)
    one, two = ([f"w{rng.randrange(10**6)}" for _ in range(120)] for _ in range(2))
    near = " ".join([*one[:60], "changed", *one[61:]])
    known = spark.read.parquet(f"{odd_dir}/benchmark.parquet").where("length(text) > 200").first().text
    one, two = " ".join(one), " ".join(two)
    rows = [(None, near), (1, one), (1, one), (None, two), (None, two), (None, known), (1, "another text of the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (None, corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.drop_benchmark_copies):
        path = fresh_output_path(spark, "stage")
        (stage(spark, docs, odd_dir) if stage else docs).write.parquet(path)
        docs = spark.read.parquet(path)
    assert sorted(map(tuple, docs.collect()), key=str) == sorted([(1, one), (None, two), rows[-1]], key=str)


def test_texts_without_a_letter_are_dropped_from_unlabelled_tables_too(spark, odd_dir):
    docs = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 !?\n", None), (4, "1\né", None), (5, "語", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, odd_dir).collect()} == {4, 5}
