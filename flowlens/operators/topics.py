"""Topics of texts, learned from the terms that occur together in them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TERMS = 1 << 16  # the most frequent terms; the model holds a weight for each of them and each topic
BATCH_ROWS = 2_000  # texts that one step of the solver learns from
SHOWN_TERMS = 10


def text_topics(terms: DataFrame, key: str, topics: int = 10, term: str = "term", steps: int = 20, seed: int = 42) -> DataFrame:
    """The main topic of every text, from its ``terms`` (one row each), by latent Dirichlet allocation.

    Each text is a mix of topics and each topic a weighting of terms; every step of the solver learns
    from a random part of all texts. One row per ``key``: ``topic`` has the largest ``share`` in the text,
    and ``topic_terms`` are its weightiest terms. Topics have no order, and a text of nothing but terms
    beyond the ``MAX_TERMS`` most frequent ones has an equal share of all. No terms give no rows.
    """
    bags = terms.groupBy(key).agg(F.sort_array(F.collect_list(term)).alias("_terms")).checkpoint()
    rows = bags.count()
    if not rows:
        return bags.select(key, F.lit(0).alias("topic"), F.lit(1.0).alias("share"), F.col("_terms").alias("topic_terms"))
    counter = CountVectorizer(inputCol="_terms", outputCol="_counts", vocabSize=MAX_TERMS).fit(bags)
    counts = counter.transform(bags).select(key, "_counts").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        solver = LDA(
            k=topics, featuresCol="_counts", topicDistributionCol="_mix", maxIter=steps, seed=seed,
            subsamplingRate=min(1.0, BATCH_ROWS / rows), docConcentration=[1.0 / topics] * topics, topicConcentration=1.0 / topics,
        )
        model = solver.fit(counts)
    finally:
        counts.unpersist()
    spark = terms.sparkSession
    leading = [(r.topic, [counter.vocabulary[i] for i in r.termIndices]) for r in model.describeTopics(SHOWN_TERMS).collect()]
    named = spark.createDataFrame(leading, "topic int, topic_terms array<string>")
    mix = model.transform(counts).select(key, vector_to_array("_mix").alias("_mix"))
    largest = F.array_max("_mix")
    main = mix.select(key, (F.array_position("_mix", largest) - 1).cast("int").alias("topic"), F.greatest(largest, F.lit(1.0 / topics)).alias("share"))
    return main.join(F.broadcast(named), "topic").select(key, "topic", "share", "topic_terms")
