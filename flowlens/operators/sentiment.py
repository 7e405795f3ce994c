"""Hand labels and clause classifiers: settle labels, featurize clause text, train, predict.

Hand labels come back from annotators with nulls, out-of-range values, exact
repeats and keys labelled twice with different classes. :func:`settle_labels`
keeps one row per key with a single valid class and :func:`rejected_labels`
lists the rest with a reason, so nothing is dropped silently.

Features are lexical: the clause's word tokens (Han text as overlapping
character pairs) hashed into a fixed-size vector. Hashing needs no vocabulary
pass over the data and gives equal vectors to equal texts. The vectors carry
no meaning beyond shared words; a pretrained sentence encoder would give
semantic vectors but is not bundled.

Training sets are hand-labelled and therefore modest; fitting is distributed
by MLlib all the same, and scoring is a map-only pass with the model shipped
to every task, so it scales with the clauses to be labelled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.text import word_tokens

CLASSES = (0, 1, 2)  # 0 neutral, 1 positive, 2 negative
# Iterative solvers pay per task, so small sets get few partitions. Boosted trees keep about 25 KB a row in memory.
TRAIN_ROWS_PER_PARTITION = 10_000
TOKENS = "_tokens"
FEATURES = "_features"


def settle_labels(
    labels: DataFrame, key: Sequence[str], label: str = "label", classes: Sequence[int] = CLASSES
) -> DataFrame:
    """One row per key whose valid labels agree; other columns from a row with that label.

    Rows with a null or out-of-range label are ignored. A key keeps its row when
    the smallest and largest valid label are equal, so repeats count once and
    the aggregation combines partially before the shuffle. Among rows of a kept
    key the smallest by the remaining columns is taken, which is deterministic.
    """
    others = [c for c in labels.columns if c not in set(key) and c != label]
    valid = labels.where(F.col(label).isin(*classes))
    grouped = valid.groupBy(*key).agg(
        F.min(label).alias("_lo"), F.max(label).alias("_hi"), F.min(F.struct(*others)).alias("_row")
    )
    return grouped.where(F.col("_lo") == F.col("_hi")).select(
        *key, *[F.col(f"_row.{c}").alias(c) for c in others], F.col("_lo").cast("int").alias(label)
    )


def rejected_labels(
    labels: DataFrame, key: Sequence[str], label: str = "label", classes: Sequence[int] = CLASSES
) -> DataFrame:
    """Label rows kept out of training, each with ``reason`` invalid_label or conflicting_label."""
    valid = F.col(label).isin(*classes)
    w = Window.partitionBy(*key)
    valid_label = F.when(valid, F.col(label))
    marked = labels.select(
        "*",
        F.min(valid_label).over(w).alias("_lo"),
        F.max(valid_label).over(w).alias("_hi"),
    )
    reason = F.when(~valid | F.col(label).isNull(), F.lit("invalid_label")).when(
        F.col("_lo") != F.col("_hi"), F.lit("conflicting_label")
    )
    return marked.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_lo", "_hi")


def with_tokens(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the word tokens of ``text`` in a helper column; null text gives no tokens."""
    return df.withColumn(TOKENS, F.coalesce(word_tokens(F.col(text)), F.array().cast("array<string>")))


def embed(df: DataFrame, text: str, dim: int = 256, out: str = "embedding") -> DataFrame:
    """A unit-length hashed bag-of-tokens vector of ``text`` as ``array<float>`` of length ``dim``.

    The vector is lexical: clauses sharing words are close, synonyms are not.
    A text without tokens gets the zero vector.
    """
    if not 16 <= dim <= 4096:
        raise ValueError("dim must lie between 16 and 4096")
    tokens = with_tokens(df, text)
    tf = HashingTF(inputCol=TOKENS, outputCol="_tf", numFeatures=dim)
    unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0)
    vectors = unit.transform(tf.transform(tokens))
    return vectors.withColumn(out, vector_to_array("_unit", "float32")).drop(TOKENS, "_tf", "_unit")


def embed_with(
    df: DataFrame, text: str, make_encoder: Callable[[], Callable[[np.ndarray], np.ndarray]], dim: int,
    out: str = "embedding", batch_size: int = 256,
) -> DataFrame:
    """Vectors of ``text`` from a caller's encoder, such as a pretrained sentence model.

    ``make_encoder`` runs once per Python worker and returns a function from a
    batch of texts (a NumPy array of str) to a ``(batch, dim)`` float array.
    Spark feeds it Arrow batches of ``batch_size`` rows, so a model is loaded
    once and used for many rows. Null text gets a null vector; a vector of any
    other length than ``dim`` stops the job.
    """
    encode = predict_batch_udf(
        make_encoder, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size, input_tensor_shapes=[[]]
    )
    vectors = encode(F.coalesce(F.col(text), F.lit("")))
    wrong = F.raise_error(F.concat(F.lit(f"the encoder must return {dim} numbers, got "), F.size(vectors))).cast("array<float>")
    return df.withColumn(out, F.when(F.col(text).isNull(), None).when(F.size(vectors) == dim, vectors).otherwise(wrong))


def linear_pipeline(label: str = "label", features: int = 1 << 14, max_iter: int = 30, reg: float = 0.01) -> Pipeline:
    """Hashed binary token features and a one-vs-rest linear support-vector classifier."""
    tf = HashingTF(inputCol=TOKENS, outputCol=FEATURES, numFeatures=features, binary=True)
    svc = LinearSVC(maxIter=max_iter, regParam=reg)
    ovr = OneVsRest(
        classifier=svc, labelCol=label, featuresCol=FEATURES, predictionCol="_prediction", parallelism=len(CLASSES)
    )
    return Pipeline(stages=[tf, ovr])


def boosted_pipeline(
    label: str = "label", features: int = 1 << 11, rounds: int = 30, depth: int = 5, seed: int = 42
) -> Pipeline:
    """Hashed binary token features and one-vs-rest gradient-boosted trees.

    MLlib's boosted trees are binary, so each class gets its own model against
    the rest and the most confident one wins.
    """
    tf = HashingTF(inputCol=TOKENS, outputCol=FEATURES, numFeatures=features, binary=True)
    gbt = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=seed)
    ovr = OneVsRest(
        classifier=gbt, labelCol=label, featuresCol=FEATURES, predictionCol="_prediction", parallelism=len(CLASSES)
    )
    return Pipeline(stages=[tf, ovr])


def fit(pipeline: Pipeline, labelled: DataFrame, text: str, label: str = "label") -> PipelineModel:
    """Fit ``pipeline`` on labelled rows, using only the tokens of ``text``.

    Each solver iteration is one pass over the training set, so the set is
    packed into as many partitions as its size needs, and kept in memory
    (spilling to disk) across the iterations.
    """
    rows = labelled.select(text, F.col(label).cast("double").alias(label))
    parts = max(1, -(-rows.count() // TRAIN_ROWS_PER_PARTITION))
    train = with_tokens(rows.repartition(parts), text).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


def predict(model: PipelineModel, df: DataFrame, text: str, out: str = "predicted") -> DataFrame:
    """``df`` with the model's class for ``text`` as an integer column ``out``."""
    scored = model.transform(with_tokens(df, text))
    return scored.withColumn(out, F.col("_prediction").cast("int")).drop(TOKENS, FEATURES, "_prediction")


def predict_stream(model: PipelineModel, rows: DataFrame, text: str, out: str = "predicted") -> DataFrame:
    """Like :func:`predict`, for a stream: the one-vs-rest model caches its input, which a stream can't do.

    Its binary models are applied one by one instead, and the most confident one wins.
    """
    *features, one_vs_rest = model.stages
    scored = with_tokens(rows, text)
    for stage in features:
        scored = stage.transform(scored)
    margins = []
    for k, binary in enumerate(one_vs_rest.models):
        scored = binary.transform(scored, {binary.rawPredictionCol: f"_raw{k}", binary.predictionCol: f"_class{k}"})
        margins.append(vector_to_array(f"_raw{k}")[1])
    margin = F.array(*margins)
    return scored.select(*rows.columns, (F.array_position(margin, F.array_max(margin)) - 1).cast("int").alias(out))


def classify_vectors(train: DataFrame, rows: DataFrame, vector: str, label: str, out: str, max_iter: int = 50, reg: float = 1e-4) -> DataFrame:
    """``rows`` with the class that a multinomial logistic regression on dense vectors gives them.

    The classes are learned in one fit on ``train``, which should be a stored table: each step of the
    solver reads it. Without training rows the class is null.
    """
    parts = -(-train.count() // TRAIN_ROWS_PER_PARTITION)
    if not parts:
        return rows.withColumn(out, F.lit(None).cast("int"))
    known = train.select(array_to_vector(vector).alias(FEATURES), F.col(label).cast("double").alias("_label")).coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        solver = LogisticRegression(family="multinomial", featuresCol=FEATURES, labelCol="_label", predictionCol="_class", maxIter=max_iter, regParam=reg)
        model = solver.fit(known)
    finally:
        known.unpersist()
    scored = model.transform(rows.withColumn(FEATURES, array_to_vector(vector)))
    return scored.select(*rows.columns, F.col("_class").cast("int").alias(out))


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Write the fitted model to ``path`` (which must not exist) and load it back from there."""
    model.write().save(path)
    return PipelineModel.load(path)


def holdout_split(labelled: DataFrame, key: str = "comment_id") -> tuple[DataFrame, DataFrame]:
    """Rows with an even ``key`` train, odd ones are held out, so a comment never sits on both sides."""
    even = (F.col(key) % 2) == 0
    return labelled.where(even), labelled.where(~even)


def class_shares(df: DataFrame, label: str, source: str, manual: str = "manual") -> DataFrame:
    """Per class: count and share among ``manual`` rows beside count and share among all rows."""
    is_manual = F.col(source) == F.lit(manual)
    per_class = df.groupBy(label).agg(
        F.count(F.when(is_manual, 1)).alias("manual_count"), F.count(F.lit(1)).alias("total_count")
    )
    everything = Window.partitionBy()
    return per_class.select(
        F.col(label).cast("int").alias(label),
        "manual_count",
        "total_count",
        (F.col("manual_count") / F.sum("manual_count").over(everything)).alias("manual_share"),
        (F.col("total_count") / F.sum("total_count").over(everything)).alias("total_share"),
    )
