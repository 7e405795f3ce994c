"""Sentiment jobs: load hand labels, train clause classifiers, complete the labels, weigh terms.

The chain is the one a team runs after the labelling hand-off: the returned
label file is cleaned (:func:`hand_label_load`), a classifier learns from it
and labels every other clause (:func:`clause_label_completion`), and the
positive clauses of each project feed a word cloud and a phrase list.

Each function takes ``(spark, base_dir)``. The ``*_SQL`` constants state the
results that are fixed by the data in plain SQL over the raw tables (DuckDB
dialect); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import month_key
from flowlens.functions.encoders import ngram_encoder
from flowlens.functions.text import word_pairs
from flowlens.operators import clauses as CL
from flowlens.operators import sentiment as S
from flowlens.operators.words import learn_words, word_divider
from flowlens.plans.common import load, save_table
from flowlens.session import fresh_output_path
from flowlens.sources import read_csv, write_csv
from flowlens.sources.schemas import CLAUSE_LABELS

CLAUSE_KEY = ["comment_id", "clause_pos"]
POSITIVE = 1
NEGATIVE = 2
MAX_TERMS = 200
ENCODER_DIM = 96
LABEL_COLUMNS = ["comment_id", "clause_pos", "city", "project", "comment", "label"]


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "clause_labels")


def _settled(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.settle_labels(_labels(spark, base_dir), CLAUSE_KEY).select(*LABEL_COLUMNS)


def hand_label_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand labels ready for training: one row per clause key with a single valid label.

    Rows with a null or out-of-range label, and keys whose valid labels
    disagree, are written to a quarantine table in the work folder for review.
    """
    save_table(S.rejected_labels(_labels(spark, base_dir), CLAUSE_KEY), "clause_label_quarantine")
    return _settled(spark, base_dir)


def label_column_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hand-label rows with clause text as ``clause_text`` and label as ``sentiment``."""
    return _labels(spark, base_dir).select(
        "comment_id", "clause_pos", "city", "project",
        F.col("comment").alias("clause_text"), F.col("label").alias("sentiment"),
    )


def label_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hand-label table written as CSV with a byte-order mark and read back with its schema."""
    rows = _labels(spark, base_dir).select(*LABEL_COLUMNS)
    path = write_csv(rows, fresh_output_path(spark, "clause_labels_csv"), bom=True)
    return read_csv(spark, path, CLAUSE_LABELS)


def labelled_subset(spark: SparkSession, base_dir: str, sentiment: int = POSITIVE) -> DataFrame:
    """The settled hand labels of one class: 1 positive, 2 negative, 0 neutral."""
    return _settled(spark, base_dir).where(F.col("label") == sentiment)


def positive_clause_subset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clauses people labelled positive."""
    return labelled_subset(spark, base_dir, POSITIVE)


def negative_clause_subset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clauses people labelled negative, to read what each project is criticised for."""
    return labelled_subset(spark, base_dir, NEGATIVE)


def clause_embedding(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 256-long lexical vector per clause (hashed tokens, unit length); equal texts share a vector."""
    clauses = CL.clause_table(load(spark, base_dir, "comments")).where(F.col("clause").isNotNull())
    return S.embed(clauses.select(*CLAUSE_KEY, "clause"), "clause").select(*CLAUSE_KEY, "embedding")


def clause_embedding_with_encoder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clause vectors from an encoder, and on held-out hand labels its class beside that of the lexical vectors.

    One classifier per kind of vector learns from the hand labels of even comment ids; those of odd ids
    are predicted. Both accuracies are stored in the work folder. To use a pretrained model, hand
    :func:`encoded_clauses` its encoder.
    """
    return encoded_clauses(load(spark, base_dir, "comments"), _settled(spark, base_dir), ngram_encoder(ENCODER_DIM), ENCODER_DIM)


def encoded_clauses(comments: DataFrame, settled: DataFrame, make_encoder, dim: int) -> DataFrame:
    """A vector of length ``dim`` per clause, with ``label``, ``encoder_label`` and ``lexical_label`` where held out."""
    hand = S.embed(S.embed_with(settled.select(*CLAUSE_KEY, "comment", "label"), "comment", make_encoder, dim, "encoded"), "comment", out="lexical")
    train, held = S.holdout_split(save_table(hand.drop("comment"), "clause_label_vectors"))
    for vector in ("encoded", "lexical"):
        held = S.classify_vectors(train, held, vector, "label", f"{vector}_label")
    held = held.select(*CLAUSE_KEY, "label", F.col("encoded_label").alias("encoder_label"), "lexical_label").checkpoint()
    accuracy = [F.avg((F.col(c) == F.col("label")).cast("double")).alias(c) for c in ("encoder_label", "lexical_label")]
    save_table(held.agg(F.count(F.lit(1)).alias("clauses"), *accuracy), "clause_encoder_accuracy")
    clauses = CL.clause_table(comments).where(F.col("clause").isNotNull()).select(*CLAUSE_KEY, "clause")
    vectors = S.embed_with(clauses, "clause", make_encoder, dim).drop("clause")
    return vectors.join(held, CLAUSE_KEY, "left")


def _holdout(spark: SparkSession, base_dir: str, pipeline) -> DataFrame:
    train, held = S.holdout_split(_settled(spark, base_dir))
    model = S.fit(pipeline, train, "comment")
    return S.predict(model, held.select(*CLAUSE_KEY, "comment", "label"), "comment").select(
        *CLAUSE_KEY, "label", "predicted"
    )


def sentiment_linear_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of a linear support-vector classifier trained on even comment ids."""
    return _holdout(spark, base_dir, S.linear_pipeline())


def sentiment_boosted_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of one-vs-rest boosted trees trained on even comment ids."""
    return _holdout(spark, base_dir, S.boosted_pipeline())


def complete_labels(clauses: DataFrame, settled: DataFrame, model) -> DataFrame:
    """Every clause with its hand label where one exists, else the model's label.

    ``clauses`` has the key, city, project and ``clause``; ``settled`` the key
    and ``label``. Only clauses without a hand label are scored.
    """
    joined = clauses.join(settled.select(*CLAUSE_KEY, F.col("label").alias("_hand")), CLAUSE_KEY, "left")
    manual = joined.where(F.col("_hand").isNotNull()).select(
        *CLAUSE_KEY, "city", "project", F.col("clause").alias("comment"),
        F.col("_hand").alias("label"), F.lit("manual").alias("label_source"),
    )
    unlabelled = joined.where(F.col("_hand").isNull()).select(*CLAUSE_KEY, "city", "project", "clause")
    predicted = S.predict(model, unlabelled, "clause", out="label").select(
        *CLAUSE_KEY, "city", "project", F.col("clause").alias("comment"), "label",
        F.lit("predicted").alias("label_source"),
    )
    return manual.unionByName(predicted)


def clause_label_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand labels stacked with model labels for every other clause, stored as a table.

    The classifier is trained on all settled hand labels, saved to the work
    folder and loaded back before scoring, so the stored model is the one used.
    """
    settled = hand_label_load(spark, base_dir)
    fitted = S.fit(S.linear_pipeline(), settled, "comment")
    model = S.save_model(fitted, fresh_output_path(spark, "clause_sentiment_model"))
    clauses = CL.clause_table(load(spark, base_dir, "comments")).where(F.col("clause").isNotNull())
    return save_table(complete_labels(clauses, settled, model), "clause_label_completion")


def label_share_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class shares among hand labels beside class shares once every clause is labelled."""
    return S.class_shares(clause_label_completion(spark, base_dir), "label", "label_source")


def project_sentiment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per project and month of submission, clauses by sentiment and their net balance from -1 to 1."""
    months = load(spark, base_dir, "comments").select("comment_id", month_key("submitted_at").alias("month"))
    labelled = clause_label_completion(spark, base_dir).where(F.col("project").isNotNull())
    counted = labelled.join(months, "comment_id").groupBy(F.trim("project").alias("project"), "month").agg(
        F.count(F.lit(1)).alias("clauses"),
        *[F.count_if(F.col("label") == k).alias(name) for name, k in (("positive", POSITIVE), ("neutral", 0), ("negative", NEGATIVE))],
    )
    return counted.withColumn("net", (F.col("positive") - F.col("negative")) / F.col("clauses"))


def _project_clauses(labelled: DataFrame, sentiment: int = POSITIVE) -> DataFrame:
    return labelled.where((F.col("label") == sentiment) & F.col("project").isNotNull()).select(
        *CLAUSE_KEY, F.trim(F.col("project")).alias("project"), "comment"
    )


def _project_terms(labelled: DataFrame, stop_terms: DataFrame, sentiment: int = POSITIVE) -> DataFrame:
    tokens = CL.clause_tokens(_project_clauses(labelled, sentiment), [*CLAUSE_KEY, "project"], text="comment")
    return CL.filter_terms(tokens, stop_terms)


def project_term_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per project, the 200 most frequent terms of hand-labelled positive clauses, weighted."""
    terms = _project_terms(_settled(spark, base_dir), load(spark, base_dir, "stop_terms"))
    return CL.term_weights(terms, ["project"], max_words=MAX_TERMS)


def project_word_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Like :func:`project_term_weights`, with whole words of a vocabulary learned from all comments."""
    clauses = CL.clause_table(load(spark, base_dir, "comments"))
    words_of = word_divider(learn_words(clauses, "clause"))
    words = words_of(_project_clauses(_settled(spark, base_dir)), "comment")
    return CL.term_weights(CL.filter_terms(words, load(spark, base_dir, "stop_terms")), ["project"], max_words=MAX_TERMS)


def negative_term_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per project, the 200 most frequent terms of hand-labelled negative clauses, weighted."""
    terms = _project_terms(_settled(spark, base_dir), load(spark, base_dir, "stop_terms"), NEGATIVE)
    return CL.term_weights(terms, ["project"], max_words=MAX_TERMS)


def sentiment_term_weights_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per project word-cloud weights from every clause labelled positive, by hand or by the model."""
    completed = clause_label_completion(spark, base_dir)
    terms = _project_terms(completed, load(spark, base_dir, "stop_terms"))
    return CL.term_weights(terms, ["project"], max_words=MAX_TERMS)


def project_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbouring words that each project's positive clauses use as phrases, by log-likelihood ratio."""
    pairs = _project_clauses(_settled(spark, base_dir)).select("project", F.inline(word_pairs("comment")))
    return CL.collocations(pairs, load(spark, base_dir, "stop_terms"), ["project"])


def annotator_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far two annotators agree on clause sentiment beyond chance (Cohen's kappa), overall and per project."""
    classes = range(3)
    valid = load(spark, base_dir, "second_labels").where(F.col("label").isin(*classes))
    second = valid.groupBy(*CLAUSE_KEY).agg(F.min("label").alias("other"), F.max("label").alias("_top")).where("other = _top")
    projects = load(spark, base_dir, "comments").select("comment_id", F.trim("project").alias("project"))
    both = _settled(spark, base_dir).select(*CLAUSE_KEY, "label").join(second, CLAUSE_KEY).join(projects, "comment_id", "left")
    by_chance = sum(F.count_if(F.col("label") == k).cast("double") * F.count_if(F.col("other") == k) for k in classes)
    counted = both.rollup("project").agg(
        (1 - F.grouping("project")).cast("int").alias("level"), F.count(F.lit(1)).alias("clauses"),
        F.count_if(F.col("label") == F.col("other")).alias("agreed"), by_chance.alias("s"),
    )
    n = F.col("clauses").cast("double")
    return counted.select(
        "level", "project", "clauses", "agreed", (F.col("agreed") / n).alias("agreement"),
        F.when(n * n != F.col("s"), (n * F.col("agreed") - F.col("s")) / (n * n - F.col("s"))).alias("kappa"),
    )


_VALID = "SELECT DISTINCT * FROM clause_labels WHERE label IN (0, 1, 2)"
_SETTLED = f"""valid AS ({_VALID}),
agreed AS (
    SELECT comment_id, clause_pos FROM valid GROUP BY comment_id, clause_pos HAVING min(label) = max(label)
),
settled AS (
    SELECT comment_id, clause_pos, city, project, comment, CAST(label AS INTEGER) AS label FROM (
        SELECT v.*, row_number() OVER (
            PARTITION BY comment_id, clause_pos
            ORDER BY city NULLS FIRST, project NULLS FIRST, comment NULLS FIRST
        ) AS pick
        FROM valid v JOIN agreed USING (comment_id, clause_pos)
    ) WHERE pick = 1
)"""

HAND_LABEL_LOAD_SQL = f"WITH {_SETTLED} SELECT * FROM settled"

LABEL_COLUMN_RENAME_SQL = """
SELECT comment_id, clause_pos, city, project, comment AS clause_text, label AS sentiment FROM clause_labels"""

LABEL_CSV_ROUNDTRIP_SQL = "SELECT comment_id, clause_pos, city, project, comment, label FROM clause_labels"

POSITIVE_CLAUSE_SUBSET_SQL = f"WITH {_SETTLED} SELECT * FROM settled WHERE label = 1"

NEGATIVE_CLAUSE_SUBSET_SQL = f"WITH {_SETTLED} SELECT * FROM settled WHERE label = 2"

ANNOTATOR_AGREEMENT_SQL = f"""
WITH {_SETTLED},
second AS (
    SELECT comment_id, clause_pos, min(label) AS other FROM second_labels WHERE label IN (0, 1, 2)
    GROUP BY comment_id, clause_pos HAVING count(DISTINCT label) = 1
),
compared AS (
    SELECT trim(c.project) AS project, s.label, o.other
    FROM settled s JOIN second o USING (comment_id, clause_pos) LEFT JOIN comments c USING (comment_id)
),
levels AS (SELECT 1 AS level, * FROM compared UNION ALL SELECT 0, NULL, label, other FROM compared),
counted AS (
    SELECT level, project, count(*) AS n, count(*) FILTER (label = other) AS agreed,
        count(*) FILTER (label = 0) * count(*) FILTER (other = 0) + count(*) FILTER (label = 1) * count(*) FILTER (other = 1)
        + count(*) FILTER (label = 2) * count(*) FILTER (other = 2) AS s
    FROM levels GROUP BY level, project
)
SELECT level, project, n AS clauses, agreed, agreed / n AS agreement, (n * agreed - s) / nullif(n * n - s, 0) AS kappa
FROM counted"""
