"""Comment and nickname jobs: cleaning, clauses, tokens, randomness scores and the labelling hand-off.

Each function takes ``(spark, base_dir)``. The ``*_SQL`` constants state the
same results in plain SQL over the raw tables (DuckDB dialect); tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions import randomness as R
from flowlens.functions.text import char_ngrams, clean_text, split_clauses
from flowlens.operators import clauses as CL
from flowlens.operators import explore, ordering
from flowlens.operators.topics import text_topics
from flowlens.plans.common import load
from flowlens.session import fresh_output_path
from flowlens.sources import read_csv, write_csv

SEED = 42
LABEL_SHARE_PREDICT = 0.9
CLAUSE_KEY = ["comment_id", "clause_pos"]
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("clause_pos", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]
)


def _comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "comments")


def _clauses(spark: SparkSession, base_dir: str) -> DataFrame:
    return CL.clause_table(_comments(spark, base_dir))


def _present_clauses(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clauses(spark, base_dir).where(F.col("clause").isNotNull())


def comment_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, total and longest comment length in characters."""
    return explore.text_length_stats(_comments(spark, base_dir), "comment")


def project_comment_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """All comments of each project joined into one text in comment order."""
    return explore.concat_text(_comments(spark, base_dir), "project", "comment", "comment_id")


def comment_clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each comment with every character outside the whitelist deleted."""
    return _comments(spark, base_dir).select("comment_id", clean_text("comment").alias("cleaned"))


def comment_clause_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned comment's list of clauses."""
    return _comments(spark, base_dir).select("comment_id", split_clauses(clean_text("comment")).alias("clauses"))


def comment_clause_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per clause with its comment's project and city."""
    return _clauses(spark, base_dir)


def clause_project_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of clause rows per project, comments without a clause included."""
    shares = explore.value_counts(_clauses(spark, base_dir), "project", count_name="clause_rows")
    return shares.select("project", "clause_rows", "share")


def _scores(df: DataFrame, text: str) -> list:
    return [
        R.entropy(text).alias("entropy"),
        R.random_by_entropy(text, 4.0).alias("entropy_random"),
        R.ngram_repetition(text, 3).alias("trigram_repetition"),
        R.random_by_ngrams(text, 3, 0.2).alias("ngram_random"),
    ]


def comment_random_text_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entropy and trigram-repetition scores and flags of every raw comment."""
    comments = _comments(spark, base_dir)
    return comments.select("comment_id", *_scores(comments, "comment"))


def nickname_randomness_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entropy and trigram-repetition scores of every nickname, flagging machine-made ones."""
    profiles = load(spark, base_dir, "client_profiles")
    return profiles.select("client_id", "nickname", *_scores(profiles, "nickname"))


def random_nickname_share_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per acquisition channel, how many nicknames look machine-made, to spot channels that bring bots.

    A nickname counts as machine-made when both detectors agree: entropy above
    4 bits and trigram repetition below 0.2. Null channel is its own group;
    ``random_share`` is over the channel's non-null nicknames.
    """
    profiles = load(spark, base_dir, "client_profiles")
    flags = profiles.select(
        "channel", "nickname",
        R.random_by_entropy("nickname", 4.0).alias("_e"),
        R.random_by_ngrams("nickname", 3, 0.2).alias("_g"),
    )
    counts = flags.groupBy("channel").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count("nickname").alias("scored"),
        F.count_if(F.col("_e")).alias("entropy_random"),
        F.count_if(F.col("_g")).alias("ngram_random"),
        F.count_if(F.col("_e") & F.col("_g")).alias("random_both"),
    )
    return counts.withColumn("random_share", F.try_divide(F.col("random_both"), F.col("scored")).cast("double"))


def nickname_trigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """All overlapping character trigrams of every nickname, in order."""
    profiles = load(spark, base_dir, "client_profiles")
    return profiles.select("client_id", F.posexplode(char_ngrams("nickname", 3)).alias("pos", "gram")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def comment_spot_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """One comment drawn at random for a person to read."""
    comments = _comments(spark, base_dir).select("comment_id", "city", "project", "comment")
    return ordering.sample_n(comments, ["comment_id"], 1, seed=SEED)


def _labelling_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return ordering.train_test_split(_present_clauses(spark, base_dir), CLAUSE_KEY, LABEL_SHARE_PREDICT, SEED)


def clause_labelling_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clause marked ``label`` (hand labelling, about a tenth) or ``predict``."""
    return _labelling_split(spark, base_dir).select("comment_id", "clause_pos", "clause", "side")


def comment_clause_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clauses chosen for hand labelling, exported as spreadsheet-ready CSV and read back."""
    chosen = _labelling_split(spark, base_dir).where(F.col("side") == "label")
    rows = chosen.select("comment_id", "clause_pos", "city", "project", F.col("clause").alias("comment"))
    path = write_csv(rows, fresh_output_path(spark, "comment_clause_export"), bom=True)
    return read_csv(spark, path, EXPORT_SCHEMA)


def clause_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word tokens of every clause; Han text as overlapping character pairs."""
    return CL.clause_tokens(_present_clauses(spark, base_dir), CLAUSE_KEY)


def clause_terms_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clause tokens without stop words, pure numbers and possessive endings."""
    tokens = CL.clause_tokens(_present_clauses(spark, base_dir), CLAUSE_KEY)
    terms = CL.filter_terms(tokens, load(spark, base_dir, "stop_terms"))
    return terms.select("comment_id", "clause_pos", "token_pos", "term")


def comment_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main one of ten topics that comments are about, with its leading terms, for every comment with a term."""
    topics = text_topics(clause_terms_filtered(spark, base_dir), "comment_id")
    projects = _comments(spark, base_dir).select("comment_id", "project")
    return projects.join(topics, "comment_id").select("comment_id", "project", "topic", "share", "topic_terms")


def ascii_share(text: str) -> float:
    """Share of a text's characters that are ASCII; 0 for empty text."""
    return sum(ch < "\x80" for ch in text) / len(text) if text else 0.0


def custom_column_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """A caller's Python function applied to every comment; here the share of ASCII characters."""
    comments = _comments(spark, base_dir).select("comment_id", "comment")
    return CL.map_column(comments, "comment", ascii_share, T.DoubleType(), "value")


_KEEP_CLASS = "[^a-zA-Z0-9一-龥，。！：；“”‘’（）《》、·【】—-]"
_CLEAN = f"regexp_replace(comment, '{_KEEP_CLASS}', '', 'g')"
_PIECES = f"list_filter(regexp_split_to_array({_CLEAN}, '[，。！、]'), lambda x: x <> '')"

COMMENT_LENGTH_STATS_SQL = """
SELECT count(comment) AS comment_count, coalesce(sum(length(comment)), 0) AS total_chars,
       max(length(comment)) AS max_chars
FROM comments"""

PROJECT_COMMENT_CONCAT_SQL = """
SELECT project, count(*) AS comment_count, string_agg(comment, ' ' ORDER BY comment_id) AS all_text
FROM comments WHERE project IS NOT NULL AND comment IS NOT NULL GROUP BY project"""

COMMENT_CLEAN_TEXT_SQL = f"SELECT comment_id, {_CLEAN} AS cleaned FROM comments"

COMMENT_CLAUSE_SPLIT_SQL = f"SELECT comment_id, {_PIECES} AS clauses FROM comments"

_CLAUSE_ROWS = f"""pieces AS (SELECT comment_id, city, project, {_PIECES} AS p FROM comments),
clause_rows AS (
    SELECT comment_id, CAST(i - 1 AS INTEGER) AS clause_pos, city, project, p[i] AS clause
    FROM pieces, range(1, len(p) + 1) r(i) WHERE len(p) > 0
    UNION ALL
    SELECT comment_id, NULL, city, project, NULL FROM pieces WHERE p IS NULL OR len(p) = 0
)"""

COMMENT_CLAUSE_TABLE_SQL = f"WITH {_CLAUSE_ROWS} SELECT * FROM clause_rows"

CLAUSE_PROJECT_SHARE_SQL = f"""
WITH {_CLAUSE_ROWS}
SELECT project, count(*) AS clause_rows, count(*) / sum(count(*)) OVER () AS share
FROM clause_rows WHERE project IS NOT NULL GROUP BY project"""

_SCORES = """chars AS (
    SELECT id, t, CASE WHEN t IS NULL THEN NULL ELSE string_split(t, '') END AS cs FROM src
),
ent AS (
    SELECT id, -sum(c / n * log2(c / n)) AS e FROM (
        SELECT id, count(*) AS c, any_value(len(cs)) AS n FROM (SELECT id, cs, unnest(cs) AS ch FROM chars) GROUP BY id, ch
    ) GROUP BY id
),
grams AS (
    SELECT id, array_to_string(cs[i:i + 2], '') AS g FROM chars, range(1, len(cs) - 1) r(i) WHERE len(cs) >= 3
),
rep AS (
    SELECT id, sum(CASE WHEN c > 1 THEN c ELSE 0 END) / sum(c) AS r FROM (SELECT id, g, count(*) AS c FROM grams GROUP BY id, g)
    GROUP BY id
),
scored AS (
    SELECT src.id,
           CASE WHEN src.t IS NULL THEN NULL ELSE coalesce(ent.e, 0.0) END AS entropy,
           CASE WHEN src.t IS NULL THEN NULL ELSE coalesce(rep.r, 0.0) END AS trigram_repetition
    FROM src LEFT JOIN ent USING (id) LEFT JOIN rep USING (id)
)"""

COMMENT_RANDOM_TEXT_FLAGS_SQL = f"""
WITH src AS (SELECT comment_id AS id, comment AS t FROM comments), {_SCORES}
SELECT id AS comment_id, entropy, entropy > 4.0 AS entropy_random, trigram_repetition,
       trigram_repetition < 0.2 AS ngram_random
FROM scored"""

NICKNAME_RANDOMNESS_SCAN_SQL = f"""
WITH src AS (SELECT client_id AS id, nickname AS t FROM client_profiles), {_SCORES}
SELECT id AS client_id, src.t AS nickname, entropy, entropy > 4.0 AS entropy_random, trigram_repetition,
       trigram_repetition < 0.2 AS ngram_random
FROM scored JOIN src USING (id)"""

RANDOM_NICKNAME_SHARE_BY_CHANNEL_SQL = f"""
WITH src AS (SELECT client_id AS id, nickname AS t FROM client_profiles), {_SCORES},
flagged AS (
    SELECT p.channel, p.nickname, s.entropy > 4.0 AS e, s.trigram_repetition < 0.2 AS g
    FROM client_profiles p JOIN scored s ON s.id = p.client_id
)
SELECT channel, count(*) AS clients, count(nickname) AS scored, count(*) FILTER (WHERE e) AS entropy_random,
       count(*) FILTER (WHERE g) AS ngram_random, count(*) FILTER (WHERE e AND g) AS random_both,
       CASE WHEN count(nickname) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE e AND g) AS DOUBLE) / count(nickname) END AS random_share
FROM flagged GROUP BY channel"""

NICKNAME_TRIGRAMS_SQL = """
WITH chars AS (SELECT client_id, string_split(nickname, '') AS cs FROM client_profiles WHERE nickname IS NOT NULL)
SELECT client_id, CAST(i - 1 AS INTEGER) AS pos, array_to_string(cs[i:i + 2], '') AS gram
FROM chars, range(1, len(cs) - 1) r(i) WHERE len(cs) >= 3"""
