"""Training dialogues from conversations, once from the view of every participant.

A dialogue of several speakers teaches a model to speak as each of them. For every participant it is
rendered with that speaker as the assistant and all others as named users; only the assistant's words
are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.sources import read_table

SYSTEM = "system"
UNNAMED = "unknown"


def _plain(said: Column) -> Column:
    """``said`` with an extra bar in what would read as the beginning or end of a marker."""
    return F.replace(F.replace(said, F.lit("<|"), F.lit("<||")), F.lit("|>"), F.lit("||>"))


def _header(message: Column) -> Column:
    name = F.when(message["role"] == "user", F.concat(F.lit(" name="), message["name"])).otherwise("")
    return F.concat(F.lit("<|"), message["role"], name, F.lit("|>\n"))


def rotate_perspectives(turns: DataFrame, conv_col: str, turn_col: str, speaker_col: str, text_col: str) -> DataFrame:
    """One dialogue per conversation and participant.

    Returns ``conv_col``, ``participant``, ``n_turns``, the rendered ``text`` and its ``mask``: runs of
    characters in order, each with ``n_chars`` and ``trained``, that together cover the text. Turns are
    ordered by number (null first), then speaker and text; repeated equal rows are one turn. A null
    speaker is called "unknown" and a null text is empty. ``system`` turns give instructions: they stay
    in every dialogue and are nobody's perspective, so a conversation of only such turns gives no row.
    Markers such as ``<|end|>`` within a name or text are written ``<||end||>``, so no message can pass
    for several. One dialogue is one row, as a text is; its size is that of the conversation.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(speaker_col), F.lit(UNNAMED)).alias("speaker"), F.coalesce(F.col(text_col), F.lit("")).alias("content")
    )
    dialogues = turns.groupBy(F.col(conv_col).alias("conv")).agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    speakers = F.array_distinct(F.filter(F.col("turns.speaker"), lambda s: s != SYSTEM))
    views = dialogues.select("conv", "turns", F.explode(speakers).alias("participant"))

    def message(t: Column) -> Column:
        role = F.when(t["speaker"] == F.col("participant"), "assistant").when(t["speaker"] == SYSTEM, SYSTEM).otherwise("user")
        return F.struct(role.alias("role"), _plain(t["speaker"]).alias("name"), F.concat(_plain(t["content"]), F.lit("<|end|>\n")).alias("content"))

    def run(length: Column, trained: Column) -> Column:
        return F.struct(length.cast("long").alias("n_chars"), trained.alias("trained"))

    views = views.withColumn("messages", F.transform("turns", message))
    text = F.array_join(F.transform("messages", lambda m: F.concat(_header(m), m["content"])), "")
    mask = F.flatten(
        F.transform("messages", lambda m: F.array(run(F.length(_header(m)), F.lit(False)), run(F.length(m["content"]), m["role"] == "assistant")))
    )
    return views.select(F.col("conv").alias(conv_col), "participant", F.size("turns").alias("n_turns"), text.alias("text"), mask.alias("mask"))


def conversation_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return rotate_perspectives(read_table(spark, base_dir, "conversations"), "conv_id", "turn", "role", "text")
