"""Preference data from pairs of a chosen and a rejected conversation.

The turns both conversations begin with are rendered once, as the prompt. What follows in
either of them is its completion; there, only what the assistant says is trained on.
``preference_turns`` finds and renders the parts turn by turn, and ``preference_pairs`` puts them
together, one row for each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_FORMAT = "<|%s|>\n%s<|end|>\n"
TRAINED_ROLE = "assistant"


def preference_turns(chosen: DataFrame, rejected: DataFrame, turn_format: str = TURN_FORMAT) -> DataFrame:
    """One row per rendered turn: conv_id, part, turn, role, text, trained.

    Both inputs have conv_id, turn, role and text; the same conv_id makes a pair. ``part`` is
    'prompt' for the longest common prefix of turns, else 'chosen' or 'rejected'. Equal
    conversations are all prompt; a conversation without a partner is all completion. Rows
    without conv_id or turn have no place in a conversation and are left out; a null role
    reads 'user', a null text is empty; repeated rows of a turn are rendered once, further
    ones of the same turn in the order of role and text. Other columns are ignored.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where("conv_id IS NOT NULL AND turn IS NOT NULL").select(
            "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
            F.lit(name).alias("part"))

    # One row per distinct turn text, with the sides that have it: a turn is common when every
    # one of its rows is on both sides.
    both = side(chosen, "chosen").unionByName(side(rejected, "rejected"))
    turns = both.groupBy("conv_id", "turn", "role", "text").agg(
        F.bool_or(F.col("part") == "chosen").alias("in_chosen"), F.bool_or(F.col("part") == "rejected").alias("in_rejected"))
    parts_at = turns.where(~(F.col("in_chosen") & F.col("in_rejected"))).groupBy("conv_id").agg(F.min("turn").alias("parts_at"))
    placed = turns.join(parts_at, "conv_id", "left")
    common = F.col("parts_at").isNull() | (F.col("turn") < F.col("parts_at"))
    sides = F.when(common, F.array(F.lit("prompt"))).otherwise(
        F.array_compact(F.array(F.when(F.col("in_chosen"), F.lit("chosen")), F.when(F.col("in_rejected"), F.lit("rejected")))))
    return placed.withColumn("part", F.explode(sides)).select(
        "conv_id", "part", "turn", "role", F.format_string(turn_format, "role", "text").alias("text"),
        ((F.col("part") != "prompt") & (F.col("role") == TRAINED_ROLE)).alias("trained"))


def preference_pairs(chosen: DataFrame, rejected: DataFrame, turn_format: str = TURN_FORMAT) -> DataFrame:
    """One row per pair of conversations: conv_id, prompt, chosen, rejected.

    ``prompt`` is the text of the common turns. Each completion is the list of its rendered turns, in
    order, each with ``trained``: whether its text counts in training. A completion is an empty list when
    a conversation ends with the common turns or is missing. Odd rows are treated as in
    ``preference_turns``; a pair becomes one row, which has to fit in memory like any training example.
    """
    turns = preference_turns(chosen, rejected, turn_format)
    held = F.struct("turn", "role", "text", "trained")

    def part(name: str):
        return F.array_sort(F.collect_list(F.when(F.col("part") == name, held)))

    def masked(turns_of: str):
        return F.transform(turns_of, lambda t: F.struct(t.getField("text").alias("text"), t.getField("trained").alias("trained")))

    return turns.groupBy("conv_id").agg(*[part(name).alias(name) for name in ("prompt", "chosen", "rejected")]).select(
        "conv_id", F.array_join(F.transform("prompt", lambda t: t.getField("text")), "").alias("prompt"),
        masked("chosen").alias("chosen"), masked("rejected").alias("rejected"))
