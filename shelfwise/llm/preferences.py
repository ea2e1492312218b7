"""Chat formatting of preference pairs, with Spark expressions only.

A pair holds two conversations that begin alike. What they share is rendered
once as the prompt; what follows is rendered for each side, with the parts
that a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "struct<role:string,text:string>"


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from one row per turn.

    Takes ``conv_id, turn, role, text``; returns ``conv_id`` and ``turns``, an
    array of role and text in turn order (ties by role and text). Rows without
    a ``conv_id`` belong to no conversation and are left out.
    """
    return (turns.where("conv_id is not null").groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns")))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn.role, F.lit("user")), F.lit("|>\n"))


def _content(turn: Column) -> Column:
    # A text cannot open or close a turn itself.
    return F.replace(F.coalesce(turn.text, F.lit("")), F.lit("<|"), F.lit("< |"))


CLOSING = "<|end|>\n"


def rendered(turns: Column) -> Column:
    """Turns as one text: an opening mark with the role, the text, a closing mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _content(t), F.lit(CLOSING))), "")


def trained_parts(turns: Column) -> Column:
    """Start and end, in characters of the rendered turns, of what the assistant
    says, closing marks included."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("parts"))

    def add(done: Column, turn: Column) -> Column:
        begin = done.at + F.char_length(_opening(turn))
        end = begin + F.char_length(_content(turn)) + len(CLOSING)
        part = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn.role == "assistant", F.concat(done.parts, part)).otherwise(done.parts).alias("parts"))

    return F.aggregate(turns, start, add, lambda done: done.parts)


def formatted_pairs(pairs: DataFrame) -> DataFrame:
    """Render pairs of conversations as a prompt and two completions.

    Takes ``pair_id`` and the turn arrays ``chosen`` and ``rejected``. Returns
    ``pair_id``, ``prompt`` (the longest run of first turns that both share),
    ``chosen`` and ``rejected`` (the remaining turns of each) and for both the
    parts that count in training, ``chosen_parts`` and ``rejected_parts``.
    Equal conversations have two empty completions; so does the side that ends
    where the other goes on. A null conversation counts as one without turns,
    a null role as the user's, a null text as empty.
    """
    none = F.array().cast(f"array<{TURN}>")
    sides = pairs.select("pair_id", F.coalesce("chosen", none).alias("c"), F.coalesce("rejected", none).alias("r"))
    first_change = F.array_position(F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(first_change > 0, first_change - 1).otherwise(F.size("c")).cast("int")
    cut = sides.withColumn("n", shared).select(
        "pair_id", F.slice("c", F.lit(1), F.col("n")).alias("p"),
        *(F.slice(side, F.col("n") + 1, F.greatest(F.size(side) - F.col("n"), F.lit(0))).alias(side) for side in ("c", "r")))
    return cut.select("pair_id", rendered(F.col("p")).alias("prompt"),
                      rendered(F.col("c")).alias("chosen"), trained_parts(F.col("c")).alias("chosen_parts"),
                      rendered(F.col("r")).alias("rejected"), trained_parts(F.col("r")).alias("rejected_parts"))
