"""Training examples from preferred and rejected conversations.

The turns that both conversations of a pair begin with are rendered once, as the prompt. What follows is
rendered for each as a completion in segments, marked by whether a model is trained on them: only what
the assistant says, with its end marker, is. All of it is built from column expressions in one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HEADER, END = "<|{}|>\n", "<|end|>\n"


def _header(turn: Column) -> Column:
    before, after = HEADER.split("{}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("user")), F.lit(after))


def _body(turn: Column) -> Column:
    """A turn's text and end marker; markers that the text itself holds are broken up."""
    return F.concat(F.regexp_replace(F.coalesce(turn["text"], F.lit("")), r"<\|", "< |"), F.lit(END))


def _completion(turns: Column, side: str) -> Column:
    """The side's turns as segments (text, trained)."""
    own = F.filter(turns, lambda t: t[side].isNotNull())
    return F.flatten(F.transform(own, lambda t: F.array(
        F.struct(_header(t[side]).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(t[side]).alias("text"), F.coalesce(t[side]["role"] == "assistant", F.lit(False)).alias("trained")))))


def preference_examples(turns: DataFrame) -> DataFrame:
    """Per pair: pair_id, n_shared, prompt, chosen and rejected, both arrays of (text, trained).

    turns has pair_id, side ('chosen' or 'rejected'), turn, role and text; rows of another side or without a
    pair_id are left out. Turns follow in the order of turn, nulls first, then of role and text. A null role
    counts as user, a null text as empty. If one conversation continues the other, the shorter has an
    empty completion, and so have both if they are equal. With one side missing there is no
    shared turn. A pair becomes one row, so its turns have to fit one.
    """
    side = Window.partitionBy("pair_id", "side").orderBy("turn", "role", "text")
    content = F.struct(F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    placed = (turns.where(F.col("pair_id").isNotNull() & F.col("side").isin("chosen", "rejected"))
              .select("pair_id", "side", "turn", "role", "text").repartition("pair_id")
              .withColumn("place", F.row_number().over(side)))
    both = placed.groupBy("pair_id", "place").agg(*(F.max(F.when(F.col("side") == s, content)).alias(s) for s in ("chosen", "rejected")))
    pairs = both.groupBy("pair_id").agg(F.sort_array(F.collect_list(F.struct("place", "chosen", "rejected"))).alias("turns"))
    differs = F.filter("turns", lambda t: ~(t["chosen"].eqNullSafe(t["rejected"])))
    pairs = pairs.withColumn("n_shared", F.coalesce(F.get(differs, 0)["place"] - 1, F.size("turns")))
    shared = F.slice("turns", F.lit(1), F.col("n_shared"))
    rest = F.filter("turns", lambda t: t["place"] > F.col("n_shared"))
    return pairs.select("pair_id", "n_shared",
                        F.array_join(F.transform(shared, lambda t: F.concat(_header(t["chosen"]), _body(t["chosen"]))), "").alias("prompt"),
                        _completion(rest, "chosen").alias("chosen"), _completion(rest, "rejected").alias("rejected"))
