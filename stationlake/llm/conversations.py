"""Chat logs as training text, without snapshots of conversations that went on.

Logs often hold a conversation once per turn, each time with all turns so
far.  A hash over the turns up to each point identifies such snapshots; only
conversations that no longer one continues are rendered.  Built-in DataFrame
functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
_MARKER = r"<\|(im_start|im_end)\|>"


def _quoted(said: Column) -> Column:
    """What was said, with a space inside any turn marker, so that it can't open or end a turn."""
    return F.regexp_replace(said, _MARKER, "<| $1|>")


def _content() -> Column:
    """A hash of a turn's role and text that tells null from empty."""
    return F.md5(F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})).alias("content")


def longest_conversations(rows: DataFrame) -> DataFrame:
    """Conversations that are not a prefix of another: ``conv_id, n_turns, n_equal``.

    Of equal conversations the smallest id stays, and ``n_equal`` counts them.
    The hash of the first turns of a conversation combines one hash for each
    turn and its place, so the work for a turn doesn't grow with those before.
    """
    turns = rows.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", _content()).distinct()
    ordered = Window.partitionBy("conv_id").orderBy("turn", "content")
    placed = turns.withColumn("place", F.row_number().over(ordered))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = placed.select("conv_id", "place", *[
        F.bit_xor(F.xxhash64(F.lit(seed), "place", "content")).over(so_far).alias(name) for seed, name in enumerate(("one", "other"))],
        F.lead("place").over(ordered).isNull().alias("last"))
    whole = hashed.where("last").groupBy("one", "other", F.col("place").alias("n_turns")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal"))
    shorter = hashed.where("NOT last").select("one", "other").distinct()
    return whole.join(shorter, ["one", "other"], "left_anti").select("conv_id", "n_turns", "n_equal")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Render each conversation that no longer one continues as one text.

    Returns ``conv_id``, ``n_turns``, ``n_equal`` (logged conversations with
    the same turns) and ``text``.  Turns are ordered by number (null first);
    those with one number by a hash of role and text, which is the same order
    in every conversation.  Repeated rows count once.  A null role is written as
    ``unknown`` and a null text as an empty one.  A turn marker that somebody
    wrote gets a space inside.  Rows without a conversation id are left out.
    """
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text"))
    longest = longest_conversations(rows)
    line = lambda turn: F.concat(F.lit(TURN_START), _quoted(F.coalesce(turn["role"], F.lit("unknown"))), F.lit("\n"),
                                 _quoted(F.coalesce(turn["text"], F.lit(""))), F.lit(TURN_END))
    rendered = F.array_join(F.transform("turns", line), "\n")
    whole = rows.join(longest, "conv_id", "left_semi").groupBy("conv_id").agg(
        F.sort_array(F.collect_set(F.struct("turn", _content(), "role", "text"))).alias("turns"))
    return (longest.join(whole, "conv_id")
            .select("conv_id", "n_turns", "n_equal", rendered.alias("text")))
