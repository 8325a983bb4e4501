"""Format preference pairs for training: one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.sources.scratch import Scratch


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def format_preferences(turns: DataFrame, opening: str = "<|im_start|>{role}\n",
                       closing: str = "<|im_end|>\n", learned_role: str = "assistant") -> DataFrame:
    """Render pairs of a preferred and a rejected conversation as training segments.

    ``turns`` has pair_id, side ('chosen' or 'rejected'), turn, role and text. The longest
    run of first turns that both sides share becomes the prompt and is rendered once; what
    follows on each side is its completion. The result has one row per rendered turn:

    * pair_id, part ('prompt', 'chosen' or 'rejected') and turn, which order the segments;
    * header and body, whose concatenation over the turns is the text;
    * learned: whether the loss counts the body. It does for ``learned_role`` turns of the
      completions; headers, the prompt and all other roles are masked.

    Turns stay separate rows, so that a conversation of any length is spread over tasks.
    Repeated rows count once. Different rows with one turn number all belong to that turn,
    in order of role and text. Null turn numbers come last; null roles and texts are
    rendered as empty but differ from empty ones when turns are compared. Equal sides give
    a prompt only; a pair with one side has no prompt. Rows of another side are ignored."""
    scratch = Scratch(turns.sparkSession)
    held = scratch.store(
        turns.where("side IN ('chosen', 'rejected')")
        .groupBy("pair_id", "turn", "role", "text")
        .agg(F.max(F.expr("side = 'chosen'")).alias("chosen"), F.max(F.expr("side = 'rejected'")).alias("rejected"))
        .withColumn("place", F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))))
    parting = scratch.store(held.where("NOT (chosen AND rejected)")
                            .groupBy("pair_id").agg(F.min("place").alias("parts_at")))
    shared = F.col("parts_at").isNull() | (F.col("place") < F.col("parts_at"))
    parts = F.when(shared, F.array(F.lit("prompt"))).otherwise(
        F.array_compact(F.array(F.when(F.col("chosen"), F.lit("chosen")), F.when(F.col("rejected"), F.lit("rejected")))))
    before, after = opening.split("{role}")
    return (held.alias("h").join(parting.alias("p"), F.expr("h.pair_id <=> p.pair_id"), "left")
            .select("h.pair_id", F.explode(parts).alias("part"), "turn", "role",
                    F.concat(F.lit(before), _text("role"), F.lit(after)).alias("header"),
                    F.concat(_text("text"), F.lit(closing)).alias("body"))
            .withColumn("learned", F.col("role").eqNullSafe(learned_role) & (F.col("part") != "prompt")))


def training_records(segments: DataFrame) -> DataFrame:
    """One row per pair with the texts prompt, chosen and rejected, and for each
    completion the learned character spans as (start, end). For conversations that fit in
    a row; a missing part is an empty text."""
    segment = F.struct(F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("place"),
                       "role", "header", "body", "learned")
    sides = {part: F.array_sort(F.collect_list(F.when(F.col("part") == part, segment)))
             for part in ("prompt", "chosen", "rejected")}

    def text(part: str) -> Column:
        return F.array_join(F.transform(part, lambda s: F.concat(s["header"], s["body"])), "")

    def spans(part: str) -> Column:
        empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

        def add(state: Column, s: Column) -> Column:
            start = state["at"] + F.length(s["header"])
            end = start + F.length(s["body"])
            span = F.array(F.struct(start.alias("start"), end.alias("end")))
            return F.struct(end.alias("at"), F.when(s["learned"], F.concat(state["found"], span))
                            .otherwise(state["found"]).alias("found"))
        return F.aggregate(part, empty, add, lambda state: state["found"])

    return segments.groupBy("pair_id").agg(*(c.alias(part) for part, c in sides.items())).select(
        "pair_id", *(text(part).alias(part) for part in sides),
        spans("chosen").alias("chosen_learned"), spans("rejected").alias("rejected_learned"))
