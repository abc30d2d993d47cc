"""Preference formatting: one prompt and two masked completions per pair of conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

OPEN, CLOSE = "<|", "|>"
END = "<|end|>"


def conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order, from rows of ``conv_id, turn, role, text``.

    Repeated rows count once; turns with equal numbers are ordered by role and text.
    """
    rows = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(rows.alias("rows")).select("conv_id", F.transform(
        "rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _rendered(turn: Column) -> tuple[Column, Column]:
    """Opening marker and body of a turn; a marker inside the text is broken up, so it cannot pose as a turn."""
    head = F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("")), F.lit(CLOSE + "\n"))
    body = F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit(OPEN), F.lit("< |")), F.lit(END + "\n"))
    return head, body


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(*_rendered(t))), "")


def _trained(turns: Column) -> Column:
    """Spans (start, end) of the assistant's own words in the rendered turns; the rest is masked."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(acc: Column, turn: Column) -> Column:
        head, body = _rendered(turn)
        start = acc["at"] + F.length(head)
        end = start + F.length(body)
        own = F.coalesce(turn["role"] == "assistant", F.lit(False))
        return F.struct(end.alias("at"), F.when(own, F.concat(acc["spans"], F.array(
            F.struct(start.alias("start"), end.alias("end"))))).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda acc: acc["spans"])


def preference_examples(pairs: DataFrame) -> DataFrame:
    """Prompt and paired completions from ``pair_id, chosen, rejected``.

    Both conversations are arrays of (role, text).  Their longest common prefix of
    turns is rendered once as ``prompt``; what follows it becomes ``chosen`` and
    ``rejected``, each with the spans to train on.  ``usable`` is false where a side
    has no assistant turn of its own, as when the conversations are equal or one is
    the other's beginning.  A null conversation counts as empty.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    rows = pairs.select("pair_id", F.coalesce("chosen", empty).alias("c"), F.coalesce("rejected", empty).alias("r"))
    differs = F.array_position(F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b)), False).cast("int")
    cut = rows.withColumn("shared", F.when(differs > 0, differs - 1).otherwise(F.size("c"))).select(
        "pair_id", "shared", F.slice("c", F.lit(1), F.col("shared")).alias("p"),
        F.slice("c", F.col("shared") + 1, F.greatest(F.size("c"), F.lit(1))).alias("c"),
        F.slice("r", F.col("shared") + 1, F.greatest(F.size("r"), F.lit(1))).alias("r"))
    done = cut.select("pair_id", F.col("shared").alias("prompt_turns"), _text(F.col("p")).alias("prompt"),
                      _text(F.col("c")).alias("chosen"), _trained(F.col("c")).alias("chosen_trained"),
                      _text(F.col("r")).alias("rejected"), _trained(F.col("r")).alias("rejected_trained"))
    return done.withColumn("usable", (F.size("chosen_trained") > 0) & (F.size("rejected_trained") > 0))
