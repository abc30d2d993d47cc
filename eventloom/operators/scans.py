"""Ordered scans over large groups, done in blocks.

A running maximum over a whole topic partition ordered by offset would put the
partition into one task.  Instead rows are cut into blocks of consecutive
order values: a window runs inside each (group, block), and the per-block
maxima - one row per block - are scanned to give each block its carry-in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbour_max(df: DataFrame, group: list[str], order: str, value: str, before: str | None = None,
                  after: str | None = None, block: int = 1 << 16, tasks: int | None = None) -> DataFrame:
    """Add the max of ``value`` over rows of the same group strictly before
    (column ``before``) and/or strictly after (column ``after``) each row in
    ``order``; null where there is none.  ``order`` must be unique within a
    group and integral.

    One aggregation gives each block's max, windows over those block rows give
    every block its carry-in from either side, and windows inside the
    (group, block) partitions finish both directions, in ``tasks`` tasks if given.
    """
    d = df.withColumn("__blk", F.floor(F.col(order) / F.lit(block)).cast("long"))
    if tasks:
        d = d.repartition(tasks, *group, "__blk")
    blocks = d.groupBy(*group, "__blk").agg(F.max(value).alias("__bmax"))
    # Both directions use running frames (unbounded preceding up to the row
    # before); "after" runs over descending order, because a frame reaching to
    # unbounded following is recomputed for every row.
    prior = (Window.unboundedPreceding, -1)
    carry_cols, outs = [], []
    if before:
        outer = Window.partitionBy(*group).orderBy(F.col("__blk").asc())
        inner = Window.partitionBy(*group, "__blk").orderBy(F.col(order).asc())
        carry_cols.append(F.max("__bmax").over(outer.rowsBetween(*prior)).alias("__cb"))
        outs.append(F.greatest(F.max(value).over(inner.rowsBetween(*prior)), F.col("__cb")).alias(before))
    if after:
        outer = Window.partitionBy(*group).orderBy(F.col("__blk").desc())
        inner = Window.partitionBy(*group, "__blk").orderBy(F.col(order).desc())
        carry_cols.append(F.max("__bmax").over(outer.rowsBetween(*prior)).alias("__ca"))
        outs.append(F.greatest(F.max(value).over(inner.rowsBetween(*prior)), F.col("__ca")).alias(after))
    carry = blocks.select(*group, "__blk", *carry_cols)
    return d.join(carry, [*group, "__blk"], "left").select(*df.columns, *outs)


def prior_max(df: DataFrame, group: list[str], order: str, value: str, out: str,
              block: int = 1 << 16, following: bool = False, tasks: int | None = None) -> DataFrame:
    """Add ``out``: the max of ``value`` over rows of the group strictly before
    (or, with ``following``, strictly after) the row in ``order``."""
    if following:
        return neighbour_max(df, group, order, value, after=out, block=block, tasks=tasks)
    return neighbour_max(df, group, order, value, before=out, block=block, tasks=tasks)


def ordinal(df: DataFrame, group: list[str], order: list[str], time_col: str, out: str,
            block: int = 3_600_000) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group in ``order``.

    ``order`` must start with ``time_col`` (an integral time); rows are cut
    into time blocks, numbered inside each (group, block), and offset by the
    row counts of the group's earlier blocks.
    """
    blk = F.floor(F.col(time_col) / F.lit(block)).cast("long")
    d = df.withColumn("__blk", blk)
    counts = d.groupBy(*group, "__blk").agg(F.count(F.lit(1)).alias("__n"))
    carry = counts.withColumn("__carry", F.coalesce(F.sum("__n").over(
        Window.partitionBy(*group).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inner = Window.partitionBy(*group, "__blk").orderBy(*order)
    return (d.join(carry.drop("__n"), [*group, "__blk"])
            .withColumn(out, (F.row_number().over(inner) + F.col("__carry")).cast("long"))
            .drop("__blk", "__carry"))
