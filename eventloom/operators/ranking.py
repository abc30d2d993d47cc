"""Top-k selection without funnelling a whole group through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed take-ordered: every partition
    keeps its best k and only those are merged.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", fanout: int = 64, spread: list[str] | None = None) -> DataFrame:
    """Top k rows per group with a 1-based rank, in two rounds.

    A group's rows are first ranked inside ``fanout`` sub-groups chosen by a
    hash of ``spread`` columns, keeping k per sub-group; the final ranking then
    sees at most k * fanout rows per group.  The overall top k always survives
    the first round, so the result is exact.
    """
    spread = spread or [c for c in df.columns if c not in group][:1]
    sub = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(fanout))
    first = (df.withColumn("__sub", sub)
             .withColumn("__r", F.row_number().over(Window.partitionBy(*group, "__sub").orderBy(*order)))
             .where(F.col("__r") <= k).drop("__sub", "__r"))
    return (first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
            .where(F.col(rank_col) <= k))
