"""Ordered histories: what came before or after each record of a key, however many records the key has.

A window over a key's records would put a busy key into one task.  Here all records are
range-partitioned by key and order into blocks of about equal size, so a busy key
spreads over many blocks.  Windows run inside the blocks, and what a block's records need
from other blocks is carried over its border.  A key lies in several blocks only if it
crosses a border, so there are never more than two carried rows per block.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.session import stored


class Scan(NamedTuple):
    """What to gather from a key's other records: see ``last_before``, ``next_after`` and ``sum_before``."""

    value: Column
    backwards: bool
    within: Callable        # aggregate over the earlier records of a block, or over the ends of earlier blocks
    end: Callable           # (value, order) -> aggregate that sums up a block
    merge: Callable         # (from the block, from earlier blocks) -> result


def last_before(value: Column) -> Scan:
    """The last ``value`` that is not null among the key's earlier records."""
    return Scan(value, False, lambda c: F.last(c, ignorenulls=True),
                lambda c, order: F.max_by(c, F.when(c.isNotNull(), order)), F.coalesce)


def next_after(value: Column) -> Scan:
    """The first ``value`` that is not null among the key's later records."""
    return Scan(value, True, lambda c: F.last(c, ignorenulls=True),
                lambda c, order: F.min_by(c, F.when(c.isNotNull(), order)), F.coalesce)


def sum_before(value: Column) -> Scan:
    """The sum of ``value`` over the key's earlier records, 0 for the first."""
    return Scan(value, False, F.sum, lambda c, order: F.sum(c),
                lambda own, carried: F.coalesce(own, F.lit(0)) + F.coalesce(carried, F.lit(0)))


class History:
    """The records of ``df`` in ``order`` within each ``key`` (two lists of column names; keys are not null).

    Records that are equal in ``order`` follow each other in any order.
    """

    def __init__(self, df: DataFrame, key: list[str], order: list[str]):
        self.key, self.order = key, order
        # Range partitioning reads its input twice, once for a sample, so the input is written first.
        rows = stored(df, "history")
        self.rows = stored(rows.repartitionByRange(*key, *order).withColumn("__block", F.spark_partition_id()), "history")
        # Keys that cross a border: fewer than there are blocks.
        self.crossing = stored(self.rows.groupBy(*key).agg(F.min("__block").alias("a"), F.max("__block").alias("b"))
                               .where("a < b").select(*key).repartition(1), "history")

    def add(self, **scans: Scan) -> History:
        """Add a column for each scan."""
        rows = self.rows.withColumns({f"__in_{name}": scan.value for name, scan in scans.items()})
        order = F.struct(*self.order)
        ends = rows.join(self.crossing, self.key, "left_semi").groupBy(*self.key, "__block").agg(
            *[scan.end(F.col(f"__in_{name}"), order).alias(f"__end_{name}") for name, scan in scans.items()])

        def over(by: list[str], columns: list[str], scan: Scan):
            direction = F.desc if scan.backwards else F.asc
            return (Window.partitionBy(*by).orderBy(*[direction(c) for c in columns])
                    .rowsBetween(Window.unboundedPreceding, -1))
        carried = ends.select(*self.key, "__block", *[
            scan.within(F.col(f"__end_{name}")).over(over(self.key, ["__block"], scan)).alias(f"__carried_{name}")
            for name, scan in scans.items()]).dropna("all", subset=[f"__carried_{name}" for name in scans])
        own = rows.withColumns({
            f"__own_{name}": scan.within(F.col(f"__in_{name}")).over(over(["__block", *self.key], self.order, scan))
            for name, scan in scans.items()})
        self.rows = own.join(carried, [*self.key, "__block"], "left").select(*self.rows.columns, *[
            scan.merge(F.col(f"__own_{name}"), F.col(f"__carried_{name}")).alias(name) for name, scan in scans.items()])
        return self

    def records(self) -> DataFrame:
        return self.rows.drop("__block")


def as_of(rows: DataFrame, reports: DataFrame, key: str, time: str, ties: list[str], out: str) -> DataFrame:
    """``rows`` with ``out``: the latest of ``reports`` of the same key at or before each row's time, or null.

    Both tables have the columns ``key`` and ``time``; ``out`` is a struct of all columns of the
    report.  Of reports at one time the one with the largest ``ties`` counts.  Both tables are merged
    into one history, so a report that stays valid for years is still one row.  Rows without a key have no report.
    """
    found = F.struct(*reports.columns)
    nothing = [F.lit(None).cast(reports.schema[c].dataType).alias(f"__{c}") for c in ties]
    merged = rows.select(F.col(key).alias("__key"), F.col(time).alias("__time"), F.lit(1).alias("__asks"), *nothing,
                          F.struct(*rows.columns).alias("__row"), F.lit(None).cast(reports.select(found).schema[0].dataType).alias(out))
    merged = merged.unionByName(reports.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__key"), F.col(time).alias("__time"), F.lit(0).alias("__asks"),
        *[F.col(c).alias(f"__{c}") for c in ties], F.lit(None).cast(merged.schema["__row"].dataType).alias("__row"),
        found.alias(out)))
    history = History(merged, ["__key"], ["__time", "__asks", *[f"__{c}" for c in ties]]).add(__latest=last_before(F.col(out)))
    return history.records().where("__asks = 1").select("__row.*", F.col("__latest").alias(out))
