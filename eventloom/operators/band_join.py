"""Equi-join on a key within an event-time band.

A pair (l, r) matches when the keys are equal and |l.ts - r.ts| <= width.  A
plain join would compare every pair inside a key, which is quadratic for a hot
key, so a time bucket joins the equality key: each left row sits in bucket
floor(t / B) and each right row is copied into every bucket its band
[t - width, t + width] touches.  A matching pair meets in exactly one bucket,
so nothing needs de-duplication, and the exact band test stays as a filter.

Keys can still be hot inside one bucket.  ``hot_key_salts`` finds keys whose
row count on either side exceeds ``rows_per_task``; there can be at most
(left rows + right rows) / rows_per_task of them, so that small table is
broadcast.  Cheap upper-bound counts (raw record keys) are enough.  For such a key the larger side is split over S salts by a hash of
its row id and the other side is copied to all S salts.  Semi and anti joins
always split the left side, so each left row is still tested once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 4_000_000


def _bucket(ts: Column, bucket_ms: int) -> Column:
    return F.floor(ts / F.lit(bucket_ms)).cast("long")


def key_counts(df: DataFrame, key: str = "key") -> DataFrame:
    """(key, n) row counts; on a raw topic this reads only the key column."""
    return df.groupBy(F.col(key).alias("__hk")).agg(F.count(F.lit(1)).alias("n"))


def busiest_bucket(df: DataFrame, bucket_ms: int, key: str = "key", time: str = "timestamp") -> DataFrame:
    """(key, n): the most rows that a key has in one time bucket, which is what one task of a bucketed join gets."""
    per_bucket = df.groupBy(F.col(key).alias("__hk"), _bucket(F.unix_millis(time), bucket_ms).alias("b")).agg(
        F.count(F.lit(1)).alias("n"))
    return per_bucket.groupBy("__hk").agg(F.max("n").alias("n"))


def hot_key_salts(left_counts: DataFrame | None, right_counts: DataFrame | None,
                  rows_per_task: int = DEFAULT_ROWS_PER_TASK, split_left_only: bool = False) -> DataFrame:
    """(key, salts, split_left) for keys with more than ``rows_per_task`` rows on a side.

    Counts are (__hk, n) frames such as ``key_counts`` of the raw topics: an
    upper bound on the rows that reach the join, which is all salting needs,
    at the price of a key-only scan.  A side without counts counts as zero.
    The result has at most (left rows + right rows) / rows_per_task rows, which
    bounds its broadcast.
    """
    if left_counts is None and right_counts is None:
        raise ValueError("need counts for at least one side")
    lc = left_counts.withColumnRenamed("n", "__lc") if left_counts is not None else None
    rc = right_counts.withColumnRenamed("n", "__rc") if right_counts is not None else None
    if lc is None:
        both = rc.withColumn("__lc", F.lit(0).cast("long"))
    elif rc is None:
        both = lc.withColumn("__rc", F.lit(0).cast("long"))
    else:
        both = lc.join(rc, "__hk", "full_outer").na.fill(0, ["__lc", "__rc"])
    big = F.greatest("__lc", "__rc")
    split_left = F.lit(True) if split_left_only else (F.col("__lc") >= F.col("__rc"))
    salts = F.ceil((F.when(split_left, F.col("__lc")).otherwise(F.col("__rc"))) / F.lit(rows_per_task))
    return (both.where(big > rows_per_task)
            .select(F.col("__hk"), F.greatest(salts, F.lit(1)).cast("int").alias("__salts"),
                    split_left.alias("__split_left")))


def _salted(df: DataFrame, key: str, hot: DataFrame, id_cols, is_left: bool) -> DataFrame:
    joined = df.join(F.broadcast(hot), F.col(key) == F.col("__hk"), "left")
    splits_here = F.col("__split_left") if is_left else ~F.col("__split_left")
    row_hash = F.pmod(F.xxhash64(*[F.col(c) for c in id_cols]), F.col("__salts"))
    salt = (F.when(F.col("__hk").isNull(), F.array(F.lit(0)))
            .when(splits_here, F.array(row_hash.cast("int")))
            .otherwise(F.sequence(F.lit(0), F.col("__salts") - 1)))
    return joined.withColumn("__salt", F.explode(salt)).drop("__hk", "__salts", "__split_left")


def band_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              left_ts: str, right_ts: str, width_ms: int, how: str = "inner",
              bucket_ms: int | None = None, left_id=None, right_id=None,
              hot: DataFrame | None = None) -> DataFrame:
    """Join rows with equal keys whose times (epoch ms) lie within ``width_ms``.

    ``how`` is inner, left_semi or left_anti.  Column names of the two sides
    must not overlap.  ``hot`` comes from ``hot_key_salts``; without it skew
    inside a (key, bucket) is left to adaptive execution's skew-join split.
    ``left_id``/``right_id`` name columns that identify a row, used to spread
    a hot key's rows over salts.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    b = bucket_ms or 2 * width_ms
    lb = left.withColumn("__bucket", _bucket(F.col(left_ts), b))
    rb = right.withColumn("__rbucket", F.explode(F.sequence(
        _bucket(F.col(right_ts) - width_ms, b), _bucket(F.col(right_ts) + width_ms, b))))
    cond = [F.col(left_key) == F.col(right_key), F.col("__bucket") == F.col("__rbucket")]
    if hot is not None:
        lb = _salted(lb, left_key, hot, left_id or [left_ts], True)
        rb = _salted(rb, right_key, hot, right_id or [right_ts], False).withColumnRenamed("__salt", "__rsalt")
        cond.append(F.col("__salt") == F.col("__rsalt"))
    cond.append(F.abs(F.col(left_ts) - F.col(right_ts)) <= width_ms)
    out = lb.join(rb, cond, how)
    return out.drop("__bucket", "__rbucket", "__salt", "__rsalt")
