"""Keyed state tables kept up to date batch by batch.

* ``merge_serving``: recommendations folded into (email, trackId) counters;
  a batch is recognised by a fingerprint of its row ids, so one delivered
  twice is merged once.
* ``upsert_latest``: the latest record per key; re-applying records is a
  no-op because the newest row per key wins whatever arrives.
* ``replace_time_range``: rows with ts_ms in [A, B) are recomputed and swapped
  in; everything outside the range is left as it was.

Each update rewrites only the buckets it touches and commits a new version
of a ``VersionedTable``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.sources.versioned import VersionedTable

SERVING_SCHEMA = "email string, trackId string, hits bigint, first_ts_ms bigint, last_ts_ms bigint"
REC_IDS = ["loc_partition", "loc_offset", "wx_partition", "wx_offset", "g_partition", "g_offset"]
HOUR_MS = 3_600_000


def _touched(df: DataFrame, col: str) -> list[int]:
    """Bucket numbers present in a batch: at most the table's bucket count."""
    return sorted(r[0] for r in df.select(col).distinct().collect())


def batch_fingerprint(batch: DataFrame, id_cols: list[str]) -> str:
    """An order-independent fingerprint of a batch's row ids."""
    h1 = F.xxhash64(*id_cols)
    h2 = F.xxhash64(F.lit("x"), *id_cols)
    r = batch.agg(F.count(F.lit(1)), F.sum(h1.cast("decimal(38,0)")), F.sum(h2.cast("decimal(38,0)"))).first()
    return f"{r[0]}-{r[1]}-{r[2]}"


def serving_table(spark: SparkSession, path: str, buckets: int = 64) -> VersionedTable:
    return VersionedTable(spark, path, SERVING_SCHEMA, "bucket", buckets)


def merge_serving(table: VersionedTable, batch: DataFrame, batch_id: str | None = None) -> bool:
    """Fold a batch of recommendation rows into the serving table; False if already merged."""
    batch_id = batch_id or batch_fingerprint(batch, REC_IDS)
    base = table.manifest()
    if batch_id in base["batches"]:
        return False
    bucket = F.pmod(F.xxhash64("email"), F.lit(table.buckets)).cast("long")
    # Rows with equal ids are copies, so whole rows can be compared, which needs no sorting.
    contrib = (batch.select("email", "trackId", "ts_ms", *REC_IDS).distinct().groupBy("email", "trackId")
               .agg(F.count(F.lit(1)).alias("hits"), F.min("ts_ms").alias("first_ts_ms"),
                    F.max("ts_ms").alias("last_ts_ms"))
               .withColumn("bucket", bucket)).cache()
    touched = _touched(contrib, "bucket")
    current = table.read_buckets(touched)
    merged = (current.unionByName(contrib).groupBy("email", "trackId", "bucket")
              .agg(F.sum("hits").alias("hits"), F.min("first_ts_ms").alias("first_ts_ms"),
                   F.max("last_ts_ms").alias("last_ts_ms")))
    table.replace_buckets(merged, touched, batch_id, base)
    contrib.unpersist()
    return True


def latest_table(spark: SparkSession, path: str, schema: str, buckets: int = 64) -> VersionedTable:
    """A table of the latest row per key, bucketed by a hash of the key."""
    return VersionedTable(spark, path, schema, "bucket", buckets)


def upsert_latest(table: VersionedTable, batch: DataFrame, key: str, order: list[str]) -> None:
    """Keep, per ``key``, the row with the largest ``order`` tuple across all batches."""
    bucket = F.pmod(F.xxhash64(key), F.lit(table.buckets)).cast("long")
    rows = batch.withColumn(table.bucket_col, bucket).cache()
    touched = _touched(rows, table.bucket_col)
    cols = [c for c in rows.columns if c not in (key, table.bucket_col)]
    current = table.read_buckets(touched)
    both = current.unionByName(rows.select(*current.columns))
    best = both.groupBy(key, table.bucket_col).agg(
        F.max(F.struct(*order, *[c for c in cols if c not in order])).alias("r"))
    table.replace_buckets(best.select(key, *[F.col(f"r.{c}").alias(c) for c in cols], table.bucket_col), touched)
    rows.unpersist()


def replace_time_range(table: VersionedTable, recomputed: DataFrame, start_ms: int, end_ms: int) -> None:
    """Swap in ``recomputed`` for the rows with start_ms <= ts_ms < end_ms.

    The table is bucketed by event hour; hours overlapping the range are
    rewritten with their rows outside the range kept and the range replaced.
    """
    first, last = start_ms // HOUR_MS, (end_ms - 1) // HOUR_MS
    touched = list(range(first, last + 1)) if end_ms > start_ms else []
    base = table.manifest()
    keep = table.read_buckets(touched).where((F.col("ts_ms") < start_ms) | (F.col("ts_ms") >= end_ms))
    fresh = (recomputed.where((F.col("ts_ms") >= start_ms) & (F.col("ts_ms") < end_ms))
             .withColumn("hour", F.floor(F.col("ts_ms") / HOUR_MS).cast("long")))
    table.replace_buckets(keep.unionByName(fresh.select(*keep.columns)), touched, None, base)


def hour_table(spark: SparkSession, path: str, schema: str) -> VersionedTable:
    """A table bucketed by event hour (``hour`` = ts_ms div one hour)."""
    return VersionedTable(spark, path, schema, "hour")


def load_by_hour(table: VersionedTable, rows: DataFrame) -> None:
    """Initial load of an hour-bucketed table."""
    with_hour = rows.withColumn("hour", F.floor(F.col("ts_ms") / HOUR_MS).cast("long")).cache()
    table.replace_buckets(with_hour, _touched(with_hour, "hour"))
    with_hour.unpersist()
