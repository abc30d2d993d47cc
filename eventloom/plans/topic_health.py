"""Inventory and health reports over raw topic dumps: duplicates, offsets,
event-time disorder, keys and volumes.

All five topic tables share the record envelope, so the reports read their
union.  A record is identified by (topic, partition, offset); rows repeating
that id are copies from a re-run sink and count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import epoch_ms, utf8_text
from eventloom.operators.ranking import top_k_per_group
from eventloom.operators.scans import neighbour_max, prior_max
from eventloom.schemas import ALL_TOPICS, DEFAULT_DELAY_MS
from eventloom.sources.topics import read_topic, records, topic_path

TOPIC_ID = ["topic", "partition", "offset"]
ROWS_PER_TASK = 500_000


def all_topics(spark: SparkSession, root: str, topics=ALL_TOPICS) -> DataFrame:
    """Raw rows of several topic tables, copies included."""
    return reduce(lambda a, b: a.unionByName(b), [read_topic(spark, topic_path(root, t)) for t in topics])


def tasks_for(spark: SparkSession, root: str, topics=ALL_TOPICS) -> int:
    """Number of tasks that gives each about ``ROWS_PER_TASK`` rows of these topics, by the counts in their file footers.

    Ids and times shrink to a few bytes a row in a shuffle.  Partitions that are sized by those bytes get so many
    rows that a task's memory grows with the topics.
    """
    return max(spark.sparkContext.defaultParallelism, -(-all_topics(spark, root, topics).count() // ROWS_PER_TASK))


def topic_records(spark: SparkSession, root: str, topics=ALL_TOPICS, columns=None, tasks: int | None = None) -> DataFrame:
    """Each record of several topic tables once, with the record id and ``columns``, in ``tasks`` tasks if given.

    Copies are identical, so de-duplicating the projection keeps one row per
    record and the scan reads only the columns asked for.
    """
    raw = all_topics(spark, root, topics)
    if columns is not None:
        raw = raw.select(*TOPIC_ID, *columns)
    return records(raw.repartition(tasks, *TOPIC_ID) if tasks else raw)


def topic_record_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record once, envelope unchanged."""
    return topic_records(spark, root)


TOPIC_RECORD_DEDUP_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", timestamp, timestampType FROM (
  SELECT * FROM songs_raw UNION ALL SELECT * FROM user_locations_raw UNION ALL
  SELECT * FROM location_weathers_raw UNION ALL SELECT * FROM user_genres_raw UNION ALL
  SELECT * FROM user_weather_raw)
"""


def write_deduplicated(spark: SparkSession, root: str, out_root: str) -> None:
    """Write one clean table per topic; re-running over the same input rewrites the same rows."""
    for t in ALL_TOPICS:
        records(read_topic(spark, topic_path(root, t))).write.mode("overwrite").parquet(topic_path(out_root, t))


def partition_offset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, records, raw rows, repeats and time range."""
    per_record = all_topics(spark, root).groupBy(*TOPIC_ID).agg(
        F.count(F.lit(1)).alias("copies"), F.max(epoch_ms("timestamp")).alias("ts_ms"))
    out = per_record.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"), F.sum("copies").alias("rows"),
        F.min("ts_ms").alias("min_ts_ms"), F.max("ts_ms").alias("max_ts_ms"))
    return out.select("topic", "partition", "min_offset", "max_offset", "records", "rows",
                      (F.col("rows") - F.col("records")).alias("repeated_rows"), "min_ts_ms", "max_ts_ms")


PARTITION_OFFSET_SUMMARY_SQL = """
WITH t AS (
  SELECT topic, partition, "offset", timestamp FROM songs_raw UNION ALL
  SELECT topic, partition, "offset", timestamp FROM user_locations_raw UNION ALL
  SELECT topic, partition, "offset", timestamp FROM location_weathers_raw UNION ALL
  SELECT topic, partition, "offset", timestamp FROM user_genres_raw UNION ALL
  SELECT topic, partition, "offset", timestamp FROM user_weather_raw)
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records, count(*) AS rows,
       count(*) - count(DISTINCT "offset") AS repeated_rows,
       min(epoch_ms(timestamp)) AS min_ts_ms, max(epoch_ms(timestamp)) AS max_ts_ms
FROM t GROUP BY topic, partition
"""


def offset_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Holes between consecutive present offsets of each partition."""
    ids = topic_records(spark, root, columns=[])
    prev = prior_max(ids, ["topic", "partition"], "offset", "offset", "after_offset")
    return (prev.where(F.col("offset") - F.col("after_offset") > 1)
            .select("topic", "partition", "after_offset", F.col("offset").alias("next_offset"),
                    (F.col("offset") - F.col("after_offset") - 1).alias("missing")))


OFFSET_GAP_REPORT_SQL = """
WITH t AS (
  SELECT DISTINCT topic, partition, "offset" FROM (
    SELECT topic, partition, "offset" FROM songs_raw UNION ALL
    SELECT topic, partition, "offset" FROM user_locations_raw UNION ALL
    SELECT topic, partition, "offset" FROM location_weathers_raw UNION ALL
    SELECT topic, partition, "offset" FROM user_genres_raw UNION ALL
    SELECT topic, partition, "offset" FROM user_weather_raw)),
w AS (SELECT topic, partition, "offset",
             lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM t)
SELECT topic, partition, prev AS after_offset, "offset" AS next_offset, "offset" - prev - 1 AS missing
FROM w WHERE "offset" - prev > 1
"""


def with_lag(spark: SparkSession, root: str) -> DataFrame:
    """Records with ts_ms and prior_max_ms: the newest timestamp at a smaller offset."""
    tasks = tasks_for(spark, root)
    recs = topic_records(spark, root, columns=[epoch_ms("timestamp").alias("ts_ms")], tasks=tasks)
    return prior_max(recs, ["topic", "partition"], "offset", "ts_ms", "prior_max_ms", tasks=tasks)


def late_record_report(spark: SparkSession, root: str, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Records more than ``delay_ms`` behind the newest earlier record of their partition."""
    lagged = with_lag(spark, root)
    return (lagged.where(F.col("ts_ms") < F.col("prior_max_ms") - delay_ms)
            .select(*TOPIC_ID, "ts_ms", "prior_max_ms", (F.col("prior_max_ms") - F.col("ts_ms")).alias("lag_ms")))


_LAG_SQL = """
WITH t AS (
  SELECT DISTINCT topic, partition, "offset", epoch_ms(timestamp) AS ts_ms FROM (
    SELECT topic, partition, "offset", timestamp FROM songs_raw UNION ALL
    SELECT topic, partition, "offset", timestamp FROM user_locations_raw UNION ALL
    SELECT topic, partition, "offset", timestamp FROM location_weathers_raw UNION ALL
    SELECT topic, partition, "offset", timestamp FROM user_genres_raw UNION ALL
    SELECT topic, partition, "offset", timestamp FROM user_weather_raw)),
w AS (SELECT *, max(ts_ms) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ms,
                max(ts_ms) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_max_ms
      FROM t)
"""

LATE_RECORD_REPORT_SQL = _LAG_SQL + """
SELECT topic, partition, "offset", ts_ms, prior_max_ms, prior_max_ms - ts_ms AS lag_ms
FROM w WHERE ts_ms < prior_max_ms - 86400000
"""


def lateness_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: records, backward steps, largest lag, day-late and far-ahead records."""
    tasks = tasks_for(spark, root)
    recs = topic_records(spark, root, columns=[epoch_ms("timestamp").alias("ts_ms")], tasks=tasks)
    both = neighbour_max(recs, ["topic", "partition"], "offset", "ts_ms", before="prior_max_ms", after="later_max_ms",
                         tasks=tasks)
    lag = F.col("prior_max_ms") - F.col("ts_ms")
    return both.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lag > 0).alias("out_of_order"),
        F.coalesce(F.max(F.when(lag > 0, lag)), F.lit(0)).cast("long").alias("max_lag_ms"),
        F.count_if(lag > DEFAULT_DELAY_MS).alias("late_1d"),
        F.count_if(F.col("ts_ms") - F.col("later_max_ms") > 3_600_000).alias("ahead"))


LATENESS_SUMMARY_SQL = _LAG_SQL + """
SELECT topic, partition, count(*) AS records,
       count(*) FILTER (WHERE ts_ms < prior_max_ms) AS out_of_order,
       coalesce(max(prior_max_ms - ts_ms) FILTER (WHERE ts_ms < prior_max_ms), 0) AS max_lag_ms,
       count(*) FILTER (WHERE prior_max_ms - ts_ms > 86400000) AS late_1d,
       count(*) FILTER (WHERE ts_ms - later_max_ms > 3600000) AS ahead
FROM w GROUP BY topic, partition
"""


def retry_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Records sent more than once: same partition, key, payload and timestamp, new offsets."""
    recs = topic_records(spark, root)
    groups = recs.groupBy("topic", "partition", "key", "value", "timestamp").agg(
        F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"))
    return (groups.where(F.col("copies") > 1)
            .select("topic", "partition", "first_offset", "copies", utf8_text("key").alias("key"),
                    epoch_ms("timestamp").alias("ts_ms")))


def hot_key_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per topic, the k most frequent keys (exact bytes) with their share of all records."""
    recs = topic_records(spark, root, columns=["key"])
    counts = recs.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("topic").agg(F.sum("records").alias("total"))
    top = top_k_per_group(counts.where(F.col("key").isNotNull()), ["topic"],
                          [F.desc("records"), F.asc("key")], k, spread=["key"])
    return (top.join(totals, "topic")
            .select("topic", "rank", utf8_text("key").alias("key"), "records",
                    (F.col("records") / F.col("total")).cast("double").alias("share")))


def hourly_topic_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and event-time hour: records, distinct keys and null payloads."""
    recs = topic_records(spark, root, columns=[
        F.date_trunc("hour", "timestamp").alias("hour_start"), "key", F.col("value").isNull().alias("null_value")],
        tasks=tasks_for(spark, root))
    per_key = recs.groupBy("topic", "hour_start", "key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("null_value").alias("nulls"))
    return per_key.groupBy("topic", "hour_start").agg(
        F.sum("n").alias("records"), F.count("key").alias("distinct_keys"),
        F.sum("nulls").alias("null_values"))


HOURLY_TOPIC_VOLUME_SQL = """
WITH t AS (
  SELECT DISTINCT topic, partition, "offset", key, value IS NULL AS null_value,
         date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS hour_start FROM (
    SELECT * FROM songs_raw UNION ALL SELECT * FROM user_locations_raw UNION ALL
    SELECT * FROM location_weathers_raw UNION ALL SELECT * FROM user_genres_raw UNION ALL
    SELECT * FROM user_weather_raw))
SELECT topic, hour_start, count(*) AS records, count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (WHERE null_value) AS null_values
FROM t GROUP BY topic, hour_start
"""


def long_payload_report(spark: SparkSession, root: str, limit_bytes: int = 1024) -> DataFrame:
    """Records whose payload is longer than ``limit_bytes``.

    The size test runs before de-duplication and the payload itself is dropped
    there, so only the few long records' ids and keys cross the shuffle.
    """
    size = F.octet_length("value")
    raw = all_topics(spark, root).where(size > limit_bytes)
    return records(raw.select(*TOPIC_ID, size.alias("value_bytes"), utf8_text("key").alias("key")))


def compacted_view(topic_df: DataFrame) -> DataFrame:
    """Log compaction: per (partition, key bytes) the record with the largest offset,
    dropped when its payload is null."""
    latest = (topic_df.where(F.col("key").isNotNull())
              .groupBy("partition", "key")
              .agg(F.max(F.struct("offset", "value", "timestamp")).alias("r")))
    return (latest.where(F.col("r.value").isNotNull())
            .select("partition", utf8_text("key").alias("key"), F.col("r.offset").alias("offset"),
                    utf8_text("r.value").alias("value"), epoch_ms("r.timestamp").alias("ts_ms")))


def compacted_topic_view(spark: SparkSession, root: str, topic: str = "user_genres") -> DataFrame:
    """The log-compacted state of a keyed topic (default user_genres)."""
    return compacted_view(read_topic(spark, topic_path(root, topic)))
