"""Consumer groups: positions, lag, commit anomalies and a resumable reader.

Commits are (group, topic, partition, committed_offset, commit_time).  A
group's position in a partition is its latest commit: the largest commit_time,
ties broken by the larger offset.  Partition ends come from the topic tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions.text import epoch_ms, utf8_text
from eventloom.plans.topic_health import all_topics
from eventloom.sources.topics import read_commits, read_topic, records, table_path, topic_path

COMMITS_TABLE = "consumer_commits"


def partition_bounds(topics_df: DataFrame) -> DataFrame:
    """(topic, partition, earliest, end): smallest offset and largest offset plus one."""
    return topics_df.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("end"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest commit per (group_id, topic, partition)."""
    last = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("c"))
    return last.select("group_id", "topic", "partition",
                       F.col("c.committed_offset").alias("committed_offset"),
                       epoch_ms("c.commit_time").alias("commit_ts_ms"))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each group's latest commit lies behind the partition's end."""
    commits = read_commits(spark, table_path(root, COMMITS_TABLE))
    bounds = partition_bounds(all_topics(spark, root))
    out = latest_commits(commits).join(bounds, ["topic", "partition"], "left")
    return out.select("group_id", "topic", "partition", "committed_offset", "commit_ts_ms",
                      F.col("end").alias("end_offset"),
                      (F.col("end") - F.col("committed_offset")).alias("lag"))


_BOUNDS_SQL = """
WITH t AS (
  SELECT topic, partition, "offset" FROM songs_raw UNION ALL
  SELECT topic, partition, "offset" FROM user_locations_raw UNION ALL
  SELECT topic, partition, "offset" FROM location_weathers_raw UNION ALL
  SELECT topic, partition, "offset" FROM user_genres_raw UNION ALL
  SELECT topic, partition, "offset" FROM user_weather_raw),
b AS (SELECT topic, partition, min("offset") AS earliest, max("offset") + 1 AS "end" FROM t
      GROUP BY topic, partition),
c AS (SELECT group_id, topic, partition,
             arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
             epoch_ms(max(commit_time)) AS commit_ts_ms
      FROM consumer_commits GROUP BY group_id, topic, partition)
"""

CONSUMER_LAG_SQL = _BOUNDS_SQL + """
SELECT c.group_id, c.topic, c.partition, c.committed_offset, c.commit_ts_ms,
       b."end" AS end_offset, b."end" - c.committed_offset AS lag
FROM c LEFT JOIN b USING (topic, partition)
"""


def commit_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Commits that point past the end, below the earliest record, or rewind."""
    commits = read_commits(spark, table_path(root, COMMITS_TABLE)).distinct()
    bounds = partition_bounds(all_topics(spark, root))
    w = Window.partitionBy("group_id", "topic", "partition").orderBy("commit_time", "committed_offset")
    seq = commits.withColumn("prev", F.lag("committed_offset").over(w))
    off = F.col("committed_offset")
    kind = (F.when(off > F.col("end"), "past_end")
            .when(off < F.col("earliest"), "below_earliest")
            .when(off < F.col("prev"), "rewind"))
    return (seq.join(bounds, ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", epoch_ms("commit_time").alias("commit_ts_ms"),
                    "committed_offset", kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


COMMIT_ANOMALIES_SQL = _BOUNDS_SQL + """
, s AS (SELECT DISTINCT * FROM consumer_commits),
q AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition
                                           ORDER BY commit_time, committed_offset) AS prev FROM s)
SELECT * FROM (
  SELECT q.group_id, q.topic, q.partition, epoch_ms(q.commit_time) AS commit_ts_ms, q.committed_offset,
         CASE WHEN q.committed_offset > b."end" THEN 'past_end'
              WHEN q.committed_offset < b.earliest THEN 'below_earliest'
              WHEN q.committed_offset < q.prev THEN 'rewind' END AS kind
  FROM q LEFT JOIN b USING (topic, partition))
WHERE kind IS NOT NULL
"""


def start_positions(commits: DataFrame, bounds: DataFrame, groups: list[str]) -> DataFrame:
    """Where a restarted reader of each group begins in each partition.

    The latest commit is used when it lies within [earliest, end]; otherwise
    the reader starts at the earliest record present.  ``groups`` is the list of
    consumer group names, each paired with every partition in ``bounds``.
    """
    last = latest_commits(commits.where(F.col("group_id").isin(groups)))
    grid = bounds.withColumn("group_id", F.explode(F.array(*[F.lit(g) for g in groups])))
    joined = grid.join(last.drop("commit_ts_ms"), ["group_id", "topic", "partition"], "left")
    use = (F.col("committed_offset").isNotNull() & (F.col("committed_offset") >= F.col("earliest"))
           & (F.col("committed_offset") <= F.col("end")))
    return joined.select("group_id", "topic", "partition",
                         F.when(use, F.col("committed_offset")).otherwise(F.col("earliest")).alias("start_offset"),
                         use.alias("from_commit"))


def group_names(commits: DataFrame) -> list[str]:
    """Distinct consumer group names: deployment metadata, a handful of strings."""
    return sorted(r[0] for r in commits.select("group_id").distinct().collect())


def resume_positions(spark: SparkSession, root: str) -> DataFrame:
    """For each group and partition: the start offset of a restarted reader and records awaiting it."""
    commits = read_commits(spark, table_path(root, COMMITS_TABLE))
    ids = records(all_topics(spark, root).select("topic", "partition", "offset"))
    bounds = partition_bounds(ids)
    starts = start_positions(commits, bounds, group_names(commits))
    pending = (ids.join(starts.select("group_id", "topic", "partition", "start_offset"), ["topic", "partition"])
               .where(F.col("offset") >= F.col("start_offset"))
               .groupBy("group_id", "topic", "partition").agg(F.count(F.lit(1)).alias("pending")))
    return (starts.join(pending, ["group_id", "topic", "partition"], "left").na.fill(0, ["pending"])
            .select("group_id", "topic", "partition", "start_offset", "pending", "from_commit"))


RESUME_POSITIONS_SQL = _BOUNDS_SQL + """
, g AS (SELECT DISTINCT group_id FROM consumer_commits),
s AS (SELECT g.group_id, b.topic, b.partition,
             CASE WHEN c.committed_offset BETWEEN b.earliest AND b."end" THEN c.committed_offset
                  ELSE b.earliest END AS start_offset,
             coalesce(c.committed_offset BETWEEN b.earliest AND b."end", false) AS from_commit
      FROM g CROSS JOIN b LEFT JOIN c ON c.group_id = g.group_id AND c.topic = b.topic
                                     AND c.partition = b.partition),
d AS (SELECT DISTINCT topic, partition, "offset" FROM t)
SELECT s.group_id, s.topic, s.partition, s.start_offset,
       (SELECT count(*) FROM d WHERE d.topic = s.topic AND d.partition = s.partition
                                AND d."offset" >= s.start_offset) AS pending,
       s.from_commit
FROM s
"""


def read_from_commits(topic_df: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records of one topic at or after the group's start position in each partition."""
    recs = records(topic_df)
    starts = start_positions(commits, partition_bounds(recs), [group])
    return (recs.join(starts.select("topic", "partition", "start_offset"), ["topic", "partition"])
            .where(F.col("offset") >= F.col("start_offset"))
            .select("partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value"),
                    epoch_ms("timestamp").alias("ts_ms"), "topic"))


def topic_console_reader(spark: SparkSession, root: str, group: str = "console-readers",
                         topic: str = "user_genres") -> DataFrame:
    """A consumer-group read of one topic from the group's last commit."""
    commits = read_commits(spark, table_path(root, COMMITS_TABLE))
    out = read_from_commits(read_topic(spark, topic_path(root, topic)), commits, group)
    return out.drop("topic")


def positions_to_commit(read: DataFrame, group: str) -> DataFrame:
    """Commit rows for what a read returned: per partition, largest offset plus one."""
    return (read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
            .select(F.lit(group).alias("group_id"), "topic", "partition", "committed_offset",
                    F.current_timestamp().alias("commit_time"), F.lit(None).cast("string").alias("metadata")))


def run_console_reader(spark: SparkSession, topic_table: str, commits_table: str, group: str,
                       out_path: str) -> int:
    """Read one topic from the group's commits, write the records, then append new commits.

    The commit rows are computed from the records actually written, and go in
    only after them, so a failed run is read again from the same positions.
    ``commits_table`` must be a table folder, since commits are appended to it.
    Returns the number of records read.
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(commits_table)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        raise ValueError(f"{commits_table} is a single file; commits are appended to a table folder")
    commits = read_commits(spark, commits_table)
    read = read_from_commits(read_topic(spark, topic_table), commits, group)
    run_dir = f"{out_path}/run_id={uuid.uuid4().hex}"
    read.write.parquet(run_dir)
    written = spark.read.parquet(run_dir)
    n = written.count()
    if n:
        positions_to_commit(written, group).write.mode("append").parquet(commits_table)
    return n
