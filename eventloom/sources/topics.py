"""Topic tables: the record envelope read as batch or stream, and topic sinks.

A topic table is a Parquet folder or file whose rows carry the envelope of
``eventloom.schemas.ENVELOPE``.  Wherever a topic's location is expected, an
address ``kafka://servers/topic`` names a Kafka topic instead; the Kafka
connector must then be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.strict_json import compact_json
from eventloom.schemas import COMMITS, ENVELOPE

# Most that one micro-batch takes from each topic, so that a backlog is worked off in steps.
MAX_BATCH_BYTES = 64 << 30
MAX_BATCH_RECORDS = 100_000_000
EVENT_TIME_HEADER = "event_time_ms"

def table_path(root: str, table: str) -> str:
    """Location of a table inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{table}.parquet"


def topic_path(root: str, topic: str) -> str:
    """Location of a raw topic dump inside a folder of tables."""
    return table_path(root, f"{topic}_raw")


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def kafka_address(path: str) -> tuple[str, str] | None:
    """(servers, topic) of ``kafka://host:port[,host:port...]/topic``, None for a Parquet location."""
    if not path.startswith("kafka://"):
        return None
    servers, _, topic = path[len("kafka://"):].partition("/")
    if not servers or not topic:
        raise ValueError(f"expected kafka://servers/topic, got {path}")
    return servers, topic


def with_event_time(messages: DataFrame) -> DataFrame:
    """Kafka messages in the record envelope.

    A joined record's event time is older than the moment it is sent, and Spark's
    Kafka sink cannot set a message's timestamp, so published records carry it in
    the header ``event_time_ms``; without that header the timestamp counts.
    """
    sent = F.try_element_at(F.filter("headers", lambda h: h["key"] == EVENT_TIME_HEADER), F.lit(-1))["value"]
    event = F.timestamp_millis(sent.cast("string").try_cast("long"))
    return _conform(messages.withColumn("timestamp", F.coalesce(event, "timestamp")), ENVELOPE)


def _kafka(reader, servers: str, topic: str):
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .option("startingOffsets", "earliest").option("includeHeaders", "true"))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic, a Parquet location or a Kafka address, with the record envelope schema."""
    address = kafka_address(path)
    if address:
        return with_event_time(_kafka(spark.read, *address).load())
    return _conform(spark.read.schema(ENVELOPE).parquet(path), ENVELOPE)


def _status(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath) if fs.exists(jpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, if it is missing, in whatever file system the path names."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(jpath)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic from its earliest record.

    A Parquet topic may be a folder of files or a single file; a single file is
    read through its folder with a name filter, since file streams need a folder.
    Each micro-batch takes a bounded part of a backlog: ``max_files_per_trigger``
    files if given, else ``MAX_BATCH_BYTES`` (Kafka: ``MAX_BATCH_RECORDS``).
    """
    address = kafka_address(path)
    if address:
        reader = _kafka(spark.readStream, *address).option("maxOffsetsPerTrigger", str(MAX_BATCH_RECORDS))
        return with_event_time(reader.load())
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    status = _status(spark, path)
    if status is not None and status.isFile():
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return _conform(reader.parquet(path), ENVELOPE)


def topic_rows(table: DataFrame, topic: str, key_col: str, fields) -> DataFrame:
    """Render rows as records of ``topic``: key bytes, compact JSON value, event time from ``ts_ms``."""
    return table.select(F.col(key_col).cast("binary").alias("key"), compact_json(fields).cast("binary").alias("value"),
                        F.lit(topic).alias("topic"), F.timestamp_millis("ts_ms").alias("timestamp"))


def _messages(rows: DataFrame) -> DataFrame:
    header = F.struct(F.lit(EVENT_TIME_HEADER).alias("key"),
                      F.unix_millis("timestamp").cast("string").cast("binary").alias("value"))
    return rows.select("key", "value", F.array(header).alias("headers"))


def write_topic(rows: DataFrame, path: str) -> None:
    """Append records (``topic_rows``) to a Parquet location or a Kafka address."""
    address = kafka_address(path)
    if address:
        (_messages(rows).write.format("kafka").option("kafka.bootstrap.servers", address[0])
         .option("topic", address[1]).save())
    else:
        rows.write.mode("append").parquet(path)


def topic_stream_writer(rows: DataFrame, path: str):
    """Writer that streams records (``topic_rows``) to a Parquet location or a Kafka address."""
    address = kafka_address(path)
    if address:
        return (_messages(rows).writeStream.format("kafka").option("kafka.bootstrap.servers", address[0])
                .option("topic", address[1]))
    return rows.writeStream.format("parquet").option("path", path).outputMode("append")


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Consumer-group commit log."""
    return _conform(spark.read.schema(COMMITS).parquet(path), COMMITS)


def records(df: DataFrame) -> DataFrame:
    """Each record once.

    Rows repeating a (topic,) partition and offset are byte-identical copies
    written by a re-run sink, so dropping duplicate rows keeps exactly one row
    per record id.  Whole-row ``distinct`` plans as a hash aggregate with
    map-side partial de-duplication (binary columns would force a sort-based
    aggregate under ``dropDuplicates``), and its shuffle is hashed on all
    columns, so it is evenly spread whatever the key skew.
    """
    return df.distinct()


def files_per_slice(spark: SparkSession, paths: list[str], slices: int, rows_per_file: int = 1_000_000) -> int:
    """Files that one replay slice of the largest of these topics needs."""
    return max(1, *[-(-read_topic(spark, p).count() // (slices * rows_per_file)) for p in paths])


def write_arrival_slices(spark: SparkSession, path: str, out_dir: str, slices: int, files: int = 1) -> None:
    """Re-lay a topic dump as ``slices`` folders of ``files`` files in arrival order, for replay.

    Within a partition offsets follow arrival, so slice i holds the i-th part
    of every partition's offset range.  A file stream reads files oldest
    first; writing the slices one after another lets a stream with
    ``maxFilesPerTrigger=files`` replay the topic as it arrived, late records
    included.  The topic is read once and split by slice; each slice is then
    read from its own folder and written by ``files`` tasks.  Rows are copied unchanged.
    """
    raw = read_topic(spark, path)
    bounds = raw.groupBy("partition").agg(F.min("offset").alias("__lo"), F.max("offset").alias("__hi"))
    # One row per topic partition: a small table, joined to every record.
    with_bounds = raw.join(F.broadcast(bounds), "partition")
    pos = (F.col("offset") - F.col("__lo")) * F.lit(slices) / (F.col("__hi") - F.col("__lo") + 1)
    split = f"{out_dir}-by-slice"
    with_bounds.select(*raw.columns, F.floor(pos).alias("slice")).write.partitionBy("slice").parquet(split)
    by_slice = spark.read.parquet(split)
    for i in range(slices):
        part = by_slice.where(F.col("slice") == i).select(*raw.columns)
        part.repartition(files).write.parquet(f"{out_dir}/slice-{i:05d}")
