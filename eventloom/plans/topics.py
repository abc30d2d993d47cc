"""Topic-level jobs: scanning, publishing and consumer-style incremental reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.strict_json import compact_json
from eventloom.functions.text import place_key, utf8_text
from eventloom.plans.consumers import run_console_reader
from eventloom.plans.ingest import decoded
from eventloom.plans.users import location_republish
from eventloom.schemas import JSON_TOPICS, LOCATION_WEATHERS, SONGS, USER_GENRES, USER_LOCATIONS, USER_WEATHER_TOPIC
from eventloom.session import new_work_dir, stored
from eventloom.sources.topics import read_topic, records, table_path, topic_path, write_topic


def topic_scan(spark: SparkSession, root: str, topics=(USER_GENRES, USER_WEATHER_TOPIC)) -> DataFrame:
    """Key, decoded value, partition and offset of every record of the given topics."""
    parts = [records(read_topic(spark, topic_path(root, t))).select(
        F.lit(t).alias("topic"), utf8_text("key").alias("key"), utf8_text("value").alias("value"),
        "partition", "offset") for t in topics]
    return reduce(lambda a, b: a.unionByName(b), parts)


def json_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the four JSON topics: fields as a name->text map, plus validity."""
    parts = []
    for topic, fields in JSON_TOPICS.items():
        d = decoded(spark, root, topic)
        value = F.when(F.col("valid"), F.map_from_arrays(F.array(*[F.lit(f) for f in fields]),
                                                         F.array(*[F.col(f) for f in fields])))
        parts.append(d.select(F.lit(topic).alias("topic"), "partition", "offset", "ts_ms", "key",
                              value.alias("value"), "valid", "reason"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def publish(rows: DataFrame, path: str, topic: str) -> None:
    """Append (key text, value text, ts_ms) rows to a topic as bytes with event time."""
    write_topic(rows.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                            F.lit(topic).alias("topic"), F.timestamp_millis("ts_ms").alias("timestamp")), path)


PUBLISHED = ["partition", "offset", "key", "value", "ts_ms"]


def publishable(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """(partition, offset, key, value, ts_ms) rows of each input topic a producer fills, with the source record's ids.

    Locations and weather reports are keyed by their place, plays by their
    listener; song lines have no key.  Only valid payloads are published, and
    all song lines that are not null.
    """
    def by(key, topic):
        fields = JSON_TOPICS[topic]
        rows = decoded(spark, root, topic).where("valid").drop("key")
        return rows.select("partition", "offset", key.alias("key"), compact_json(fields).alias("value"), "ts_ms")
    songs = records(read_topic(spark, topic_path(root, SONGS)).where(F.col("value").isNotNull()))
    place = place_key(F.col("country"), F.col("city"))
    return {
        USER_LOCATIONS: location_republish(spark, root).select(*PUBLISHED),
        LOCATION_WEATHERS: by(place, LOCATION_WEATHERS),
        USER_GENRES: by(F.col("email"), USER_GENRES),
        SONGS: songs.select("partition", "offset", F.lit(None).cast("string").alias("key"),
                            utf8_text("value").alias("value"), F.unix_millis("timestamp").alias("ts_ms")),
    }


def table_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish locations, weather reports, plays and song lines as topics and read them back."""
    out = new_work_dir(spark, "table_publish")
    names = {USER_LOCATIONS: "user_locations_by_place", LOCATION_WEATHERS: "location_weathers_by_place",
             USER_GENRES: "user_genres_by_listener", SONGS: "song_lines"}
    for topic, rows in publishable(spark, root).items():
        publish(rows, f"{out}/{names[topic]}", names[topic])
    return spark.read.parquet(f"{out}/*")


def publish_inputs(spark: SparkSession, root: str, out: str, topics=(SONGS, LOCATION_WEATHERS, USER_GENRES)) -> DataFrame:
    """Publish the given topics below ``out``, where the streaming jobs read them; returns each record with its source ids.

    The records are written as one table first, so that what is published and what is returned agree.
    """
    sources = publishable(spark, root)
    rows = stored(reduce(lambda a, b: a.unionByName(b), [sources[t].withColumn("topic", F.lit(t)) for t in topics]),
                  "published_inputs")
    for topic in topics:
        publish(rows.where(F.col("topic") == topic), f"{out}/{topic}", topic)
    return rows.select("topic", *PUBLISHED)


def input_topics_publish(spark: SparkSession, root: str) -> DataFrame:
    """Song lines, weather reports and plays published to their topics, keyed as their producers key them."""
    return publish_inputs(spark, root, new_work_dir(spark, "input_topics"))


def topic_incremental_read(spark: SparkSession, root: str, group: str = "console-readers",
                           topic: str = USER_GENRES) -> DataFrame:
    """Read a topic from a group's commits, commit the new positions, and read again.

    Returns what the first read wrote; the second read finds nothing new and
    writes nothing.  The commit log is a copy, so the source stays unchanged.
    """
    work = new_work_dir(spark, "topic_incremental_read")
    commits = f"{work}/commits"
    spark.read.parquet(table_path(root, "consumer_commits")).write.parquet(commits)
    run_console_reader(spark, topic_path(root, topic), commits, group, f"{work}/out")
    run_console_reader(spark, topic_path(root, topic), commits, group, f"{work}/out")
    return spark.read.parquet(f"{work}/out").drop("run_id")
