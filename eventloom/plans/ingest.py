"""Decoding the JSON topics under the strict payload rule, and the reports on it.

Each record is decoded once, in the JVM, into typed fields plus ``valid`` and
``reason``.  Records are kept once per (partition, offset); copies written
twice by a re-run sink are identical and are dropped before decoding.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.strict_json import compact_json, decode
from eventloom.functions.text import epoch_ms, place_key, utf8_text
from eventloom.schemas import (JSON_TOPICS, LOCATION_WEATHERS, USER_GENRES, USER_LOCATIONS,
                               USER_WEATHER_TOPIC)
from eventloom.sources.topics import read_topic, records, topic_path


def decode_topic(raw: DataFrame, fields, extra: tuple = ()) -> DataFrame:
    """Envelope rows -> one decoded row per (partition, offset).

    Output: partition, offset, ts_ms, key_bytes, key (text), the fields,
    valid, reason, and any ``extra`` envelope columns asked for.  Copies are
    dropped first, in a shuffle hashed on the record id, so each record is
    parsed once and parsing runs at shuffle parallelism whatever the file
    layout.  Records without an offset (a Parquet topic that a job published)
    have no copies to drop: each counts, equal ones included.
    """
    unnumbered = F.when(F.col("offset").isNull(), F.monotonically_increasing_id())
    base = records(raw.select(unnumbered.alias("__row"), "partition", "offset", epoch_ms("timestamp").alias("ts_ms"),
                              F.col("key").alias("key_bytes"), "value", *[c for c in extra if c != "value"]))
    base = base.withColumn("key", utf8_text("key_bytes"))
    keep = ["partition", "offset", "ts_ms", "key_bytes", "key", *extra]
    return decode(base, fields, keep=keep)


def decoded(spark: SparkSession, root: str, topic: str, extra: tuple = ()) -> DataFrame:
    """Decoded records of one JSON topic read from a folder of topic tables."""
    return decode_topic(read_topic(spark, topic_path(root, topic)), JSON_TOPICS[topic], extra)


def joinable(df: DataFrame) -> DataFrame:
    """Records a stream join can use: a key and a valid payload."""
    return df.where(F.col("key_bytes").isNotNull() & F.col("valid"))


def _ingest(spark: SparkSession, root: str, topic: str) -> DataFrame:
    fields = JSON_TOPICS[topic]
    return decoded(spark, root, topic).select("partition", "offset", "ts_ms", "key", *fields, "valid")


def location_ingest(spark: SparkSession, root: str) -> DataFrame:
    """user_locations decoded into (email, country, city) with a validity flag."""
    return _ingest(spark, root, USER_LOCATIONS)


def weather_ingest(spark: SparkSession, root: str) -> DataFrame:
    """location_weathers decoded into (weatherType, country, city) with a validity flag."""
    return _ingest(spark, root, LOCATION_WEATHERS)


def genre_ingest(spark: SparkSession, root: str) -> DataFrame:
    """user_genres decoded into (email, trackId) plays with a validity flag."""
    return _ingest(spark, root, USER_GENRES)


def user_weather_ingest(spark: SparkSession, root: str) -> DataFrame:
    """user_weather decoded into (email, weatherType), multi-line payloads included."""
    return _ingest(spark, root, USER_WEATHER_TOPIC)


def _all_json_topics(spark: SparkSession, root: str, shape) -> DataFrame:
    """Apply ``shape(decoded_df, topic, fields)`` to each JSON topic and union the results."""
    parts = []
    for topic, fields in JSON_TOPICS.items():
        raw = read_topic(spark, topic_path(root, topic))
        parts.append(shape(decode_topic(raw, fields, extra=("value",)), topic, fields))
    return reduce(lambda a, b: a.unionByName(b), parts)


def quarantine(df: DataFrame, topic: str) -> DataFrame:
    """Invalid records of one decoded topic, with payload text and reason."""
    return (df.where(~F.col("valid"))
            .select(F.lit(topic).alias("topic"), "partition", "offset", "ts_ms", "key",
                    utf8_text("value").alias("payload"), "reason"))


def json_reject_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON-topic record whose payload fails strict decoding, with one reason."""
    return _all_json_topics(spark, root, lambda df, topic, fields: quarantine(df, topic))


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Append quarantined records to a rejects table, partitioned by topic."""
    rejects.write.mode("append").partitionBy("topic").parquet(path)


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined payloads per topic and reason, with their share of the topic."""
    outcomes = _all_json_topics(
        spark, root, lambda df, topic, fields: df.select(F.lit(topic).alias("topic"), "reason"))
    counts = outcomes.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("topic").agg(F.sum("records").alias("total"))
    return (counts.where(F.col("reason").isNotNull()).join(totals, "topic")
            .select("topic", "reason", "records",
                    (F.col("records") / F.col("total")).cast("double").alias("share")))


def rejects_trend(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined payloads per topic, reason and event-time hour, to see when a producer went bad."""
    rejects = json_reject_quarantine(spark, root)
    return (rejects.groupBy("topic", "reason", F.date_trunc("hour", F.timestamp_millis("ts_ms")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records")))


def json_export(spark: SparkSession, root: str) -> DataFrame:
    """Valid records of the four JSON topics rendered back to compact JSON."""
    return _all_json_topics(spark, root, lambda df, topic, fields: df.where("valid").select(
        F.lit(topic).alias("topic"), "partition", "offset", compact_json(fields).alias("value")))


def noncanonical_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Valid payloads whose bytes differ from their compact rendering."""
    def shape(df, topic, fields):
        canon = compact_json(fields)
        return (df.where(F.col("valid") & (F.col("value") != canon.cast("binary")))
                .select(F.lit(topic).alias("topic"), "partition", "offset",
                        utf8_text("value").alias("raw"), canon.alias("canonical")))
    return _all_json_topics(spark, root, shape)


def unjoinable_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per JSON topic: records, null keys, bad payloads, joinable records, null fields."""
    def shape(df, topic, fields):
        any_null = reduce(lambda a, b: a | b, [F.col(f).isNull() for f in fields])
        return df.select(F.lit(topic).alias("topic"),
                         F.col("key_bytes").isNull().alias("null_key"),
                         "valid", any_null.alias("any_null"))
    flags = _all_json_topics(spark, root, shape)
    has_key = ~F.col("null_key")
    return flags.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("null_key")).alias("null_key"),
        F.count_if(has_key & ~F.col("valid")).alias("bad_value"),
        F.count_if(has_key & F.col("valid")).alias("joinable"),
        F.count_if(has_key & F.col("valid") & F.col("any_null")).alias("null_field"))


def implied_key(topic: str):
    """The key a payload implies: country;city for place topics, email otherwise."""
    if topic in (USER_LOCATIONS, LOCATION_WEATHERS):
        return place_key(F.col("country"), F.col("city"))
    return F.col("email")


def key_payload_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Valid keyed records whose key bytes differ from the key their payload implies."""
    def shape(df, topic, fields):
        implied = implied_key(topic)
        return (df.where(F.col("valid") & F.col("key_bytes").isNotNull())
                .where(implied.isNull() | (F.col("key_bytes") != implied.cast("binary")))
                .select(F.lit(topic).alias("topic"), "partition", "offset", "key",
                        implied.alias("implied_key")))
    return _all_json_topics(spark, root, shape)
