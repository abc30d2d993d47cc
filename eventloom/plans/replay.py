"""Quarantined records whose meaning is clear, repaired and run through the flagship again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.loose_json import repaired
from eventloom.plans.ingest import decode_topic
from eventloom.plans.recommend import CHAIN_COLUMNS, recommend_from_pairs, stored_user_weather
from eventloom.schemas import ENVELOPE, JSON_TOPICS, LOCATION_WEATHERS, USER_GENRES, USER_LOCATIONS
from eventloom.session import new_work_dir, stored
from eventloom.sources.topics import read_topic, topic_path

# Topics of the flagship, and the prefix of their record ids in its rows.
SIDES = {USER_LOCATIONS: "loc", LOCATION_WEATHERS: "wx", USER_GENRES: "g"}


def repair_quarantined(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the repaired records of each flagship topic below ``out``; returns (topic, reason, repaired, rejected) counts.

    Repaired records keep their key, time, partition and offset.
    """
    parts = []
    for topic in SIDES:
        fields = JSON_TOPICS[topic]
        bad = decode_topic(read_topic(spark, topic_path(root, topic)), fields,
                           ("value", "topic", "timestamp", "timestampType")).where(~F.col("valid"))
        text = F.when(F.col("reason") != "bad_utf8", F.col("value").cast("string"))
        parts.append(bad.withColumn("key", F.col("key_bytes")).withColumn("value", repaired(text, fields).cast("binary"))
                     .select(*ENVELOPE.names, "reason"))
    rows = stored(reduce(lambda a, b: a.unionByName(b), parts), "repairs")
    for topic in SIDES:
        rows.where((F.col("topic") == topic) & F.col("value").isNotNull()).select(*ENVELOPE.names).write.parquet(topic_path(out, topic))
    return rows.groupBy("topic", "reason").agg(F.count("value").alias("repaired"), F.count_if(F.col("value").isNull()).alias("rejected"))


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """The recommendations that were missed because one of their records was quarantined although its meaning is clear.

    Pairs of a repaired location or report meet all plays, the other pairs only the repaired plays, so the
    recommendations that were there before are not made again.
    """
    out = new_work_dir(spark, "quarantine_replay")
    repair_quarantined(spark, root, out).write.parquet(f"{out}/report")
    fixed = {t: read_topic(spark, topic_path(out, t)) for t in SIDES}
    locations, weathers, plays = [read_topic(spark, topic_path(root, t)).unionByName(fixed[t]) for t in SIDES]
    pairs = stored_user_weather(locations, weathers)
    marked = pairs
    for topic in (USER_LOCATIONS, LOCATION_WEATHERS):
        side = SIDES[topic]
        ids = fixed[topic].select(F.col("partition").alias(f"{side}_partition"), F.col("offset").alias(f"{side}_offset"),
                                  F.lit(True).alias(f"new_{side}")).distinct()
        marked = marked.join(ids, [f"{side}_partition", f"{side}_offset"], "left")
    new = F.coalesce("new_loc", "new_wx", F.lit(False))
    return (recommend_from_pairs(marked.where(new).select(*pairs.columns), plays)
            .unionByName(recommend_from_pairs(marked.where(~new).select(*pairs.columns), fixed[USER_GENRES]))
            .select(*CHAIN_COLUMNS))
