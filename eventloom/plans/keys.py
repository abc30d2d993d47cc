"""Key and text inventories: look-alike keys, weather spellings, ambiguous place keys.

Folding (NFKC, lower case, trimmed) needs Python's Unicode tables, so it runs
in an Arrow UDF over distinct values only, after Spark has aggregated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import fold_text, place_key, utf8_text
from eventloom.plans.ingest import decoded
from eventloom.plans.topic_health import topic_records
from eventloom.schemas import JSON_TOPICS, LOCATION_WEATHERS, USER_LOCATIONS, USER_WEATHER_TOPIC


def key_variant_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Keys that differ in bytes but fold to the same text, per topic."""
    recs = topic_records(spark, root, tuple(JSON_TOPICS), columns=["key"]).where(F.col("key").isNotNull())
    per_key = recs.groupBy("topic", utf8_text("key").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    folded = per_key.withColumn("norm_key", fold_text(F.col("key")))
    groups = folded.groupBy("topic", "norm_key").agg(
        F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_list("key")).alias("variant_keys"),
        F.sum("n").alias("records"))
    return groups.where(F.col("variants") >= 2).select("topic", "norm_key", "variants", "variant_keys", "records")


def weather_type_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw weatherType spellings per topic with counts and folded form."""
    parts = [decoded(spark, root, t).where("valid").select(F.lit(t).alias("topic"), "weatherType")
             for t in (LOCATION_WEATHERS, USER_WEATHER_TOPIC)]
    counts = reduce(lambda a, b: a.unionByName(b), parts).groupBy("topic", "weatherType").agg(
        F.count(F.lit(1)).alias("records"))
    return counts.select("topic", "weatherType", fold_text(F.col("weatherType")).alias("norm"), "records")


def ambiguous_place_keys(spark: SparkSession, root: str) -> DataFrame:
    """Built place keys that more than one distinct (country, city) pair produces."""
    parts = [decoded(spark, root, t).where("valid").select("country", "city")
             for t in (USER_LOCATIONS, LOCATION_WEATHERS)]
    pairs = reduce(lambda a, b: a.unionByName(b), parts).groupBy("country", "city").agg(
        F.count(F.lit(1)).alias("n"))
    per_key = pairs.groupBy(place_key(F.col("country"), F.col("city")).alias("place_key")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("n").alias("records"))
    return per_key.where(F.col("pairs") >= 2)
