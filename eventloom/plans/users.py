"""Per-user and per-place views: activity, latest state, as-of weather, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.strict_json import compact_json
from eventloom.functions.text import place_key
from eventloom.operators.history import as_of
from eventloom.operators.ranking import top_k
from eventloom.operators.scans import prior_max
from eventloom.plans.ingest import decoded, joinable
from eventloom.schemas import LOCATION_WEATHERS, USER_GENRES, USER_LOCATION, USER_LOCATIONS


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per email: location pings, plays, distinct places and active time range."""
    loc = (decoded(spark, root, USER_LOCATIONS).where(F.col("valid") & F.col("email").isNotNull())
           .select("email", F.lit(1).alias("ping"), F.lit(0).alias("play"), "key_bytes", "ts_ms"))
    plays = (decoded(spark, root, USER_GENRES).where(F.col("valid") & F.col("key_bytes").isNotNull())
             .select(F.col("key").alias("email"), F.lit(0).alias("ping"), F.lit(1).alias("play"),
                     F.lit(None).cast("binary").alias("key_bytes"), "ts_ms"))
    per_place = loc.unionByName(plays).groupBy("email", "key_bytes").agg(
        F.sum("ping").alias("pings"), F.sum("play").alias("plays"),
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))
    return per_place.groupBy("email").agg(
        F.sum("pings").alias("pings"), F.sum("plays").alias("plays"),
        F.count("key_bytes").alias("places"),
        F.min("first_ts_ms").alias("first_ts_ms"), F.max("last_ts_ms").alias("last_ts_ms"))


def top_played_tracks(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most played tracks with their distinct listeners."""
    plays = decoded(spark, root, USER_GENRES).where(F.col("valid") & F.col("trackId").isNotNull())
    per_listener = plays.groupBy("trackId", "key_bytes").agg(F.count(F.lit(1)).alias("n"))
    per_track = per_listener.groupBy("trackId").agg(F.sum("n").alias("plays"), F.count("key_bytes").alias("listeners"))
    return top_k(per_track, [F.desc("plays"), F.asc("trackId")], k).select("rank", "trackId", "plays", "listeners")


def latest_by(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """Per key, the row with the largest ``order`` tuple; an aggregate, so partial
    maxima are taken map-side and a hot key never gathers in one task."""
    best = df.groupBy(key).agg(F.max(F.struct(*order, *[c for c in cols if c not in order])).alias("r"))
    return best.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def latest_place_weather(spark: SparkSession, root: str) -> DataFrame:
    """Current weather per place key: the latest joinable report."""
    wx = joinable(decoded(spark, root, LOCATION_WEATHERS))
    return latest_by(wx, "key", ["ts_ms", "partition", "offset"],
                     ["weatherType", "ts_ms", "partition", "offset"]).select(
        "key", "weatherType", "ts_ms", "partition", "offset")


def latest_user_place(spark: SparkSession, root: str) -> DataFrame:
    """Current place of each user: the latest valid location ping per email."""
    loc = decoded(spark, root, USER_LOCATIONS).where(F.col("valid") & F.col("email").isNotNull())
    return latest_by(loc, "email", ["ts_ms", "partition", "offset"],
                     ["key", "country", "city", "ts_ms", "partition", "offset"]).select(
        "email", "key", "country", "city", "ts_ms", "partition", "offset")


def location_republish(spark: SparkSession, root: str) -> DataFrame:
    """Valid user locations re-keyed by the payload's country;city, as topic rows."""
    loc = decoded(spark, root, USER_LOCATIONS).where("valid")
    return loc.select("partition", "offset", place_key(F.col("country"), F.col("city")).alias("key"),
                      compact_json(USER_LOCATION).alias("value"), "ts_ms")


def weather_coverage_gaps(spark: SparkSession, root: str, gap_ms: int = 600_000) -> DataFrame:
    """Stretches longer than ``gap_ms`` between consecutive weather reports of a place key.

    The per-key ordering runs over distinct report times, bucketed by hour with
    a carry-in from earlier hours, so a busy place is not scanned in one task.
    """
    times = joinable(decoded(spark, root, LOCATION_WEATHERS)).select("key", "ts_ms").distinct()
    prev = prior_max(times, ["key"], "ts_ms", "ts_ms", "gap_start_ms", block=3_600_000)
    return (prev.where(F.col("ts_ms") - F.col("gap_start_ms") > gap_ms)
            .select("key", "gap_start_ms", F.col("ts_ms").alias("gap_end_ms"),
                    (F.col("ts_ms") - F.col("gap_start_ms")).alias("gap_ms")))


def weather_asof_location(spark: SparkSession, root: str) -> DataFrame:
    """Each joinable location with the latest report of its key at or before it.

    Ties at one time go to the larger (partition, offset).
    """
    loc = joinable(decoded(spark, root, USER_LOCATIONS)).select(
        F.col("partition").alias("loc_partition"), F.col("offset").alias("loc_offset"),
        "key_bytes", "key", "email", "ts_ms")
    wx = joinable(decoded(spark, root, LOCATION_WEATHERS)).select(
        "key_bytes", "ts_ms", "partition", "offset", "weatherType")
    found = as_of(loc, wx, "key_bytes", "ts_ms", ["partition", "offset"], "wx")
    return found.select("loc_partition", "loc_offset", "key", "email", "ts_ms", "wx.weatherType",
                        F.col("wx.ts_ms").alias("wx_ts_ms"), F.col("wx.partition").alias("wx_partition"),
                        F.col("wx.offset").alias("wx_offset"))
