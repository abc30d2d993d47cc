"""Jobs on what users do one thing after another: stays, listening sessions, the next track, local charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import utf8_text
from eventloom.operators.history import History, as_of, last_before, next_after, sum_before
from eventloom.operators.ranking import top_k_per_group
from eventloom.plans.ingest import decoded, joinable
from eventloom.schemas import LOCATION_WEATHERS, USER_GENRES, USER_LOCATIONS

ARRIVAL = ["ts_ms", "partition", "offset"]
SESSION_GAP_MS = 1_800_000
NEXT_TRACK_MS = 300_000


def user_place_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's stays: the place, from when until when, and the pings there.

    A stay is a run of pings with one place key.  It ends where the next begins, so exactly one stay covers
    each moment from a user's first ping on.
    """
    pings = joinable(decoded(spark, root, USER_LOCATIONS)).where(F.col("email").isNotNull())
    history = History(pings.select("email", *ARRIVAL, "key_bytes"), ["email"], ARRIVAL).add(
        came_from=last_before(F.col("key_bytes")))
    arrives = ~F.col("key_bytes").eqNullSafe(F.col("came_from"))
    history.add(earlier=sum_before(arrives.cast("long")), next_ms=next_after(F.when(arrives, F.col("ts_ms"))))
    stays = history.records().groupBy("email", (F.col("earlier") + arrives.cast("long")).alias("stay")).agg(
        F.max("key_bytes").alias("place"), F.min("ts_ms").alias("from_ms"), F.max("ts_ms").alias("last_seen_ms"),
        F.max("next_ms").alias("until_ms"), F.count(F.lit(1)).alias("pings"))
    return stays.withColumn("place", utf8_text("place"))


def _plays(spark: SparkSession, root: str) -> DataFrame:
    """Valid plays with a key: the listener's key bytes, the track and the record's place in the topic."""
    return joinable(decoded(spark, root, USER_GENRES)).select(F.col("key_bytes").alias("listener"), "trackId", *ARRIVAL)


def _places(spark: SparkSession, root: str) -> DataFrame:
    """Where each listener was when: location records by the bytes of the payload's email."""
    pings = joinable(decoded(spark, root, USER_LOCATIONS))
    return pings.select(F.col("email").cast("binary").alias("listener"), *ARRIVAL, F.col("key_bytes").alias("place"))


def listening_sessions(spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Listening sessions with their plays and tracks, the place and the weather there when they began.

    A session is a run of a listener's plays in which each comes at most ``gap_ms`` after the one before.
    """
    history = History(_plays(spark, root), ["listener"], ARRIVAL).add(before_ms=last_before(F.col("ts_ms")))
    opens = F.col("before_ms").isNull() | (F.col("ts_ms") - F.col("before_ms") > gap_ms)
    own_start = F.when(opens, F.col("ts_ms"))
    history.add(opened_ms=last_before(own_start))
    per_track = history.records().groupBy("listener", F.coalesce(own_start, "opened_ms").alias("start_ms"), "trackId").agg(
        F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("plays"))
    sessions = per_track.groupBy("listener", "start_ms").agg(
        F.max("end_ms").alias("end_ms"), F.sum("plays").alias("plays"), F.count("trackId").alias("tracks"))
    at_place = as_of(sessions.withColumn("ts_ms", F.col("start_ms")), _places(spark, root),
                     "listener", "ts_ms", ["partition", "offset"], "ping")
    reports = joinable(decoded(spark, root, LOCATION_WEATHERS)).select(
        F.col("key_bytes").alias("place"), *ARRIVAL, "weatherType")
    in_weather = as_of(at_place.withColumn("place", F.col("ping.place")).drop("ping"), reports,
                       "place", "ts_ms", ["partition", "offset"], "report")
    return in_weather.select(utf8_text("listener").alias("email"), "start_ms", "end_ms", "plays", "tracks",
                             utf8_text("place").alias("place"), F.col("report.weatherType").alias("weatherType"))


def next_track_suggestions(spark: SparkSession, root: str, k: int = 10, within_ms: int = NEXT_TRACK_MS) -> DataFrame:
    """For every track, the ``k`` tracks that most listeners play right after it, at most ``within_ms`` later."""
    plays = _plays(spark, root).where(F.col("trackId").isNotNull())
    history = History(plays, ["listener"], ARRIVAL).add(last=last_before(F.struct("trackId", "ts_ms")))
    moves = history.records().where((F.col("last.trackId") != F.col("trackId"))
                                    & (F.col("ts_ms") - F.col("last.ts_ms") <= within_ms))
    per_listener = moves.groupBy(F.col("last.trackId").alias("track"), F.col("trackId").alias("next_trackId"),
                                 "listener").agg(F.count(F.lit(1)).alias("n"))
    followers = per_listener.groupBy("track", "next_trackId").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("n").alias("transitions"))
    order = [F.desc("listeners"), F.desc("transitions"), F.asc("next_trackId")]
    best = top_k_per_group(followers, ["track"], order, k, spread=["next_trackId"])
    return best.select(F.col("track").alias("trackId"), "rank", "next_trackId", "listeners", "transitions")


def local_charts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every place and UTC day, the ``k`` tracks that most listeners there played.

    A play counts at the place of the listener's latest ping before it.
    """
    plays = _plays(spark, root).where(F.col("trackId").isNotNull()).drop("partition", "offset")
    placed = as_of(plays, _places(spark, root), "listener", "ts_ms", ["partition", "offset"], "ping")
    day = F.to_date(F.timestamp_millis("ts_ms"))
    per_listener = (placed.where(F.col("ping").isNotNull())
                    .groupBy(F.col("ping.place").alias("place"), day.alias("chart_date"), "trackId", "listener")
                    .agg(F.count(F.lit(1)).alias("n")))
    tracks = per_listener.groupBy("place", "chart_date", "trackId").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("n").alias("plays"))
    best = top_k_per_group(tracks, ["place", "chart_date"], [F.desc("listeners"), F.desc("plays"), F.asc("trackId")], k,
                           spread=["trackId"])
    return best.select(utf8_text("place").alias("place"), "chart_date", "rank", "trackId", "listeners", "plays")
