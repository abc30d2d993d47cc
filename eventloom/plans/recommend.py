"""The recommendation pipeline as batch jobs, and reports built on its output.

    user_locations ──┐ same place key, |Δt| <= 5 min
                     ├─────────────────────────────── user_weather (keyed by email)
    location_weathers┘                                     │ same email, |Δt| <= 5 min
                                            user_genres ───┴── recommendations

Both joins are ``band_join``: equality on the record key bytes plus an
event-time band, with time buckets and hot-key salting.  A joined record
carries the later of its two input times, and the second join measures its
band from that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import fold_text, utf8_text
from eventloom.operators.band_join import DEFAULT_ROWS_PER_TASK, band_join, hot_key_salts, key_counts
from eventloom.operators.ranking import top_k, top_k_per_group
from eventloom.plans.ingest import decode_topic, joinable
from eventloom.schemas import JOIN_WINDOW_MS, LOCATION_WEATHER, USER_GENRE, USER_LOCATION, USER_WEATHER
from eventloom.session import stored
from eventloom.sources.topics import read_topic, topic_path

UW_COLUMNS = ["key", "email", "weatherType", "ts_ms", "loc_partition", "loc_offset",
              "wx_partition", "wx_offset"]
CHAIN_COLUMNS = ["key", "email", "trackId", "ts_ms", "loc_partition", "loc_offset",
                 "wx_partition", "wx_offset", "g_partition", "g_offset"]
REC_COLUMNS = ["key", "email", "trackId", "ts_ms", "uw_partition", "uw_offset",
               "g_partition", "g_offset"]


# ---------------------------------------------------------------- join inputs

def _keyed(raw: DataFrame) -> DataFrame:
    """Records with a key; the test reaches the Parquet scan, before any decoding."""
    return raw.where(F.col("key").isNotNull())


def location_side(locations_raw: DataFrame) -> DataFrame:
    """Joinable user locations: loc_key (bytes), loc_ts, email, record id."""
    return (joinable(decode_topic(_keyed(locations_raw), USER_LOCATION))
            .select(F.col("key_bytes").alias("loc_key"), F.col("key").alias("loc_key_text"),
                    F.col("ts_ms").alias("loc_ts"), "email",
                    F.col("partition").alias("loc_partition"), F.col("offset").alias("loc_offset")))


def weather_side(weathers_raw: DataFrame) -> DataFrame:
    """Joinable weather reports: wx_key (bytes), wx_ts, weatherType, record id."""
    return (joinable(decode_topic(_keyed(weathers_raw), LOCATION_WEATHER))
            .select(F.col("key_bytes").alias("wx_key"), F.col("ts_ms").alias("wx_ts"), "weatherType",
                    F.col("partition").alias("wx_partition"), F.col("offset").alias("wx_offset")))


def genre_side(genres_raw: DataFrame) -> DataFrame:
    """Joinable plays: g_key (bytes), g_ts, trackId, record id."""
    return (joinable(decode_topic(_keyed(genres_raw), USER_GENRE))
            .select(F.col("key_bytes").alias("g_key"), F.col("key").alias("g_key_text"),
                    F.col("ts_ms").alias("g_ts"), "trackId",
                    F.col("partition").alias("g_partition"), F.col("offset").alias("g_offset")))


def user_weather_side(user_weather_raw: DataFrame) -> DataFrame:
    """Joinable user-weather records: uw_key (bytes), uw_ts, email, record id."""
    return (joinable(decode_topic(_keyed(user_weather_raw), USER_WEATHER))
            .select(F.col("key_bytes").alias("uw_key"), F.col("key").alias("uw_key_text"),
                    F.col("ts_ms").alias("uw_ts"), "email",
                    F.col("partition").alias("uw_partition"), F.col("offset").alias("uw_offset")))


# ---------------------------------------------------------------- the joins

def pair_user_weather(loc: DataFrame, wx: DataFrame, width_ms: int = JOIN_WINDOW_MS,
                      hot: DataFrame | None = None) -> DataFrame:
    """Every (location, weather report) pair of one place key within the band, keyed by email."""
    pairs = band_join(loc, wx, "loc_key", "wx_key", "loc_ts", "wx_ts", width_ms,
                      left_id=["loc_partition", "loc_offset"], right_id=["wx_partition", "wx_offset"],
                      hot=hot)
    return pairs.select(F.col("email").alias("key"), "email", "weatherType",
                        F.greatest("loc_ts", "wx_ts").alias("ts_ms"),
                        "loc_partition", "loc_offset", "wx_partition", "wx_offset", "loc_key_text")


def pair_recommendations(uw: DataFrame, genres: DataFrame, width_ms: int = JOIN_WINDOW_MS,
                         hot: DataFrame | None = None, keep: tuple = ()) -> DataFrame:
    """Every (user-weather pair, play) of one user within the band around the pair's time.

    ``uw`` has ``email``, ``ts_ms`` and the record-id columns of user_weather.
    """
    left = (uw.where(F.col("email").isNotNull())
            .withColumn("__uw_key", F.col("email").cast("binary"))
            .withColumnRenamed("ts_ms", "__uw_ts"))
    ids = [c for c in ("loc_partition", "loc_offset", "wx_partition", "wx_offset") if c in left.columns]
    pairs = band_join(left, genres, "__uw_key", "g_key", "__uw_ts", "g_ts", width_ms,
                      left_id=ids, right_id=["g_partition", "g_offset"], hot=hot)
    return pairs.select(F.col("email").alias("key"), "email", "trackId",
                        F.greatest("__uw_ts", "g_ts").alias("ts_ms"), *ids, "g_partition", "g_offset", *keep)


def stored_user_weather(locations_raw: DataFrame, weathers_raw: DataFrame, width_ms: int = JOIN_WINDOW_MS,
                        rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """user_weather pairs from the two place topics, written as a table below the shared checkpoint folder."""
    from eventloom.session import new_work_dir
    hot = hot_key_salts(key_counts(locations_raw), key_counts(weathers_raw), rows_per_task) if rows_per_task else None
    uw = pair_user_weather(location_side(locations_raw), weather_side(weathers_raw), width_ms, hot)
    path = f"{new_work_dir(uw.sparkSession, 'user_weather_pairs')}/pairs"
    uw.write.parquet(path)
    return uw.sparkSession.read.parquet(path)


def recommend_from_pairs(uw: DataFrame, genres_raw: DataFrame, width_ms: int = JOIN_WINDOW_MS,
                         rows_per_task: int | None = DEFAULT_ROWS_PER_TASK, keep: tuple = ()) -> DataFrame:
    """Recommendations from stored user_weather pairs and the plays topic; hot users are salted by exact counts."""
    hot = None
    if rows_per_task:
        users = uw.where(F.col("email").isNotNull()).select(F.col("email").cast("binary").alias("k"))
        hot = hot_key_salts(key_counts(users, "k"), key_counts(genres_raw), rows_per_task)
    return pair_recommendations(uw, genre_side(genres_raw), width_ms, hot, keep=keep)


def chain(locations_raw: DataFrame, weathers_raw: DataFrame, genres_raw: DataFrame,
          width_ms: int = JOIN_WINDOW_MS, rows_per_task: int | None = DEFAULT_ROWS_PER_TASK,
          keep: tuple = ()) -> DataFrame:
    """Recommendations from three raw topics: locations x weather, then x plays.

    The pairs are stored between the joins: the second join then starts from
    stored rows instead of the whole first stage's lineage.
    """
    return recommend_from_pairs(stored_user_weather(locations_raw, weathers_raw, width_ms, rows_per_task),
                                genres_raw, width_ms, rows_per_task, keep)


def _hot(left_raw: DataFrame | None, right_raw: DataFrame | None, semi: bool = False):
    return hot_key_salts(key_counts(left_raw) if left_raw is not None else None,
                         key_counts(right_raw) if right_raw is not None else None,
                         DEFAULT_ROWS_PER_TASK, split_left_only=semi)


def _raw(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return read_topic(spark, topic_path(root, topic))


def user_weather_job(spark: SparkSession, root: str) -> DataFrame:
    """Batch backfill of user_weather from user_locations and location_weathers."""
    loc_raw, wx_raw = _raw(spark, root, "user_locations"), _raw(spark, root, "location_weathers")
    uw = pair_user_weather(location_side(loc_raw), weather_side(wx_raw), hot=_hot(loc_raw, wx_raw))
    return uw.select(*UW_COLUMNS)


def recommend_from_topic(uw_raw: DataFrame, genres_raw: DataFrame, width_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Recommendations from the user_weather and plays topics."""
    pairs = band_join(user_weather_side(uw_raw), genre_side(genres_raw), "uw_key", "g_key", "uw_ts", "g_ts", width_ms,
                      left_id=["uw_partition", "uw_offset", "uw_ts"], right_id=["g_partition", "g_offset", "g_ts"],
                      hot=_hot(uw_raw, genres_raw))
    return pairs.select(F.col("uw_key_text").alias("key"), "email", "trackId",
                        F.greatest("uw_ts", "g_ts").alias("ts_ms"),
                        "uw_partition", "uw_offset", "g_partition", "g_offset")


def recommendation_job(spark: SparkSession, root: str) -> DataFrame:
    """Batch backfill of recommendations from the user_weather and user_genres topics."""
    return recommend_from_topic(_raw(spark, root, "user_weather"), _raw(spark, root, "user_genres"))


def recommendation_chain_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: recommendations from the three raw topics in one plan with two joins."""
    return chain(_raw(spark, root, "user_locations"), _raw(spark, root, "location_weathers"),
                 _raw(spark, root, "user_genres")).select(*CHAIN_COLUMNS)


# ---------------------------------------------------------------- reports

def _ts_range(col: str = "ts_ms"):
    return [F.min(col).alias("first_ts_ms"), F.max(col).alias("last_ts_ms")]


def distinct_user_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (user, track) recommendations with hit count and time range."""
    rec = recommendation_chain_job(spark, root)
    return rec.groupBy("email", "trackId").agg(F.count(F.lit(1)).alias("hits"), *_ts_range())


def recommendations_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user: recommendations, distinct tracks and time range."""
    rec = recommendation_chain_job(spark, root)
    per_track = rec.groupBy("email", "trackId").agg(F.count(F.lit(1)).alias("n"), *_ts_range())
    return per_track.groupBy("email").agg(
        F.sum("n").alias("recommendations"), F.count("trackId").alias("distinct_tracks"),
        F.min("first_ts_ms").alias("first_ts_ms"), F.max("last_ts_ms").alias("last_ts_ms"))


def top_recommended_tracks(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most recommended tracks with the number of distinct users reached."""
    rec = recommendation_chain_job(spark, root).where(F.col("trackId").isNotNull())
    per_user = rec.groupBy("trackId", "email").agg(F.count(F.lit(1)).alias("n"))
    per_track = per_user.groupBy("trackId").agg(F.sum("n").alias("recommendations"),
                                                F.count(F.lit(1)).alias("users"))
    return top_k(per_track, [F.desc("recommendations"), F.asc("trackId")], k).select(
        "rank", "trackId", "recommendations", "users")


def weather_labels(values: DataFrame, col: str) -> DataFrame:
    """Map each distinct raw weather text to its folded form (NFKC, lower, trimmed)."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    return distinct.select(col, fold_text(F.col(col)).alias("norm"))


def weather_track_counts(spark: SparkSession, root: str) -> DataFrame:
    """(weather, trackId, recommendations): how often each track was recommended under each folded weather."""
    loc_raw, wx_raw = _raw(spark, root, "user_locations"), _raw(spark, root, "location_weathers")
    # Pairs of one user, time and weather meet the same plays, so they are joined as one row with their number.
    uw = stored(pair_user_weather(location_side(loc_raw), weather_side(wx_raw), hot=_hot(loc_raw, wx_raw))
                .where(F.col("email").isNotNull() & F.col("weatherType").isNotNull())
                .groupBy("email", "weatherType", "ts_ms").agg(F.count(F.lit(1)).alias("n")), "weather_counts")
    rec = recommend_from_pairs(uw, _raw(spark, root, "user_genres"), keep=("weatherType", "n"))
    # Stored, since the labels need the counts too and would repeat the joins.
    counts = stored(rec.where(F.col("trackId").isNotNull()).groupBy("weatherType", "trackId").agg(F.sum("n").alias("n")),
                    "weather_counts")
    labels = weather_labels(counts, "weatherType")
    return (counts.join(labels, "weatherType").groupBy(F.col("norm").alias("weather"), "trackId")
            .agg(F.sum("n").alias("recommendations")))


def weather_track_preference(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per folded weather, the k tracks most often recommended under it."""
    return top_k_per_group(weather_track_counts(spark, root), ["weather"], [F.desc("recommendations"), F.asc("trackId")], k,
                           spread=["trackId"]).select("weather", "rank", "trackId", "recommendations")


def user_weather_by_type(spark: SparkSession, root: str) -> DataFrame:
    """user_weather pairs and distinct users per raw weatherType."""
    uw = user_weather_job(spark, root)
    per_user = uw.groupBy("weatherType", "email").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("weatherType").agg(F.sum("n").alias("pairs"), F.count("email").alias("users"))


def location_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per place key, the share of locations with a weather report within the band."""
    loc_raw = _raw(spark, root, "user_locations")
    loc = location_side(loc_raw)
    wx = weather_side(_raw(spark, root, "location_weathers"))
    matched = band_join(loc, wx, "loc_key", "wx_key", "loc_ts", "wx_ts", JOIN_WINDOW_MS, how="left_semi",
                        left_id=["loc_partition", "loc_offset"], hot=_hot(loc_raw, None, semi=True))
    total = loc.groupBy(F.col("loc_key_text").alias("key")).agg(F.count(F.lit(1)).alias("locations"))
    hit = matched.groupBy(F.col("loc_key_text").alias("key")).agg(F.count(F.lit(1)).alias("matched"))
    return (total.join(hit, "key", "left").na.fill(0, ["matched"])
            .select("key", "locations", "matched",
                    (F.col("matched") / F.col("locations")).cast("double").alias("match_rate")))


def unmatched_locations(spark: SparkSession, root: str) -> DataFrame:
    """Joinable locations with no weather report of the same key within the band."""
    loc_raw = _raw(spark, root, "user_locations")
    loc = location_side(loc_raw)
    wx = weather_side(_raw(spark, root, "location_weathers"))
    miss = band_join(loc, wx, "loc_key", "wx_key", "loc_ts", "wx_ts", JOIN_WINDOW_MS, how="left_anti",
                     left_id=["loc_partition", "loc_offset"], hot=_hot(loc_raw, None, semi=True))
    return miss.select(F.col("loc_partition").alias("partition"), F.col("loc_offset").alias("offset"),
                       F.col("loc_key_text").alias("key"), "email", F.col("loc_ts").alias("ts_ms"))


def plays_without_weather(spark: SparkSession, root: str) -> DataFrame:
    """Joinable plays that met no user-weather pair of their user within the band."""
    loc_raw, wx_raw = _raw(spark, root, "user_locations"), _raw(spark, root, "location_weathers")
    uw = pair_user_weather(location_side(loc_raw), weather_side(wx_raw), hot=_hot(loc_raw, wx_raw))
    right = (uw.where(F.col("email").isNotNull())
             .select(F.col("email").cast("binary").alias("__uw_key"), F.col("ts_ms").alias("__uw_ts")))
    g_raw = _raw(spark, root, "user_genres")
    g = genre_side(g_raw)
    miss = band_join(g, right, "g_key", "__uw_key", "g_ts", "__uw_ts", JOIN_WINDOW_MS, how="left_anti",
                     left_id=["g_partition", "g_offset"], hot=_hot(g_raw, None, semi=True))
    return miss.select(F.col("g_partition").alias("partition"), F.col("g_offset").alias("offset"),
                       F.col("g_key_text").alias("key"), "trackId", F.col("g_ts").alias("ts_ms"))


def join_fanout_by_place(spark: SparkSession, root: str) -> DataFrame:
    """Per place key: joinable locations, reports, pairs made and the largest fan-out of one location."""
    locations_raw = _raw(spark, root, "user_locations")
    weathers_raw = _raw(spark, root, "location_weathers")
    loc = location_side(locations_raw)
    wx = weather_side(weathers_raw)
    pairs = pair_user_weather(loc, wx, hot=_hot(locations_raw, weathers_raw))
    per_loc = pairs.groupBy("loc_key_text", "loc_partition", "loc_offset").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_loc.groupBy(F.col("loc_key_text").alias("key")).agg(
        F.sum("n").alias("pairs"), F.max("n").alias("max_fanout"))
    locs = loc.groupBy(F.col("loc_key_text").alias("key")).agg(F.count(F.lit(1)).alias("locations"))
    reps = wx.groupBy(utf8_text("wx_key").alias("key")).agg(F.count(F.lit(1)).alias("reports"))
    return (locs.join(reps, "key", "full_outer").join(per_key, "key", "left")
            .na.fill(0, ["locations", "reports", "pairs", "max_fanout"])
            .select("key", "locations", "reports", "pairs", "max_fanout"))
