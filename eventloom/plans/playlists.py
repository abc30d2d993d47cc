"""What to play now: the tracks that suit the weather at each user's place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators.history import History, sum_before
from eventloom.operators.ranking import top_k_per_group
from eventloom.plans.ingest import decoded, joinable
from eventloom.plans.recommend import weather_labels, weather_track_counts
from eventloom.plans.users import latest_place_weather, latest_user_place
from eventloom.schemas import USER_GENRES
from eventloom.session import stored


def current_weather(spark: SparkSession, root: str) -> DataFrame:
    """(email, weather): the folded weather of the latest report for each user's current place."""
    reports = latest_place_weather(spark, root).select("key", "weatherType")
    now = stored(latest_user_place(spark, root).select("email", "key").join(reports, "key")
                 .where(F.col("weatherType").isNotNull()).select("email", "weatherType"), "current_weather")
    return now.join(weather_labels(now, "weatherType"), "weatherType").select("email", F.col("norm").alias("weather"))


def weather_playlist(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each user, the ``k`` tracks recommended most under their current weather that they have not played.

    All users of one weather share its ranking.  A user who has played n tracks finds k others among the
    first n + k, so each reads no more of the ranking than that.
    """
    counts = weather_track_counts(spark, root).withColumn("less", -F.col("recommendations"))
    ranking = stored(History(counts, ["weather"], ["less", "trackId"]).add(above=sum_before(F.lit(1))).records()
                     .select("weather", (F.col("above") + 1).alias("place"), "trackId", "recommendations"), "ranking")
    played = stored(joinable(decoded(spark, root, USER_GENRES)).where(F.col("trackId").isNotNull())
                    .select(F.col("key_bytes").alias("listener"), "trackId").distinct(), "played")
    n_played = played.groupBy("listener").agg(F.count(F.lit(1)).alias("n"))
    longest = ranking.groupBy("weather").agg(F.max("place").alias("end"))
    users = (current_weather(spark, root).withColumn("listener", F.col("email").cast("binary"))
             .join(n_played, "listener", "left").join(longest, "weather"))
    depth = F.least(F.coalesce("n", F.lit(0)) + k, "end")
    offered = (users.select("email", "listener", "weather", F.explode(F.sequence(F.lit(1).cast("long"), depth)).alias("place"))
               .join(ranking, ["weather", "place"]))
    fresh = offered.join(played, ["listener", "trackId"], "left_anti")
    return top_k_per_group(fresh, ["email"], [F.asc("place")], k, spread=["place"]).select(
        "email", "rank", "trackId", "weather", "recommendations")
