"""Record envelope, payload schemas and topic names."""

from __future__ import annotations

from pyspark.sql import types as T

# The record envelope of every raw topic table, in column order.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

# Payload field names per JSON topic, in wire order (exact case).
USER_LOCATION = ("email", "country", "city")
LOCATION_WEATHER = ("weatherType", "country", "city")
USER_GENRE = ("email", "trackId")
USER_WEATHER = ("email", "weatherType")
RECOMMENDATION = ("email", "trackId")

SONGS = "songs"
FIVE = "five"
USER_LOCATIONS = "user_locations"
LOCATION_WEATHERS = "location_weathers"
USER_GENRES = "user_genres"
USER_WEATHER_TOPIC = "user_weather"
RECOMMENDATIONS = "recommendations"

# Topic name -> payload fields, for the four JSON topics that arrive raw.
JSON_TOPICS = {
    USER_LOCATIONS: USER_LOCATION,
    LOCATION_WEATHERS: LOCATION_WEATHER,
    USER_GENRES: USER_GENRE,
    USER_WEATHER_TOPIC: USER_WEATHER,
}

ALL_TOPICS = (SONGS, USER_LOCATIONS, LOCATION_WEATHERS, USER_GENRES, USER_WEATHER_TOPIC)

# Five minutes: the half-width of both stream joins, in milliseconds.
JOIN_WINDOW_MS = 300_000
# One day: default event-time delay before buffered stream records may go.
DEFAULT_DELAY_MS = 86_400_000
