"""From recommendations to people: which to send, which were taken up, and which accounts to leave out."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import fold_text
from eventloom.operators.history import History, last_before, next_after, sum_before
from eventloom.plans.ingest import decoded, joinable
from eventloom.plans.recommend import recommendation_chain_job
from eventloom.schemas import JOIN_WINDOW_MS, USER_GENRES, USER_LOCATIONS
from eventloom.session import stored

DAY_MS = 86_400_000


def _recommendations(spark: SparkSession, root: str) -> DataFrame:
    """(email, trackId, ts_ms, copies): the flagship's recommendations of a track, equal ones together."""
    recs = recommendation_chain_job(spark, root).where(F.col("trackId").isNotNull())
    return recs.groupBy("email", "trackId", "ts_ms").agg(F.count(F.lit(1)).alias("copies"))


def recommendation_uptake(spark: SparkSession, root: str, within_ms: int = DAY_MS) -> DataFrame:
    """Each recommendation with the first later play of its track by its user, at most ``within_ms`` after it.

    Recommendations and plays of one user and track form one history.  Plays at the very time of a
    recommendation stand before it, as they led to it and do not count.
    """
    columns = [F.lit(1).alias("recommended"), "copies"]
    recs = _recommendations(spark, root).select(F.col("email").cast("binary").alias("listener"), "email", "trackId", "ts_ms", *columns)
    plays = joinable(decoded(spark, root, USER_GENRES)).where(F.col("trackId").isNotNull()).select(
        F.col("key_bytes").alias("listener"), F.lit(None).cast("string").alias("email"), "trackId", "ts_ms",
        F.lit(0).alias("recommended"), F.lit(0).cast("long").alias("copies"))
    history = History(recs.unionByName(plays), ["listener", "trackId"], ["ts_ms", "recommended"]).add(
        next_ms=next_after(F.when(F.col("recommended") == 0, F.col("ts_ms"))))
    in_time = F.when(F.col("next_ms") - F.col("ts_ms") <= within_ms, F.col("next_ms"))
    return history.records().where("recommended = 1").select("email", "trackId", "ts_ms", "copies", in_time.alias("played_ms"))


def uptake_by_day(uptake: DataFrame) -> DataFrame:
    """Recommendations made and taken up per UTC day, from the rows of ``recommendation_uptake``."""
    return uptake.groupBy(F.to_date(F.timestamp_millis("ts_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("made"), F.count("played_ms").alias("taken_up"))


def _spaced(wait_ms: int):
    """Goes through rows sorted by email, trackId and ts_ms, and emits those that are far enough from the last emitted."""
    def run(batches):
        sent = None      # email, trackId, ts_ms, suppressed
        for batch in batches:
            done = []
            for email, track, ts_ms, copies in zip(*(c.to_pylist() for c in batch.columns)):
                if sent and sent[:2] == [email, track] and ts_ms - sent[2] < wait_ms:
                    sent[3] += copies
                else:
                    done += [sent] if sent else []
                    sent = [email, track, ts_ms, copies - 1]
            if done:
                yield _messages(done)
        if sent:
            yield _messages([sent])
    return run


def _messages(rows: list[list]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["email", "trackId", "ts_ms", "suppressed"])


def recommendation_messages(spark: SparkSession, root: str, wait_ms: int = DAY_MS) -> DataFrame:
    """The recommendations to send, so that nobody gets a track again within ``wait_ms``.

    Whether one is sent depends on the last one sent, so each user's recommendations of a track are read in
    order.  They pass in a stream of sorted rows, of which a task holds one batch at a time.
    """
    recs = _recommendations(spark, root).repartition("email", "trackId").sortWithinPartitions("email", "trackId", "ts_ms")
    return recs.select("email", "trackId", "ts_ms", "copies").mapInArrow(
        _spaced(wait_ms), "email string, trackId string, ts_ms long, suppressed long")


def shared_accounts(spark: SparkSession, root: str, within_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Accounts that report from several places within ``within_ms``, with the most places at once and since when.

    A place counts at time t if it is reported between t and t + ``within_ms``.  So each report counts for the
    ``within_ms`` before it, less what the place's report before it covers already.  A running sum over the
    beginnings and ends of these times gives the number of places at every report, without pairing reports.
    """
    pings = stored(decoded(spark, root, USER_LOCATIONS).where("valid").dropna(subset=["email", "country", "city"])
                   .select("email", "country", "city", "ts_ms").distinct(), "shared_accounts")
    names = pings.select("country", "city").distinct().select(
        "country", "city", F.struct(fold_text("country"), fold_text("city")).cast("struct<country:string,city:string>").alias("at"))
    seen = pings.join(names, ["country", "city"]).select("email", "at.country", "at.city", "ts_ms").distinct()
    reports = History(seen, ["email", "country", "city"], ["ts_ms"]).add(before_ms=last_before(F.col("ts_ms"))).records()
    begin = F.greatest(F.col("ts_ms") - within_ms, F.col("before_ms") + 1)
    changes = reports.select("email", F.inline(F.array(
        F.struct(begin.alias("at_ms"), F.lit(0).alias("asks"), F.lit(1).alias("change")),
        F.struct((F.col("ts_ms") + 1).alias("at_ms"), F.lit(0).alias("asks"), F.lit(-1).alias("change")),
        F.struct(F.col("ts_ms").alias("at_ms"), F.lit(1).alias("asks"), F.lit(0).alias("change")))))
    counted = History(changes, ["email"], ["at_ms", "asks"]).add(places=sum_before(F.col("change"))).records().where("asks = 1")
    most = counted.groupBy("email").agg(F.max(F.struct("places", (-F.col("at_ms")).alias("less"))).alias("most"))
    return most.where("most.places >= 2").select("email", "most.places", (-F.col("most.less")).alias("at_ms"))
