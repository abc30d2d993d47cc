"""Streaming jobs run to completion over a folder of topic tables.

Each function starts the streaming job from the earliest record with an
``availableNow`` trigger, in a fresh folder below the session's checkpoint
root, waits until it has caught up and returns what the sink holds.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import utf8_text
from eventloom.operators.band_join import DEFAULT_ROWS_PER_TASK
from eventloom.schemas import ALL_TOPICS, DEFAULT_DELAY_MS
from eventloom.session import new_work_dir
from eventloom.sources.topics import (files_per_slice, read_topic, read_topic_stream, topic_path,
                                      write_arrival_slices)
from eventloom.streaming import jobs

REPLAYS_AT_ONCE = 3


def songs_filter_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming songs job: the five table after catching up."""
    work = new_work_dir(spark, "songs_filter_stream")
    jobs.run_songs_filter_stream(spark, topic_path(root, "songs"), f"{work}/five", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/five").select("partition", "offset", "key", "value", "ts_ms")


def user_weather_stream(spark: SparkSession, root: str, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Streaming user-weather join: the user_weather table after catching up."""
    work = new_work_dir(spark, "user_weather_stream")
    jobs.run_user_weather_stream(spark, topic_path(root, "user_locations"), topic_path(root, "location_weathers"),
                                 f"{work}/user_weather", f"{work}/checkpoint", delay_ms,
                                 rows_per_task=DEFAULT_ROWS_PER_TASK)
    return spark.read.parquet(f"{work}/user_weather").select(*jobs.UW_COLUMNS)


def recommendation_stream(spark: SparkSession, root: str, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Streaming recommendation join over user_weather and user_genres."""
    work = new_work_dir(spark, "recommendation_stream")
    jobs.run_recommendation_stream(spark, topic_path(root, "user_weather"), topic_path(root, "user_genres"),
                                   f"{work}/recommendations", f"{work}/checkpoint", delay_ms,
                                   rows_per_task=DEFAULT_ROWS_PER_TASK)
    return spark.read.parquet(f"{work}/recommendations").select(*jobs.REC_COLUMNS)


def recommendation_chain_stream(spark: SparkSession, root: str, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Streaming flagship: three raw topics to recommendations through user_weather."""
    work = new_work_dir(spark, "recommendation_chain_stream")
    jobs.run_recommendation_chain_stream(
        spark, topic_path(root, "user_locations"), topic_path(root, "location_weathers"),
        topic_path(root, "user_genres"), f"{work}/user_weather", f"{work}/recommendations",
        f"{work}/checkpoint", delay_ms, rows_per_task=DEFAULT_ROWS_PER_TASK)
    return spark.read.parquet(f"{work}/recommendations").select(*jobs.CHAIN_COLUMNS)


def topic_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    """Archive of all five topics by topic and event date, each record once."""
    work = new_work_dir(spark, "topic_archive_stream")
    jobs.run_topic_archive_stream(spark, {t: topic_path(root, t) for t in ALL_TOPICS}, f"{work}/archive",
                                  f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/archive").select(*jobs.ARCHIVE_COLUMNS)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Hourly counts still held in a pings query's state (windows not yet closed)."""
    for op in range(3):
        st = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
        if "window" in st.schema["key"].dataType.names:
            return st.select(F.col("key.key").alias("key"), F.col("key.window.start").alias("window_start"),
                             F.col("value.count").alias("pings"))
    raise ValueError(f"no windowed aggregation state under {checkpoint}")


def hourly_place_pings_stream(spark: SparkSession, root: str, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Hourly ping counts per place key from the location stream.

    Closed hours come from the append-only output, each written once; hours
    still open when the stream caught up are read from the query's state, so
    the view covers every hour seen so far.
    """
    work = new_work_dir(spark, "hourly_place_pings_stream")
    jobs.run_hourly_place_pings(spark, topic_path(root, "user_locations"), f"{work}/pings",
                                f"{work}/checkpoint", delay_ms)
    closed = spark.read.schema("key string, window_start timestamp, pings long").parquet(f"{work}/pings")
    return closed.unionByName(open_windows(spark, f"{work}/checkpoint"))


def topic_source(spark: SparkSession, root: str) -> DataFrame:
    """All five topics subscribed as streams, keys and values read as UTF-8 text."""
    work = new_work_dir(spark, "topic_source")
    for t in ALL_TOPICS:
        s = read_topic_stream(spark, topic_path(root, t)).select(
            "topic", "partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value"),
            F.unix_millis("timestamp").alias("ts_ms"))

        def sink(batch, epoch_id):
            jobs.idempotent_append(batch, f"{work}/records", ["topic", "partition", "offset"], ["topic"])
        jobs._run(s.writeStream.foreachBatch(sink), f"{work}/checkpoint/{t}")
    return spark.read.parquet(f"{work}/records")


def topic_sink(spark: SparkSession, root: str) -> DataFrame:
    """The user_weather topic as the stream publishes it: email key, JSON value, event time."""
    work = new_work_dir(spark, "topic_sink")
    jobs.run_user_weather_stream(spark, topic_path(root, "user_locations"), topic_path(root, "location_weathers"),
                                 f"{work}/user_weather", f"{work}/checkpoint", rows_per_task=DEFAULT_ROWS_PER_TASK,
                                 as_topic=True)
    return spark.read.parquet(f"{work}/user_weather").select("key", "value", "timestamp")


def _place_slices(spark: SparkSession, root: str, work: str, slices: int) -> int:
    """Write both place topics as arrival-order slices below ``work``; returns the files per slice."""
    topics = ("user_locations", "location_weathers")
    files = files_per_slice(spark, [topic_path(root, t) for t in topics], slices)
    with ThreadPoolExecutor(len(topics)) as pool:
        list(pool.map(lambda t: write_arrival_slices(spark, topic_path(root, t), f"{work}/{t}", slices, files), topics))
    return files


def stream_late_data(spark: SparkSession, root: str, delay_ms: int = 600_000, slices: int = 12) -> DataFrame:
    """Progress of a user-weather stream with a short delay: rows in, state kept, rows dropped.

    Both topics are replayed in arrival-order slices, one per micro-batch, so
    the watermark advances between batches; records that arrive more than the
    delay behind it are counted in ``dropped_by_watermark``.  One row per
    micro-batch and stateful operator, from the query's progress reports.
    """
    work = new_work_dir(spark, "stream_late_data")
    files = _place_slices(spark, root, work, slices)
    q = jobs.run_user_weather_stream(spark, f"{work}/user_locations/*", f"{work}/location_weathers/*",
                                     f"{work}/uw", f"{work}/checkpoint", delay_ms, max_files_per_trigger=files)
    rows = []
    for p in q.recentProgress:
        for i, op in enumerate(p.stateOperators):
            rows.append((int(p.batchId), i, op.operatorName, int(op.numRowsTotal),
                         int(op.numRowsDroppedByWatermark), int(p.numInputRows)))
    return spark.createDataFrame(rows, "batch_id long, operator int, name string, state_rows long, "
                                       "dropped_by_watermark long, input_rows long")


def stream_join_resume(spark: SparkSession, root: str) -> DataFrame:
    """The user-weather stream stopped and restarted on one checkpoint: output after both runs.

    Half of each topic arrives before the stop and the rest after it, odd
    locations with even reports, so that pairs span the restart.  The rest is as
    late as the topics are long, so the delay covers their whole span.
    """
    work = new_work_dir(spark, "stream_join_resume")
    places = read_topic(spark, topic_path(root, "user_locations")).unionByName(
        read_topic(spark, topic_path(root, "location_weathers")))
    first, last = places.agg(F.min(F.unix_millis("timestamp")), F.max(F.unix_millis("timestamp"))).first()
    delay_ms = (last or 0) - (first or 0) + DEFAULT_DELAY_MS
    for run in (0, 1):
        for topic, half in (("user_locations", run), ("location_weathers", 1 - run)):
            (read_topic(spark, topic_path(root, topic)).where(F.pmod("offset", F.lit(2)) == half)
             .write.mode("append").parquet(f"{work}/{topic}"))
        jobs.run_user_weather_stream(spark, f"{work}/user_locations", f"{work}/location_weathers", f"{work}/uw",
                                     f"{work}/checkpoint", delay_ms, rows_per_task=DEFAULT_ROWS_PER_TASK)
    return spark.read.parquet(f"{work}/uw").select(*jobs.UW_COLUMNS)


def stream_disorder_replay(spark: SparkSession, root: str,
                           delays_ms=(600_000, 3_600_000, 86_400_000), slices: int = 8) -> DataFrame:
    """Pairs a watermarked user-weather stream loses for each delay D, against the batch job.

    The place topics are replayed in arrival-order slices, one per micro-batch,
    once per delay; each run's output is counted and compared with the batch
    backfill, to choose the smallest delay the data's disorder allows.
    """
    from eventloom.plans.recommend import user_weather_job
    work = new_work_dir(spark, "stream_disorder_replay")
    files = _place_slices(spark, root, work, slices)

    def replay(d):
        out = f"{work}/uw-{d}"
        jobs.run_user_weather_stream(spark, f"{work}/user_locations/*", f"{work}/location_weathers/*", out,
                                     f"{work}/checkpoint-{d}", d, max_files_per_trigger=files)
        return spark.read.parquet(out).count()
    # A micro-batch of one slice leaves cores idle, so the delays are replayed side by side.
    with ThreadPoolExecutor(REPLAYS_AT_ONCE) as pool:
        replays = [pool.submit(replay, d) for d in delays_ms]
        full = user_weather_job(spark, root).count()
        pairs = [r.result() for r in replays]
    rows = [(int(d), got, full, full - got, (full - got) / full if full else 0.0) for d, got in zip(delays_ms, pairs)]
    return spark.createDataFrame(rows, "delay_ms long, pairs long, batch_pairs long, lost long, lost_share double")
