"""Streaming jobs over topic tables.

Two ways keep each record once:

* Jobs that may not lose late records (the songs filter, the archive) write
  through ``foreachBatch`` with an idempotent append: rows whose id is already
  in the output are skipped, looked up only in the output folders the batch
  touches.  A batch replayed after a failure therefore writes nothing twice.
* Joins and aggregations carry an event-time watermark with delay D; copies
  are dropped by a de-duplication whose state key includes the event time, so
  that state is evicted with the watermark.  Records more than D behind the
  newest time seen may be dropped, which is what a delayed stream promises.

Every job takes its input and output locations and a checkpoint folder, so a
stopped job restarted on the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from contextlib import contextmanager, nullcontext
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.strict_json import decode
from eventloom.functions.text import epoch_ms, utf8_text
from eventloom.plans.songs import five_filter
from eventloom.schemas import (DEFAULT_DELAY_MS, JOIN_WINDOW_MS, LOCATION_WEATHER, RECOMMENDATION, USER_GENRE,
                               USER_LOCATION, USER_WEATHER, USER_WEATHER_TOPIC)
from eventloom.sources.topics import MAX_BATCH_BYTES, path_exists, read_topic_stream, topic_rows, topic_stream_writer

OFFSET_BLOCK = 1 << 20


def _any_of(rows: list[tuple], cols: list[str], make):
    cond = None
    for t in rows:
        c = make(dict(zip(cols, t)))
        cond = c if cond is None else (cond | c)
    return cond


def idempotent_append(batch: DataFrame, out_path: str, id_cols: list[str], part_cols: list[str]) -> None:
    """Append rows whose id is not yet in ``out_path``, partitioned by ``part_cols``.

    Copies inside the batch are dropped.  Existing ids are looked up only in
    the folders this batch touches and, within them, in each topic partition's
    offset range of the batch; files written by earlier batches carry tight
    offset statistics, so Parquet skips those that cannot overlap.  The id
    (ending in partition, offset) must determine the folder.
    """
    spark = batch.sparkSession
    cached = rows = batch.dropDuplicates(id_cols).cache()
    if path_exists(spark, out_path):
        touched = [tuple(r) for r in rows.select(*part_cols).distinct().collect()]
        group = id_cols[:-1]
        spans = [tuple(r) for r in rows.groupBy(*group).agg(F.min(id_cols[-1]), F.max(id_cols[-1])).collect()]
        if touched:
            def eq(col, v):
                return F.col(col).isNull() if v is None else (F.col(col) == F.lit(v))
            in_folders = _any_of(touched, part_cols, lambda d: reduce(lambda a, b: a & b, [eq(c, v) for c, v in d.items()]))
            in_spans = _any_of(spans, [*group, "__lo", "__hi"], lambda d: reduce(
                lambda a, b: a & b, [eq(c, d[c]) for c in group] + [F.col(id_cols[-1]).between(d["__lo"], d["__hi"])]))
            seen = (spark.read.schema(rows.schema).parquet(out_path)
                    .where(in_folders & in_spans).select(*id_cols))
            rows = rows.join(seen, id_cols, "left_anti")
    rows.write.mode("append").partitionBy(*part_cols).parquet(out_path)
    cached.unpersist()


LEAST_STATE_TASKS = 8
_settings = Lock()   # queries may be started from several threads of one session


@contextmanager
def state_settings(spark: SparkSession, idle_batches: bool = True):
    """Session settings under which a query that keeps state is started; it holds on to them for good.

    Every micro-batch opens several state stores for each shuffle partition and commits each to storage, which soon takes
    longer than the work itself.  So the query gets as many partitions as there are cores, unless the session has fewer.

    A micro-batch without input only discards what the last one left behind the watermark, which takes a pass over
    all state.  An inner join gives no rows then, so without ``idle_batches`` it discards them with its next input.
    """
    partitions, idle = "spark.sql.shuffle.partitions", "spark.sql.streaming.noDataMicroBatches.enabled"
    with _settings:
        before = {name: spark.conf.get(name) for name in (partitions, idle)}
        cores = max(spark.sparkContext.defaultParallelism, LEAST_STATE_TASKS)
        spark.conf.set(partitions, str(min(int(before[partitions]), cores)))
        if not idle_batches:
            spark.conf.set(idle, "false")
        try:
            yield
        finally:
            for name, value in before.items():
                spark.conf.set(name, value)


def _run(query_builder, checkpoint: str, available_now: bool = True, process_time: str = "10 seconds",
         keeps_state: SparkSession | None = None, idle_batches: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=process_time)
    with state_settings(keeps_state, idle_batches) if keeps_state else nullcontext():
        q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


# ---------------------------------------------------------------- songs

def run_songs_filter_stream(spark: SparkSession, songs_path: str, five_path: str, checkpoint: str,
                            available_now: bool = True):
    """Copy song lines ending in 5 or 0 to the five table, each record once.

    Stateless filter; copies of a record are skipped at the sink.
    """
    songs = read_topic_stream(spark, songs_path)
    kept = five_filter(songs).withColumn("offset_block", F.floor(F.col("offset") / OFFSET_BLOCK).cast("long"))

    def sink(batch, epoch_id):
        idempotent_append(batch, five_path, ["partition", "offset"], ["partition", "offset_block"])
    return _run(kept.writeStream.foreachBatch(sink), checkpoint, available_now)


# ---------------------------------------------------------------- archive

ARCHIVE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "event_date"]


def run_topic_archive_stream(spark: SparkSession, topic_paths: dict[str, str], archive_path: str,
                             checkpoint_root: str, available_now: bool = True) -> list:
    """Archive topics into folders by topic and event date, each record once.

    One query per topic, each with its own checkpoint and its own ``topic=<name>``
    folder, so that queries running side by side never commit to one folder; late
    records land in the folder of their own date and are never dropped.
    """
    queries = []
    for topic, path in topic_paths.items():
        s = read_topic_stream(spark, path).withColumn("event_date", F.date_from_unix_date(
            F.floor(F.unix_millis("timestamp") / 86_400_000).cast("int")))

        def sink(batch, epoch_id, target=f"{archive_path}/topic={topic}"):
            idempotent_append(batch.drop("topic"), target, ["partition", "offset"], ["event_date"])
        queries.append(_run(s.writeStream.foreachBatch(sink), f"{checkpoint_root}/{topic}", available_now))
    return queries


# ---------------------------------------------------------------- decoding on streams

def each_once(raw: DataFrame, delay_ms: int) -> DataFrame:
    """Records of a topic stream without copies, which are dropped under the watermark.

    Records without an offset, from topics that jobs published, have no copies: each stays.
    """
    return (raw.withColumn("__row", F.when(F.col("offset").isNull(), F.uuid()))
            .withWatermark("timestamp", f"{delay_ms} milliseconds")
            .dropDuplicates(["partition", "offset", "timestamp", "__row"]))


def stream_records(raw: DataFrame, fields, delay_ms: int, copies: bool = True) -> DataFrame:
    """Decoded joinable records of a topic stream, each once.

    A topic without ``copies``, such as one that a job of this library writes, needs no state to find them.
    """
    base = each_once(raw, delay_ms) if copies else raw.withWatermark("timestamp", f"{delay_ms} milliseconds")
    dec = decode(base.select("partition", "offset", "timestamp", epoch_ms("timestamp").alias("ts_ms"),
                             F.col("key").alias("key_bytes"), utf8_text("key").alias("key"), "value"),
                 fields, keep=["partition", "offset", "timestamp", "ts_ms", "key_bytes", "key"])
    return dec.where(F.col("key_bytes").isNotNull() & F.col("valid"))


def _bucket(ms, width_ms: int):
    return F.floor(ms / F.lit(2 * width_ms)).cast("long")


def stream_band_join(left: DataFrame, right: DataFrame, lk: str, rk: str, lt: str, rt: str,
                     width_ms: int, right_lead_ms: int = 0,
                     hot: DataFrame | None = None, left_id=None, right_id=None) -> DataFrame:
    """Stream-stream inner join on key within a band, bucketed by time.

    ``lt``/``rt`` are the watermarked timestamp columns, which drive state
    eviction; the band counts in their whole milliseconds.  ``right_lead_ms``
    widens the timestamp range that keeps the later side's rows.  Every row is
    buffered with all its columns, so callers pass nothing that they can derive
    from others afterwards.  ``hot`` (a static
    table from ``dump_hot_keys``) spreads hot keys over salts, so their state
    is split across state-store partitions.
    """
    lms, rms = epoch_ms(lt), epoch_ms(rt)
    lb = left.withColumn("__b", _bucket(lms, width_ms))
    rb = right.withColumn("__rb", F.explode(F.sequence(_bucket(rms - width_ms, width_ms), _bucket(rms + width_ms, width_ms))))
    salt = ""
    if hot is not None:
        lb = _salted(lb, lk, "__b", hot, left_id or [lt], True)
        rb = _salted(rb, rk, "__rb", hot, right_id or [rt], False).withColumnRenamed("__salt", "__rsalt")
        salt = "AND __salt = __rsalt "
    w = f"INTERVAL {width_ms} MILLISECONDS"
    lead = f"INTERVAL {width_ms + right_lead_ms} MILLISECONDS"
    cond = F.expr(f"{lk} = {rk} AND __b = __rb {salt}AND {rt} >= {lt} - {w} AND {rt} <= {lt} + {lead} "
                  f"AND abs(unix_millis({lt}) - unix_millis({rt})) <= {width_ms}")
    out = lb.join(rb, cond, "inner").drop("__b", "__rb")
    return out.drop("__salt", "__rsalt") if hot is not None else out


def _salted(df: DataFrame, key: str, bucket: str, hot: DataFrame, id_cols, is_left: bool) -> DataFrame:
    """Add ``__salt``: the task of a hot key's time bucket that a row goes to, by the salts that hold in that bucket."""
    joined = df.join(F.broadcast(hot), F.col(key) == F.col("__hk"), "left")
    current = F.try_element_at(F.filter("__salts", lambda s: s["since"] <= F.col(bucket)), F.lit(-1))
    splits_here = current["split_left"] if is_left else ~current["split_left"]
    own = F.pmod(F.xxhash64(*[F.col(c) for c in id_cols]), current["salts"]).cast("int")
    salt = (F.when(current.isNull(), F.array(F.lit(0))).when(splits_here, F.array(own))
            .otherwise(F.sequence(F.lit(0), current["salts"] - 1)))
    return joined.withColumn("__salt", F.explode(salt)).drop("__hk", "__salts")


SALTS = "__hk binary, since long, salts int, split_left boolean"


def dump_hot_keys(spark: SparkSession, left_path: str | None, right_path: str | None, rows_per_task: int,
                  checkpoint: str, width_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Salts of the keys that have more than ``rows_per_task`` records in one time bucket of the topics so far.

    Rows that the join has buffered keep the salts they were given, and rows they may meet must get the same.
    So salts belong to a key from a time bucket on: at the first start they hold for all time, and a key that
    a later start finds hot, or hotter, is split from the first bucket on that no record has reached yet.  They are kept
    beside the checkpoint: (key, list of salts in the order of their buckets), at most one key for
    ``rows_per_task`` records.
    """
    from eventloom.operators.band_join import busiest_bucket, hot_key_salts
    from eventloom.sources.topics import read_topic
    topics = [read_topic(spark, p) if p else None for p in (left_path, right_path)]
    wanted = hot_key_salts(*[busiest_bucket(t, 2 * width_ms) if t is not None else None for t in topics], rows_per_task)
    wanted = wanted.select("__hk", F.col("__salts").alias("salts"), F.col("__split_left").alias("split_left"))
    path, since = f"{checkpoint}-hot-keys", F.lit(-(1 << 62))
    if path_exists(spark, path):
        newest = max((t.agg(F.max(F.unix_millis("timestamp"))).first()[0] or 0 for t in topics if t is not None), default=0)
        since = F.lit((newest + width_ms) // (2 * width_ms) + 1)
        known = spark.read.schema(SALTS).parquet(path).groupBy("__hk").agg(F.max("salts").alias("known"))
        wanted = wanted.join(known, "__hk", "left").where("known is null or salts > known")
    wanted.select("__hk", since.cast("long").alias("since"), "salts", "split_left").repartition(1).write.mode("append").parquet(path)
    held = F.array_sort(F.collect_list(F.struct("since", "salts", "split_left"))).alias("__salts")
    return spark.read.schema(SALTS).parquet(path).groupBy("__hk").agg(held)


# ---------------------------------------------------------------- rejects

def rejects_writer(raw: DataFrame, topic: str, rejects_path: str):
    """Writer of one topic stream's invalid payloads to its folder of the rejects table, each record once."""
    from eventloom.plans.ingest import quarantine
    from eventloom.schemas import JSON_TOPICS
    dec = decode(raw.select("partition", "offset", epoch_ms("timestamp").alias("ts_ms"), utf8_text("key").alias("key"), "value"),
                 JSON_TOPICS[topic], keep=["partition", "offset", "ts_ms", "key", "value"])
    rows = (quarantine(dec, topic).drop("topic")
            .withColumn("offset_block", F.floor(F.col("offset") / OFFSET_BLOCK).cast("long")))

    def sink(batch, epoch_id):
        idempotent_append(batch, f"{rejects_path}/topic={topic}", ["partition", "offset"], ["offset_block"])
    return rows.writeStream.foreachBatch(sink)


def run_rejects_stream(spark: SparkSession, inputs: dict[str, str], rejects_path: str, checkpoint_root: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> list:
    """Quarantine invalid payloads of each JSON topic stream into a rejects table.

    One stateless query per topic, each with its own checkpoint and its own
    ``topic=<name>`` folder; records are appended once by record id, so copies
    in the input and replayed batches add nothing.
    """
    return [_run(rejects_writer(read_topic_stream(spark, path, max_files_per_trigger), topic, rejects_path),
                 f"{checkpoint_root}/{topic}", available_now) for topic, path in inputs.items()]


# ---------------------------------------------------------------- user_weather

UW_COLUMNS = ["key", "email", "weatherType", "ts_ms", "loc_partition", "loc_offset",
              "wx_partition", "wx_offset"]


def user_weather_stream_df(loc_raw: DataFrame, wx_raw: DataFrame, delay_ms: int = DEFAULT_DELAY_MS,
                           width_ms: int = JOIN_WINDOW_MS, hot: DataFrame | None = None) -> DataFrame:
    """The user-weather join on two topic streams; output carries its event time."""
    loc = stream_records(loc_raw, USER_LOCATION, delay_ms).select(
        F.col("key_bytes").alias("loc_key"), F.col("timestamp").alias("loc_time"), "email",
        F.col("partition").alias("loc_partition"), F.col("offset").alias("loc_offset"))
    wx = stream_records(wx_raw, LOCATION_WEATHER, delay_ms).select(
        F.col("key_bytes").alias("wx_key"), F.col("timestamp").alias("wx_time"), "weatherType",
        F.col("partition").alias("wx_partition"), F.col("offset").alias("wx_offset"))
    j = stream_band_join(loc, wx, "loc_key", "wx_key", "loc_time", "wx_time", width_ms,
                         hot=hot, left_id=["loc_partition", "loc_offset"], right_id=["wx_partition", "wx_offset"])
    ts = epoch_ms(F.greatest("loc_time", "wx_time"))
    return j.select(F.col("email").alias("key"), "email", "weatherType", ts.alias("ts_ms"),
                    "loc_partition", "loc_offset", "wx_partition", "wx_offset",
                    F.to_date(F.timestamp_millis(ts)).alias("event_date"))


def _pairs_writer(pairs: DataFrame, out_path: str, as_topic: tuple | None):
    """Writer of joined pairs: a table by event date, or records of the topic (name, fields)."""
    if as_topic:
        topic, fields = as_topic
        return topic_stream_writer(topic_rows(pairs, topic, "email", fields), out_path)
    return pairs.writeStream.format("parquet").option("path", out_path).partitionBy("event_date").outputMode("append")


def run_user_weather_stream(spark: SparkSession, locations_path: str, weathers_path: str, out_path: str,
                            checkpoint: str, delay_ms: int = DEFAULT_DELAY_MS, available_now: bool = True,
                            max_files_per_trigger: int | None = None, rejects_path: str | None = None,
                            rows_per_task: int | None = None, as_topic: bool = False, idle_batches: bool = True):
    """Join the two place topics as they arrive; append pairs to the user_weather table.

    With ``as_topic`` the pairs are written as records of the user_weather topic
    (email key, JSON value, event time) instead, which the recommendation stream reads.
    With ``rows_per_task``, place keys with more raw records than that in the
    topic dumps at start are salted in the join.  For ``idle_batches`` see ``state_settings``.
    """
    if rejects_path:
        run_rejects_stream(spark, {"user_locations": locations_path, "location_weathers": weathers_path},
                           rejects_path, f"{checkpoint}-rejects", available_now, max_files_per_trigger)
    hot = dump_hot_keys(spark, locations_path, weathers_path, rows_per_task,
                        checkpoint) if rows_per_task else None
    df = user_weather_stream_df(read_topic_stream(spark, locations_path, max_files_per_trigger),
                                read_topic_stream(spark, weathers_path, max_files_per_trigger), delay_ms, hot=hot)
    return _run(_pairs_writer(df, out_path, (USER_WEATHER_TOPIC, USER_WEATHER) if as_topic else None),
                checkpoint, available_now, keeps_state=spark, idle_batches=idle_batches)


# ---------------------------------------------------------------- recommendations

REC_COLUMNS = ["key", "email", "trackId", "ts_ms", "uw_partition", "uw_offset", "g_partition", "g_offset"]


def _genres(raw: DataFrame, delay_ms: int) -> DataFrame:
    return stream_records(raw, USER_GENRE, delay_ms).select(
        F.col("key_bytes").alias("g_key"), F.col("timestamp").alias("g_time"), "trackId",
        F.col("partition").alias("g_partition"), F.col("offset").alias("g_offset"))


def recommendation_stream_df(uw_raw: DataFrame, genres_raw: DataFrame, delay_ms: int = DEFAULT_DELAY_MS,
                             width_ms: int = JOIN_WINDOW_MS, hot: DataFrame | None = None,
                             uw_copies: bool = True) -> DataFrame:
    """The recommendation join on the user_weather and user_genres topic streams."""
    uw = stream_records(uw_raw, USER_WEATHER, delay_ms, uw_copies).select(
        F.col("key_bytes").alias("uw_key"), F.col("timestamp").alias("uw_time"), "email",
        F.col("partition").alias("uw_partition"), F.col("offset").alias("uw_offset"))
    j = stream_band_join(uw, _genres(genres_raw, delay_ms), "uw_key", "g_key", "uw_time", "g_time",
                         width_ms, hot=hot, left_id=["uw_partition", "uw_offset"],
                         right_id=["g_partition", "g_offset"])
    ts = epoch_ms(F.greatest("uw_time", "g_time"))
    return j.select(utf8_text("uw_key").alias("key"), "email", "trackId", ts.alias("ts_ms"),
                    "uw_partition", "uw_offset", "g_partition", "g_offset",
                    F.to_date(F.timestamp_millis(ts)).alias("event_date"))


def run_recommendation_stream(spark: SparkSession, user_weather_path: str, genres_path: str, out_path: str,
                              checkpoint: str, delay_ms: int = DEFAULT_DELAY_MS, available_now: bool = True,
                              rejects_path: str | None = None, rows_per_task: int | None = None,
                              as_topic: bool = False):
    """Join user_weather with plays as they arrive; append to the recommendations table or topic."""
    if rejects_path:
        run_rejects_stream(spark, {"user_weather": user_weather_path, "user_genres": genres_path},
                           rejects_path, f"{checkpoint}-rejects", available_now)
    hot = dump_hot_keys(spark, user_weather_path, genres_path, rows_per_task,
                        checkpoint) if rows_per_task else None
    df = recommendation_stream_df(read_topic_stream(spark, user_weather_path),
                                  read_topic_stream(spark, genres_path), delay_ms, hot=hot)
    return _run(_pairs_writer(df, out_path, ("recommendations", RECOMMENDATION) if as_topic else None),
                checkpoint, available_now, keeps_state=spark, idle_batches=False)


CHAIN_COLUMNS = ["key", "email", "trackId", "ts_ms", "loc_partition", "loc_offset",
                 "wx_partition", "wx_offset", "g_partition", "g_offset"]


def chain_stage_two_df(spark: SparkSession, user_weather_path: str, genres_raw: DataFrame,
                       delay_ms: int = DEFAULT_DELAY_MS, width_ms: int = JOIN_WINDOW_MS,
                       hot: DataFrame | None = None) -> DataFrame:
    """Second stage of the streaming chain: user_weather pairs (with event time) x plays.

    The pairs' event time is the later of two inputs, so their order can trail
    by up to the first stage's delay plus the band; the watermark allows both.
    """
    schema = ("key string, email string, weatherType string, ts_ms bigint, loc_partition int, "
              "loc_offset bigint, wx_partition int, wx_offset bigint, event_date date")
    uw = (spark.readStream.schema(schema).option("maxBytesPerTrigger", str(MAX_BATCH_BYTES)).parquet(user_weather_path)
          .where(F.col("email").isNotNull())
          .withColumn("uw_time", F.timestamp_millis("ts_ms"))
          .withWatermark("uw_time", f"{delay_ms + width_ms} milliseconds")
          .select(F.col("email").cast("binary").alias("uw_key"), "uw_time", "loc_partition", "loc_offset", "wx_partition", "wx_offset"))
    j = stream_band_join(uw, _genres(genres_raw, delay_ms), "uw_key", "g_key", "uw_time", "g_time", width_ms, hot=hot,
                         left_id=["loc_partition", "loc_offset", "wx_partition", "wx_offset"],
                         right_id=["g_partition", "g_offset"])
    ts, email = epoch_ms(F.greatest("uw_time", "g_time")), F.col("uw_key").cast("string")
    return j.select(email.alias("key"), email.alias("email"), "trackId", ts.alias("ts_ms"),
                    "loc_partition", "loc_offset", "wx_partition", "wx_offset", "g_partition", "g_offset",
                    F.to_date(F.timestamp_millis(ts)).alias("event_date"))


def run_recommendation_chain_stream(spark: SparkSession, locations_path: str, weathers_path: str,
                                    genres_path: str, user_weather_path: str, out_path: str,
                                    checkpoint_root: str, delay_ms: int = DEFAULT_DELAY_MS,
                                    available_now: bool = True, rejects_path: str | None = None,
                                    rows_per_task: int | None = None):
    """Three raw topics to recommendations through a user_weather table, two checkpointed stages."""
    q1 = run_user_weather_stream(spark, locations_path, weathers_path, user_weather_path,
                                 f"{checkpoint_root}/user_weather", delay_ms, available_now,
                                 rejects_path=rejects_path, rows_per_task=rows_per_task, idle_batches=False)
    if rejects_path:
        run_rejects_stream(spark, {"user_genres": genres_path}, rejects_path,
                           f"{checkpoint_root}/genre-rejects", available_now)
    hot = dump_hot_keys(spark, None, genres_path, rows_per_task,
                        f"{checkpoint_root}/recommendations") if rows_per_task else None
    df = chain_stage_two_df(spark, user_weather_path, read_topic_stream(spark, genres_path), delay_ms, hot=hot)
    w = df.writeStream.format("parquet").option("path", out_path).partitionBy("event_date").outputMode("append")
    q2 = _run(w, f"{checkpoint_root}/recommendations", available_now, keeps_state=spark, idle_batches=False)
    return q1, q2


# ---------------------------------------------------------------- hourly pings

def run_hourly_place_pings(spark: SparkSession, locations_path: str, out_path: str, checkpoint: str,
                           delay_ms: int = DEFAULT_DELAY_MS, available_now: bool = True):
    """Count joinable pings per place key and event hour; each hour is written once, when final."""
    rec = stream_records(read_topic_stream(spark, locations_path), USER_LOCATION, delay_ms)
    counts = (rec.groupBy(F.window("timestamp", "1 hour").alias("w"), F.col("key"))
              .agg(F.count(F.lit(1)).alias("pings"))
              .select("key", F.col("w.start").alias("window_start"), "pings"))
    w = counts.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return _run(w, checkpoint, available_now, keeps_state=spark)


# ---------------------------------------------------------------- upserted state tables

def run_latest_state_stream(spark: SparkSession, topic_path_: str, fields, table, key: str,
                            checkpoint: str, available_now: bool = True, with_email_only: bool = False):
    """Upsert the latest valid record per ``key`` into a versioned table, batch by batch.

    Decoding is stateless; each micro-batch drops its own copies and folds
    into the table, where the newest (ts_ms, partition, offset) per key wins,
    so replaying a batch changes nothing.
    """
    from eventloom.plans.state_tables import upsert_latest
    raw = read_topic_stream(spark, topic_path_)
    dec = decode(raw.select("partition", "offset", epoch_ms("timestamp").alias("ts_ms"),
                            F.col("key").alias("key_bytes"), utf8_text("key").alias("key"), "value"),
                 fields, keep=["partition", "offset", "ts_ms", "key_bytes", "key"])
    if with_email_only:
        rows = dec.where(F.col("valid") & F.col("email").isNotNull())
    else:
        rows = dec.where(F.col("valid") & F.col("key_bytes").isNotNull())
    cols = list(dict.fromkeys(c for c in ("key", *fields, "ts_ms", "partition", "offset") if c != key))
    rows = rows.select(key, *cols)

    def sink(batch, epoch_id):
        upsert_latest(table, batch.dropDuplicates(["partition", "offset"]), key, ["ts_ms", "partition", "offset"])
    return _run(rows.writeStream.foreachBatch(sink), checkpoint, available_now)
