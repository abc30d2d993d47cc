import os
import threading
import time

import pyarrow.parquet as pq
import pytest

from eventloom.plans import recommend, topic_health
from eventloom.streaming import jobs
from eventloom.streaming import queries as sq
from helpers import bag

WEEK = 7 * 86_400_000


def _split(src: str, dst_dir: str, parts: int) -> list[str]:
    """Write a topic table as several files in time order, returning their paths."""
    t = pq.read_table(src).sort_by([("timestamp", "ascending")])
    os.makedirs(dst_dir, exist_ok=True)
    n = t.num_rows
    paths = []
    for i in range(parts):
        p = os.path.join(dst_dir, f"part-{i}.parquet")
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        paths.append(p)
    return paths


def _stage(files, dst_dir, upto):
    os.makedirs(dst_dir, exist_ok=True)
    for p in files[:upto]:
        target = os.path.join(dst_dir, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_user_weather_stream_restart_equals_batch(spark, small_root, scratch):
    loc = _split(f"{small_root}/user_locations_raw.parquet", f"{scratch}/l_all", 2)
    wx = _split(f"{small_root}/location_weathers_raw.parquet", f"{scratch}/w_all", 2)
    for upto in (1, 2):
        _stage(loc, f"{scratch}/loc", upto)
        _stage(wx, f"{scratch}/wx", upto)
        jobs.run_user_weather_stream(spark, f"{scratch}/loc", f"{scratch}/wx", f"{scratch}/uw", f"{scratch}/cp", WEEK)
    got = spark.read.parquet(f"{scratch}/uw").select(*jobs.UW_COLUMNS)
    assert bag(got.collect()) == bag(recommend.user_weather_job(spark, small_root).collect())


@pytest.mark.parametrize("name,batch", [
    ("recommendation_chain_stream", recommend.recommendation_chain_job),
    ("recommendation_stream", recommend.recommendation_job),
])
def test_stream_joins_equal_batch_with_long_delay(spark, small_root, name, batch):
    got = getattr(sq, name)(spark, small_root, WEEK)
    assert bag(got.collect()) == bag(batch(spark, small_root).collect())


def test_short_delay_gives_sub_multiset(spark, small_root):
    got = bag(sq.user_weather_stream(spark, small_root, 60_000).collect())
    full = bag(recommend.user_weather_job(spark, small_root).collect())
    assert not (got - full)


def test_archive_holds_each_record_once(spark, small_root):
    arch = sq.topic_archive_stream(spark, small_root)
    assert bag(arch.drop("event_date").collect()) == bag(topic_health.topic_record_dedup(spark, small_root).collect())
    assert arch.where("event_date <> to_date(timestamp)").count() == 0


def test_join_state_levels_off(spark, small_root, scratch):
    """With a short delay, buffered rows stay far below the rows read as input grows."""
    loc = _split(f"{small_root}/user_locations_raw.parquet", f"{scratch}/loc", 8)
    wx = _split(f"{small_root}/location_weathers_raw.parquet", f"{scratch}/wx", 8)
    q = jobs.run_user_weather_stream(spark, f"{scratch}/loc", f"{scratch}/wx", f"{scratch}/uw", f"{scratch}/cp",
                                     delay_ms=600_000, max_files_per_trigger=1)
    progress = [p for p in q.recentProgress if p.stateOperators]
    assert len(progress) >= 8
    join_state = [max(op.numRowsTotal for op in p.stateOperators) for p in progress]
    read = sum(p.numInputRows for p in progress)
    assert max(join_state) < read / 3
    assert join_state[-1] <= 2 * max(join_state[: len(join_state) // 2] or [0]) + 100
    got = bag(spark.read.parquet(f"{scratch}/uw").select(*jobs.UW_COLUMNS).collect())
    assert not (got - bag(recommend.user_weather_job(spark, small_root).collect()))


def test_join_keeps_no_more_state_stores_than_cores(spark, small_root, scratch):
    from eventloom.sources.topics import topic_path
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        jobs.run_user_weather_stream(spark, topic_path(small_root, "user_locations"),
                                     topic_path(small_root, "location_weathers"), f"{scratch}/uw", f"{scratch}/cp", WEEK)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = [p for p in os.listdir(f"{scratch}/cp/state/0") if p.isdigit()]
    assert len(stores) == max(spark.sparkContext.defaultParallelism, jobs.LEAST_STATE_TASKS)


def test_stream_rejects_equal_batch_quarantine(spark, small_root, scratch):
    from eventloom.plans import ingest
    from eventloom.sources.topics import topic_path
    inputs = {t: topic_path(small_root, t) for t in ("user_locations", "user_genres")}
    for _ in range(2):
        jobs.run_rejects_stream(spark, inputs, f"{scratch}/rejects", f"{scratch}/cp")
    cols = ["topic", "partition", "offset", "ts_ms", "key", "payload", "reason"]
    got = spark.read.parquet(f"{scratch}/rejects").select(*cols)
    want = ingest.json_reject_quarantine(spark, small_root).where("topic in ('user_locations', 'user_genres')")
    assert bag(got.collect()) == bag(want.select(*cols).collect())


def test_disorder_replay_loss_shrinks_with_delay(spark, small_root):
    rows = sq.stream_disorder_replay(spark, small_root, delays_ms=(60_000, WEEK), slices=4).orderBy("delay_ms").collect()
    assert [r.delay_ms for r in rows] == [60_000, WEEK]
    assert all(r.lost >= 0 and r.pairs + r.lost == r.batch_pairs for r in rows)
    assert rows[-1].lost == 0
    assert rows[0].pairs <= rows[-1].pairs


def test_disorder_replay_runs_its_delays_side_by_side(spark, small_root, monkeypatch):
    started, run = threading.Barrier(2, timeout=60), jobs.run_user_weather_stream

    def together(*args, **kwargs):
        started.wait()
        return run(*args, **kwargs)
    monkeypatch.setattr(jobs, "run_user_weather_stream", together)
    rows = sq.stream_disorder_replay(spark, small_root, delays_ms=(WEEK, 2 * WEEK), slices=2).collect()
    assert [(r.delay_ms, r.lost) for r in rows] == [(WEEK, 0), (2 * WEEK, 0)]


def test_salted_stream_join_equals_batch(spark, small_root, scratch):
    from eventloom.sources.topics import topic_path
    jobs.run_user_weather_stream(spark, topic_path(small_root, "user_locations"),
                                 topic_path(small_root, "location_weathers"), f"{scratch}/uw", f"{scratch}/cp",
                                 WEEK, rows_per_task=200)
    got = spark.read.parquet(f"{scratch}/uw").select(*jobs.UW_COLUMNS)
    assert bag(got.collect()) == bag(recommend.user_weather_job(spark, small_root).collect())


def test_salted_chain_stream_equals_batch(spark, small_root, scratch):
    from eventloom.sources.topics import topic_path
    jobs.run_recommendation_chain_stream(
        spark, topic_path(small_root, "user_locations"), topic_path(small_root, "location_weathers"),
        topic_path(small_root, "user_genres"), f"{scratch}/uw", f"{scratch}/recs", f"{scratch}/cp", WEEK,
        rows_per_task=100)
    got = spark.read.parquet(f"{scratch}/recs").select(*jobs.CHAIN_COLUMNS)
    assert bag(got.collect()) == bag(recommend.recommendation_chain_job(spark, small_root).collect())


def _until(condition, seconds=90):
    end = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < end, "the stream did not deliver in time"
        time.sleep(0.5)


def test_chain_keeps_running_and_takes_new_files(spark, small_root, scratch):
    from eventloom.sources.topics import topic_path
    plays = _split(topic_path(small_root, "user_genres"), f"{scratch}/all", 2)
    _stage(plays, f"{scratch}/plays", 1)
    recs = f"{scratch}/recs"
    running = jobs.run_recommendation_chain_stream(
        spark, topic_path(small_root, "user_locations"), topic_path(small_root, "location_weathers"),
        f"{scratch}/plays", f"{scratch}/uw", recs, f"{scratch}/cp", WEEK, available_now=False)

    def found():
        return spark.read.schema("email string, trackId string").parquet(recs).count()
    try:
        _until(lambda: found() > 0)
        first = found()
        _stage(plays, f"{scratch}/plays", 2)
        want = recommend.recommendation_chain_job(spark, small_root).count()
        assert first < want
        _until(lambda: found() == want)
    finally:
        for q in running:
            q.stop()


def test_streamed_topic_holds_every_pair(spark, small_root):
    from eventloom.functions.strict_json import compact_json
    from eventloom.schemas import USER_WEATHER
    want = recommend.user_weather_job(spark, small_root).select(
        "key", compact_json(USER_WEATHER).alias("value"), "ts_ms")
    got = sq.topic_sink(spark, small_root).selectExpr("string(key)", "string(value)", "unix_millis(timestamp)")
    assert bag(got.collect()) == bag(want.collect())


def test_resumed_join_equals_batch(spark, small_root):
    got = sq.stream_join_resume(spark, small_root)
    assert bag(got.collect()) == bag(recommend.user_weather_job(spark, small_root).collect())


def test_salted_join_keeps_pairs_that_span_a_restart(spark, small_root, scratch):
    from eventloom.plans.recommend import user_weather_job
    from eventloom.sources.topics import read_topic
    from eventloom.streaming.jobs import UW_COLUMNS, run_user_weather_stream
    topics = {t: read_topic(spark, f"{small_root}/{t}_raw.parquet") for t in ("user_locations", "location_weathers")}
    for half in (0, 1):
        # Either side's other half arrives only after the restart.
        for name, rest in (("user_locations", half), ("location_weathers", 1 - half)):
            topics[name].where(f"pmod(offset, 2) = {rest}").coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        run_user_weather_stream(spark, f"{scratch}/user_locations", f"{scratch}/location_weathers", f"{scratch}/out",
                                f"{scratch}/checkpoint", WEEK, rows_per_task=100)
    got = spark.read.parquet(f"{scratch}/out").select(*UW_COLUMNS)
    assert bag(got.collect()) == bag(user_weather_job(spark, small_root).select(*UW_COLUMNS).collect())


def test_caught_up_recommendation_streams_make_no_pass_over_their_state(spark, small_root, scratch):
    from eventloom.sources.topics import topic_path
    places, reports, plays, weather = (topic_path(small_root, t) for t in (
        "user_locations", "location_weathers", "user_genres", "user_weather"))
    idle = spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled")
    queries = [*jobs.run_recommendation_chain_stream(spark, places, reports, plays, f"{scratch}/uw", f"{scratch}/chained", f"{scratch}/cp"),
               jobs.run_recommendation_stream(spark, weather, plays, f"{scratch}/recs", f"{scratch}/cp-recs")]
    for q in queries:
        assert q.recentProgress and all(p.numInputRows for p in q.recentProgress)
    assert spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled") == idle


def test_many_keys_are_checked_for_hot_ones_by_many_tasks(spark, scratch):
    from helpers import raw_topic
    raw_topic(spark, "user_genres", [(f"user{n % 50}@x", None, 0, n, n) for n in range(500)] + [("busy@x", None, 1, n, n) for n in range(99)]).write.parquet(f"{scratch}/plays")
    spark.sparkContext.setJobGroup("hot-keys", "")
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    before = {c: spark.conf.get(c) for c in conf}
    try:
        for c, v in conf.items():
            spark.conf.set(c, v)
        hot = jobs.dump_hot_keys(spark, None, f"{scratch}/plays", 50, f"{scratch}/cp")
    finally:
        for c, v in before.items():
            spark.conf.set(c, v)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("hot-keys") for s in tracker.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [bytes(r["__hk"]) for r in hot.collect()] == [b"busy@x"]
    assert [s.numTasks for s in stages if s].count(5) >= 2   # a single task writes the hot keys, but does not count
