import pytest

from eventloom.plans import consumers, topic_health
from helpers import bag, duck

TABLES = ["songs_raw", "user_locations_raw", "location_weathers_raw", "user_genres_raw",
          "user_weather_raw", "consumer_commits"]


@pytest.fixture(scope="module")
def con(small_root):
    return duck(small_root, TABLES)


@pytest.mark.parametrize("module,name,sql", [
    (topic_health, "topic_record_dedup", topic_health.TOPIC_RECORD_DEDUP_SQL),
    (topic_health, "partition_offset_summary", topic_health.PARTITION_OFFSET_SUMMARY_SQL),
    (topic_health, "offset_gap_report", topic_health.OFFSET_GAP_REPORT_SQL),
    (topic_health, "late_record_report", topic_health.LATE_RECORD_REPORT_SQL),
    (topic_health, "lateness_summary", topic_health.LATENESS_SUMMARY_SQL),
    (topic_health, "hourly_topic_volume", topic_health.HOURLY_TOPIC_VOLUME_SQL),
    (consumers, "consumer_lag", consumers.CONSUMER_LAG_SQL),
    (consumers, "commit_anomalies", consumers.COMMIT_ANOMALIES_SQL),
    (consumers, "resume_positions", consumers.RESUME_POSITIONS_SQL),
])
def test_matches_sql(spark, con, small_root, module, name, sql):
    assert bag(getattr(module, name)(spark, small_root).collect()) == bag(con.execute(sql).fetchall())


def test_gap_law(spark, small_root):
    gaps = {}
    for r in topic_health.offset_gap_report(spark, small_root).collect():
        gaps[(r.topic, r.partition)] = gaps.get((r.topic, r.partition), 0) + r.missing
    for r in topic_health.partition_offset_summary(spark, small_root).collect():
        assert gaps.get((r.topic, r.partition), 0) == r.max_offset - r.min_offset + 1 - r.records


def test_prior_max_blocks_match_unblocked(spark):
    from eventloom.operators.scans import prior_max
    import random
    rnd = random.Random(3)
    rows = [(g, o, rnd.randint(0, 1000)) for g in range(3) for o in rnd.sample(range(5000), 300)]
    df = spark.createDataFrame(rows, "g int, o long, v long")
    small = prior_max(df, ["g"], "o", "v", "p", block=64).collect()
    for r in small:
        before = [v for g, o, v in rows if g == r.g and o < r.o]
        assert r.p == (max(before) if before else None)
    after = prior_max(df, ["g"], "o", "v", "p", block=64, following=True).collect()
    for r in after:
        later = [v for g, o, v in rows if g == r.g and o > r.o]
        assert r.p == (max(later) if later else None)


def test_console_reader_commits(spark, small_root, scratch):
    import shutil
    commits = f"{scratch}/commits"
    shutil.copytree(f"{small_root}/consumer_commits.parquet", commits) if __import__("os").path.isdir(
        f"{small_root}/consumer_commits.parquet") else spark.read.parquet(
        f"{small_root}/consumer_commits.parquet").write.parquet(commits)
    topic = f"{small_root}/user_genres_raw.parquet"
    first = consumers.run_console_reader(spark, topic, commits, "console-readers", f"{scratch}/out")
    assert first == consumers.topic_console_reader(spark, small_root).count()
    assert consumers.run_console_reader(spark, topic, commits, "console-readers", f"{scratch}/out") == 0


@pytest.mark.parametrize("name", ["lateness_summary", "hourly_topic_volume"])
def test_tasks_grow_with_the_topics(spark, small_root, con, monkeypatch, name):
    rows = topic_health.all_topics(spark, small_root).count()
    monkeypatch.setattr(topic_health, "ROWS_PER_TASK", rows // 20 + 1)
    report = getattr(topic_health, name)(spark, small_root)
    assert ", 20)" in report._jdf.queryExecution().executedPlan().toString()   # hashpartitioning(..., 20)
    assert bag(report.collect()) == bag(con.execute(getattr(topic_health, f"{name.upper()}_SQL")).fetchall())
