from pyspark.sql import functions as F

from eventloom.plans import recommend, state_tables, users
from eventloom.schemas import LOCATION_WEATHER
from eventloom.streaming import jobs
from helpers import bag


def test_serving_merge_is_idempotent(spark, small_root, scratch):
    rows = recommend.recommendation_chain_job(spark, small_root).cache()
    table = state_tables.serving_table(spark, f"{scratch}/serving", buckets=8)
    part = F.pmod(F.xxhash64(*state_tables.REC_IDS), F.lit(3))
    results = [state_tables.merge_serving(table, rows.where(part == b)) for b in (2, 0, 2, 1, 0)]
    assert results == [True, True, False, True, False]
    assert bag(table.read().drop("bucket").collect()) == bag(recommend.distinct_user_tracks(spark, small_root).collect())


def test_backfill_replaces_only_the_range(spark, small_root, scratch):
    uw = recommend.user_weather_job(spark, small_root).cache()
    lo, hi = uw.agg(F.min("ts_ms"), F.max("ts_ms")).first()
    a, b = lo + (hi - lo) // 4, lo + (hi - lo) // 2
    inside = F.col("ts_ms").between(a, b - 1)
    damaged = uw.where(~inside).unionByName(uw.where(inside).withColumn("weatherType", F.lit("x")))
    table = state_tables.hour_table(spark, f"{scratch}/uw", ", ".join(f"{c} {t}" for c, t in uw.dtypes))
    state_tables.load_by_hour(table, damaged)
    before_outside = bag(table.read().drop("hour").where(~inside).collect())
    state_tables.replace_time_range(table, uw, a, b)
    state_tables.replace_time_range(table, uw, a, b)
    after = table.read().drop("hour")
    assert bag(after.collect()) == bag(uw.collect())
    assert bag(after.where(~inside).collect()) == before_outside


def test_latest_weather_stream_upsert(spark, small_root, scratch):
    from eventloom.sources.topics import topic_path
    table = state_tables.latest_table(spark, f"{scratch}/latest",
                                      "key string, weatherType string, country string, city string, "
                                      "ts_ms bigint, partition int, offset bigint", buckets=4)
    path = topic_path(small_root, "location_weathers")
    for _ in range(2):
        jobs.run_latest_state_stream(spark, path, LOCATION_WEATHER, table, "key", f"{scratch}/cp-{_}")
    got = table.read().select("key", "weatherType", "ts_ms", "partition", "offset")
    assert bag(got.collect()) == bag(users.latest_place_weather(spark, small_root).collect())


def test_an_update_writes_each_bucket_once(spark, scratch):
    table = state_tables.latest_table(spark, f"{scratch}/t", "id bigint", buckets=4)
    table.replace_buckets(spark.range(0, 400, 1, 8).withColumn("bucket", F.col("id") % 4), [0, 1, 2, 3])
    assert len(table.read().inputFiles()) == 4
    assert table.read().where("bucket = id % 4").count() == 400
