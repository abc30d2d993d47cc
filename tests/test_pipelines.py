import oracle
import pytest

from eventloom.plans import recommend
from helpers import bag, raw_topic


@pytest.fixture(scope="module")
def con(small_root):
    return oracle.connect(small_root)


@pytest.mark.parametrize("name,sql", [
    ("user_weather_job", oracle.USER_WEATHER_SQL),
    ("recommendation_chain_job", oracle.CHAIN_SQL),
    ("recommendation_job", oracle.RECOMMENDATION_SQL),
])
def test_joins_match_oracle(spark, con, small_root, name, sql):
    got = bag(getattr(recommend, name)(spark, small_root).collect())
    assert got == bag(con.execute(sql).fetchall())
    assert sum(got.values()) > 0


def test_reports_follow_the_chain(spark, con, small_root):
    rows = con.execute(oracle.CHAIN_SQL).fetchall()
    per_user = {}
    for r in rows:
        per_user.setdefault(r[1], []).append(r)
    got = {r.email: r for r in recommend.recommendations_per_user(spark, small_root).collect()}
    assert set(got) == set(per_user)
    for email, rs in per_user.items():
        g = got[email]
        assert g.recommendations == len(rs)
        assert g.distinct_tracks == len({r[2] for r in rs if r[2] is not None})
        assert (g.first_ts_ms, g.last_ts_ms) == (min(r[3] for r in rs), max(r[3] for r in rs))


def test_match_rate_and_unmatched_partition_locations(spark, con, small_root):
    rate = recommend.location_match_rate(spark, small_root).collect()
    unmatched = recommend.unmatched_locations(spark, small_root).count()
    locations = sum(r.locations for r in rate)
    assert locations == sum(r.matched for r in rate) + unmatched
    matched = con.execute(f"SELECT count(DISTINCT (loc_partition, loc_offset)) FROM ({oracle.USER_WEATHER_SQL})").fetchone()[0]
    assert sum(r.matched for r in rate) == matched


def test_fanout_sums_to_pairs(spark, small_root):
    fan = recommend.join_fanout_by_place(spark, small_root).collect()
    assert sum(r.pairs for r in fan) == recommend.user_weather_job(spark, small_root).count()
    assert all(r.pairs <= r.locations * r.reports for r in fan)


def test_chained_time_uses_pair_time(spark):
    # Made-up records: location at 0, weather at 4 min, plays at -4, -1, 8, 9, 10 min.
    m = 60_000
    loc = raw_topic(spark, "user_locations", [("C;x", '{"email":"u@e","country":"C","city":"x"}', 0, 1, 0)])
    wx = raw_topic(spark, "location_weathers", [("C;x", '{"weatherType":"Sunny","country":"C","city":"x"}', 0, 1, 4 * m)])
    plays = raw_topic(spark, "user_genres", [("u@e", f'{{"email":"u@e","trackId":"t{t}"}}', 0, i, t * m)
                                            for i, t in enumerate([-4, -1, 8, 9, 10])])
    out = recommend.chain(loc, wx, plays).collect()
    assert sorted(r.trackId for r in out) == ["t-1", "t8", "t9"]


def test_null_email_pairs_do_not_recommend(spark):
    loc = raw_topic(spark, "user_locations", [("C;x", "{}", 0, 1, 0)])
    wx = raw_topic(spark, "location_weathers", [("C;x", '{"weatherType":"Sunny","country":"C","city":"x"}', 0, 1, 0)])
    plays = raw_topic(spark, "user_genres", [("null", '{"email":null,"trackId":"t"}', 0, 1, 0)])
    uw = recommend.pair_user_weather(recommend.location_side(loc), recommend.weather_side(wx)).collect()
    assert len(uw) == 1 and uw[0].key is None
    assert recommend.chain(loc, wx, plays).count() == 0


def test_chain_with_salting_forced(spark, con, small_root):
    from eventloom.sources.topics import read_topic, topic_path
    raw = [read_topic(spark, topic_path(small_root, t)) for t in ("user_locations", "location_weathers", "user_genres")]
    got = recommend.chain(*raw, rows_per_task=50).select(*recommend.CHAIN_COLUMNS)
    assert bag(got.collect()) == bag(con.execute(oracle.CHAIN_SQL).fetchall())


def test_cli_chain_writes_topics(spark, small_root, scratch):
    from eventloom import cli
    from eventloom.sources.topics import topic_path
    args = ["recommendation-chain", "--locations", topic_path(small_root, "user_locations"),
            "--weathers", topic_path(small_root, "location_weathers"),
            "--genres", topic_path(small_root, "user_genres"),
            "--out", f"{scratch}/recs", "--user-weather-out", f"{scratch}/uw", "--rejects", f"{scratch}/rejects"]
    assert cli.main(args) == 0
    recs = spark.read.parquet(f"{scratch}/recs")
    assert recs.columns == ["key", "value", "topic", "timestamp"]
    assert recs.count() == recommend.recommendation_chain_job(spark, small_root).count()
    assert spark.read.parquet(f"{scratch}/uw").count() == recommend.user_weather_job(spark, small_root).count()
    assert spark.read.parquet(f"{scratch}/rejects").where("reason is null").count() == 0


def test_published_pairs_give_the_same_recommendations(spark, small_root, scratch):
    """Published records have no offsets; equal ones must each count when the topic is read."""
    from eventloom import cli
    from eventloom.sources.topics import topic_path
    cli.main(["user-weather", "--locations", topic_path(small_root, "user_locations"),
              "--weathers", topic_path(small_root, "location_weathers"), "--out", f"{scratch}/uw"])
    cli.main(["recommendations", "--user-weather", f"{scratch}/uw", "--genres", topic_path(small_root, "user_genres"),
              "--out", f"{scratch}/recs"])
    assert spark.read.parquet(f"{scratch}/recs").count() == recommend.recommendation_chain_job(spark, small_root).count()


def test_published_topics_hold_every_record(spark, small_root):
    from pyspark.sql import functions as F
    from eventloom.plans import topics
    from eventloom.sources.topics import read_topic, records, topic_path
    got = {r.topic: r["count"] for r in topics.table_publish(spark, small_root).groupBy("topic").count().collect()}
    want = {r.topic: r["n"] for r in topics.json_ingest(spark, small_root).where("valid").groupBy("topic")
            .agg(F.count("*").alias("n")).collect()}
    songs = records(read_topic(spark, topic_path(small_root, "songs"))).where("value is not null").count()
    assert got == {"user_locations_by_place": want["user_locations"], "song_lines": songs,
                   "location_weathers_by_place": want["location_weathers"], "user_genres_by_listener": want["user_genres"]}


def test_event_time_header_overrides_the_send_time(spark):
    """Made-up messages as a broker returns them: with, without and with a damaged event-time header."""
    from eventloom.sources.topics import kafka_address, with_event_time
    rows = [(b"k", b"v", "t", 0, i, 9_000, headers) for i, headers in enumerate(
        [[("event_time_ms", bytearray(b"1500"))], None, [("event_time_ms", bytearray(b"x"))], []])]
    raw = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, ms long, "
                                      "headers array<struct<key: string, value: binary>>")
    sent = raw.selectExpr("* except (ms)", "timestamp_millis(ms) timestamp", "0 timestampType")
    got = {r.offset: r.ms for r in with_event_time(sent).selectExpr("offset", "unix_millis(timestamp) ms").collect()}
    assert got == {0: 1500, 1: 9000, 2: 9000, 3: 9000}
    assert kafka_address("kafka://a:9092,b:9092/plays") == ("a:9092,b:9092", "plays")
    assert kafka_address("/data/plays.parquet") is None
