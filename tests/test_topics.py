"""Topics as they are read, scanned and published, compared record by record with the tables."""

import json

import pyarrow.parquet as pq
import pytest
from helpers import bag
from oracle import FIELDS, decoded_table

from eventloom.plans import topics, users
from eventloom.sources.topics import read_topic
from eventloom.streaming import queries


def raw_records(root, topic):
    """Each record of a topic once, as (partition, offset) -> row."""
    rows = pq.read_table(f"{root}/{topic}_raw.parquet").to_pylist()
    return {(r["partition"], r["offset"]): r for r in rows}


def text(data):
    return None if data is None else data.decode("utf-8", "replace")


def ms(r):
    return round(r["timestamp"].timestamp() * 1000)


def published(root, topic):
    """(topic, partition, offset, key, value, ts_ms) of what a producer sends to ``topic``."""
    if topic == "songs":
        return [(topic, *i, None, text(r["value"]), ms(r)) for i, r in raw_records(root, topic).items() if r["value"] is not None]
    rows = []
    for r in decoded_table(root, topic).to_pylist():
        if r["valid"]:
            value = {f: r[f] for f in FIELDS[topic]}
            place = ";".join("null" if value.get(f) is None else value[f] for f in ("country", "city"))
            key = value["email"] if topic == "user_genres" else place
            rows.append((topic, r["partition"], r["offset"], key, value, r["ts_ms"]))
    return rows


def parsed(rows):
    """Rows with JSON values as tuples of their items, in order."""
    return bag((*r[:4], tuple(json.loads(r[4]).items()) if isinstance(r[4], str) and r[0] != "songs" else
                tuple(r[4].items()) if isinstance(r[4], dict) else r[4], r[5]) for r in rows)


def test_inputs_are_published_whole(spark, small_root, scratch):
    sent = topics.publish_inputs(spark, small_root, scratch)
    want = [r for t in ("songs", "location_weathers", "user_genres") for r in published(small_root, t)]
    assert sent.columns == ["topic", "partition", "offset", "key", "value", "ts_ms"]
    rows = sent.collect()
    assert parsed(rows) == parsed(want)
    for topic in ("songs", "location_weathers", "user_genres"):
        back = read_topic(spark, f"{scratch}/{topic}").selectExpr("string(key)", "string(value)", "unix_millis(timestamp)")
        assert bag(back.collect()) == bag(r[3:] for r in rows if r.topic == topic)


def test_locations_are_keyed_by_their_place(spark, small_root):
    got = users.location_republish(spark, small_root).collect()
    assert parsed(("user_locations", *r) for r in got) == parsed(published(small_root, "user_locations"))


def test_table_publish_keeps_keys_and_values(spark, small_root):
    names = {"user_locations_by_place": "user_locations", "location_weathers_by_place": "location_weathers",
             "user_genres_by_listener": "user_genres", "song_lines": "songs"}
    got = [(names[r.topic], 0, 0, text(r.key), text(r.value), ms(r.asDict())) for r in topics.table_publish(spark, small_root).selectExpr(
        "topic", "key", "value", "timestamp").collect()]
    want = [(t, 0, 0, *r[3:]) for t in names.values() for r in published(small_root, t)]
    assert parsed(got) == parsed(want)


@pytest.mark.parametrize("streamed", [False, True])
def test_scans_return_each_record_once(spark, small_root, streamed):
    if streamed:
        got = queries.topic_source(spark, small_root).select("topic", "key", "value", "partition", "offset")
        names = ["songs", *FIELDS]
    else:
        got, names = topics.topic_scan(spark, small_root), ["user_genres", "user_weather"]
    want = [(t, text(r["key"]), text(r["value"]), *i) for t in names for i, r in raw_records(small_root, t).items()]
    assert bag(got.collect()) == bag(want)


def test_hourly_pings_count_every_ping(spark, small_root):
    want = {}
    for r in decoded_table(small_root, "user_locations").to_pylist():
        if r["valid"] and r["key_bytes"] is not None:
            hour = r["key"], r["ts_ms"] // 3_600_000 * 3_600_000
            want[hour] = want.get(hour, 0) + 1
    week = 7 * 86_400_000
    got = queries.hourly_place_pings_stream(spark, small_root, delay_ms=week).selectExpr("key", "unix_millis(window_start)", "pings")
    assert bag(got.collect()) == bag((*h, n) for h, n in want.items())


def test_late_data_report_accounts_for_every_record(spark, small_root):
    rows = queries.stream_late_data(spark, small_root, slices=4).collect()
    batches = {r.batch_id: r.input_rows for r in rows}
    raw = sum(pq.read_table(f"{small_root}/{t}_raw.parquet").num_rows for t in ("user_locations", "location_weathers"))
    assert sum(batches.values()) == raw
    assert all(r.dropped_by_watermark >= 0 and r.state_rows >= 0 for r in rows)
