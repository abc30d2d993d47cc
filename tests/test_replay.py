"""Repair of payloads by examples, and the replayed recommendations against the flagship over repaired tables."""

import json

import pytest
from helpers import bag, raw_topic
from strict_rule import strict_decode

from eventloom.functions.loose_json import repaired_payload
from eventloom.plans import replay
from eventloom.plans.recommend import recommendation_chain_job
from eventloom.sources.topics import read_topic, topic_path

FIELDS = ("email", "trackId")


@pytest.mark.parametrize("text, want", [
    ("{'email':'a\"b','trackId':'x'}", ('a"b', "x")),
    (r"""{'email':'o\'n\\','trackId':"p\'q"}""", ("o'n\\", "p'q")),
    ('{"EMAIL":"a","TrackID":1.50,"email":"b"}', ("b", "1.50")),
    ('{"email":"a","Email":null,"more":{"x":[1,{"y":2}]}}', (None, None)),
    ('[[{"email":["a"],"trackId":[[true]]}]] rest', ("a", "true")),
    (' {}', (None, None)), ('[{"email":"a"},{"email":"b"}]', None), ('{"email":["a","b"]}', None), ('{"email":[]}', None),
    ('{"email":{"a":1}}', None), ('{"email":[{"a":1}]}', None), ('{"email":"a"', None), ("{'email':'a}", None), ('"email"', None),
    ("[]", None), ("null", None), ("", None), ('{"email":NaN}', None), ('{email:"a"}', None), ('{"email":"a",}', None),
    ('{"email":"a\\qb"}', None), ('{"emaİl":"a"}', (None, None)), ("[" * 100_000, None)])
def test_repairs(text, want):
    got = repaired_payload(text, FIELDS)
    assert (got and tuple(json.loads(got).get(f) for f in FIELDS)) == want
    if got:
        assert strict_decode(got.encode(), FIELDS)[1] is None


def test_missed_recommendations(spark, small_root, scratch):
    report = replay.repair_quarantined(spark, small_root, f"{scratch}/fixed").collect()
    assert sum(r.repaired for r in report) > 0
    for topic in replay.SIDES:
        both = read_topic(spark, topic_path(small_root, topic)).unionByName(read_topic(spark, topic_path(f"{scratch}/fixed", topic)))
        both.write.parquet(topic_path(f"{scratch}/all", topic))
    want = bag(recommendation_chain_job(spark, f"{scratch}/all").collect()) - bag(recommendation_chain_job(spark, small_root).collect())
    assert bag(replay.quarantine_replay(spark, small_root).collect()) == want


def test_one_repaired_record_is_enough(spark, scratch):
    # Made up for the test: only the play is quarantined, for its single quotes.
    topics = {"user_locations": ("A;b", '{"email":"u","country":"A","city":"b"}'), "location_weathers": ("A;b", '{"weatherType":"Sunny"}'),
              "user_genres": ("u", "{'email':'u','trackid':['t']}")}
    for topic, (key, value) in topics.items():
        raw_topic(spark, topic, [(key, value, 0, 1, 0)] * 2).write.parquet(topic_path(scratch, topic))
    assert [(r.email, r.trackId) for r in replay.quarantine_replay(spark, scratch).collect()] == [("u", "t")]
    assert not recommendation_chain_job(spark, scratch).count()


def test_unchanged_pairs_meet_only_repaired_plays(spark, scratch, monkeypatch):
    # Made up for the test: of two plays, one is quarantined for its single quotes.
    place, report = '{"email":"u","country":"A","city":"b"}', '{"weatherType":"Sunny"}'
    topics = {"user_locations": [("A;b", place, 0, 1, 0)], "location_weathers": [("A;b", report, 0, 1, 0)],
              "user_genres": [("u", '{"email":"u","trackId":"old"}', 0, 1, 0), ("u", "{'email':'u','trackId':'new'}", 0, 2, 0)]}
    for topic, rows in topics.items():
        raw_topic(spark, topic, rows).write.parquet(topic_path(scratch, topic))
    joined, join = [], replay.recommend_from_pairs

    def counted(pairs, plays):
        joined.append((pairs.count(), plays.count()))
        return join(pairs, plays)
    monkeypatch.setattr(replay, "recommend_from_pairs", counted)
    assert [r.trackId for r in replay.quarantine_replay(spark, scratch).collect()] == ["new"]
    assert joined == [(0, 3), (1, 1)]
