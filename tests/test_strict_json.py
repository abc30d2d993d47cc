import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventloom.functions.strict_json import compact_json, decode
from eventloom.schemas import JSON_TOPICS, USER_GENRE
from strict_rule import strict_decode

# Made-up payloads covering each rule of the strict decoder.
CASES = [
    (b'{"email":"a","trackId":"t"}', ("a", "t"), None),
    (b'{"email":"a"}', ("a", None), None),
    (b'{}', (None, None), None),
    (b'{"email":"a","trackId":5}', ("a", "5"), None),
    (b'{"email":"a","trackId":true}', ("a", "true"), None),
    (b'{"email":1.50,"trackId":1e3}', ("1.50", "1e3"), None),
    (b'{"email":5.0 , "trackId" : -0} {"email":7}', ("5.0", "-0"), None),
    (b'{"trackId":1234567890123456789012345678901234567890123}',
     (None, "1234567890123456789012345678901234567890123"), None),
    (b'{"email":"\\"trackId\\": 1, {\\\\","trackId":2.0,"trackId":3.10}', ('"trackId": 1, {\\', "3.10"), None),
    (b'{"email":{"b":1,"b":2}}', None, "nested_field"),
    (b'[{"email":1,"email":2}]', None, "not_object"),
    (b'[{"email":1,"email":2}', None, "not_json"),
    (b'{"email":{"b":1,"b":2}', None, "not_json"),
    (b'{"email":"a","email":"b"}', ("b", None), None),
    (b'{"email":"a"} x', ("a", None), None),
    (b'{\n  "email" : "x",\n  "trackId" : "y"\n}', ("x", "y"), None),
    (b'{"email":null}', (None, None), None),
    (b'', None, "empty"),
    (b'  \n', None, "empty"),
    (None, None, "null_payload"),
    (b'{"email":"a\xff"}', None, "bad_utf8"),
    (b'{"email":"a","x":1}', None, "unknown_field"),
    (b'{"Email":"a"}', None, "unknown_field"),
    (b'{"email":"a","trackId":[1]}', None, "nested_field"),
    (b'{"email":"a","trackId":{"b":1}}', None, "nested_field"),
    (b"{'email':'a'}", None, "not_json"),
    (b'{"email":', None, "not_json"),
    (b'{"email":NaN}', None, "not_json"),
    (b'[{"email":"a"}]', None, "not_object"),
    (b'null', None, "not_object"),
    (b'"text"', None, "not_object"),
    (b'5', None, "not_object"),
]


def test_rule_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, value binary")
    got = {r.i: r for r in decode(df, USER_GENRE).collect()}
    for i, (payload, fields, reason) in enumerate(CASES):
        r = got[i]
        assert r.reason == reason, payload
        assert r.valid == (reason is None)
        assert (r.email, r.trackId) == (fields or (None, None)), payload
        ref_fields, ref_reason = strict_decode(payload, USER_GENRE)
        assert ref_reason == reason


@pytest.mark.parametrize("topic", list(JSON_TOPICS))
def test_matches_python_rule_on_table(spark, small_root, topic):
    from eventloom.plans.ingest import decode_topic
    from eventloom.sources.topics import read_topic, topic_path
    fields = JSON_TOPICS[topic]
    path = topic_path(small_root, topic)
    got = {(r.partition, r.offset): r for r in decode_topic(read_topic(spark, path), fields).collect()}
    for row in pq.read_table(path, columns=["partition", "offset", "value"]).to_pylist():
        want, reason = strict_decode(row["value"], fields)
        r = got[(row["partition"], row["offset"])]
        assert r.reason == reason
        assert (None if not r.valid else {f: r[f] for f in fields}) == want


def test_export_round_trip(spark):
    # Made-up values with quotes, control characters and non-ASCII text.
    rows = [("a\"b\\c", None), ("é\n\u0001", "t"), (None, None)]
    df = spark.createDataFrame(rows, "email string, trackId string")
    out = df.select("email", "trackId", compact_json(USER_GENRE).alias("value"))
    back = decode(out.select("email", "trackId", F.col("value").cast("binary").alias("value")), USER_GENRE,
                  keep=[]).collect()
    assert [(r.email, r.trackId) for r in back] == rows
    assert all(r.valid for r in back)
    assert out.collect()[2].value == '{"email":null,"trackId":null}'


def test_plain_payloads_are_told_from_all_others(spark):
    """Only plain objects skip the parser, and both ways give what the rule says.  The payloads are made up for the test."""
    from eventloom.functions.strict_json import _plain
    plain = ['{"email":"a","trackId":"t"}', ' {\n "email" : "\u00e9" ,\t"trackId":"" } "x":"y"', '{"email":"a,{}:","trackId":"\u007f"}x']
    others = ['{"trackId":"t","email":"a"}', '{"email":"a\\"","trackId":"t"}', '{"email":"a\tb","trackId":"t"}', '{"email":"a","trackId":"t",}',
              '{"email":"a","trackId":"t","email":"b"}', '{"email":"a","trackId":1}', 'x{"email":"a","trackId":"t"}', '{"email":"a","trackId":"t"']
    df = spark.createDataFrame([(p.encode(),) for p in plain + others], "value binary")
    for r in decode(df, USER_GENRE).withColumn("plain", F.col("value").cast("string").rlike(_plain(USER_GENRE))).collect():
        text = bytes(r["value"]).decode()
        want, reason = strict_decode(text.encode(), USER_GENRE)
        assert (r.plain, r.reason) == (text in plain, reason), text
        assert {f: r[f] for f in USER_GENRE} == (want or dict.fromkeys(USER_GENRE)), text
