"""Erasure and pseudonyms against plain searches, and the jobs on the copies against the originals."""

import hashlib
import json
import unicodedata

from helpers import bag, raw_topic
from oracle import FIELDS, decoded_table

import pyarrow.parquet as pq

from eventloom.plans import ingest, privacy, recommend
from eventloom.schemas import ENVELOPE


def stands_alone(text, address):
    text, address = (text or "").lower(), address.lower()
    def apart(c):
        return not (unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" or c in "._%+-@")
    at = text.find(address)
    while at >= 0:
        before, after = text[:at][-1:], text[at + len(address):][:1]
        if (not before or apart(before)) and (not after or apart(after)):
            return True
        at = text.find(address, at + 1)
    return False


def test_addresses_stand_alone(spark):
    listed = ["ann@x.org", "o'neil@x.org", "É.b@x.org", "a\\Eb@x"]
    texts = ["ann@x.org", "<ANN@X.org>", "x.ann@x.org", "ann@x.org.", "ann@x.orgé", "ann@x.org٣", "ann@x.org²", "ann@x.org ann",
             "joann@x.org, ann@x.org", "o'neil@x.org", "x'o'neil@x.org", "xo'neil@x.org", '"O\'Neil@x.org"', "é.b@x.org",
             "ué.b@x.org", "a\\Eb@x", "a\\eb@x", "a\\eb@xy", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.m for r in df.select("t", privacy.mentions(df.t, listed).alias("m")).collect()}
    assert got == {t: any(stands_alone(t, a) for a in listed) for t in texts}
    assert not df.select(privacy.mentions(df.t, []).alias("m")).where("m").count()


def kept_records(root, listed):
    kept, erased = [], {}
    for topic, fields in FIELDS.items():
        emails = {(r["partition"], r["offset"]): r.get("email") for r in decoded_table(root, topic).to_pylist()}
        rows = {tuple(r[c] for c in ENVELOPE.names) for r in pq.read_table(f"{root}/{topic}_raw.parquet").to_pylist()}
        for r in rows:
            places = [b.decode("utf-8", "replace") if b is not None else None for b in r[:2]] + [emails[r[3], r[4]]]
            if any(stands_alone(p, a) for p in places for a in listed):
                erased[topic] = erased.get(topic, 0) + 1
            else:
                kept.append(r)
    return kept, erased


def test_erasure(spark, small_root, scratch):
    kept, erased = kept_records(small_root, [privacy.KIOSK])
    assert bag(privacy.user_data_erasure(spark, small_root).collect()) == bag(kept)
    some = next(r for r in decoded_table(small_root, "user_locations").to_pylist() if r["email"])["email"]
    kept, erased = kept_records(small_root, [privacy.KIOSK, some])
    report = privacy.erase_addresses(spark, small_root, [privacy.KIOSK, some.upper()], f"{scratch}/once")
    assert {t: n for t, n in report.collect() if n} == erased
    again = privacy.erase_addresses(spark, f"{scratch}/once", [some, privacy.KIOSK], f"{scratch}/twice")
    assert not again.where("erased > 0").count()


def test_escaped_email_is_found(spark, scratch):
    # Made up for the test: the address is spelt with an escape, so only the decoded field shows it.
    rows = [("k", r'{"email":"ann@x.org","trackId":"t"}', 0, 1, 0), ("k", '{"email":"bob@x.org"}', 0, 2, 0)]
    for topic in FIELDS:
        raw_topic(spark, topic, rows if topic == "user_genres" else []).write.parquet(f"{scratch}/in/{topic}_raw.parquet")
    report = privacy.erase_addresses(spark, f"{scratch}/in", ["ann@x.org"], f"{scratch}/out")
    assert {t: n for t, n in report.collect()} == {"user_genres": 1}


def test_pseudonyms(spark, small_root, scratch):
    def name(data):
        return None if data is None else hashlib.sha256(b"change-me" + data).hexdigest()
    want = []
    for topic, fields in FIELDS.items():
        for r in decoded_table(small_root, topic).to_pylist():
            if r["valid"]:
                value = {f: r[f] for f in fields}
                if value.get("email") is not None:
                    value["email"] = name(value["email"].encode())
                key = r["key_bytes"]
                if topic in ("user_genres", "user_weather") and key is not None:
                    key = name(key).encode()
                want.append((topic, r["partition"], r["offset"], key,
                             json.dumps(value, ensure_ascii=False, separators=(",", ":")), r["ts_ms"]))
    got = privacy.pseudonymised_topics(spark, small_root)
    assert bag((*r[:4], json.dumps(json.loads(r.value), ensure_ascii=False, separators=(",", ":")), r.ts_ms)
               for r in got.collect()) == bag(want)


def test_jobs_pair_the_same_records_on_the_copy(spark, small_root, scratch):
    privacy.pseudonymise(spark, small_root, "s3", scratch)
    for job in (recommend.user_weather_job, recommend.recommendation_job, recommend.recommendation_chain_job):
        ids = [c for c in job(spark, small_root).columns if c.endswith(("_partition", "_offset", "ts_ms"))]
        assert bag(job(spark, scratch).select(*ids).collect()) == bag(job(spark, small_root).select(*ids).collect())
    assert not ingest.json_reject_quarantine(spark, scratch).count()
