"""Messages, uptake and shared accounts against plain loops."""

import unicodedata
from collections import Counter, defaultdict

import pytest
from helpers import bag, raw_topic
from oracle import decoded_table

from eventloom.plans import outreach, recommend

HOUR = 3_600_000


@pytest.fixture(scope="module")
def recs(spark, small_root):
    rows = recommend.recommendation_chain_job(spark, small_root).where("trackId is not null").collect()
    return Counter((r.email, r.trackId, r.ts_ms) for r in rows)


@pytest.mark.parametrize("wait_ms", [outreach.DAY_MS, HOUR, 1])
def test_messages(spark, small_root, recs, wait_ms):
    want, last = [], {}
    for (email, track, ts_ms), copies in sorted(recs.items()):
        sent = last.get((email, track))
        if sent and ts_ms - sent[2] < wait_ms:
            sent[3] += copies
        else:
            last[email, track] = [email, track, ts_ms, copies - 1]
            want.append(last[email, track])
    got = outreach.recommendation_messages(spark, small_root, wait_ms).collect()
    assert bag(got) == bag(want)
    assert len(got) + sum(r.suppressed for r in got) == recs.total()


@pytest.mark.parametrize("within_ms", [outreach.DAY_MS, HOUR])
def test_uptake(spark, small_root, recs, within_ms):
    plays = defaultdict(list)
    for r in decoded_table(small_root, "user_genres").to_pylist():
        if r["valid"] and r["key_bytes"] is not None and r["trackId"] is not None:
            plays[r["key_bytes"], r["trackId"]].append(r["ts_ms"])
    want = [(e, t, ms, n, min((p for p in plays[e.encode(), t] if ms < p <= ms + within_ms), default=None))
            for (e, t, ms), n in recs.items()]
    got = outreach.recommendation_uptake(spark, small_root, within_ms)
    assert bag(got.collect()) == bag(want)
    days = outreach.uptake_by_day(got).collect()
    assert (sum(d.made for d in days), sum(d.taken_up for d in days)) == (len(want), sum(r[4] is not None for r in want))


def plain_accounts(root, within_ms):
    def fold(s):
        return unicodedata.normalize("NFKC", s).lower().strip()
    seen = defaultdict(set)
    for r in decoded_table(root, "user_locations").to_pylist():
        if r["valid"] and None not in (r["email"], r["country"], r["city"]):
            seen[r["email"]].add((r["ts_ms"], fold(r["country"]), fold(r["city"])))
    for email, rows in seen.items():
        counts = [(len({p[1:] for p in rows if t <= p[0] <= t + within_ms}), -t) for t, *_ in rows]
        if max(counts)[0] > 1:
            yield email, max(counts)[0], -max(counts)[1]


def test_shared_accounts(spark, small_root, scratch):
    # Made up for the test: one account at many places at once, with spellings of one place and records sent twice.
    places = [("A", "b"), ("a ", "B"), ("A", "c"), ("D", "é"), ("D", "É")]
    rows = [("k", '{"email":"u%d","country":"%s","city":"%s"}' % (n % 3 // 2, *places[n * n % 5]), n % 2, n, n * 37_003 % 2_000_000)
            for n in range(90)]
    raw_topic(spark, "user_locations", rows + [(*r[:2], 3, *r[3:]) for r in rows[:9]]).write.parquet(f"{scratch}/user_locations_raw.parquet")
    for root, within_ms in ((scratch, 300_000), (scratch, 50_000), (small_root, 300_000), (small_root, 6 * HOUR)):
        got = outreach.shared_accounts(spark, root, within_ms).collect()
        assert bag(got) == bag(plain_accounts(root, within_ms))
    assert got
