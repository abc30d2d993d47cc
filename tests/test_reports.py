"""Reports checked against direct Python computations over the same tables."""

import collections
import json
import unicodedata

import pyarrow.parquet as pq
import pytest

import oracle

from eventloom.plans import ingest, keys, topic_health, users
from helpers import bag

TOPICS = ["songs", "user_locations", "location_weathers", "user_genres", "user_weather"]


@pytest.fixture(scope="module")
def raw(small_root):
    out = {}
    for t in TOPICS:
        rows, seen = [], set()
        for r in pq.read_table(f"{small_root}/{t}_raw.parquet").to_pylist():
            if (r["partition"], r["offset"]) in seen:
                continue
            seen.add((r["partition"], r["offset"]))
            r["ts_ms"] = round(r["timestamp"].timestamp() * 1000)
            rows.append(r)
        out[t] = rows
    return out


@pytest.fixture(scope="module")
def dec(small_root):
    return {t: oracle.decoded_table(small_root, t).to_pylist() for t in oracle.FIELDS}


def text(b):
    return None if b is None else b.decode("utf-8", "replace")


def fold(s):
    return None if s is None else unicodedata.normalize("NFKC", s).lower().strip()


def test_hot_key_report(spark, small_root, raw):
    want = []
    for t in TOPICS:
        c = collections.Counter(r["key"] for r in raw[t] if r["key"] is not None)
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        want += [(t, i + 1, text(k), n, n / len(raw[t])) for i, (k, n) in enumerate(ranked)]
    got = topic_health.hot_key_report(spark, small_root).collect()
    assert bag(got) == bag(want)


def test_retry_duplicates(spark, small_root, raw):
    want = []
    for t in TOPICS:
        g = collections.defaultdict(list)
        for r in raw[t]:
            g[(r["partition"], r["key"], r["value"], r["ts_ms"])].append(r["offset"])
        want += [(t, p, min(o), len(o), text(k), ts) for (p, k, v, ts), o in g.items() if len(o) > 1]
    assert bag(topic_health.retry_duplicate_report(spark, small_root).collect()) == bag(want)


def test_compacted_view(spark, small_root, raw):
    last = {}
    for r in raw["user_genres"]:
        if r["key"] is None:
            continue
        k = (r["partition"], r["key"])
        if k not in last or r["offset"] > last[k]["offset"]:
            last[k] = r
    want = [(p, text(k), r["offset"], text(r["value"]), r["ts_ms"]) for (p, k), r in last.items()
            if r["value"] is not None]
    assert bag(topic_health.compacted_topic_view(spark, small_root).collect()) == bag(want)


def test_long_payloads(spark, small_root, raw):
    want = [(t, r["partition"], r["offset"], len(r["value"]), text(r["key"])) for t in TOPICS for r in raw[t]
            if r["value"] is not None and len(r["value"]) > 1024]
    assert bag(topic_health.long_payload_report(spark, small_root).collect()) == bag(want)


def test_key_variant_collisions(spark, small_root, raw):
    want = []
    for t in ["user_locations", "location_weathers", "user_genres", "user_weather"]:
        groups = collections.defaultdict(collections.Counter)
        for r in raw[t]:
            if r["key"] is not None:
                k = text(r["key"])
                groups[fold(k)][k] += 1
        for nk, ks in groups.items():
            if len(ks) >= 2:
                want.append((t, nk, len(ks), tuple(sorted(ks, key=lambda s: s.encode())), sum(ks.values())))
    assert bag(keys.key_variant_collisions(spark, small_root).collect()) == bag(want)


def test_weather_type_variants(spark, small_root, dec):
    want = collections.Counter()
    for t in ["location_weathers", "user_weather"]:
        for r in dec[t]:
            if r["valid"]:
                want[(t, r["weatherType"])] += 1
    exp = [(t, w, fold(w), n) for (t, w), n in want.items()]
    assert bag(keys.weather_type_variants(spark, small_root).collect()) == bag(exp)


def test_ambiguous_place_keys(spark, small_root, dec):
    pairs = collections.Counter()
    for t in ["user_locations", "location_weathers"]:
        for r in dec[t]:
            if r["valid"]:
                pairs[(r["country"], r["city"])] += 1
    by_key = collections.defaultdict(list)
    for (c, y), n in pairs.items():
        by_key[f"{'null' if c is None else c};{'null' if y is None else y}"].append(n)
    want = [(k, len(v), sum(v)) for k, v in by_key.items() if len(v) >= 2]
    assert bag(keys.ambiguous_place_keys(spark, small_root).collect()) == bag(want)


def test_user_activity(spark, small_root, dec):
    acc = {}
    for r in dec["user_locations"]:
        if r["valid"] and r["email"] is not None:
            a = acc.setdefault(r["email"], [0, 0, set(), []])
            a[0] += 1
            if r["key_bytes"] is not None:
                a[2].add(r["key_bytes"])
            a[3].append(r["ts_ms"])
    for r in dec["user_genres"]:
        if r["valid"] and r["key_bytes"] is not None:
            a = acc.setdefault(r["key"], [0, 0, set(), []])
            a[1] += 1
            a[3].append(r["ts_ms"])
    want = [(e, a[0], a[1], len(a[2]), min(a[3]), max(a[3])) for e, a in acc.items()]
    assert bag(users.user_activity_summary(spark, small_root).collect()) == bag(want)


def test_latest_user_place(spark, small_root, dec):
    best = {}
    for r in dec["user_locations"]:
        if r["valid"] and r["email"] is not None:
            k = (r["ts_ms"], r["partition"], r["offset"])
            if r["email"] not in best or k > best[r["email"]][0]:
                best[r["email"]] = (k, r)
    want = [(e, r["key"], r["country"], r["city"], r["ts_ms"], r["partition"], r["offset"])
            for e, (_, r) in best.items()]
    assert bag(users.latest_user_place(spark, small_root).collect()) == bag(want)


def test_top_played_tracks(spark, small_root, dec):
    plays, listeners = collections.Counter(), collections.defaultdict(set)
    for r in dec["user_genres"]:
        if r["valid"] and r["trackId"] is not None:
            plays[r["trackId"]] += 1
            if r["key_bytes"] is not None:
                listeners[r["trackId"]].add(r["key_bytes"])
    ranked = sorted(plays.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:100]
    want = [(i + 1, t, n, len(listeners[t])) for i, (t, n) in enumerate(ranked)]
    assert [tuple(r) for r in users.top_played_tracks(spark, small_root).orderBy("rank").collect()] == want


def test_export_and_noncanonical(spark, small_root, raw, dec):
    canon = {}
    for t, fields in oracle.FIELDS.items():
        for r in dec[t]:
            if r["valid"]:
                canon[(t, r["partition"], r["offset"])] = json.dumps(
                    {f: r[f] for f in fields}, ensure_ascii=False, separators=(",", ":"))
    got = {(r.topic, r.partition, r.offset): r.value for r in ingest.json_export(spark, small_root).collect()}
    assert got == canon
    raws = {(t, r["partition"], r["offset"]): r["value"] for t in oracle.FIELDS for r in raw[t]}
    want = [(t, p, o, text(raws[(t, p, o)]), v) for (t, p, o), v in canon.items()
            if raws[(t, p, o)] != v.encode()]
    assert bag(ingest.noncanonical_payloads(spark, small_root).collect()) == bag(want)


def test_unjoinable_and_reject_summary(spark, small_root, dec):
    want, reasons = [], []
    for t, fields in oracle.FIELDS.items():
        rows = dec[t]
        nk = sum(r["key_bytes"] is None for r in rows)
        bad = sum(r["key_bytes"] is not None and not r["valid"] for r in rows)
        ok = [r for r in rows if r["key_bytes"] is not None and r["valid"]]
        nf = sum(any(r[f] is None for f in fields) for r in ok)
        want.append((t, len(rows), nk, bad, len(ok), nf))
        c = collections.Counter(r["reason"] for r in rows if r["reason"])
        reasons += [(t, k, n, n / len(rows)) for k, n in c.items()]
    assert bag(ingest.unjoinable_summary(spark, small_root).collect()) == bag(want)
    assert bag(ingest.reject_summary(spark, small_root).collect()) == bag(reasons)


def test_key_payload_mismatch(spark, small_root, dec):
    want = []
    for t in oracle.FIELDS:
        for r in dec[t]:
            if not r["valid"] or r["key_bytes"] is None:
                continue
            if t in ("user_locations", "location_weathers"):
                imp = f"{'null' if r['country'] is None else r['country']};{'null' if r['city'] is None else r['city']}"
            else:
                imp = r["email"]
            if imp is None or r["key_bytes"] != imp.encode():
                want.append((t, r["partition"], r["offset"], r["key"], imp))
    assert bag(ingest.key_payload_mismatch(spark, small_root).collect()) == bag(want)


def test_weather_track_preference(spark, small_root):
    from eventloom.plans import recommend
    con = oracle.connect(small_root)
    rows = con.execute(f"""
        WITH uw AS ({oracle.USER_WEATHER_SQL}), c AS ({oracle.CHAIN_SQL})
        SELECT uw.weatherType, c.trackId FROM c JOIN uw USING (loc_partition, loc_offset, wx_partition, wx_offset)
        WHERE c.trackId IS NOT NULL AND uw.weatherType IS NOT NULL""").fetchall()
    counts = collections.defaultdict(collections.Counter)
    for w, t in rows:
        counts[fold(w)][t] += 1
    want = []
    for w, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
        want += [(w, i + 1, t, n) for i, (t, n) in enumerate(ranked)]
    assert bag(recommend.weather_track_preference(spark, small_root).collect()) == bag(want)


def test_plays_without_weather_law(spark, small_root, dec):
    from eventloom.plans import recommend
    con = oracle.connect(small_root)
    used = {tuple(r) for r in con.execute(f"SELECT DISTINCT g_partition, g_offset FROM ({oracle.CHAIN_SQL})").fetchall()}
    joinable = {(r["partition"], r["offset"]) for r in dec["user_genres"] if r["valid"] and r["key_bytes"] is not None}
    got = {(r.partition, r.offset) for r in recommend.plays_without_weather(spark, small_root).collect()}
    assert got == joinable - used


def test_weather_asof_location(spark, small_root):
    con = oracle.connect(small_root)
    want = con.execute("""
        WITH l AS (SELECT * FROM user_locations_dec WHERE valid AND key_bytes IS NOT NULL),
        w AS (SELECT * FROM location_weathers_dec WHERE valid AND key_bytes IS NOT NULL),
        c AS (SELECT l.partition lp, l."offset" lo, w.weatherType, w.ts_ms wts, w.partition wp, w."offset" wo,
                     row_number() OVER (PARTITION BY l.partition, l."offset"
                                        ORDER BY w.ts_ms DESC, w.partition DESC, w."offset" DESC) rn
              FROM l JOIN w ON l.key_bytes = w.key_bytes AND w.ts_ms <= l.ts_ms)
        SELECT l.partition, l."offset", l.key, l.email, l.ts_ms, c.weatherType, c.wts, c.wp, c.wo
        FROM l LEFT JOIN c ON c.lp = l.partition AND c.lo = l."offset" AND c.rn = 1""").fetchall()
    assert bag(users.weather_asof_location(spark, small_root).collect()) == bag(want)


def test_weather_coverage_gaps(spark, small_root):
    con = oracle.connect(small_root)
    want = con.execute("""
        WITH t AS (SELECT DISTINCT key, ts_ms FROM location_weathers_dec WHERE valid AND key_bytes IS NOT NULL),
        x AS (SELECT key, lag(ts_ms) OVER (PARTITION BY key ORDER BY ts_ms) a, ts_ms b FROM t)
        SELECT key, a, b, b - a FROM x WHERE b - a > 600000""").fetchall()
    assert bag(users.weather_coverage_gaps(spark, small_root).collect()) == bag(want)


def test_join_fanout_by_place(spark, small_root, dec):
    from eventloom.plans import recommend
    con = oracle.connect(small_root)
    per_loc = collections.Counter((r[0], r[1], r[2]) for r in con.execute(f"""
        SELECT l.key, u.loc_partition, u.loc_offset FROM ({oracle.USER_WEATHER_SQL}) u
        JOIN user_locations_dec l ON l.partition = u.loc_partition AND l."offset" = u.loc_offset""").fetchall())
    keys = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in dec["user_locations"]:
        if r["valid"] and r["key_bytes"] is not None:
            keys[r["key"]][0] += 1
    for r in dec["location_weathers"]:
        if r["valid"] and r["key_bytes"] is not None:
            keys[r["key"]][1] += 1
    for (k, _, _), n in per_loc.items():
        keys[k][2] += n
        keys[k][3] = max(keys[k][3], n)
    want = [(k, *v) for k, v in keys.items()]
    assert bag(recommend.join_fanout_by_place(spark, small_root).collect()) == bag(want)


def test_rejects_trend_sums_to_quarantine(spark, small_root):
    trend = ingest.rejects_trend(spark, small_root).collect()
    summary = {(r.topic, r.reason): r.records for r in ingest.reject_summary(spark, small_root).collect()}
    totals = collections.Counter()
    for r in trend:
        totals[(r.topic, r.reason)] += r.records
    assert dict(totals) == summary
