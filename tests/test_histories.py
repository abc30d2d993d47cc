"""Stays, sessions, next tracks and charts against plain loops over the decoded records."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from helpers import bag, raw_topic
from oracle import decoded_table

from eventloom.plans import histories


@pytest.fixture(scope="module")
def busy_root(spark, tmp_path_factory):
    """Tables made up for the test: one busy listener who moves a lot, ties, late records and odd keys."""
    import random
    draw = random.Random(8)
    root = str(tmp_path_factory.mktemp("topics"))
    users, places = ["ann@x", "ann@x", "ann@x", "Bob@x", "é@x"], ["A;b", "A;c", "D;é"]
    def ms():
        return draw.randrange(0, 40) * 100_000 + 86_000_000
    loc = [(draw.choice([*places, None]), '{"email":"%s","country":"A","city":"b"}' % draw.choice(users), n % 2, n, ms())
           for n in range(150)] + [("A;b", '{"country":"A"}', 0, 900, 86_000_000), ("A;b", "broken", 0, 901, 86_000_000)]
    wx = [(draw.choice([*places, None]), '{"weatherType":%s}' % draw.choice(['"Sunny"', '" rainy"', "null"]), n % 2, n, ms())
          for n in range(40)]
    plays = [(draw.choice([*users, b"\xff", None]), '{"trackId":%s}' % draw.choice(['"t%d"' % (n % 6), "null"] * 4 + ["{}"]),
              n % 2, n, ms()) for n in range(300)]
    for topic, rows in (("user_locations", loc), ("location_weathers", wx), ("user_genres", plays)):
        raw_topic(spark, topic, rows + rows[:5]).write.parquet(f"{root}/{topic}_raw.parquet")
    return root


@pytest.fixture(params=["busy", "given"])
def root(request, busy_root, small_root):
    return busy_root if request.param == "busy" else small_root


def when(r):
    return r["ts_ms"], r["partition"], r["offset"]


def valid(root, topic):
    return sorted((r for r in decoded_table(root, topic).to_pylist() if r["valid"] and r["key_bytes"] is not None), key=when)


def by(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def latest(rows, ts_ms):
    return next((r for r in reversed(rows) if r["ts_ms"] <= ts_ms), None)


def text(key):
    return None if key is None else key.decode("utf-8", "replace")


def test_stays(spark, root):
    want = []
    for email, pings in by(valid(root, "user_locations"), lambda r: r["email"]).items():
        stays = [list(g) for _, g in groupby(pings, lambda r: r["key_bytes"])]
        for n, s in enumerate(stays if email is not None else [], 1):
            until = stays[n][0]["ts_ms"] if n < len(stays) else None
            want.append((email, n, text(s[0]["key_bytes"]), s[0]["ts_ms"], s[-1]["ts_ms"], until, len(s)))
    assert bag(histories.user_place_history(spark, root).collect()) == bag(want)


def places(root):
    return by(valid(root, "user_locations"), lambda r: r["email"] and r["email"].encode())


@pytest.mark.parametrize("gap_ms", [200_000, histories.SESSION_GAP_MS])
def test_sessions(spark, root, gap_ms):
    pings, reports, want = places(root), by(valid(root, "location_weathers"), lambda r: r["key_bytes"]), []
    for listener, plays in by(valid(root, "user_genres"), lambda r: r["key_bytes"]).items():
        sessions = []
        for p in plays:
            if not sessions or p["ts_ms"] - sessions[-1][-1]["ts_ms"] > gap_ms:
                sessions.append([])
            sessions[-1].append(p)
        for s in sessions:
            start = s[0]["ts_ms"]
            place = (latest(pings[listener], start) or {}).get("key_bytes")
            weather = (latest(reports[place], start) or {}).get("weatherType") if place is not None else None
            want.append((text(listener), start, s[-1]["ts_ms"], len(s), len({p["trackId"] for p in s} - {None}),
                         text(place), weather))
    assert bag(histories.listening_sessions(spark, root, gap_ms).collect()) == bag(want)


def ranked(counts, k=10):
    """(rank, track, listeners, times) of the best tracks from (track, listener) counts."""
    tracks = by(counts.items(), lambda c: c[0][0])
    rows = [(-len(c), -sum(n for _, n in c), t.encode()) for t, c in tracks.items()]
    return [(rank, t.decode(), -a, -b) for rank, (a, b, t) in enumerate(sorted(rows)[:k], 1)]


def test_next_tracks(spark, root):
    after = defaultdict(Counter)
    for listener, plays in by(valid(root, "user_genres"), lambda r: r["key_bytes"]).items():
        plays = [p for p in plays if p["trackId"] is not None]
        for a, b in zip(plays, plays[1:]):
            if a["trackId"] != b["trackId"] and b["ts_ms"] - a["ts_ms"] <= 300_000:
                after[a["trackId"]][b["trackId"], listener] += 1
    want = [(t, *row) for t, counts in after.items() for row in ranked(counts)]
    assert bag(histories.next_track_suggestions(spark, root).collect()) == bag(want)


def test_charts(spark, root):
    pings, charts = places(root), defaultdict(Counter)
    for p in valid(root, "user_genres"):
        ping = latest(pings[p["key_bytes"]], p["ts_ms"])
        if ping and p["trackId"] is not None:
            day = dt.datetime.fromtimestamp(p["ts_ms"] / 1000, dt.timezone.utc).date()
            charts[text(ping["key_bytes"]), day][p["trackId"], p["key_bytes"]] += 1
    want = [(*key, *row) for key, counts in charts.items() for row in ranked(counts)]
    assert bag(histories.local_charts(spark, root).collect()) == bag(want)
