"""The playlist for the current weather against a plain ranking for each user."""

import unicodedata
from collections import Counter, defaultdict

from helpers import bag
from oracle import USER_WEATHER_SQL, connect, decoded_table

from eventloom.plans import playlists, recommend


def fold(s):
    return unicodedata.normalize("NFKC", s).lower().strip()


def newest(root, topic, key):
    best = {}
    for r in decoded_table(root, topic).to_pylist():
        order = (r["ts_ms"], r["partition"], r["offset"])
        if r["valid"] and r[key] is not None and (r[key] not in best or order > best[r[key]][0]):
            best[r[key]] = order, r
    return {k: r for k, (_, r) in best.items()}


def plain_playlist(root, k):
    counts = defaultdict(Counter)
    for weather, track, n in connect(root).sql(f"""
            WITH uw AS ({USER_WEATHER_SQL})
            SELECT uw.weatherType, g.trackId, count(*) FROM uw JOIN user_genres_dec g
              ON encode(uw.email) = g.key_bytes AND abs(uw.ts_ms - g.ts_ms) <= 300000
            WHERE g.valid AND uw.weatherType IS NOT NULL AND g.trackId IS NOT NULL GROUP BY ALL""").fetchall():
        counts[fold(weather)][track] += n
    played = defaultdict(set)
    for r in decoded_table(root, "user_genres").to_pylist():
        if r["valid"] and r["key_bytes"] is not None:
            played[r["key_bytes"]].add(r["trackId"])
    reports, rows = newest(root, "location_weathers", "key"), []
    for email, place in newest(root, "user_locations", "email").items():
        report = reports.get(place["key"])
        if report and report["weatherType"] is not None:
            weather = fold(report["weatherType"])
            ranked = sorted(counts[weather].items(), key=lambda c: (-c[1], c[0].encode()))
            fresh = [c for c in ranked if c[0] not in played[email.encode()]][:k]
            rows += [(email, rank, track, weather, n) for rank, (track, n) in enumerate(fresh, 1)]
    return rows


def test_playlist(spark, small_root):
    for k in (10, 2):
        assert bag(playlists.weather_playlist(spark, small_root, k).collect()) == bag(plain_playlist(small_root, k))


def test_recommendations_are_joined_once_for_counts_and_labels(spark, small_root):
    counts = recommend.weather_track_counts(spark, small_root)
    assert not [f for f in counts.inputFiles() if "_raw" in f]
