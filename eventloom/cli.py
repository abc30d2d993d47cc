"""Command-line entry points: each job with its topic locations and parameters.

    python -m eventloom.cli user-weather --locations L --weathers W --out OUT [--rejects R]
    python -m eventloom.cli recommendation-chain --locations L --weathers W --genres G --out OUT
    python -m eventloom.cli report top_played_tracks --tables FOLDER --out OUT
    python -m eventloom.cli affinity-eval --tables FOLDER
    python -m eventloom.cli console-reader --topic T --commits C --group G --out OUT

A topic's location is a Parquet folder or file, or ``kafka://servers/topic``.
Batch jobs write their topic as (key bytes, compact JSON value bytes, topic,
event timestamp) and, with ``--rejects``, the quarantined input records.
"""

from __future__ import annotations

import argparse
import json
import signal
import sys
import threading
from functools import reduce

from eventloom.operators.band_join import DEFAULT_ROWS_PER_TASK
from eventloom.plans import (consumers, estimates, histories, ingest, keys, outreach, playlists, privacy, recommend, songs,
                             topic_health, topics, users)
from eventloom.schemas import (DEFAULT_DELAY_MS, JOIN_WINDOW_MS, JSON_TOPICS, LOCATION_WEATHERS,
                               RECOMMENDATION, SONGS, USER_GENRES, USER_LOCATIONS, USER_WEATHER, USER_WEATHER_TOPIC)
from eventloom.session import build_session
from eventloom.sources.topics import read_topic, topic_rows, write_topic
from eventloom.streaming import jobs
from eventloom.streaming.service import JOBS, TopicService

REPORTS = {f.__name__: f for f in (
    ingest.location_ingest, ingest.weather_ingest, ingest.genre_ingest, ingest.user_weather_ingest,
    ingest.json_reject_quarantine, ingest.reject_summary, ingest.rejects_trend, ingest.json_export, ingest.noncanonical_payloads,
    ingest.unjoinable_summary, ingest.key_payload_mismatch, recommend.distinct_user_tracks,
    recommend.recommendations_per_user, recommend.top_recommended_tracks, recommend.weather_track_preference,
    recommend.user_weather_by_type, recommend.location_match_rate, recommend.unmatched_locations,
    recommend.plays_without_weather, recommend.join_fanout_by_place, topic_health.partition_offset_summary,
    topic_health.offset_gap_report, topic_health.late_record_report, topic_health.lateness_summary,
    topic_health.retry_duplicate_report, topic_health.hot_key_report, topic_health.hourly_topic_volume,
    topic_health.long_payload_report, topic_health.compacted_topic_view, topic_health.topic_record_dedup,
    consumers.consumer_lag, consumers.commit_anomalies, consumers.resume_positions, songs.top_song_lines,
    keys.key_variant_collisions, keys.weather_type_variants, keys.ambiguous_place_keys,
    users.user_activity_summary, users.top_played_tracks, users.latest_place_weather, users.latest_user_place,
    users.weather_coverage_gaps, users.weather_asof_location, estimates.approx_distinct_users_per_place,
    estimates.approx_top_tracks, estimates.approx_lateness_quantiles, estimates.similar_listener_pairs,
    topics.topic_scan, topics.json_ingest, histories.user_place_history, histories.listening_sessions,
    histories.next_track_suggestions, histories.local_charts, playlists.weather_playlist,
    outreach.recommendation_messages, outreach.recommendation_uptake, outreach.shared_accounts)}


def _rejects(spark, inputs: dict[str, str], out: str | None) -> None:
    if not out:
        return
    parts = [ingest.quarantine(ingest.decode_topic(read_topic(spark, path), JSON_TOPICS[t], extra=("value",)), t)
             for t, path in inputs.items()]
    ingest.write_rejects(reduce(lambda a, b: a.unionByName(b), parts), out)


def _serve(spark, a) -> None:
    """Run the linked streaming jobs until the process is asked to end, then stop them cleanly."""
    inputs = {SONGS: a.songs, USER_LOCATIONS: a.locations, LOCATION_WEATHERS: a.weathers, USER_GENRES: a.genres}
    service = TopicService(spark, inputs, {t: f"{a.out.rstrip('/')}/{t}" for t in JOBS}, a.checkpoint, a.rejects)
    asked = threading.Event()
    for name in (signal.SIGTERM, signal.SIGINT):
        signal.signal(name, lambda *_: asked.set())
    try:
        service.start()
        while not asked.wait(5):
            for query in service.running.values():
                if query.exception():
                    raise query.exception()
    finally:
        service.stop()


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="eventloom")
    p.add_argument("--master", default=None)
    sub = p.add_subparsers(dest="cmd", required=True)

    def add(name, *args):
        sp = sub.add_parser(name)
        for a in args:
            sp.add_argument(f"--{a}", required=a not in ("rejects", "user-weather-out", "checkpoint"))
        if name.endswith("-stream"):
            sp.add_argument("--rejects", default=None)
            sp.add_argument("--delay-ms", type=int, default=DEFAULT_DELAY_MS)
        else:
            sp.add_argument("--window-ms", type=int, default=JOIN_WINDOW_MS)
        if name.endswith("-stream") or name == "songs-filter":
            sp.add_argument("--continuous", action="store_true",
                            help="keep running instead of stopping when caught up")
        return sp

    add("user-weather", "locations", "weathers", "out", "rejects")
    add("recommendations", "user-weather", "genres", "out", "rejects")
    add("recommendation-chain", "locations", "weathers", "genres", "out", "user-weather-out", "rejects")
    sp = add("songs-filter", "songs", "out", "checkpoint")
    sp.add_argument("--stream", action="store_true")
    for sp in (add("user-weather-stream", "locations", "weathers", "out", "checkpoint"),
               add("recommendation-stream", "user-weather", "genres", "out", "checkpoint")):
        sp.add_argument("--as-topic", action="store_true", help="write topic records instead of a table")
    add("recommendation-chain-stream", "locations", "weathers", "genres", "out", "user-weather-out", "checkpoint")
    ep = sub.add_parser("affinity-eval", help="hit rates of the affinity model and the popularity baseline")
    ep.add_argument("--tables", required=True)
    cp = sub.add_parser("console-reader", help="read a topic from a group's commits, then commit")
    cp.add_argument("--topic", required=True)
    cp.add_argument("--commits", required=True)
    cp.add_argument("--group", default="console-readers")
    cp.add_argument("--out", required=True)
    dp = sub.add_parser("dedup", help="write one de-duplicated table per topic")
    dp.add_argument("--tables", required=True)
    dp.add_argument("--out", required=True)
    sp = sub.add_parser("service", help="run the linked streaming jobs until told to stop; start again to resume")
    for name in ("songs", "locations", "weathers", "genres", "out", "checkpoint"):
        sp.add_argument(f"--{name}", required=True)
    sp.add_argument("--rejects", default=None)
    ep = sub.add_parser("erase", help="copy the JSON topics without records that mention the given addresses")
    ep.add_argument("--tables", required=True)
    ep.add_argument("--addresses", required=True, help="text file with one address a line")
    ep.add_argument("--out", required=True)
    pp = sub.add_parser("pseudonymise", help="copy the JSON topics with a pseudonym for every email")
    pp.add_argument("--tables", required=True)
    pp.add_argument("--secret-file", required=True)
    pp.add_argument("--out", required=True)
    rp = sub.add_parser("report")
    rp.add_argument("name", choices=sorted(REPORTS))
    rp.add_argument("--tables", required=True)
    rp.add_argument("--out", required=True)
    a = p.parse_args(argv)

    spark = build_session(a.master, app_name=f"eventloom-{a.cmd}")
    once = not getattr(a, "continuous", False)
    if a.cmd == "affinity-eval":
        from eventloom.plans.affinity import evaluate
        print(json.dumps(evaluate(spark, a.tables)))
    elif a.cmd == "console-reader":
        n = consumers.run_console_reader(spark, a.topic, a.commits, a.group, a.out)
        print(json.dumps({"records": n}))
    elif a.cmd == "dedup":
        topic_health.write_deduplicated(spark, a.tables, a.out)
    elif a.cmd == "report":
        REPORTS[a.name](spark, a.tables).write.parquet(a.out)
    elif a.cmd == "service":
        _serve(spark, a)
    elif a.cmd == "erase":
        with open(a.addresses, encoding="utf-8") as lines:
            addresses = [line.strip() for line in lines if line.strip()]
        report = privacy.erase_addresses(spark, a.tables, addresses, a.out)
        print(json.dumps({topic: n for topic, n in report.collect()}))
    elif a.cmd == "pseudonymise":
        with open(a.secret_file, encoding="utf-8") as secret:
            privacy.pseudonymise(spark, a.tables, secret.read().strip(), a.out)
    elif a.cmd == "user-weather":
        uw = recommend.stored_user_weather(read_topic(spark, a.locations), read_topic(spark, a.weathers), a.window_ms)
        write_topic(topic_rows(uw, USER_WEATHER_TOPIC, "email", USER_WEATHER), a.out)
        _rejects(spark, {USER_LOCATIONS: a.locations, LOCATION_WEATHERS: a.weathers}, a.rejects)
    elif a.cmd == "recommendations":
        recs = recommend.recommend_from_topic(read_topic(spark, a.user_weather), read_topic(spark, a.genres),
                                              a.window_ms)
        write_topic(topic_rows(recs, "recommendations", "email", RECOMMENDATION), a.out)
        _rejects(spark, {USER_WEATHER_TOPIC: a.user_weather, USER_GENRES: a.genres}, a.rejects)
    elif a.cmd == "recommendation-chain":
        uw = recommend.stored_user_weather(read_topic(spark, a.locations), read_topic(spark, a.weathers), a.window_ms)
        if a.user_weather_out:
            write_topic(topic_rows(uw, USER_WEATHER_TOPIC, "email", USER_WEATHER), a.user_weather_out)
        recs = recommend.recommend_from_pairs(uw, read_topic(spark, a.genres), a.window_ms)
        write_topic(topic_rows(recs, "recommendations", "email", RECOMMENDATION), a.out)
        _rejects(spark, {USER_LOCATIONS: a.locations, LOCATION_WEATHERS: a.weathers, USER_GENRES: a.genres},
                 a.rejects)
    elif a.cmd == "songs-filter":
        if a.stream:
            jobs.run_songs_filter_stream(spark, a.songs, a.out, a.checkpoint, available_now=once)
        else:
            songs.run_songs_filter(spark, a.songs, a.out)
    elif a.cmd == "user-weather-stream":
        jobs.run_user_weather_stream(spark, a.locations, a.weathers, a.out, a.checkpoint, a.delay_ms, once,
                                     rejects_path=a.rejects, rows_per_task=DEFAULT_ROWS_PER_TASK, as_topic=a.as_topic)
    elif a.cmd == "recommendation-stream":
        jobs.run_recommendation_stream(spark, a.user_weather, a.genres, a.out, a.checkpoint, a.delay_ms, once,
                                       rejects_path=a.rejects, rows_per_task=DEFAULT_ROWS_PER_TASK,
                                       as_topic=a.as_topic)
    elif a.cmd == "recommendation-chain-stream":
        jobs.run_recommendation_chain_stream(spark, a.locations, a.weathers, a.genres, a.user_weather_out,
                                             a.out, a.checkpoint, a.delay_ms, once, rejects_path=a.rejects,
                                             rows_per_task=DEFAULT_ROWS_PER_TASK)
    if not once and (a.cmd != "songs-filter" or a.stream):
        spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
