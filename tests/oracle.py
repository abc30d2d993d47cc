"""Test oracle: decode topics in plain Python and answer queries in DuckDB.

Nothing here runs on Spark; it restates what the jobs compute in the most
direct way, so tests can compare multisets of rows.
"""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from strict_rule import strict_decode

FIELDS = {
    "user_locations": ("email", "country", "city"),
    "location_weathers": ("weatherType", "country", "city"),
    "user_genres": ("email", "trackId"),
    "user_weather": ("email", "weatherType"),
}


def decoded_table(root: str, topic: str) -> pa.Table:
    """One row per (partition, offset): ids, ts_ms, key bytes, fields, valid, reason."""
    t = pq.read_table(f"{root}/{topic}_raw.parquet").to_pylist()
    fields = FIELDS[topic]
    seen, rows = set(), []
    for r in t:
        rid = (r["partition"], r["offset"])
        if rid in seen:
            continue
        seen.add(rid)
        d, reason = strict_decode(r["value"], fields)
        row = {"partition": r["partition"], "offset": r["offset"],
               "ts_ms": int(r["timestamp"].timestamp() * 1000 + 0.5) if r["timestamp"] else None,
               "key_bytes": r["key"],
               "key": r["key"].decode("utf-8", "replace") if r["key"] is not None else None,
               "valid": reason is None, "reason": reason}
        for f in fields:
            row[f] = d[f] if d else None
        rows.append(row)
    return pa.Table.from_pylist(rows)


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for topic in FIELDS:
        con.register(f"{topic}_dec", decoded_table(root, topic))
    return con


USER_WEATHER_SQL = """
SELECT l.email AS key, l.email, w.weatherType, greatest(l.ts_ms, w.ts_ms) AS ts_ms,
       l.partition AS loc_partition, l."offset" AS loc_offset,
       w.partition AS wx_partition, w."offset" AS wx_offset
FROM user_locations_dec l JOIN location_weathers_dec w
  ON l.key_bytes = w.key_bytes AND abs(l.ts_ms - w.ts_ms) <= 300000
WHERE l.valid AND w.valid AND l.key_bytes IS NOT NULL AND w.key_bytes IS NOT NULL
"""

CHAIN_SQL = f"""
WITH uw AS ({USER_WEATHER_SQL})
SELECT uw.email AS key, uw.email, g.trackId, greatest(uw.ts_ms, g.ts_ms) AS ts_ms,
       uw.loc_partition, uw.loc_offset, uw.wx_partition, uw.wx_offset,
       g.partition AS g_partition, g."offset" AS g_offset
FROM uw JOIN user_genres_dec g
  ON encode(uw.email) = g.key_bytes AND abs(uw.ts_ms - g.ts_ms) <= 300000
WHERE uw.email IS NOT NULL AND g.valid AND g.key_bytes IS NOT NULL
"""

RECOMMENDATION_SQL = """
SELECT u.key, u.email, g.trackId, greatest(u.ts_ms, g.ts_ms) AS ts_ms,
       u.partition AS uw_partition, u."offset" AS uw_offset,
       g.partition AS g_partition, g."offset" AS g_offset
FROM user_weather_dec u JOIN user_genres_dec g
  ON u.key_bytes = g.key_bytes AND abs(u.ts_ms - g.ts_ms) <= 300000
WHERE u.valid AND g.valid AND u.key_bytes IS NOT NULL AND g.key_bytes IS NOT NULL
"""
