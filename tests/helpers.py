"""Shared test helpers: multiset comparison and small topic frames."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def bag(rows):
    def norm(v):
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, (bytearray, memoryview)):
            return bytes(v)
        if isinstance(v, list):
            return tuple(v)
        return v
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def raw_topic(spark, topic, rows):
    """A topic frame from (key, value, partition, offset, ms after BASE) tuples."""
    from eventloom.schemas import ENVELOPE
    data = [(None if k is None else (k.encode() if isinstance(k, str) else k),
             None if v is None else (v.encode() if isinstance(v, str) else v),
             topic, p, o, BASE + dt.timedelta(milliseconds=ms), 0) for k, v, p, o, ms in rows]
    return spark.createDataFrame(data, ENVELOPE)


def duck(root, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
