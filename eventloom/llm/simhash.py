"""SimHash near-duplicates by meet-in-the-middle ball hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from xxhash import xxh64_digest

from eventloom.llm.components import connected_components
from eventloom.llm.storage import stored

CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of lower-cased word shingles; 0 for a text without words.

    A bit is set if it is set in over half of the shingles' XXH64 hashes (seed 42).
    Words are runs of anything but ASCII white space; a text shorter than a
    shingle counts as one.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle, len(words))
    starts = [0, *(ends[:len(words) - width] + 1).tolist()]
    stops = ends[width - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), CHUNK):
        part = b"".join([xxh64_digest(joined[s:e], 42)
                         for s, e in zip(starts[i:i + CHUNK], stops[i:i + CHUNK])])
        bits = np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (signed long) for every row of ``docs``; a null text counts as empty."""

    def run(batches):
        for batch in batches:
            ids, texts = batch.columns
            values = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.array(values, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct ``fingerprint`` values and an ``id`` for each.  Every
    fingerprint emits all variants within half the distance; two fingerprints are
    within the full distance exactly if they share a variant.  Those that share
    one are all near each other, so a chain through them keeps them connected,
    and no variant can have more members than its own ball.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    emitted = prints.select("id", "fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
        "id", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    near = Window.partitionBy("variant").orderBy("fingerprint")
    met = emitted.select("id", "fingerprint", F.lag("id").over(near).alias("other"),
                         F.lag("fingerprint").over(near).alias("other_print"))
    return (met.filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_print"))) <= max_bits)
            .select("id", "other").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits.  Equal fingerprints are
    grouped before any comparison, so groups of copies cost one row each.  Rows
    with a null doc_id take part, but never name a component.
    """
    prints = stored(fingerprints(docs, shingle))
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    found = connected_components(near_links(groups.filter("id is not null"), max_bits))
    named = groups.join(found, groups.id == found.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most two differing bits."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(docs, shingle=3, max_bits=2).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
