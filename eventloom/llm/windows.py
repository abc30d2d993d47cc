"""Repeated word windows by level-wise doubling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from xxhash import xxh64_digest

CHUNK_BYTES = 8 << 20
SHORTEST = 8
BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def levels(length: int) -> list[int]:
    """Window lengths, each at most twice the one before, up to ``length``."""
    found = [length]
    while found[0] > SHORTEST:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _hashes(words: np.ndarray, size: int, base: np.uint64) -> np.ndarray:
    """Hash of the ``size`` words from each position on; short of the end there is none."""
    found = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        found = found * base + words[k:k + len(found)]
    found ^= found >> np.uint64(31)
    return found * BASES[0]


def _chosen(words: np.ndarray, size: int, length: int) -> np.ndarray:
    """For each window of ``length`` words, where the inner window of ``size`` with the least hash starts.

    Equal windows choose alike, so a window can only be repeated if its choice is.
    """
    inner = _hashes(words, size, BASES[0])
    width = length - size + 1
    if len(inner) < width:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(inner, width)
    return views.argmin(axis=1) + np.arange(len(views))


def _chunks(batches):
    """Rows of the batches as lists, a bounded amount of text at a time."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            rows.append(row)
            size += len(row[1] or b"")
            if size >= CHUNK_BYTES:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def _own(starts: list[int] | None, copy: int) -> np.ndarray:
    """Positions, each once, of those ``starts`` that belong to the text with this ``copy`` number."""
    starts = np.unique(np.array(starts or [], np.int64))
    return starts[starts >> 32 == copy] & 0xFFFFFFFF


def _windows(size: int, before: int | None, length: int):
    """Rows for the windows of one level: two hashes, document, position and whether it is surely repeated.

    Only windows whose choice at the length ``before`` was repeated take part.
    Within a chunk, a window that a smaller document has as well needs no further
    search: it is marked and sent under its document's hash, so a passage that very
    many documents share reaches its task once per chunk and not once per document.
    """
    def run(batches):
        for rows in _chunks(batches):
            found = []
            for doc, text, copy, *alive in rows:
                alive = _own(alive[0], copy) if alive else None
                if doc is None or text is None or before is not None and not len(alive):
                    continue
                words = np.frombuffer(b"".join(map(xxh64_digest, text.split())), ">u8").astype(np.uint64)
                if len(words) < length:
                    continue
                at = _chosen(words, size, length)
                if before is not None:
                    at = at[np.isin(_chosen(words, before, length), alive)]
                at = np.unique(at)
                found.append((_hashes(words, size, BASES[0])[at], _hashes(words, size, BASES[1])[at] >> np.uint64(32) if size == length
                              else np.zeros(len(at), np.uint64),
                              np.full(len(at), doc, np.int64), at + (copy << 32)))
            if not found:
                continue
            one, two, doc, at = map(np.concatenate, zip(*found))
            order = np.lexsort((doc, two, one))
            one, two, doc, at = one[order], two[order], doc[order], at[order]
            new = np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])]
            first = np.flatnonzero(new)
            run_of = np.cumsum(new) - 1
            later = doc != doc[first][run_of]
            shared = np.maximum.reduceat(doc, first)[run_of] != doc[first][run_of]
            own = doc.astype(np.uint64) * BASES[0]
            # In document order, neighbouring rows have most bytes in common and compress well.
            back = np.lexsort((at, doc))
            yield pa.RecordBatch.from_arrays([
                pa.array(doc[back]), pa.array((later if size == length else shared)[back]),
                pa.array(np.where(later, own, one)[back].view(np.int64)), pa.array(at[back]),
                pa.array(np.where(later, np.uint64(0), two)[back].astype(np.uint32).view(np.int32))],
                names=["doc_id", "sure", "one", "at", "two"])
    return run


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Starts of word windows that a document with a smaller id has as well: ``doc_id, starts``.

    ``docs`` has ``doc_id``, binary ``text`` and ``copy``, a number that tells different texts with one id
    apart and stands in the upper half of each start.  Short windows are searched first;
    only what is repeated at one length is looked at again at twice that length.
    Each level sends one row per chosen window, about a quarter of all positions at
    the first.  At the last level 96 bits of hashes stand for a window's words; before
    it 64 do, as a false repeat there only costs a further look.
    """
    # Left joins throughout, so that all levels and the caller share one shuffle of the texts.
    alive, before = None, None
    for size in levels(length):
        source = docs if alive is None else docs.join(alive, "doc_id", "left").select("doc_id", "text", "copy", "starts")
        rows = source.mapInArrow(_windows(size, before, length), "doc_id long, sure boolean, one long, at long, two int")
        same = Window.partitionBy("one", "two")
        smaller = F.min("doc_id").over(same)
        hit = smaller < (F.col("doc_id") if size == length else F.max("doc_id").over(same))
        alive = rows.withColumn("hit", F.col("sure") | hit).filter("hit").groupBy("doc_id").agg(
            F.collect_list("at").alias("starts"))
        before = size
    return alive


def without_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Every document without the words that repeated windows cover: ``doc_id, n_words, n_removed, kept``.

    ``kept`` has the remaining words joined by one blank, as bytes.  Windows are
    judged on the input.  A null text has no words; rows with a null doc_id lose
    nothing and take nothing from others, and rows with one doc_id take nothing from each other.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    repeated = rows.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id", F.lit(1).alias("again"))
    if repeated.isEmpty():
        rows = rows.withColumn("copy", F.lit(0).cast("long"))
    else:
        rows = rows.join(repeated, "doc_id", "left").select("doc_id", "text", F.when(
            F.col("again") == 1, F.shiftrightunsigned(F.xxhash64("text"), 34)).otherwise(0).alias("copy"))
    found = repeated_windows(rows, length)

    def run(batches):
        for chunk in _chunks(batches):
            out = []
            for doc, text, copy, starts in chunk:
                words = (text or b"").split()
                total = len(words)
                at = _own(starts, copy)
                if len(at):
                    edges = np.zeros(total + 1, np.int64)
                    edges[at] += 1
                    np.subtract.at(edges, at + length, 1)
                    words = [w for w, c in zip(words, np.cumsum(edges)) if not c]
                out.append((doc, total, total - len(words), b" ".join(words)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "n_words", "n_removed", "kept"])

    return rows.join(found, "doc_id", "left").select("doc_id", "text", "copy", "starts").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept binary")


def deduplicated_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the 13-word windows that earlier documents have."""
    return without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), 13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
