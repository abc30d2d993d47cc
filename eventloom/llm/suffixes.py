"""Removal of repeated byte strings by suffix arrays built through linear grouping."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from eventloom.llm.storage import stored

#: Text of small groups that shares a suffix array; short arrays stay in the processor's cache.
BLOCK_BYTES = 1 << 14
#: Different contexts of one anchor that are searched together.
BLOCK_CONTEXTS = 500
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
#: Ends each context in a block; UTF-8 has no such byte.
STOP = b"\xff"


def suffix_array(data: bytes) -> list[int]:
    """Starts of the suffixes of ``data`` in order.

    Suffixes are grouped by their longest Lyndon prefix.  Groups, kept as ranges of
    one array, are processed from the highest down: each member points to the last
    smaller suffix before it, and suffixes that are pointed at leave their group for
    a higher one, by how often they are.  The final groups are then filled in order:
    a placed suffix settles all suffixes whose next smaller one it is.
    """
    n = len(data)
    order = np.argsort(np.frombuffer(data, np.uint8), kind="stable").tolist()
    place = [0] * n
    group, size = [0] * n, [0] * n
    start = 0
    for i, s in enumerate(order):
        if data[s] != data[order[start]]:
            start = i
        place[s], group[s] = i, start
        size[start] += 1
    before = [-1] * n
    end = n
    while end:
        start = group[order[end - 1]]
        members = sorted(order[start:end]) if end - start > 1 else [order[start]]
        for s in members:
            p = s - 1
            while p >= 0 and group[p] >= start:
                p = before[p]
            before[s] = p
        by_count = defaultdict(list)
        for p, count in Counter([before[s] for s in members]).items():
            if p >= 0:
                by_count[count].append(p)
        for count in sorted(by_count, reverse=True):
            split = defaultdict(list)
            for p in by_count[count]:
                split[group[p]].append(p)
            for old, moved in split.items():
                last = old + size[old]
                for p in moved:
                    last -= 1
                    other, at = order[last], place[p]
                    order[at], order[last] = other, p
                    place[other], place[p] = at, last
                size[old] -= len(moved)
                if size[old]:
                    size[last] = len(moved)
                    for p in moved:
                        group[p] = last
                else:
                    size[old] = len(moved)
        end = start
    result, free, placed = [-1] * n, list(range(n)), [False] * n

    def settle(s):
        while s >= 0 and not placed[s]:
            at = free[group[s]]
            result[at], placed[s] = s, True
            free[group[s]] = at + 1
            s = before[s]

    settle(n - 1)
    for i in range(n):
        settle(result[i] - 1)
    return result


def anchors(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Content-defined anchors: hash, first and last window, and place, for runs of windows of ``length`` bytes.

    Each window is marked by its inner string of a third of the length with the
    least hash, so equal windows have equal marks; windows with the same mark are
    neighbours and make one row.
    """
    inner = 1 << (length // 3).bit_length() - 1
    raw = np.frombuffer(data, np.uint8)
    hashes = (raw.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE)
    hashes ^= hashes >> np.uint64(29)
    power, span = BASE, 1
    while span < inner:
        hashes = hashes[:-span] * np.uint64(power) + hashes[span:]
        power, span = power * power & MASK, 2 * span
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(BASE)
    width, least, at, span = length - inner + 1, hashes, np.arange(len(hashes), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        left, right = least[:-step], least[step:]
        at = np.where(left <= right, at[:-step], at[step:])
        least = np.minimum(left, right)
        span += step
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return hashes[at[first]].view(np.int64), first, np.r_[first[1:], len(at)] - 1, at[first]


def _shared(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings have in common."""
    size = min(len(a), len(b))
    differs = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return int(differs.argmax()) if differs.any() else size


def _extents(sides: list[bytes]) -> list[int]:
    """How many leading bytes each string shares with any other: in order, that is one of its neighbours."""
    order, found = sorted(range(len(sides)), key=sides.__getitem__), [0] * len(sides)
    for i, j in zip(order, order[1:]):
        shared = _shared(sides[i], sides[j])
        found[i], found[j] = max(found[i], shared), max(found[j], shared)
    return found


def _trimmed(group: list[tuple], length: int) -> list[tuple]:
    """Contexts (name, copies, shift, place of the anchor, text) without ends that no other context has.

    Only what lies between can hold a repeated window, and contexts where that is
    shorter than a window hold none.
    """
    left = _extents([text[:at][::-1] for *_, at, text in group])
    right = _extents([text[at:] for *_, at, text in group])
    return [(name, copies, at - a, a, text[at - a:at + b])
            for (name, copies, _, at, text), a, b in zip(group, left, right) if a + b >= length]


def _merged(group: list[tuple]) -> list[tuple]:
    """Different texts of a group: (text, copies, contexts that have it as (name, copies, shift))."""
    texts = defaultdict(list)
    for name, copies, shift, _, text in group:
        texts[text].append((name, copies, shift))
    return [(text, sum(c for _, c, _ in owners), owners) for text, owners in texts.items()]


def _windows(block: list[tuple], length: int):
    """Different windows of a block of texts by suffix array: the bytes, and where they start as (text, offset)."""
    data = STOP.join(c[0] for c in block) + STOP
    sizes = np.array([len(c[0]) + 1 for c in block])
    owner = np.repeat(np.arange(len(block)), sizes)
    offset = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.array(suffix_array(data))
    order = order[offset[order] + length < sizes[owner[order]]]
    starts = zip(order.tolist(), owner[order].tolist(), offset[order].tolist())
    for window, same in groupby(starts, lambda s: data[s[0]:s[0] + length]):
        yield window, [s[1:] for s in same]


def _repeats(block: list[tuple], length: int, divided: bool):
    """Windows of contexts without copies that occur again: (anchor, id, first, last, copies, digest).

    In a block of a divided group, windows found once come as well, and one row
    without an id for each of the others, to be counted over all blocks by digest.
    """
    hits = defaultdict(list)
    for window, starts in _windows(block, length) if block else ():
        copies = sum(block[k][1] for k, _ in starts)
        if copies > 1:
            for k, offset in starts:
                if block[k][1] == 1:
                    hits[k].append(offset)
        if divided:
            (k, offset), *_ = starts
            name, _, shift = block[k][2][0] if copies == 1 else ((None, None), 0, 0)
            yield *name, shift + offset, shift + offset, copies, xxh3_128_digest(window)
    for k, (text, copies, owners) in enumerate(block):
        at = np.arange(len(text) - length + 1) if copies > 1 else np.sort(hits[k]).astype(int)
        new = np.flatnonzero(np.diff(at) > 1)
        for name, own, shift in owners if len(at) else ():
            if own == 1:
                for first, last in zip(at[np.r_[0, new + 1]].tolist(), at[np.r_[new, len(at) - 1]].tolist()):
                    yield *name, shift + first, shift + last, 2, xxh3_128_digest(repr((name, first)))


def _without_lone_ends(contexts: DataFrame, length: int) -> DataFrame:
    """Contexts of large groups without ends that no other context has, each group sorted over many tasks.

    The text after the anchor is sorted and cut to what a neighbour shares, then the
    same is done to the reversed texts.  The outer rows of a task, whose neighbours
    are elsewhere, stay whole.  ``shift`` tells how much is gone from the start.
    """
    schema = contexts.schema
    names = contexts.columns

    def kept(rows):
        before, row = None, next(rows, None)
        while row:
            after = next(rows, None)
            anchor, name, copies, members, _, at, text = row
            keep = len(text) - at
            if before and after:
                keep = max(_shared(text[at:], r[-1][r[-2]:]) if r[0] == anchor else 0 for r in (before, after))
            if at + keep >= length:
                yield anchor, name, copies, members, len(text) - at - keep, keep, text[:at + keep][::-1]
            before, row = row, after

    def cut(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for some in batched(kept(rows), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], names=names)

    for _ in range(2):
        side = F.expr("substring(context, cast(at as int) + 1)")
        contexts = contexts.repartitionByRange("anchor", side, "id").sortWithinPartitions("anchor", side).mapInArrow(
            cut, schema)
    return contexts


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """Runs of window starts whose bytes also start elsewhere: ``row, runs``.

    ``docs`` is a stored table of ``doc_id, row`` and binary ``text``.  Its windows
    are grouped by anchor; the bytes that an anchor's windows cover are its context.
    A context that occurs again is repeated whole, which its hash tells.  Where an
    anchor has different contexts, one text of each is fetched and they are searched
    through a suffix array.  An anchor with very many different contexts is divided
    over blocks, and its windows are counted across them by digest.
    """
    def marks(batch):
        for row, text in zip(*(c.to_pylist() for c in batch.columns)):
            if len(text) >= length:
                one, first, last, at = anchors(text, length)
                names = np.array([xxh3_64_intdigest(text[a:b + length]) for a, b in zip(
                    first.tolist(), last.tolist())], np.uint64).view(np.int64)
                yield np.full(len(one), row, np.int64), one, names, *(c.astype(np.int32) for c in (first, last, at))

    def mark(batches):
        # Texts are often short: a batch for each would cost more than its rows.
        for batch in batches:
            for some in batched(marks(batch), 500):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*some)],
                                                 names=["row", "anchor", "id", "first", "last", "at"])

    marked = stored(docs.select("row", "text").mapInArrow(
        mark, "row long, anchor long, id long, first int, last int, at int"))
    different = stored(marked.groupBy("anchor", "id").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "first", "last", "at")).alias("sample")))
    open_groups = different.groupBy("anchor").agg(F.count("*").alias("members"), F.min("copies").alias("least")).filter(
        "members > 1 and least = 1").select("anchor", "members")
    wanted = different.join(open_groups, "anchor").select("anchor", "id", "copies", "members", "sample.*").groupBy(
        "row").agg(F.collect_list(F.struct("anchor", "id", "copies", "members", "first", "last", "at")).alias("wanted"))

    def fetch(batches):
        for batch in batches:
            out = [(w["anchor"], w["id"], w["copies"], w["members"], 0, w["at"] - w["first"],
                    text[w["first"]:w["last"] + length])
                   for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist())
                   for w in wanted or ()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=[
                    "anchor", "id", "copies", "members", "shift", "at", "context"])

    # A left join of all columns, so that the caller's join can use the same shuffle of the texts.
    contexts = docs.join(wanted, "row", "left").select("doc_id", "row", "text", "wanted").mapInArrow(
        fetch, "anchor long, id long, copies long, members long, shift long, at long, context binary")
    large = F.col("members") > BLOCK_CONTEXTS
    several = contexts.filter(~large).union(_without_lone_ends(contexts.filter(large), length)).withColumn(
        "part", F.pmod(F.xxhash64("context"), F.when(large, F.ceil(F.col("members") / BLOCK_CONTEXTS)).otherwise(
            F.lit(1)))).repartition("anchor", "part").sortWithinPartitions("anchor", "part")

    def search(batches):
        block = []
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, same in groupby(rows, itemgetter(0, 1)):
            same = list(same)
            group = [((anchor, name), copies, shift, at, text) for anchor, _, _, name, copies, shift, at, text in same]
            if same[0][2] > BLOCK_CONTEXTS:
                yield from _batch(_repeats(_merged(group), length, True))
                continue
            block += _merged(_trimmed(group, length))
            if sum(len(text) for text, *_ in block) > BLOCK_BYTES:
                yield from _batch(_repeats(block, length, False))
                block = []
        yield from _batch(_repeats(block, length, False))

    found = several.select("anchor", "part", "members", "id", "copies", "shift", "at", "context").mapInArrow(
        search, "anchor long, id long, first int, last int, copies long, digest binary")
    partly = found.withColumn("total", F.sum("copies").over(Window.partitionBy("digest"))).filter(
        "total > 1 and id is not null").groupBy("anchor", "id").agg(F.collect_list(F.struct("first", "last")).alias("parts"))
    whole = different.filter("copies > 1").select("anchor", "id", F.lit(None).cast(
        "array<struct<first:int,last:int>>").alias("parts"))
    places = marked.select("row", "anchor", "id", "first", "last").join(whole.union(partly), ["anchor", "id"])
    return places.select("row", F.explode(F.coalesce(
        F.transform("parts", lambda p: F.struct((F.col("first") + p["first"]).alias("first"),
                                                (F.col("first") + p["last"]).alias("last"))),
        F.array(F.struct("first", "last")))).alias("run")).groupBy("row").agg(F.collect_list("run").alias("runs"))


def _batch(rows):
    if rows := list(rows):
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                         names=["anchor", "id", "first", "last", "copies", "digest"])


def without_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every text without the bytes that repeated strings of ``length`` bytes cover.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, the last as bytes.  A string
    is repeated if it also starts anywhere else, in the same document or another;
    strings are judged on the input and never cross documents.  A null text is empty.
    """
    rows = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                              F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")))
    found = repeated_starts(rows, length)

    def cut(batches):
        for batch in batches:
            out = []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kept, at, removed, spans = [], 0, 0, 0
                for run in sorted(runs or (), key=lambda r: r["first"]):
                    first, end = run["first"], run["last"] + length
                    if first > at or not spans:
                        kept.append(text[at:first])
                        spans += 1
                        at = first
                    removed += max(0, end - at)
                    at = max(at, end)
                kept.append(text[at:])
                out.append((len(text), removed, spans, b"".join(kept)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(
                zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(found, "row", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the 400-byte strings that occur more than once."""
    return without_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"), 400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
