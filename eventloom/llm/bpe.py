"""Byte-level BPE by dynamic programming over prefixes.

A BPE encoding is valid exactly if each pair of neighbouring tokens is what BPE
makes of the two tokens' bytes.  So each prefix of a piece has one last token, and
the table of last tokens gives the encoding of every prefix: appending bytes
continues the table, and nothing before them changes.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

# Split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOSE_BLANK = re.compile(r" (?!\S)")
NO_RANK = 1 << 60
# What a worker remembers between texts: at most about 100 MB for each of the two.
REMEMBERED_WORDS = 1 << 18
REMEMBERED_PAIRS = 1 << 19
LONGEST_REMEMBERED = 64
PART_ROWS = 500


def read_ranks(lines) -> dict[bytes, int]:
    """Ranks from the lines of a rank file: base64 of the token's bytes, a blank, its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Ending:
    """A state after some bytes: the tokens that end here, the longest first, and the states that follow."""

    __slots__ = ("text", "tokens", "next")

    def __init__(self, text: bytes, ranks: dict[bytes, int]):
        self.text = text
        self.tokens = [(ranks[text[i:]], len(text) - i) for i in range(len(text)) if text[i:] in ranks]
        self.next: dict[int, Ending] = {}


class PrefixTable:
    """Last token of every prefix of one piece; ``extend`` appends bytes."""

    __slots__ = ("vocabulary", "last", "state")

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.last, self.state = vocabulary, [-1], vocabulary.start

    def extend(self, more: bytes) -> PrefixTable:
        vocabulary, last, state = self.vocabulary, self.last, self.state
        pairs, end = vocabulary.pairs, len(self.last)
        for byte in more:
            state = state.next.get(byte) or vocabulary.follow(state, byte)
            for token, size in state.tokens:
                pair = (last[end - size], token)
                if pairs[pair] if pair in pairs else vocabulary.check(pair):
                    last.append(token)
                    break
            end += 1
        self.state = state
        return self

    def ids(self, end: int | None = None) -> list[int]:
        """Encoding of the first ``end`` bytes, all by default."""
        end = len(self.last) - 1 if end is None else end
        last, sizes, found = self.last, self.vocabulary.sizes, []
        while end:
            token = last[end]
            found.append(token)
            end -= sizes[token]
        return found[::-1]


class Vocabulary:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.heads = {token[:i] for token in ranks for i in range(len(token) + 1)}
        self.start = Ending(b"", ranks)
        self.endings = {b"": self.start}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def follow(self, state: Ending, byte: int) -> Ending:
        """State for the longest tail that begins a token; states are made when a text first needs them."""
        text = state.text + bytes([byte])
        while text not in self.heads:
            text = text[1:]
        if text not in self.endings:
            self.endings[text] = Ending(text, self.ranks)
        state.next[byte] = self.endings[text]
        return state.next[byte]

    def check(self, pair: tuple[int, int]) -> bool:
        """Whether BPE keeps the two tokens apart and whole; -1 stands for no left token."""
        left, right = pair
        want = [self.tokens[right]] if left < 0 else [self.tokens[left], self.tokens[right]]
        parts = [bytes([b]) for b in b"".join(want)]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
            if (least := min(ranks)) == NO_RANK:
                break
            i = ranks.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        self.pairs[pair] = parts == want
        return parts == want

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode()
        whole = self.ranks.get(data)
        return PrefixTable(self).extend(data).ids() if whole is None else [whole]

    def _packed(self, text: str) -> bytes:
        return array("i", [i for piece in self.pattern.findall(text) for i in self.encode_piece(piece)]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text.

        No piece crosses a blank that a visible character follows, so such a text
        is looked up word by word, each with the blank before it.
        """
        if LOOSE_BLANK.search(text):
            return np.frombuffer(self._packed(text), np.int32)
        first, *rest = text.split(" ")
        found = list(map(self.words.get, rest))
        if None in found:
            if len(self.words) > REMEMBERED_WORDS:
                self.words.clear()
            for i, word in enumerate(rest):
                if found[i] is None:
                    found[i] = self.words.get(word) or self._packed(" " + word)
                    if len(word) <= LONGEST_REMEMBERED:
                        self.words[word] = found[i]
        return np.frombuffer(self._packed(first) + b"".join(found), np.int32)

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class EncodedText:
    """A text with its pieces' ids, kept exact while it is edited.

    ``replace`` splits anew from two pieces before the edit, since a split looks at
    most one character past a piece, and stops as soon as a new piece border meets
    an old one behind the edit.
    """

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self.vocabulary, self.text = vocabulary, text
        self.pieces = [m.span() for m in vocabulary.pattern.finditer(text)]
        self.encoded = [vocabulary.encode_piece(text[a:b]) for a, b in self.pieces]

    def ids(self) -> list[int]:
        return [i for piece in self.encoded for i in piece]

    def append(self, more: str) -> EncodedText:
        return self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> EncodedText:
        shift = len(new) - (end - start)
        first = max(0, sum(b < start for _, b in self.pieces) - 1)
        at = self.pieces[first][0] if first < len(self.pieces) else 0
        borders = {a: k for k, (a, _) in enumerate(self.pieces) if a >= end}
        self.text = self.text[:start] + new + self.text[end:]
        spans, encoded, rest = [], [], len(self.pieces)
        for m in self.vocabulary.pattern.finditer(self.text, at):
            if m.start() >= start + len(new) and m.start() - shift in borders:
                rest = borders[m.start() - shift]
                break
            spans.append(m.span())
            encoded.append(self.vocabulary.encode_piece(m.group()))
        self.pieces[first:] = spans + [(a + shift, b + shift) for a, b in self.pieces[rest:]]
        self.encoded[first:] = encoded + self.encoded[rest:]
        return self


@lru_cache(2)
def _vocabulary(lines: tuple[str, ...]) -> Vocabulary:
    return Vocabulary(read_ranks(lines))


def rank_lines(path: str) -> tuple[str, ...]:
    """Lines of a rank file, read where the session runs; a vocabulary has a fixed size."""
    with open(path, encoding="ascii") as lines:
        return tuple(lines)


def encode(docs: DataFrame, ranks: tuple[str, ...], column: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` without ``column``, with its token ids as ``ids``; a null text counts as empty.

    With ``decoded``, the bytes that the ids stand for are added under that name, so that a round trip needs
    one Python worker.  Columns of ``docs`` with a new column's name are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    new = ("ids", "decoded") if decoded else ("ids",)
    rest = [c for c in docs.columns if c not in (column, *new)]

    def run(batches):
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            for part in _parts(batch):
                found = [vocabulary.encode(t or "") for t in part.column(0).to_pylist()]
                back = [pa.array([vocabulary.decode(i.tolist()) for i in found], pa.binary())] if decoded else []
                yield pa.RecordBatch.from_arrays([*part.columns[1:], _lists(found, pa.int32()), *back], names=[*rest, *new])

    rows = docs.select(column, *rest)
    schema = rows.select(*rest, F.array(F.lit(0)).alias("ids"), *[F.lit(b"").alias(c) for c in new[1:]]).schema
    return rows.mapInArrow(run, schema)


def _parts(batch: pa.RecordBatch):
    """The batch in pieces of at most ``PART_ROWS`` rows, so that few texts are held in all their forms at once."""
    for at in range(0, batch.num_rows, PART_ROWS):
        yield batch.slice(at, PART_ROWS)


def decode(encoded: DataFrame, ranks: tuple[str, ...]) -> DataFrame:
    """``encoded`` with the bytes of its ``ids`` as ``decoded`` in their place; null ids give empty bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    rest = [c for c in encoded.columns if c not in ("ids", "decoded")]

    def run(batches):
        tokens = {rank: token for token, rank in read_ranks(shared.value).items()}
        for batch in batches:
            found = [b"".join(map(tokens.__getitem__, i.values.to_pylist())) if i.is_valid else b"" for i in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.binary())],
                                             names=[*rest, "decoded"])

    rows = encoded.select("ids", *rest)
    return rows.mapInArrow(run, rows.select(*rest, F.lit(b"").alias("decoded")).schema)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int32), *arrays]), kind))


def token_digests(docs: DataFrame, ranks: tuple[str, ...]) -> DataFrame:
    """Per document: number of tokens, digest of the ids and digest of the bytes that decode from them."""
    return encode(docs.select("doc_id", "text"), ranks, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of every document's encoding and its round trip."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), rank_lines(path))
