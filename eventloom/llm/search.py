"""Ranked lexical search by best-first intervals of documents.

Documents are read in shards.  A shard holds a posting list for each term that the
queries use: the documents with the term and what the term adds to their score there.  A
sparse table over the lists gives the largest such impact in any stretch of a list at once, and
the sum of these maxima over a query's terms bounds the score of every document in an
interval.  The search always takes the interval with the highest bound, scores its
document of the highest impact, and puts back what lies on either side; intervals
that cannot reach the best documents found so far are never opened.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventloom.llm.storage import stored
from eventloom.operators.ranking import top_k_per_group

# Bytes of text that are split into terms at once.
PIECE = 1 << 20
# Postings of one shard, and intervals that are opened together.
SHARD_POSTINGS = 1 << 20
OPENED = 64
# Text of the queries that are answered in one pass over the documents.
QUERY_BYTES = 4 << 20

# ASCII letters and digits and all other characters beyond ASCII belong to terms; A-Z count as a-z.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def count_terms(text: bytes) -> Counter:
    """Occurrences of each term of a UTF-8 text."""
    folded, found, start = text.translate(FOLD), Counter(), 0
    while start < len(folded):
        end = folded.find(b" ", start + PIECE)
        end = len(folded) if end < 0 else end
        found.update(folded[start:end].split())
        start = end
    return found


class Shard:
    """Posting lists of some documents, in the order of their ids, for terms numbered from 0.

    ``postings`` are arrays ``term, doc, impact`` without repeats of (term, doc).
    """

    def __init__(self, n_docs: int, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((docs, terms))
        self.n_docs = n_docs
        # One more entry than there are postings, so that an empty stretch can be looked up.
        self.keys = np.append(terms[order].astype(np.int64) * n_docs + docs[order], np.iinfo(np.int64).max)
        self.impacts = np.append(impacts[order], 0)
        levels = max(int(np.bincount(terms).max(initial=0)), 1).bit_length()
        self.tops = np.empty((levels, len(self.impacts)), np.int32)
        self.tops[0] = np.arange(len(self.impacts))
        for level in range(1, levels):
            half = 1 << (level - 1)
            left, right = self.tops[level - 1, :-half], self.tops[level - 1, half:]
            self.tops[level, :-half] = np.where(self.impacts[right] > self.impacts[left], right, left)
            self.tops[level, -half:] = self.tops[level - 1, -half:]

    def top(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Positions of the first largest impacts in stretches ``[start, stop)`` of the lists; an empty one gives the end."""
        size = stop - start
        level = np.maximum(np.frexp(size)[1] - 1, 0)
        left, right = self.tops[level, start], self.tops[level, stop - (1 << level)]
        best = np.where(self.impacts[right] > self.impacts[left], right, left)
        return np.where(size > 0, best, len(self.impacts) - 1)

    def best(self, terms: np.ndarray, times: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k documents with the highest scores above 0, as (score, document), best first.

        A score sums the impacts of the ``terms``, each counted ``times``; of equal scores the first documents count.
        """
        if not len(terms):
            return []
        first = terms * self.n_docs
        found: list[tuple[int, int]] = []      # a heap with the worst on top: (score, -document)
        waiting: list[tuple] = []              # a heap with the highest bound on top

        def wait(start, stop, begin):
            tops = self.top(start, stop)
            gains = self.impacts[tops] * times
            bounds, leads = gains.sum(axis=1), gains.argmax(axis=1)
            for i in np.flatnonzero(bounds > 0):
                lead = leads[i]
                doc = int(self.keys[tops[i, lead]] - first[lead])
                heappush(waiting, (-int(bounds[i]), int(begin[i]), doc, start[i], stop[i]))

        def hopeless(bound, begin):
            return len(found) == k and (bound, -begin) < found[0]

        ends = np.searchsorted(self.keys, np.stack([first, first + self.n_docs]))
        wait(ends[:1], ends[1:], np.zeros(1, int))
        while waiting and not hopeless(-waiting[0][0], waiting[0][1]):
            taken = []
            while waiting and len(taken) < OPENED and not hopeless(-waiting[0][0], waiting[0][1]):
                taken.append(heappop(waiting))
            _, begin, docs, start, stop = zip(*taken)
            docs, start, stop = np.array(docs), np.array(start), np.array(stop)
            wanted = first + docs[:, None]
            at = np.searchsorted(self.keys, wanted)
            here = self.keys[at] == wanted
            for score, doc in zip((here * self.impacts[at] * times).sum(axis=1).tolist(), docs.tolist()):
                heappush(found, (score, -doc))
                if len(found) > k:
                    heappop(found)
            wait(np.concatenate([start, at + here]), np.concatenate([at, stop]), np.concatenate([begin, docs + 1]))
        return [(score, -doc) for score, doc in sorted(found, reverse=True)]


class Queries:
    """Queries as counts of numbered terms, and what each term weighs in the corpus."""

    def __init__(self, texts: list[bytes]):
        counts = list(map(count_terms, texts))
        self.numbers = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
        self.terms = [np.array([self.numbers[t] for t in c], np.int64) for c in counts]
        self.times = [np.array(list(c.values()), np.int64) for c in counts]

    def postings(self, counts: Counter) -> list[tuple[int, int]]:
        """(term number, occurrences) for the terms of a document that the queries use."""
        number = self.numbers.get
        return [(i, n) for term, n in counts.items() if (i := number(term)) is not None]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def _counted(batch: pa.RecordBatch) -> Iterator[tuple[int | None, Counter]]:
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        yield doc_id, count_terms(text.as_buffer().to_pybytes() if text.is_valid else b"")


def corpus_counts(docs: DataFrame, queries) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all their terms, and per term of the queries the documents that hold it.

    ``queries`` is a broadcast ``Queries``.  Every task adds up its documents, so what reaches the
    driver is one row per term of the queries.
    """
    def run(batches):
        n_docs = n_terms = 0
        holding = np.zeros(len(queries.value.numbers), np.int64)
        for batch in batches:
            for _, counts in _counted(batch):
                n_docs += bool(counts)
                n_terms += counts.total()
                holding[[i for i, _ in queries.value.postings(counts)]] += 1
        used = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, [-1, -2])),
                                          pa.array(np.append(holding[used], [n_docs, n_terms]))], names=["term", "n"])

    rows = _texts(docs).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    found = {term: n for term, n in rows}
    return found.pop(-1, 0), found.pop(-2, 0), found


def term_weight(n_docs: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


class ShardBuilder:
    """Collects documents until they make a shard, and answers the queries on it."""

    def __init__(self, queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
        self.queries, self.weights, self.n_docs, self.n_terms, self.k = queries, weights, n_docs, n_terms, k
        self.clear()

    def clear(self) -> None:
        self.ids: list[int | None] = []
        self.terms, self.docs, self.parts = array("q"), array("q"), array("q")

    def add(self, doc_id: int | None, counts: Counter) -> None:
        postings = self.queries.postings(counts)
        if not postings:
            return
        damping = 8 * (100 - 75 + 75 * counts.total() * self.n_docs // self.n_terms)
        self.terms.extend([i for i, _ in postings])
        self.docs.extend([len(self.ids)] * len(postings))
        self.parts.extend([1_000_000_000 * n // (1000 * n + damping) for _, n in postings])
        self.ids.append(doc_id)

    def answers(self) -> pa.RecordBatch:
        """``query, doc_id, score`` of each query's best documents; the builder is empty afterwards."""
        # Documents without an id come last.
        order = sorted(range(len(self.ids)), key=lambda i: (self.ids[i] is None, self.ids[i] or 0))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        terms = np.array(self.terms)
        shard = Shard(len(order), terms, place[np.array(self.docs)], self.weights[terms] * np.array(self.parts))
        found = [(q, self.ids[order[doc]], score)
                 for q, (terms, times) in enumerate(zip(self.queries.terms, self.queries.times))
                 for score, doc in shard.best(terms, times, self.k)]
        self.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else
                                          [pa.array([], pa.int64())] * 3, names=["query", "doc_id", "score"])


def _search_block(docs: DataFrame, texts: list[bytes], k: int) -> DataFrame:
    """``query, doc_id, score, rank`` for a list of queries, numbered by their place in it."""
    context = docs.sparkSession.sparkContext
    queries = context.broadcast(Queries(texts))
    n_docs, n_terms, holding = corpus_counts(docs, queries)
    weights = context.broadcast(np.array([term_weight(n_docs, holding.get(i, 0))
                                          for i in range(len(queries.value.numbers))], np.int64))

    def run(batches):
        builder = ShardBuilder(queries.value, weights.value, n_docs, n_terms, k)
        for batch in batches:
            for doc_id, counts in _counted(batch):
                builder.add(doc_id, counts)
                if len(builder.terms) >= SHARD_POSTINGS:
                    yield builder.answers()
        if builder.ids:
            yield builder.answers()

    found = _texts(docs).mapInArrow(run, "query long, doc_id long, score long")
    return top_k_per_group(found, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, spread=["doc_id"])


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for each row of ``items`` (item_id, text): ``item_id, rank, doc_id, score``.

    A term is a run of ASCII letters and digits and of characters beyond ASCII, with A-Z in lower case.  A
    document's score adds, for each term of the query and as often as the query has it, the term's weight
    times a share that grows with its occurrences and shrinks with the document's length.  Only scores above 0
    count; of equal scores the smaller doc_id comes first and a null doc_id last.  A null or empty text has no
    terms.  Repeated rows of either table count separately.

    Each pass over the documents answers a block of queries of bounded size.
    """
    spark = docs.sparkSession
    numbered = stored(items.select("item_id", F.col("text").cast("binary").alias("text"),
                                   F.monotonically_increasing_id().alias("row")))
    size = numbered.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    results = spark.createDataFrame([], "row long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = numbered.filter(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).select("row", "text").collect()
        if rows:
            found = _search_block(docs, [bytes(r.text or b"") for r in rows], k)
            named = spark.createDataFrame([(i, r.row) for i, r in enumerate(rows)], "query long, row long")
            results = results.union(stored(found.join(named, "query").select("row", "rank", "doc_id", "score")))
    return numbered.join(results, "row").select("item_id", "rank", "doc_id", "score")


def passage_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark passage best, to see where the corpus gives tests away."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
