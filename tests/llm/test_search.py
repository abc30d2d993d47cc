"""Ranked search against scores of all documents."""

import math
import random
import re
from collections import Counter

from helpers import bag

from eventloom.llm import search as lexical


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found)


def plain_search(docs, items, k):
    counted = [(i, terms(t)) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counted)
    n_terms = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * (25 + 75 * c.total() * n_docs // n_terms)))
                        for t, times in terms(text).items() if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        rows += [(item, rank, None if none else doc, -score)
                 for rank, (score, none, doc) in enumerate(sorted(scores)[:k], 1)]
    return rows


def made_tables(n):
    draw = random.Random(11)
    words = ["the", "And", "of", "l'été", "x_1", "Œuf", "a", "b2"] + [f"w{i}" for i in range(60)]
    def text(size):
        return " ".join(draw.choice(words[:8]) if draw.random() < .5 else draw.choice(words) for _ in range(size))
    docs = [(i, text(draw.randint(0, 60))) for i in range(n)]
    docs += [(n + i, docs[i % 3][1]) for i in range(40)] + docs[:4]
    docs += [(None, "w1 w2"), (None, "w1 w2"), (n + 100, None), (n + 101, ""), (n + 102, "w3 " * 50_000 + "w4")]
    draw.shuffle(docs)
    items = [(i, text(draw.randint(1, 20))) for i in range(25)] + [(0, "w1 w2"), (None, "w3"), (30, None), (31, "absent")]
    return docs, items


def check(spark, n, k=10):
    docs, items = made_tables(n)
    got = lexical.search(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
                         spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, doc_id int"), k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert bag(got.collect()) == bag(plain_search(docs, items, k))


def test_best_documents_in_one_shard_and_many(spark, monkeypatch):
    check(spark, 600)
    monkeypatch.setattr(lexical, "SHARD_POSTINGS", 500)
    monkeypatch.setattr(lexical, "PIECE", 10)
    monkeypatch.setattr(lexical, "QUERY_BYTES", 400)
    check(spark, 600, k=3)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical.search(docs, items).count() == 0
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).count() == 0
