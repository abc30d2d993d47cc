"""Spelling groups against a comparison of all pairs of words."""

import random
from collections import Counter

from helpers import bag

from eventloom.llm.spelling import spelling_groups, word_occurrences


def near(a, b):
    """Whether one inserted, deleted or replaced character makes ``a`` of ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_groups(occurrences, least_length, least_count):
    n = {w: c for w, c in Counter(occurrences).items() if w is not None and len(w) >= least_length and c >= least_count}
    form, rows = {}, {}
    for w in n:
        others = [v for v in n if near(v, w)]
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None
        rows[w] = len(others)
    def root(w):
        return w if form[w] is None else root(form[w])
    return [(w, form[w], root(w), n[w], rows[w], n.get(form[w])) for w in n]


def check(spark, occurrences, least_length=1, least_count=1):
    words = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int")
    got = spelling_groups(words, least_length, least_count)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert bag(got.collect()) == bag(plain_groups(occurrences, least_length, least_count))


def test_all_pairs_of_short_words(spark):
    draw = random.Random(3)
    made = ["".join(draw.choice("aabé😀") for _ in range(draw.randint(1, 6))) for _ in range(400)]
    check(spark, made + [None, ""] * 3)


def test_repeated_letters_long_words_and_chains(spark):
    long = "ab" * 60
    check(spark, ["hello"] * 9 + ["helo"] * 4 + ["hellllo"] * 2 + ["helllo"] * 3 + ["jello"] * 9 + ["hell"]
          + [long] * 8 + [long[1:]] * 4 + [long[:50] + "c" + long[51:]] * 2 + [long[:50] + long[51:]])
    check(spark, ["wording"] * 12 + ["wordin"] * 6 + ["wordi"] * 3 + ["word"] * 9, 5, 3)


def test_texts_give_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Ça VA, l'Été2 naïve_x Œuf ÀB"), (2, None), (3, ""), (None, "a a")], "doc_id long, text string")
    assert bag(word_occurrences(docs).collect()) == bag(
        [(1, w) for w in ("Ça", "va", "l", "Été", "naïve", "x", "uf", "Àb")] + [(None, "a")] * 2)


def test_no_words(spark):
    assert spelling_groups(spark.createDataFrame([(None,)], "word string")).count() == 0
