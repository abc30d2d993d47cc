"""Groups of words that differ by one letter, found through pairs of trie nodes.

A word that is read from both ends passes one node of a trie of beginnings and one of a
trie of endings at each of its positions.  With every node numbered, a pair of numbers
says what stands before and what stands after a place in the word.  Two words of one
length differ in one letter exactly if they share a pair around one skipped letter, and a
letter was inserted exactly if a pair around a skipped letter meets a pair around none.
So equal pairs are exact neighbours; no candidate has to be checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventloom.llm.storage import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Beginnings and endings up to this length are numbered by their letters, 21 bits each.
DIRECT = 3


def word_occurrences(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: each run of Latin letters in the whole texts, with A-Z in lower case; a null text has none."""
    low = F.translate("text", CAPITALS, SMALL)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(low, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def _key(text: Column) -> Column:
    """What a node is told from others by: its text, or a digest where that is shorter."""
    return F.when(F.length(text) > 64, F.sha2(F.encode(text, "UTF-8"), 256)).otherwise(text)


def _direct(text: Column) -> Column:
    """A negative number for a text of at most ``DIRECT`` characters: their code points side by side."""
    number = F.lit(0).cast("long")
    for i in range(DIRECT):
        letter = F.substring(text, i + 1, 1)
        number = number * (1 << 21) + F.when(letter != "", F.ascii(letter) + 1).otherwise(0)
    return -1 - number


def _numbered(splits: DataFrame, side: str) -> DataFrame:
    """``splits`` with the text in column ``side`` replaced by the number of its trie node.

    Nodes near the root, which very many words pass, are numbered without a join.
    """
    deep = F.length(side) > DIRECT
    nodes = stored(splits.filter(deep).select(F.col(side).alias("text")).distinct()
                   .withColumn("node", F.monotonically_increasing_id()))
    node = F.when(deep, F.col("node")).otherwise(_direct(F.col(side)))
    return (splits.join(nodes, deep & (F.col(side) == F.col("text")), "left")
            .withColumn(side, node).drop("node", "text"))


def _splits(words: DataFrame) -> DataFrame:
    """Every pair of nodes around a place in a word: between two letters, or with one letter skipped.

    ``counts`` is false for a skipped letter that repeats the one before it.  Leaving out either gives the
    same shorter word, which must find this one once.
    """
    at, skipped = F.col("at"), F.col("skipped")
    places = (words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
              .select("word", "n", "at", F.explode(F.array(F.lit(0), F.lit(1))).alias("skipped"))
              .filter(at + skipped <= F.length("word")))
    word = F.col("word")
    repeats = (at > 0) & (word.substr(at, F.lit(1)) == word.substr(at + 1, F.lit(1)))
    return places.select("word", "n", (skipped == 1).alias("skips"), (~repeats).alias("counts"),
                         _key(word.substr(F.lit(1), at)).alias("begin"),
                         _key(word.substr(at + 1 + skipped, F.length(word))).alias("end"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` for each of ``words`` (distinct ``word``, count ``n``) with a near word.

    Near means one letter inserted, deleted or replaced.  ``best`` is the near word of the largest
    count, of equal ones the first in code-point order, as ``(less, word)`` with ``less = -n``.

    Words that share a pair of nodes differ in the letter between them alone, so a group has at most one
    word per letter of the alphabet, and counts and best words come from it without listing pairs.
    """
    pairs = _numbered(_numbered(_splits(words), "begin"), "end")
    group = Window.partitionBy("begin", "end")
    ranked = group.orderBy(F.desc("skips"), F.desc("n"), "word").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    me = F.struct((-F.col("n")).alias("less"), "word")
    skips, longer = F.col("skips"), F.col("skips") & F.col("counts")
    met = pairs.select(
        "word", me.alias("me"), "skips", longer.alias("longer"),
        F.count_if(skips).over(group).alias("n_skips"), F.first(me).over(ranked).alias("top"),
        F.nth_value(me, 2).over(ranked).alias("second"),
        F.count_if(longer).over(group).alias("n_longer"), F.min(F.when(longer, me)).over(group).alias("top_longer"),
        F.min(F.when(~skips, me)).over(group).alias("whole"))
    replaced = F.when(skips & (F.col("n_skips") > 1),
                      F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top")))
    shorter = F.when(F.col("longer"), F.col("whole"))
    longest = F.when(~skips, F.col("top_longer"))
    n_near = (F.when(skips, F.col("n_skips") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0))
              .otherwise(F.col("n_longer")))
    return (met.select("word", n_near.alias("n_near"), F.least(replaced, shorter, longest).alias("best"))
            .filter("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for rows ``word, form``: the end of each chain of forms.

    Every round doubles the distance that a row has jumped.  Counts at least double from word to form,
    so chains are short and end.
    """
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        jumped = stored(links.join(on, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        links = jumped.drop("moved")
        if jumped.filter("moved").isEmpty():
            return links


def spelling_groups(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Variant spellings in ``words``, a table with one row per occurrence in column ``word``.

    Words are its distinct values of at least ``least_length`` code points and ``least_count`` occurrences;
    null is none.  Returns one row per word: ``word, form, root, n, n_near, form_n``.  ``n_near`` counts
    the words that one inserted, deleted or replaced code point away.  ``form`` is the most frequent of
    them (ties: first in code-point order) if it occurs at least ``ratio`` (2 or more) times as often as the
    word, else null, and ``form_n`` its count.  ``root`` is reached by following forms to the last.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could run in circles")
    counted = stored(words.filter(F.length("word") >= least_length).groupBy("word")
                     .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    formed = stored(counted.join(near_words(counted), "word", "left").select(
        "word", F.when(frequent, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, -F.col("best.less")).alias("form_n")))
    roots = _roots(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
