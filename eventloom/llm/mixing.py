"""Mixing sources to target weights by cube-method balanced sampling."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventloom.llm.storage import stored

BLANKS = r"[\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_ROWS = 2_000
EPS = 1e-9


def targets(sizes: dict[str | None, int], weights=WEIGHTS, share: float = TOTAL_SHARE,
            most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, get ``weights`` in turn and split
    ``share`` of all words by them.  A target stops at ``most`` times its source;
    what is over goes to the others by weight until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, found = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in names if s in open_ and weight[s] * unit > most * sizes[s]]
        if not full:
            return found | {s: weight[s] * unit for s in open_}
        for s in full:
            found[s] = float(most * sizes[s])
            left -= found[s]
            open_.remove(s)
    return found


def flight(rows: list[tuple[float, float]], seed: int = 0) -> list[float]:
    """Flight phase of the cube method over (size, probability) rows.

    Three undecided rows at a time have one direction in which their probabilities
    can move while expected words and expected documents both stay as they are.
    Moving along it decides at least one of the three, so at most two rows are
    left undecided.  The way is drawn so that the expected step is zero, by which every
    row is taken with just its probability, whatever its size.
    """
    pick = random.Random(seed)
    chance = [p for _, p in rows]
    open_: list[int] = []
    for i in range(len(rows)):
        if EPS < chance[i] < 1 - EPS:
            open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = open_
        x, y, z = rows[a][0], rows[b][0], rows[c][0]
        move = (y - z, z - x, x - y) if not x == y == z else (1.0, -1.0, 0.0)
        up = min((1 - chance[k]) / m if m > 0 else -chance[k] / m for k, m in zip(open_, move) if m)
        down = min(chance[k] / m if m > 0 else (chance[k] - 1) / m for k, m in zip(open_, move) if m)
        step = up if pick.random() * (up + down) < down else -down
        for k, m in zip(open_, move):
            chance[k] += step * m
        open_ = [k for k in open_ if EPS < chance[k] < 1 - EPS]
    return [float(round(p)) if not EPS < p < 1 - EPS else p for p in chance]


def _fly(blocks: DataFrame) -> DataFrame:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["place", "row"])
        # The rows' own hashes seed the draw, so reruns agree.
        seed = int(group["place"].sum())
        return group.assign(chance=flight(list(zip(group["size"].astype(float), group["chance"])), seed))

    return blocks.groupBy("source", "block").applyInPandas(run, blocks.schema)


def mix(docs: DataFrame, weights=WEIGHTS, share: float = TOTAL_SHARE, key: str = "doc_id") -> DataFrame:
    """Words to take of each document so that every source meets its target.

    Returns ``doc_id, source, size, source_size, target, taken``, and ``key`` before
    them if it is another column, such as one that numbers the rows.  Every document is
    taken as often as its source's ratio of target to size says in full, and a
    balanced sample of them once more.  The sample is drawn in blocks of bounded
    size; the two rows that a block may leave undecided meet again in fewer blocks,
    down to one per source.  The last two of a source are the landing problem: of
    these only the undecided share of words is taken, which meets the target.

    A null text has no words, null is a source of its own, and the only table
    gathered by the driver has one row per source.
    """
    ids = list(dict.fromkeys([key, "doc_id"]))
    sized = stored(docs.select(*ids, "source", F.monotonically_increasing_id().alias("row"), F.size(F.filter(
        F.split(F.coalesce("text", F.lit("")), BLANKS), lambda w: w != "")).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("place")))
    spark = docs.sparkSession
    totals = {r["source"]: (r["words"], r["rows"]) for r in
              sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()}
    goal = targets({s: words for s, (words, _) in totals.items()}, weights, share) if totals else {}
    plan = spark.createDataFrame(
        [(s, words, goal[s], goal[s] / words if words else 0.0, -(-rows // BLOCK_ROWS)) for s, (words, rows) in
         totals.items()], "name string, source_size long, target double, ratio double, blocks long")
    placed = sized.join(F.broadcast(plan) if len(totals) <= 100_000 else plan,
                        F.col("source").eqNullSafe(F.col("name"))).drop("name")
    whole = F.floor("ratio")
    chosen = placed.withColumn("chance", F.col("ratio") - whole).withColumn("block", F.pmod("place", "blocks"))
    undecided = chosen.filter("size > 0").select("row", "source", "size", "place", "chance", "block")
    settled = []
    blocks = max([-(-rows // BLOCK_ROWS) for _, rows in totals.values()], default=1)
    while True:
        flown = stored(_fly(undecided))
        if blocks == 1:
            settled.append(flown)
            break
        between = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(flown.filter(~between))
        blocks = -(-2 * blocks // BLOCK_ROWS)
        undecided = flown.filter(between).withColumn("block", F.pmod("place", F.lit(blocks)))
    extra = settled[0]
    for more in settled[1:]:
        extra = extra.union(more)
    extra = extra.select("row", F.col("chance").alias("more"))
    return chosen.join(extra, "row", "left").select(
        *ids, "source", "size", "source_size", "target",
        F.round(F.col("size") * (whole + F.coalesce("more", F.lit(0.0)))).cast("long").alias("taken"))


def take(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mixed corpus: ``docs`` with each text repeated or cut to the words taken of it.

    A document taken more than once appears as that many rows; of a document taken
    in part, the first words stay.  ``n_chars``, where there is one, follows the text.
    ``key`` tells the rows of both tables apart, so it must not repeat or be null;
    where ids may do so, number the rows and give that column here and to ``mix``.
    """
    shares = mixed.filter("taken > 0").select(F.col(key).alias("key"), "size", "taken")
    rows = docs.select(F.struct(*docs.columns).alias("doc")).join(shares, F.col("doc")[key] == F.col("key"))
    copies = rows.withColumn("copy", F.explode(
        F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    cut = F.array_join(F.slice(F.filter(F.split("doc.text", BLANKS), lambda w: w != ""), 1, words.cast("int")), " ")
    taken = copies.withColumn("text", F.when(words < F.col("size"), cut).otherwise(F.col("doc.text")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return taken.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix of all documents: half as many words again as there are, weighted 5, 2, 1 by source."""
    return mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
