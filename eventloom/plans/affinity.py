"""Listener-track affinity: popularity blended with implicit-feedback ALS.

Plays are split per listener by time: the last 20% (rounded down) are held
out.  ALS learns from play counts of the training plays; a track's score is
its popularity plus a weight times the listener's ALS affinity, the weight
chosen on a time split of the training plays (zero weight is the popularity
baseline itself).  Recommendations skip tracks the listener already played in
training.  All other training tracks are candidates, but few have to be
looked at: an affinity is at most the product of the lengths of its two
vectors, so popular tracks soon leave the rest no chance.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.operators.ranking import top_k
from eventloom.operators.scans import ordinal
from eventloom.plans.ingest import decoded, joinable
from eventloom.schemas import USER_GENRES
from eventloom.session import stored


def _split(plays: DataFrame, holdout: float = 0.2, min_plays: int = 5) -> tuple[DataFrame, DataFrame]:
    plays = plays.select("email", "trackId", "ts_ms", "partition", "offset")
    n = plays.groupBy("email").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_plays)
    ranked = stored(ordinal(plays.join(n, "email"), ["email"], ["ts_ms", "partition", "offset"], "ts_ms", "i"), "affinity")
    cut = F.col("n") - F.floor(F.col("n") * holdout)
    return ranked.where(F.col("i") <= cut), ranked.where(F.col("i") > cut)


def split_plays(spark: SparkSession, root: str, holdout: float = 0.2, min_plays: int = 5) -> tuple[DataFrame, DataFrame]:
    """(train, test) plays: per listener, the last ``holdout`` share of plays (rounded down) is test."""
    plays = (joinable(decoded(spark, root, USER_GENRES)).where(F.col("trackId").isNotNull())
             .select(F.col("key").alias("email"), "trackId", "ts_ms", "partition", "offset"))
    return _split(stored(plays, "affinity"), holdout, min_plays)


def _tiers(seen: DataFrame, k: int) -> DataFrame:
    """Per listener the candidate depth: k plus their seen tracks, rounded up to a power of two."""
    counts = seen.groupBy("email").agg(F.count(F.lit(1)).alias("seen"))
    return counts.withColumn("depth", F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.col("seen") + k, F.lit(1))))).cast("int"))


def _first_unseen(cands: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """Keep the k best candidates per listener that are not in ``seen``."""
    fresh = cands.join(seen, ["email", "trackId"], "left_anti")
    w = Window.partitionBy("email").orderBy(F.desc("score"), F.asc("trackId"))
    return fresh.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def _popularity(train: DataFrame) -> DataFrame:
    """Plays of every training track, and ``pop``, their logarithm relative to the most played one's."""
    plays = train.groupBy("trackId").agg(F.count(F.lit(1)).alias("plays"))
    top = plays.agg(F.max("plays")).first()[0] or 1
    return plays.withColumn("pop", F.log1p("plays") / F.log1p(F.lit(top)))


def _most_played(pop: DataFrame, depth: int) -> DataFrame:
    """The ``depth`` most played tracks with their position, by distributed take-ordered."""
    return top_k(pop, [F.desc("plays"), F.asc("trackId")], depth, rank_col="pos")


def _max_depth(tiers: DataFrame) -> int:
    return int(tiers.agg(F.max("depth")).first()[0] or 0)


def popularity_recommendations(train: DataFrame, k: int = 10) -> DataFrame:
    """For each listener, the k most played training tracks they have not played."""
    seen = train.select("email", "trackId").distinct()
    tiers = _tiers(seen, k).cache()
    ranked = _most_played(_popularity(train), _max_depth(tiers))
    want = tiers.select("email", F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("pos"))
    cands = want.join(ranked, "pos").select("email", "trackId", (-F.col("pos")).cast("double").alias("score"))
    return _first_unseen(cands, seen, k).select("email", "rank", "trackId")


def _dense_ids(values: DataFrame, col: str, out: str) -> DataFrame:
    """Consecutive int ids, from 0, for the values of ``col``, in the order of the rows.

    ``monotonically_increasing_id`` packs (task, row in task); the
    values are checkpointed first so a recomputation cannot renumber them, and
    each task's rows are shifted by the row counts of the tasks before it.
    """
    numbered = values.select(col).withColumn("__m", F.monotonically_increasing_id()).checkpoint()
    task, row = F.shiftright("__m", 33), F.col("__m").bitwiseAND(F.lit((1 << 33) - 1))
    per_task = numbered.groupBy(task.alias("__t")).agg(F.count(F.lit(1)).alias("__c"))
    starts = per_task.withColumn("__s", F.coalesce(F.sum("__c").over(
        Window.orderBy("__t").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return stored(numbered.withColumn("__t", task).join(F.broadcast(starts.select("__t", "__s")), "__t")
                  .select(col, (F.col("__s") + row).cast("int").alias(out)), "affinity")


def _index(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dense int ids for listeners and tracks, as ALS needs; the most played track is number 0."""
    tracks = counts.groupBy("trackId").agg(F.sum("plays").alias("plays")).orderBy(F.desc("plays"), F.asc("trackId"))
    return _dense_ids(counts.select("email").distinct(), "email", "u"), _dense_ids(tracks, "trackId", "i")


def fit_affinity(train: DataFrame, rank: int = 16, reg: float = 0.05, alpha: float = 40.0,
                 iterations: int = 10, seed: int = 7):
    """Implicit ALS on per-listener play counts; returns (model, users, items)."""
    from pyspark.ml.recommendation import ALS
    counts = stored(train.groupBy("email", "trackId").agg(F.count(F.lit(1)).cast("float").alias("plays")), "affinity")
    users, items = _index(counts)
    data = counts.join(users, "email").join(items, "trackId").select("u", "i", "plays")
    model = ALS(rank=rank, regParam=reg, alpha=alpha, maxIter=iterations, implicitPrefs=True,
                userCol="u", itemCol="i", ratingCol="plays", seed=seed, coldStartStrategy="drop").fit(data)
    return model, users, items


# Tracks that are compared with all listeners at first, and at most at once with those that need more.
FIRST_TRACKS, MOST_TRACKS = 1 << 11, 1 << 18


def _best_of_block(tracks: pa.Table, weights, k: int, reach: np.ndarray, rest: np.ndarray):
    """Function for ``mapInArrow``: each listener's ``k`` best unseen of ``tracks`` by the blend with each weight.

    ``tracks`` are consecutive in popularity.  ``rest`` is the most that any less popular track can score
    for a listener whose weighted vector has the length in ``reach``.  It is convex in that length, so values between
    two lengths are bounded by the line between them.  A listener stays ``open`` while such a track may be among their best.
    """
    first, n, weights = tracks["i"][0].as_py(), tracks.num_rows, tuple(weights)
    factors = tracks["features"].combine_chunks().flatten().to_numpy().reshape(n, -1).T
    pop = tracks["pop"].to_numpy().astype("float32")
    at_once = max(1, (1 << 21) // n)

    def best(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                listeners = part["features"].flatten().to_numpy().reshape(part.num_rows, -1)
                affinity, length = listeners @ factors, np.linalg.norm(listeners, axis=1)
                played = (np.repeat(np.arange(part.num_rows), pc.list_value_length(part["seen"]).to_numpy()),
                          part["seen"].flatten().to_numpy() - first)
                chosen, still_open = np.zeros(affinity.shape, bool), np.zeros(part.num_rows, bool)
                for w in weights:
                    # Without affinity the order of popularity decides, which also settles ties.
                    score = pop + np.float32(w) * affinity if w else np.tile(-np.arange(n, dtype="float32"), (part.num_rows, 1))
                    score[played] = -np.inf
                    least = np.partition(score, n - k, axis=1)[:, n - k] if n >= k else np.full(part.num_rows, -np.inf)
                    chosen |= (score >= least[:, None]) & (score > -np.inf)
                    still_open |= least <= np.interp(w * length, reach, rest) + 1e-5 if w else least == -np.inf
                owner, track = np.nonzero(chosen)
                ends = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["u"], pa.array(still_open), pa.ListArray.from_arrays(ends, pa.array(track + first, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(affinity[owner, track], pa.float32()))],
                    names=["u", "open", "i", "affinity"])
    return best


def blended_candidates(train: DataFrame, model, users: DataFrame, items: DataFrame, weights, k: int = 10) -> DataFrame:
    """(email, trackId, pop, affinity) for each listener's unseen candidates.

    They are the ``k`` best of all training tracks by the blend with each of ``weights``.  ``items`` are numbered
    by popularity.  All listeners are compared with the most popular tracks, and those for whom a less popular one may
    still be among the best with the next, until nobody is left.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda acc, v: acc + v * v))
    tracks = stored(model.itemFactors.join(items, F.col("id") == F.col("i")).join(_popularity(train), "trackId")
                    .select("i", "trackId", "pop", "features", length.alias("length")), "affinity")
    seen = stored(train.select("email", "trackId").distinct().join(users, "email").join(items, "trackId").select("u", "i"),
                  "affinity")
    listeners = stored(model.userFactors.select(F.col("id").alias("u"), "features"), "affinity")
    longest, n_tracks = listeners.agg(F.max(length)).first()[0] or 0.0, tracks.count()
    reach = np.linspace(0, max(weights) * longest, 17)
    start, size, waiting, found = 0, FIRST_TRACKS, listeners, []
    while not found or (start < n_tracks and not waiting.isEmpty()):
        here = F.col("i").between(start, start + size - 1)
        most = tracks.where(F.col("i") >= start + size).agg(*[F.max(F.col("pop") + float(x) * F.col("length")) for x in reach]).first()
        rest = np.array([-1e30 if m is None else m for m in most])
        block = tracks.where(here).select("i", "pop", "features").orderBy("i").toArrow()
        if not block.num_rows:
            return train.sparkSession.createDataFrame([], "email string, trackId string, pop double, affinity double")
        played = seen.where(here).groupBy("u").agg(F.collect_list("i").alias("seen"))
        asked = waiting.join(played, "u", "left").select("u", "features", F.coalesce("seen", F.array().cast("array<int>")).alias("seen"))
        best = stored(asked.mapInArrow(_best_of_block(block, weights, k, reach, rest),
                                       "u int, open boolean, i array<int>, affinity array<float>"), "affinity")
        found.append(best.select("u", F.explode(F.arrays_zip("i", "affinity")).alias("c")).select("u", "c.*"))
        waiting = listeners.join(best.where("open").select("u"), "u", "left_semi")
        start, size = start + size, min(size * 8, MOST_TRACKS)
    return (reduce(DataFrame.unionByName, found).join(tracks.select("i", "trackId", "pop"), "i").join(users, "u")
            .select("email", "trackId", "pop", F.col("affinity").cast("double").alias("affinity")))


def rank_blend(cands: DataFrame, weight: float, k: int = 10) -> DataFrame:
    score = F.col("pop") + F.lit(weight) * F.col("affinity")
    w = Window.partitionBy("email").orderBy(F.desc("score"), F.asc("trackId"))
    return (cands.withColumn("score", score).withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("email", "rank", "trackId"))


WEIGHTS = (0.0, 0.1, 0.25, 0.5)


def choose_weight(train: DataFrame, weights=WEIGHTS, z: float = 2.0) -> float:
    """Pick the blend weight on a validation split of the training plays.

    All weights are scored in one aggregation.  A weight other than zero must
    beat the popularity order by ``z`` standard errors of the validation hit
    rate, so fit-to-fit noise does not move the model off it.
    """
    inner, valid = _split(train)
    model, users, items = fit_affinity(inner)
    cands = blended_candidates(inner, model, users, items, weights)
    total = users.count()
    ranks = [F.row_number().over(Window.partitionBy("email").orderBy(F.desc(F.col("pop") + F.lit(w) * F.col("affinity")), F.asc("trackId")))
             .alias(f"rank_{n}") for n, w in enumerate(weights)]
    best = (cands.select("email", "trackId", *ranks).join(valid.select("email", "trackId").distinct(), ["email", "trackId"])
            .groupBy("email").agg(*[F.min(f"rank_{n}").alias(f"rank_{n}") for n in range(len(weights))]))
    hits = best.agg(*[F.count_if(F.col(f"rank_{n}") <= 10) for n in range(len(weights))]).first()
    rates = {float(w): (n / total if total else 0.0) for w, n in zip(weights, hits)}
    base = rates[0.0] if 0.0 in rates else 0.0
    margin = z * math.sqrt(max(base * (1 - base), 1e-12) / max(total, 1))
    return max(rates, key=lambda w: (rates[w] - (margin if w else 0.0), -w))


def als_recommendations(train: DataFrame, k: int = 10, weight: float | None = None) -> DataFrame:
    """For each listener, the k best unseen tracks by popularity blended with ALS affinity."""
    if weight is None:
        weight = choose_weight(train)
    model, users, items = fit_affinity(train)
    return rank_blend(blended_candidates(train, model, users, items, (weight,), k), weight, k)


def hit_rate(recs: DataFrame, test: DataFrame, listeners: DataFrame) -> float:
    """Share of listeners with at least one held-out track among their recommendations."""
    hits = recs.join(test.select("email", "trackId").distinct(), ["email", "trackId"]).select("email").distinct()
    total = listeners.count()
    return hits.count() / total if total else 0.0


def evaluate(spark: SparkSession, root: str) -> dict:
    """Hit rates of the model and of the popularity baseline on held-out plays."""
    train, test = split_plays(spark, root)
    listeners = train.select("email").distinct()
    return {"model": hit_rate(als_recommendations(train), test, listeners),
            "baseline": hit_rate(popularity_recommendations(train), test, listeners)}


def track_affinity_model(spark: SparkSession, root: str) -> DataFrame:
    """Ten unseen tracks per listener from the ALS model trained on training plays."""
    train, _ = split_plays(spark, root)
    return als_recommendations(train)
