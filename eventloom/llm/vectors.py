"""Near-duplicate vectors by PCA-ordered, tiled comparison."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventloom.llm.components import connected_components
from eventloom.llm.storage import stored

TILE_ROWS = 4096
STEP = 16


def _unit(column) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in column])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Axes of all unit vectors, the one with most energy first.

    Tasks add up their own products; the driver receives ``width`` squared sums.
    """
    def run(frames):
        total = np.zeros((width, width))
        for frame in frames:
            if len(frame):
                unit = _unit(frame["embedding"])
                total += unit.T @ unit
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    cells = vectors.select("embedding").mapInPandas(run, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    total = np.zeros(width * width)
    for cell, value in cells.collect():
        total[cell] = value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def close_pairs(x: np.ndarray, y: np.ndarray, threshold: float):
    """Yields index pairs of rows that may have a cosine of ``threshold``, short of rounding; coordinates in order of energy.

    The first coordinates' products plus the product of the remaining norms bound the
    cosine from above.  That bound is one matrix product with the norms as a further
    column; pairs that it leaves go on, a few coordinates at a time, until the bound
    falls below the threshold or the sum is complete.
    """
    def rest(rows, at):
        return np.sqrt(np.maximum((rows[:, at:] ** 2).sum(axis=1), 0))

    slack = threshold - 1e-9
    bound = np.c_[x[:, :STEP], rest(x, STEP)] @ np.c_[y[:, :STEP], rest(y, STEP)].T
    i, j = np.nonzero(bound >= slack)
    for part in range(0, len(i), 1 << 18):
        a, b = i[part:part + (1 << 18)], j[part:part + (1 << 18)]
        keep, total = np.arange(len(a)), np.zeros(len(a))
        for at in range(0, x.shape[1], STEP):
            total = total + np.einsum("ij,ij->i", x[a[keep], at:at + STEP], y[b[keep], at:at + STEP])
            left = total + rest(x, at + STEP)[a[keep]] * rest(y, at + STEP)[b[keep]] >= slack
            keep, total = keep[left], total[left]
        yield a[keep], b[keep]


def cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``x`` with the same row of ``y``, from the vectors as they are, in double precision."""
    return np.einsum("ij,ij->i", x, y) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the given links connect, at most one per end."""
    parent: dict[int, int] = {}

    def root(v):
        while parent.setdefault(v, v) != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    found = []
    for u, v in zip(a.tolist(), b.tolist()):
        u, v = root(u), root(v)
        if u != v:
            parent[max(u, v)] = min(u, v)
            found.append((u, v))
    return found


def vector_groups(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links and component of every vector: ``vec_id, n_links, component_id, kept``.

    Vectors link at a cosine of at least ``threshold`` in double precision.  Null or
    zero vectors, those with null or non-finite parts, and rows without an id link
    with nothing; the others link within their length.
    """
    sized = vectors.select("vec_id", "embedding")
    usable = F.coalesce(
        (F.size("embedding") > 0) & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    good = sized.filter(usable)
    found = sized.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                         F.col("vec_id").alias("component_id"))
    for (width,) in good.select(F.size("embedding").alias("width")).distinct().orderBy("width").collect():
        found = found.union(_linked(good.filter(F.size("embedding") == width), width, threshold))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _linked(good: DataFrame, width: int, threshold: float) -> DataFrame:
    """``vec_id, n_links, component_id`` of usable vectors of one length.

    Equal vectors are compared once.  The others are sorted along the first principal
    axis into tiles of about ``TILE_ROWS``; two tiles meet only if their ranges on it
    are near enough for such a cosine.  A pair of tiles returns counts and a forest
    of links, never all pairs.
    """
    distinct = stored(good.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    axes = principal_axes(distinct, width)

    def project(frames):
        for frame in frames:
            if len(frame):
                yield frame.assign(first=_unit(frame["embedding"]) @ axes[:, 0])

    placed = stored(distinct.mapInPandas(project, "embedding array<float>, id long, copies long, first double"))
    tiles = max(1, -(-placed.count() // TILE_ROWS))
    cuts = placed.approxQuantile("first", [k / tiles for k in range(1, tiles)], 0.1 / tiles) if tiles > 1 else []
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-9
    lows, highs = [-np.inf, *cuts], [*cuts, np.inf]
    meets = [[k, [j for j in range(k, tiles) if lows[j] - highs[k] <= reach]] for k in range(tiles)]
    partners = {k: [(k, j) for j in js] for k, js in meets}
    for k, js in meets:
        for j in js:
            if j != k:
                partners[j] = partners[j] + [(k, j)]

    def gather(frame: pd.DataFrame) -> pd.DataFrame:
        data = np.stack(frame["embedding"]).astype(np.float32).tobytes()
        return pd.DataFrame({"tile": frame["tile"][:1], "ids": [frame["id"].to_numpy(np.int64).tobytes()],
                             "copies": [frame["copies"].to_numpy(np.int64).tobytes()], "data": [data]})

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("tile")
        sides = []
        for row in (frame.iloc[0], frame.iloc[-1]):
            raw = np.frombuffer(row["data"], np.float32).reshape(-1, width).astype(np.float64)
            sides.append((np.frombuffer(row["ids"], np.int64), np.frombuffer(row["copies"], np.int64),
                          raw, _unit(raw) @ axes))
        (ids, copies, raw, x), (other_ids, other_copies, other_raw, y) = sides
        same = len(frame) == 1
        links, forest = {}, []
        for a, b in close_pairs(x, y, threshold):
            if same:
                a, b = a[a < b], b[a < b]
            linked = cosines(raw[a], other_raw[b]) >= threshold
            a, b = a[linked], b[linked]
            for mine, count in ((ids[a], other_copies[b]), (other_ids[b], copies[a])):
                for v, n in zip(*_summed(mine, count)):
                    links[v] = links.get(v, 0) + n
            forest += _forest(ids[a], other_ids[b])
        return pd.DataFrame([(v, v, n) for v, n in links.items()] + [(u, v, 0) for u, v in forest],
                            columns=["id", "other", "n"]).astype("int64")

    blocks = stored(_tiled(placed, cuts).groupBy("tile").applyInPandas(gather, "tile int, ids binary, copies binary, data binary"))
    plan = good.sparkSession.createDataFrame(
        [(k, f"{i}:{j}") for k, pairs in partners.items() for i, j in pairs], "tile int, pair string")
    found = stored(blocks.join(plan, "tile").groupBy("pair").applyInPandas(compare, "id long, other long, n long"))
    counts = found.filter("id = other").groupBy("id").agg(F.sum("n").alias("n"))
    named = connected_components(found.filter("id != other").select("id", "other"))
    groups = distinct.join(counts, "id", "left").join(named, distinct.id == named.node, "left").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return good.join(groups, "embedding").select("vec_id", "n_links", "component_id")


def _tiled(placed: DataFrame, cuts: list[float]) -> DataFrame:
    """``placed`` with the number of the tile that ``first`` falls into."""
    edges = F.array(*map(F.lit, cuts)).cast("array<double>")
    return placed.withColumn("tile", F.size(F.filter(edges, lambda c: c <= F.col("first"))))


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[list[int], list[int]]:
    names, at = np.unique(keys, return_inverse=True)
    return names.tolist(), np.bincount(at, values, len(names)).astype(np.int64).tolist()


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9 or more."""
    return vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), 0.9)
