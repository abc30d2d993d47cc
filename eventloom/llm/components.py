"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventloom.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that has a link.

    ``links`` has two id columns; direction, repeats and self-links do not matter,
    links with a null end are ignored.  Returns ``node, component`` for each node
    other than the smallest of its component.

    Alternating star contraction: each round hangs every node's neighbours under
    the smallest of them, first among larger neighbours and then among smaller
    ones.  Minima are aggregated before they are joined back, so a node with very
    many links is never gathered in one task.
    """
    a, b = links.columns[:2]
    edges = stored(_downward(links.select(F.col(a).alias("u"), F.col(b).alias("v"))))
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return edges.select("node", F.col("to").alias("component"))
        seen = mark
        edges = stored(_small_star(_large_star(edges)))


def _downward(pairs: DataFrame) -> DataFrame:
    return (pairs.filter("u != v")
            .select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("to")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("node").alias("u"), F.col("to").alias("v")).union(
        edges.select(F.col("to").alias("u"), F.col("node").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _downward(both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("to").alias("m"))
    moved = edges.join(least, "node").filter("to != m").select(F.col("to").alias("u"), F.col("m").alias("v"))
    return _downward(moved.union(least.select(F.col("node").alias("u"), F.col("m").alias("v"))))
