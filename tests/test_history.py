"""Ordered histories against plain loops, with one very busy key."""

import random

import pytest
from helpers import bag

from pyspark.sql import functions as F

from eventloom.operators.history import History, as_of, last_before, next_after, sum_before


@pytest.fixture(params=[1, 7])
def partitions(spark, request):
    """Blocks of any size, down to a few records, must not change a result."""
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", old)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_neighbours_and_sums(spark, partitions):
    draw = random.Random(2)
    rows = [("busy" if draw.random() < .6 else f"u{draw.randrange(20)}", n // 2, n, draw.choice([None, 1, 2, 3]))
            for n in range(300)]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t long, id long, v long")
    got = (History(df, ["k"], ["t", "id"]).add(prev=last_before(F.col("v")), next=next_after(F.col("v")))
           .add(sum=sum_before(F.coalesce("v", F.lit(0)))).records())
    want = []
    for k, t, i, v in rows:
        own = sorted(r[2:] for r in rows if r[0] == k)
        before, after = [x for j, x in own if j < i], [x for j, x in own if j > i]
        want.append((k, t, i, v, next((x for x in reversed(before) if x), None), next((x for x in after if x), None),
                     sum(x or 0 for x in before)))
    assert got.columns == ["k", "t", "id", "v", "prev", "next", "sum"]
    assert bag(got.collect()) == bag(want)


def test_latest_report(spark, partitions):
    draw = random.Random(4)
    keys = ["hot", "hot", "hot", "a", "b", None]
    rows = [(n, draw.choice(keys), draw.randrange(40)) for n in range(200)]
    reports = [(draw.choice(keys), draw.randrange(40), n % 3, n, draw.choice(["sun", None])) for n in range(60)]
    got = as_of(spark.createDataFrame(rows, "id long, k string, t long"),
                spark.createDataFrame(reports, "k string, t long, p int, o long, w string"), "k", "t", ["p", "o"], "r")
    want = []
    for row in rows:
        fits = [r for r in reports if r[0] is not None and r[0] == row[1] and r[1] <= row[2]]
        want.append((*row, max(fits, key=lambda r: r[1:4], default=None)))
    assert bag((*r[:3], r.r and tuple(r.r)) for r in got.collect()) == bag(want)


def test_empty_history(spark):
    none = spark.createDataFrame([], "k string, t long, p int")
    assert History(none, ["k"], ["t"]).add(x=last_before(F.col("p"))).records().count() == 0
    assert as_of(none, none, "k", "t", ["p"], "r").count() == 0
