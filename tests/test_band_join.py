import random

from hypothesis import given, settings, strategies as st

from eventloom.operators.band_join import band_join, hot_key_salts, key_counts
from helpers import bag

W = 300_000


def _sides(spark, left, right):
    l = spark.createDataFrame(left, "lk string, lt long, lid int")
    r = spark.createDataFrame(right, "rk string, rt long, rid int")
    return l, r


def _brute(left, right, how="inner"):
    pairs = [(a, b) for a in left for b in right
             if a[0] is not None and a[0] == b[0] and abs(a[1] - b[1]) <= W]
    if how == "inner":
        return bag([(*a, *b) for a, b in pairs])
    hit = {a for a, _ in pairs}
    if how == "left_semi":
        return bag([a for a in left if a in hit])
    return bag([a for a in left if a not in hit])


def test_window_ends_and_duplicates(spark):
    left = [("k", 0, 1)]
    right = [("k", t, i) for i, t in enumerate([-300001, -300000, 0, 0, 300000, 300001])]
    l, r = _sides(spark, left, right)
    out = band_join(l, r, "lk", "rk", "lt", "rt", W).collect()
    assert sorted(x.rt for x in out) == [-300000, 0, 0, 300000]


def test_null_keys_and_case(spark):
    left = [(None, 0, 1), ("A;b", 0, 2)]
    right = [(None, 0, 1), ("a;b", 0, 2)]
    l, r = _sides(spark, left, right)
    assert band_join(l, r, "lk", "rk", "lt", "rt", W).count() == 0


def test_bucket_boundary_and_fanout(spark):
    left = [("k", 599_999, 1), ("f", 10, 2), ("f", 20, 3)]
    right = [("k", 600_001, 1), ("f", 0, 2), ("f", 5, 3), ("f", 7, 4)]
    l, r = _sides(spark, left, right)
    out = band_join(l, r, "lk", "rk", "lt", "rt", W)
    assert out.where("lk = 'k'").count() == 1
    assert out.where("lk = 'f'").count() == 6


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-2_000_000, 2_000_000)),
                max_size=25),
       st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-2_000_000, 2_000_000)),
                max_size=25),
       st.sampled_from(["inner", "left_semi", "left_anti"]),
       st.booleans())
def test_equals_brute_force(spark, ls, rs, how, salted):
    left = [(k, t, i) for i, (k, t) in enumerate(ls)]
    right = [(k, t, i) for i, (k, t) in enumerate(rs)]
    l, r = _sides(spark, left, right)
    hot = None
    if salted:
        hot = hot_key_salts(key_counts(l, "lk"), key_counts(r, "rk"), rows_per_task=2,
                            split_left_only=(how != "inner"))
    out = band_join(l, r, "lk", "rk", "lt", "rt", W, how=how, left_id=["lid"], right_id=["rid"], hot=hot)
    assert bag(out.collect()) == _brute(left, right, how)


def test_hot_key_is_split(spark):
    rnd = random.Random(7)
    left = [("hot", rnd.randint(0, 3_000_000), i) for i in range(300)] + [("cold", 5, 999)]
    right = [("hot", rnd.randint(0, 3_000_000), i) for i in range(40)] + [("cold", 6, 999)]
    l, r = _sides(spark, left, right)
    hot = hot_key_salts(key_counts(l, "lk"), key_counts(r, "rk"), rows_per_task=50)
    salts = {x["__hk"]: x["__salts"] for x in hot.collect()}
    assert salts == {"hot": 6}
    out = band_join(l, r, "lk", "rk", "lt", "rt", W, left_id=["lid"], right_id=["rid"], hot=hot)
    assert bag(out.collect()) == _brute(left, right)
    assert "CartesianProduct" not in out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in out._jdf.queryExecution().executedPlan().toString()
