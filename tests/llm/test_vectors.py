"""Vector groups against all pairs."""

import numpy as np

from eventloom.llm import vectors


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 40)
    pick = np.random.default_rng(1)
    rows = pick.normal(size=(150, 48)).astype(np.float32)
    rows = np.concatenate([rows, rows[:60] + 0.25 * pick.normal(size=(60, 48)), rows[:20] * 3, np.tile(rows[:1], (9, 1))])
    rows = rows.astype(np.float32)
    odd = [None, [0.0] * 48, [float("nan")] * 48, [1.0, None] * 24, [1.0, 2.0], []]
    data = [(i, r.tolist()) for i, r in enumerate(rows)] + [(1000 + i, r) for i, r in enumerate(odd)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in vectors.vector_groups(df, 0.9).collect()}
    unit = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    group = np.arange(len(rows))
    for _ in rows:
        group = np.where(near, group[None, :], 10 ** 6).min(axis=1)
    assert [got[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(rows))] == group.tolist()
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))
    assert near.sum() > len(rows)
    assert vectors.vector_groups(df.filter("vec_id < 0")).count() == 0


def test_rows_without_an_id_stay_and_every_length_links(spark):
    data = [(None, [1.0, 0.0, 0.0]), (None, [0.0, 1.0, 0.0]), (1, [0.0, 1.0, 0.0]), (2, [0.0, 1.0, 0.1]),
            (3, [0.0, 0.0, 1.0]), (4, [1.0, 2.0]), (5, [1.0, 2.0]), (6, [2.0, -1.0])]
    got = vectors.vector_groups(spark.createDataFrame(data, "vec_id long, embedding array<float>"), 0.9).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, 0, True), (0, 0, 0, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 1, 4, True),
        (5, 1, 4, False), (6, 0, 6, True)]


def test_cosines_just_below_the_threshold_do_not_link(spark):
    def turned(cosine):
        return [cosine, (1 - cosine ** 2) ** 0.5, 0.0]
    data = [(1, [1.0, 0.0, 0.0]), (2, turned(0.9 - 5e-8)), (3, [0.0, 0.0, 1.0]), (4, [0.0, (1 - 0.9001 ** 2) ** 0.5, 0.9001])]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    vecs = {r.vec_id: np.array(r.embedding) for r in df.collect()}
    assert 0.9 - 1e-6 < vectors.cosines(vecs[1][None], vecs[2][None])[0] < 0.9
    for threshold in (0.9, float(vectors.cosines(vecs[1][None], vecs[2][None])[0]) + 5e-10):
        got = {r.vec_id: r.n_links for r in vectors.vector_groups(df, threshold).collect()}
        assert got == {1: 0, 2: 0, 3: 1, 4: 1}
