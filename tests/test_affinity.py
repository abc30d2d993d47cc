import random

from pyspark.sql import functions as F

from eventloom.plans import affinity


def test_recommendations_follow_the_rules_and_match_the_baseline(spark, small_root):
    train, test = affinity.split_plays(spark, small_root)
    train, test = train.cache(), test.cache()
    recs = affinity.als_recommendations(train).cache()
    per_user = recs.groupBy("email").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("trackId").alias("d"),
                                         F.max("rank").alias("r"))
    assert per_user.where("n > 10 or d <> n or r <> n").count() == 0
    assert recs.join(train.select("email", "trackId").distinct(), ["email", "trackId"]).count() == 0
    assert recs.join(train.select("email").distinct(), "email", "left_anti").count() == 0
    listeners = train.select("email").distinct()
    model = affinity.hit_rate(recs, test, listeners)
    baseline = affinity.hit_rate(affinity.popularity_recommendations(train), test, listeners)
    assert model >= baseline


def test_every_training_track_is_a_candidate(spark):
    pick = random.Random(1)
    # Each listener plays within one of eight groups of tracks; the first tracks are by far the most played.
    plays = [(f"u{u}", f"t{pick.randrange(12) * 8 + u % 8:03}") for u in range(48) for _ in range(6)]
    plays += [(f"v{n}", f"p{t:02}") for n in range(12) for t in range(20)]
    train = spark.createDataFrame(plays, "email string, trackId string").cache()
    model, users, items = affinity.fit_affinity(train, rank=8, iterations=5)
    weights = (0.0, 0.5, 3.0)
    cands = affinity.blended_candidates(train, model, users, items, weights).cache()
    factors = {r.id: r.features for r in model.userFactors.collect()}, {r.id: r.features for r in model.itemFactors.collect()}
    pop = {r.trackId: r.pop for r in affinity._popularity(train).collect()}
    tracks, seen = {r.trackId: r.i for r in items.collect()}, set(plays)
    rare = 0
    for w in weights:
        got = {}
        for r in affinity.rank_blend(cands, w).orderBy("email", "rank").collect():
            got.setdefault(r.email, []).append(r.trackId)
        for email, u in users.collect():
            score = {t: pop[t] + w * sum(x * y for x, y in zip(factors[0][u], factors[1][i]))
                     for t, i in tracks.items() if (email, t) not in seen}
            best = sorted(score.values(), reverse=True)[:10]
            assert all(abs(score[t] - b) < 1e-5 for t, b in zip(got[email], best, strict=True)), (w, email)
            rare += sum(t[0] == "t" for t in got[email])
    assert rare > 0


def test_listeners_meet_less_popular_tracks_only_while_these_may_be_among_their_best(spark, monkeypatch):
    monkeypatch.setattr(affinity, "FIRST_TRACKS", 16)
    pick, k, weights = random.Random(2), 3, (0.0, 0.3)
    plays = {(f"u{u:02}", f"t{int(60 * pick.random() ** 3):02}") for u in range(30) for _ in range(8)}
    plays |= {("all", f"t{t:02}") for t in range(58)} | {(f"v{n}", "t58") for n in range(2)} | {("v0", "t59")}
    train = spark.createDataFrame(sorted(plays), "email string, trackId string").cache()
    model, users, items = affinity.fit_affinity(train, rank=4, iterations=3)
    cands = affinity.blended_candidates(train, model, users, items, weights, k).cache()
    most = cands.groupBy("email").count().agg(F.max("count")).first()[0]
    assert most <= k * len(weights) * 3  # the best of each block at most, however many tracks a listener knows
    best = {(r.email, r["rank"]): r.trackId for r in affinity.rank_blend(cands, 0.0, k).collect()}
    pop = {r.trackId: r.plays for r in affinity._popularity(train).collect()}
    for email in {e for e, _ in plays}:
        fresh = sorted((t for t in pop if (email, t) not in plays), key=lambda t: (-pop[t], t))[:k]
        assert [best[email, n] for n in range(1, len(fresh) + 1)] == fresh
    factors = {r.id: r.features for r in model.userFactors.collect()}, {r.id: r.features for r in model.itemFactors.collect()}
    log_pop = {r.trackId: r.pop for r in affinity._popularity(train).collect()}
    got = {(r.email, r["rank"]): r.trackId for r in affinity.rank_blend(cands, 0.3, k).collect()}
    for email, u in users.collect():
        score = {t: log_pop[t] + 0.3 * sum(x * y for x, y in zip(factors[0][u], factors[1][i]))
                 for t, i in items.collect() if (email, t) not in plays}
        for n, b in enumerate(sorted(score.values(), reverse=True)[:k], 1):
            assert abs(score[got[email, n]] - b) < 1e-5
