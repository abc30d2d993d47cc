"""Quality rules: word statistics per document and robust multivariate outliers.

Everything here is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventloom.llm.storage import stored

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8
#: Transformed statistics, by name.  Square roots steady the variance of shares.
FEATURES = {
    "word_length": "ln(word_chars / n_words)",
    "symbols": "sqrt(n_symbols / word_chars)",
    "dup_lines": "sqrt(n_dup_lines / (n_dup_lines + n_words))",
    "repeats": "sqrt(n_repeat_words / n_words)",
}
#: Least standard deviation taken for each statistic, so that one which hardly varies
#: in a stratum rejects nothing for a trifle.
FLOORS = {"word_length": 0.05, "symbols": 0.05, "dup_lines": 0.05, "repeats": 0.1}
SUPPORT = 0.75
# Chi-square quantiles for four degrees of freedom at 0.75 and 0.975.
CHI2_SUPPORT, CHI2_REWEIGHT = 5.3853, 11.1433
CUTOFF = 60.0
MIN_STRATUM = 100
MAX_STEPS = 8
BINS_PER_E = 8
SUMMARY_FILES = 4


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word counts of every whole text, with ``doc_id, lang, source``; a null text has no words.

    ``n_repeat_words`` counts words inside eight-word windows that occur more than
    once in the text; windows are compared by 64-bit hashes, and sorted only for
    texts that have repeats.
    """
    split = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", F.filter(F.split("text", BLANKS), lambda w: w != ""))
    lines = split.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    hashed = lines.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("words") - WINDOW + 1),
            lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).alias("hashes"))
    ordered = hashed.withColumn("ordered", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def hash_at(k: Column) -> Column:
        return F.get(F.col("ordered"), k)["h"]

    repeated = F.filter("ordered", lambda s, k: F.coalesce(s["h"] == hash_at(k - 1), F.lit(False))
                        | F.coalesce(s["h"] == hash_at(k + 1), F.lit(False)))
    starts = ordered.withColumn("starts", F.array_sort(F.transform(repeated, lambda s: s["i"])))
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, s: F.struct((acc["n"] + F.least(F.lit(WINDOW), s - acc["last"])).alias("n"), s.alias("last")),
        lambda acc: acc["n"])
    return starts.select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Count, sums and cross-products of the features per key: all that a mean and covariance need."""
    f = list(FEATURES)
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n"), *[F.sum(a).alias(f"s_{a}") for a in f],
        *[F.sum(F.col(a) * F.col(b)).alias(f"q_{a}_{b}") for i, a in enumerate(f) for b in f[:i + 1]])


def _estimate(sums: DataFrame, keep: list[str]) -> DataFrame:
    """Mean ``m_*`` and Cholesky factor ``l_*`` of the covariance, with floors on the variances."""
    f = list(FEATURES)
    rows = sums.select(*keep, "n", *[(F.col(f"s_{a}") / F.col("n")).alias(f"m_{a}") for a in f],
                       *[c for c in sums.columns if c.startswith("q_")])
    for i, a in enumerate(f):
        for j, b in enumerate(f[:i + 1]):
            value = F.col(f"q_{a}_{b}") / F.col("n") - F.col(f"m_{a}") * F.col(f"m_{b}")
            for c in f[:j]:
                value = value - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}")
            value = F.sqrt(F.greatest(value, F.lit(0.0)) + FLOORS[a] ** 2) if i == j else value / F.col(f"l_{b}_{b}")
            rows = rows.withColumn(f"l_{a}_{b}", value)
    log_det = sum((F.log(f"l_{a}_{a}") for a in f), F.lit(0.0))
    return rows.withColumn("log_det", log_det).drop(*[c for c in rows.columns if c.startswith("q_")])


def _distance(rows: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance ``d2`` by forward substitution."""
    f = list(FEATURES)
    for i, a in enumerate(f):
        value = F.col(a) - F.col(f"m_{a}")
        for b in f[:i]:
            value = value - F.col(f"l_{a}_{b}") * F.col(f"y_{b}")
        rows = rows.withColumn(f"y_{a}", value / F.col(f"l_{a}_{a}"))
    return rows.withColumn("d2", sum((F.col(f"y_{a}") * F.col(f"y_{a}") for a in f), F.lit(0.0)))


def _concentrate(rows: DataFrame, model: DataFrame) -> DataFrame:
    """One concentration step: new estimates from the ``SUPPORT`` share of rows nearest to the old ones.

    Sums are kept per band of distance, so that one pass gives both the band at
    which the share is reached and the estimates of all rows within it.
    """
    band = F.floor(F.log(F.col("d2") + 1e-6) * BINS_PER_E)
    banded = _moments(_distance(rows.join(model, "stratum")).withColumn("band", band), ["stratum", "start", "band"])
    below = Window.partitionBy("stratum", "start").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("stratum", "start")
    near = banded.withColumn("before", F.coalesce(F.sum("n").over(below), F.lit(0))).withColumn(
        "all", F.sum("n").over(whole)).filter(F.col("before") < F.col("all") * SUPPORT)
    sums = [c for c in banded.columns if c == "n" or c[:2] in ("s_", "q_")]
    total = near.groupBy("stratum", "start").agg(F.max("band").alias("band"), *[F.sum(c).alias(c) for c in sums])
    radius = F.exp((F.col("band") + 1) / BINS_PER_E)
    return _estimate(total.withColumn("radius", radius), ["stratum", "start", "radius"])


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant mean and covariance of the features for each ``stratum``.

    Concentration steps run from two starts, the classical estimate and one from
    texts without repeats or symbols, until no determinant shrinks further; the
    start with the smaller determinant stays.  Rows within the usual distance of
    it then give the final, reweighted estimate.
    """
    starts = _moments(rows, ["stratum"]).withColumn("start", F.lit(0)).unionByName(
        _moments(rows.filter("symbols = 0 and repeats = 0"), ["stratum"]).withColumn("start", F.lit(1)))
    model = stored(_estimate(starts, ["stratum", "start"]), SUMMARY_FILES)
    total = None
    for _ in range(MAX_STEPS):
        model = stored(_concentrate(rows, model.drop("n", "log_det", "radius")), SUMMARY_FILES)
        now = model.agg(F.sum("log_det")).first()[0]
        if now is None or total is not None and total - now < 1e-3 * abs(now):
            break
        total = now
    best = model.groupBy("stratum").agg(F.min_by("start", "log_det").alias("start"))
    model = stored(model.join(best, ["stratum", "start"]).drop("start", "n", "log_det"), SUMMARY_FILES)
    # The distance that bounds the support should be the chi-square quantile of its share.
    inner = _distance(rows.join(model, "stratum")).filter(
        F.col("d2") * CHI2_SUPPORT / F.col("radius") <= CHI2_REWEIGHT)
    return stored(_estimate(_moments(inner, ["stratum"]), ["stratum"]).drop("n", "log_det"), SUMMARY_FILES)


def quality_verdicts(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed``: fewer than 20 words, or over 30% of them in repeated windows.
    ``kept``: not failed, and within ``cutoff`` of its stratum's robust centre by
    squared Mahalanobis distance (``distance``).  A stratum is a language and
    source; those with under ``MIN_STRATUM`` usable documents are judged with all
    such of their language, and left alone where these are too few as well.
    """
    stats = stored(text_statistics(docs).withColumn(
        "base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")))
    usable = stats.filter("n_words >= 20").select("lang", "source")
    big = stored(usable.groupBy("lang", "source").count().filter(F.col("count") >= MIN_STRATUM).select(
        F.to_json(F.struct("lang", "source")).alias("own")), SUMMARY_FILES)
    named = stats.withColumn("own", F.to_json(F.struct("lang", "source"))).join(
        big.withColumnRenamed("own", "found"), F.col("own") == F.col("found"), "left").withColumn(
        "stratum", F.coalesce("found", F.to_json(F.struct("lang")))).drop("own", "found")
    features = {a: F.when(F.col("n_words") >= 20, F.expr(e)) for a, e in FEATURES.items()}
    rows = named.withColumns(features)
    judged = rows.filter("n_words >= 20").select("stratum", *FEATURES)
    enough = judged.groupBy("stratum").count().filter(F.col("count") >= MIN_STRATUM).select("stratum")
    model = robust_estimates(judged).join(stored(enough, SUMMARY_FILES), "stratum", "left_semi")
    scored = _distance(rows.join(stored(model, SUMMARY_FILES), "stratum", "left"))
    return scored.select(
        *[c for c in stats.columns], F.col("d2").alias("distance"),
        (~F.col("base_failed") & (F.coalesce("d2", F.lit(0.0)) <= cutoff)).alias("kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
