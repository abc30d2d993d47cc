"""Training corpus from raw documents, in stages that each write a table.

Each stage takes (spark, docs, data folder) and returns a DataFrame; all but the
last return the columns of ``documents``.  The first also numbers the rows, as ids
may be null or repeat; the number stays until the mixing has used it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventloom.llm import bpe, mixing, quality, secrets, simhash
from eventloom.llm.storage import stored


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, stored so that it cannot change, and that column's name.

    The column is known by its metadata, so one of the same name in the input is left alone.
    """
    for field in docs.schema:
        if field.metadata.get("row_number"):
            return docs, field.name
    row = "_row"
    while row in map(str.lower, docs.columns):
        row += "_"
    return stored(docs.withColumn(row, F.monotonically_increasing_id().alias(row, metadata={"row_number": True}))), row


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    docs, row = _numbered(docs)
    verdicts = quality.quality_verdicts(docs.withColumn("doc_id", F.col(row)))
    rejected = stored(verdicts.filter("not kept").select(F.col("doc_id").alias(row)))
    return docs.join(rejected, row, "left_anti").select(*docs.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates.

    A document without an id stays only where none of its group has one.
    """
    docs, row = _numbered(docs)
    groups = simhash.near_duplicates(docs.withColumn("doc_id", F.col(row)), shingle=3, max_bits=2).select(
        F.col("doc_id").alias(row), "component_id")
    named = stored(groups.join(docs.select(row, "doc_id"), row))
    first = named.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))[row].alias("first"), F.count("*").alias("n"))
    others = named.join(stored(first.filter("n > 1").drop("n")), "component_id").filter(F.col(row) != F.col("first"))
    return docs.join(stored(others.select(row)), row, "left_anti").select(*docs.columns)


def secret_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kinds; every document stays."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that every source meets its share of the words."""
    docs, row = _numbered(docs)
    return mixing.take(docs, mixing.mix(docs, key=row), key=row).drop(row)


def encoding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, in place of the text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode(docs, bpe.rank_lines(path))


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("secrets", secret_stage),
    ("mixing", mixing_stage),
    ("encoding", encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
