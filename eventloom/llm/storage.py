"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from eventloom.session import checkpoint_root


def stored(df: DataFrame, files: int | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not a
    recomputation, and it gives the planner the table's true size: small tables
    are then broadcast by Spark's own threshold and large ones are not.  ``files``
    limits the number of files of a summary table, whose many file footers would
    otherwise count for more than its rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    (df.coalesce(files) if files else df).write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
