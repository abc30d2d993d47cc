"""A keyed Parquet table updated in whole versions.

Rows live in bucket folders; a version is a manifest naming the folder that
holds each bucket's current rows, plus the ids of the batches merged so far.
An update writes new folders for the buckets it touches only, then commits a
new manifest under the next version number.  The manifest is written to a
temporary name and renamed, so a reader that takes the highest committed
version sees either the old table or the new one, never a mix.  On a lakehouse
format the same job is a MERGE INTO; this keeps plain Parquet readable.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

MANIFESTS = "_manifest"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str, bucket_col: str, buckets: int = 64):
        """``schema`` is the DDL of the data columns; ``bucket_col`` (int or bigint) is added."""
        self.spark, self.path, self.schema, self.buckets = spark, path.rstrip("/"), schema, buckets
        self.bucket_col = bucket_col
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    # -- manifests
    def _versions(self) -> list[int]:
        d = self._Path(f"{self.path}/{MANIFESTS}")
        if not self._fs.exists(d):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(d)]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def manifest(self) -> dict:
        versions = self._versions()
        if not versions:
            return {"version": 0, "parts": {}, "batches": []}
        stream = self._fs.open(self._Path(f"{self.path}/{MANIFESTS}/{versions[-1]:010d}.json"))
        try:
            data = bytes(self.spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        finally:
            stream.close()
        return json.loads(data.decode("utf-8"))

    def _commit(self, manifest: dict) -> None:
        tmp = self._Path(f"{self.path}/{MANIFESTS}/.tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(manifest).encode("utf-8")))
        finally:
            out.close()
        final = self._Path(f"{self.path}/{MANIFESTS}/{manifest['version']:010d}.json")
        if not self._fs.rename(tmp, final):
            self._fs.delete(tmp, False)
            raise RuntimeError(f"version {manifest['version']} of {self.path} was committed concurrently")

    # -- reads
    def _read_parts(self, parts: dict) -> DataFrame:
        """One scan over the named bucket folders; the bucket id is stored in the files."""
        schema = f"{self.schema}, {self.bucket_col} bigint"
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[p for _, p in sorted(parts.items())])

    def read(self) -> DataFrame:
        return self._read_parts(self.manifest()["parts"])

    def read_buckets(self, buckets: list[int]) -> DataFrame:
        parts = self.manifest()["parts"]
        return self._read_parts({str(b): parts[str(b)] for b in buckets if str(b) in parts})

    def has_batch(self, batch_id: str) -> bool:
        return batch_id in self.manifest()["batches"]

    # -- writes
    def replace_buckets(self, rows: DataFrame, touched: list[int], batch_id: str | None = None,
                        base: dict | None = None) -> None:
        """Make ``rows`` (carrying the bucket column) the whole content of the ``touched`` buckets.

        Rows are gathered by bucket first, large buckets in several tasks; else every task would write a file for each bucket.
        """
        bucket_col = self.bucket_col
        m = base or self.manifest()
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        from pyspark.sql import functions as F
        (rows.withColumn(bucket_col, F.col(bucket_col).cast("long")).withColumn("part", F.col(bucket_col))
         .hint("rebalance", "part").write.partitionBy("part").parquet(folder))
        parts = dict(m["parts"])
        for b in touched:
            p = f"{folder}/part={b}"
            if self._fs.exists(self._Path(p)):
                parts[str(b)] = p
            else:
                parts.pop(str(b), None)
        batches = list(m["batches"]) + ([batch_id] if batch_id else [])
        self._commit({"version": m["version"] + 1, "parts": parts, "batches": batches})
