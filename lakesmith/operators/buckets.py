"""Keyed tables in hash buckets, where a load rewrites only the buckets that it touches.

Rows lie in ``data/load=<id>/table_bucket=<n>``.  A small index says which load holds
the current rows of each bucket.  It is committed as a whole after the data, so
readers see all of a load or nothing, and a failed load changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators.loads import VersionedTable
from lakesmith.operators.sinks import spread_by
from lakesmith.sources import fs

BUCKET = "table_bucket"


class BucketedTable:
    """A table with rows of equal ``keys`` in one bucket.

    ``buckets`` is fixed by the first load: choose it so that a bucket fits a task.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], buckets: int = 32):
        self.spark, self.root, self.schema, self.keys, self.buckets = spark, root, schema, list(keys), buckets
        self._index = VersionedTable(spark, os.path.join(root, "index"), "bucket int, load string, mark bigint")

    def mark(self) -> int | None:
        """The mark of the last committed load."""
        return self._index.read().agg(F.max("mark")).first()[0]

    def folders(self) -> dict[int, str]:
        """The folder with the current rows of each bucket that has any."""
        return {r.bucket: os.path.join(self.root, "data", f"load={r.load}", f"{BUCKET}={r.bucket}")
                for r in self._index.read().where("load IS NOT NULL").collect()}

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of the given ones."""
        folders = self.folders()
        paths = [path for bucket, path in sorted(folders.items()) if buckets is None or bucket in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, changes: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame], mark: int) -> None:
        """Replace the buckets of ``changes`` by ``merged(their current rows, changes)``.

        Marks grow from load to load.  A load whose mark is committed already does
        nothing, so a repeated one is harmless.
        """
        done = self.mark()
        if done is not None and mark <= done:
            return
        bucket = F.pmod(F.hash(*self.keys), F.lit(self.buckets))
        load = uuid.uuid4().hex[:12]
        path = os.path.join(self.root, "data", f"load={load}")
        changes.persist()
        try:
            touched = {r[0] for r in changes.select(bucket).distinct().collect()}
            (spread_by(merged(self.read(touched), changes).withColumn(BUCKET, bucket), BUCKET)
             .write.partitionBy(BUCKET).parquet(path))
        finally:
            changes.unpersist()
        written = {int(name.split("=")[1]) for name in fs.list_names(self.spark, path) if name.startswith(BUCKET)}
        kept = [(r.bucket, r.load, mark) for r in self._index.read().collect() if r.load and r.bucket not in touched]
        # A row without a load keeps the mark of a table without rows.
        rows = kept + [(bucket, load, mark) for bucket in sorted(written)] or [(-1, None, mark)]
        self._index.commit(self.spark.createDataFrame(rows, self._index.schema).coalesce(1))
