"""Loads into keyed tables: append, overwrite, upsert and change-feed apply.

A keyed table is a folder of committed versions ``v=000001, v=000002, ...``;
a version counts once Spark's ``_SUCCESS`` marker exists, so readers never
see a half-written table and a failed write leaves the previous version in
place.  An upsert computes the merged table with set operations (latest row
per key, then a full outer join with the current version) and commits it
as the next version: the table is never overwritten while being read.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.sources import fs

_PREFIX = "v="


class VersionedTable:
    """A keyed table stored as committed Parquet versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark, self.root, self.schema = spark, root, schema

    def _versions(self) -> list[int]:
        out = []
        for name in fs.list_names(self.spark, self.root):
            if name.startswith(_PREFIX) and fs.exists(
                    self.spark, os.path.join(self.root, name, "_SUCCESS")):
                out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def current_path(self) -> str | None:
        versions = self._versions()
        return os.path.join(self.root, f"{_PREFIX}{versions[-1]:06d}") if versions else None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(path)

    def commit(self, df: DataFrame) -> str:
        versions = self._versions()
        nxt = (versions[-1] + 1) if versions else 1
        path = os.path.join(self.root, f"{_PREFIX}{nxt:06d}")
        df.write.mode("errorifexists").parquet(path)
        return path


def latest_per_key(df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]) -> DataFrame:
    """Row with the greatest ``order_columns`` per key, as a combinable aggregate."""
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*df.columns), F.struct(*order_columns)).alias("__r")))
    return picked.select("__r.*")


def merge_upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                 keep_target: Sequence[str] = (), null_safe: bool = False) -> DataFrame:
    """Insert new keys and replace every column of existing ones (nulls included).

    ``changes`` must hold one row per key.  Columns in ``keep_target`` keep
    the target's value when the key already exists (for example a first
    creation time).  Without keys the changes are appended.  Null keys match
    nothing, as in a database, unless ``null_safe`` makes them equal.
    """
    if not keys:
        return target.unionByName(changes)
    cols = changes.columns
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in cols], F.lit(True).alias("t__hit"))
    s = changes.select(*[F.col(c).alias(f"s__{c}") for c in cols], F.lit(True).alias("s__hit"))
    cond = None
    for k in keys:
        old, new = F.col(f"t__{k}"), F.col(f"s__{k}")
        eq = old.eqNullSafe(new) if null_safe else old == new
        cond = eq if cond is None else cond & eq
    joined = t.join(s, cond, "full_outer")
    t_hit = F.coalesce(F.col("t__hit"), F.lit(False))
    s_hit = F.coalesce(F.col("s__hit"), F.lit(False))
    out = []
    for c in cols:
        if c in keep_target:
            value = F.when(t_hit, F.col(f"t__{c}")).otherwise(F.col(f"s__{c}"))
        else:
            value = F.when(s_hit, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}"))
        out.append(value.alias(c))
    return joined.select(*out)


def upsert_table(table: VersionedTable, changes: DataFrame, keys: Sequence[str],
                 keep_target: Sequence[str] = ()) -> DataFrame:
    """Merge ``changes`` into the table's current version and commit the result."""
    current = table.read().select(*changes.columns)
    path = table.commit(merge_upsert(current, changes, keys, keep_target))
    return table.spark.read.parquet(path)


def apply_changes(snapshot: DataFrame, changes: DataFrame, keys: Sequence[str],
                  seq_col: str, op_col: str, value_columns: Sequence[str],
                  delete_op: str = "D") -> DataFrame:
    """Apply a change feed on top of a snapshot.

    Per key the change with the largest sequence decides: a delete removes
    the key; any other operation sets the value columns (nulls included),
    whether or not the key existed.  Keys without changes keep their row.
    The output carries ``last_change_seq`` (null for untouched keys).  One
    full outer join on the keys combines the snapshot with the latest change.
    """
    # Repeated change rows are copies, so the latest-per-key aggregate also removes them.
    last = latest_per_key(changes, keys, [seq_col])
    ch = last.select(*keys, F.col(op_col).alias("__op"), F.col(seq_col).alias("last_change_seq"),
                     *[F.col(c).alias(f"__c_{c}") for c in value_columns])
    sn = snapshot.select(*keys, *[F.col(c).alias(f"__s_{c}") for c in value_columns])
    joined = sn.join(ch, list(keys), "full_outer")
    touched = F.col("__op").isNotNull()
    return (joined.where(~touched | (F.col("__op") != delete_op))
            .select(*keys,
                    *[F.when(touched, F.col(f"__c_{c}")).otherwise(F.col(f"__s_{c}")).alias(c)
                      for c in value_columns],
                    "last_change_seq"))
