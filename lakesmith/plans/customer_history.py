"""All versions of each customer with the time in which they were valid."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.operators.buckets import BucketedTable
from lakesmith.plans.customers import customer_snapshot
from lakesmith.session import new_run_dir
from lakesmith.sources.tables import read_table

VALUES = ["first_name", "last_name", "email", "created_at"]
HISTORY = ("id bigint, version int, first_name string, last_name string, email string, created_at timestamp, "
           "change_seq bigint, valid_from timestamp, valid_to timestamp, is_current boolean")
COLUMNS = [field.split()[0] for field in HISTORY.split(", ")]
#: Mark of the load that holds the snapshot; changes are numbered from here on.
SNAPSHOT = -2 ** 62


def first_versions(rows: DataFrame) -> DataFrame:
    """The snapshot's customers, valid from the start."""
    nothing = {name: F.lit(None) for name in ("change_seq", "valid_from", "valid_to")}
    added = {"version": F.lit(1), **nothing, "is_current": F.lit(True)}
    return _typed(customer_snapshot(rows).withColumns(added))


def with_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The history after more changes, in the order of their numbers.

    A change takes effect when it was made, but never before an earlier one of the
    same customer.  A customer that was only ever deleted has a row with version 0,
    which remembers that time.
    """
    known = history.groupBy("id").agg(F.max("version").alias("versions"),
                                      F.max(F.greatest("valid_from", "valid_to")).alias("latest"))
    order = Window.partitionBy("id").orderBy("change_seq")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    changed = (changes.dropDuplicates(["id", "change_seq"]).join(known, "id", "left")
               .withColumn("valid_from", F.greatest("latest", F.max("changed_at").over(so_far)))
               .withColumn("opened", F.count_if(F.col("op") != "D").over(so_far))
               .withColumn("version", (F.coalesce("versions", F.lit(0)) + F.col("opened")).cast("int"))
               .withColumn("valid_to", F.lead("valid_from").over(order))
               .withColumn("is_current", F.lead("change_seq").over(order).isNull()))
    opened = changed.where("op <> 'D'")
    only_deleted = (changed.where("version = 0 AND is_current")
                    .withColumns({c: F.lit(None) for c in (*VALUES, "change_seq", "valid_to")}).withColumn("is_current", F.lit(False)))
    first = changed.groupBy("id").agg(F.min("valid_from").alias("closed_at"))
    closed = F.col("is_current") & F.col("closed_at").isNotNull()
    kept = (history.join(first, "id", "left").where("version > 0 OR closed_at IS NULL")
            .withColumn("valid_to", F.when(closed, F.col("closed_at")).otherwise(F.col("valid_to")))
            .withColumn("is_current", F.col("is_current") & ~closed))
    return _typed(kept).union(_typed(opened)).union(_typed(only_deleted))


def _typed(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(field.split()[0]).cast(field.split()[1]) for field in HISTORY.split(", ")])


def update_history(rows: DataFrame, changes: DataFrame, table: BucketedTable) -> DataFrame:
    """Apply the changes that the table does not have yet, and return all versions.

    The first run starts from the customer rows.  Only buckets with changed customers
    are written again.
    """
    if table.mark() is None:
        table.merge(first_versions(rows), lambda _, first: first, SNAPSHOT)
    pending = changes.where(F.col("change_seq") > F.lit(table.mark()))
    top = pending.agg(F.max("change_seq")).first()[0]
    if top is not None:
        table.merge(pending, with_changes, top)
    return table.read().where("version > 0")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer, from the customer table and its change feed."""
    table = BucketedTable(spark, os.path.join(new_run_dir(spark, "customer_history"), "history"), HISTORY, ["id"])
    return update_history(read_table(spark, data_dir, "customer_rows"), read_table(spark, data_dir, "customer_changes"), table)


# Expected result, stated as DuckDB SQL over the same tables.
CUSTOMER_HISTORY_SQL = """
WITH ch AS (SELECT DISTINCT * FROM customer_changes),
timed AS (
  SELECT *, max(changed_at) OVER (PARTITION BY id ORDER BY change_seq) AS takes_effect FROM ch),
ended AS (
  SELECT *, lead(takes_effect) OVER (PARTITION BY id ORDER BY change_seq) AS next_effect,
         lead(change_seq) OVER (PARTITION BY id ORDER BY change_seq) IS NULL AS is_last FROM timed),
versions AS (
  SELECT id, first_name, last_name, email, created_at, change_seq, takes_effect AS valid_from,
         next_effect AS valid_to, is_last AS is_current FROM ended WHERE op <> 'D'
  UNION ALL
  SELECT s.id, s.first_name, s.last_name, s.email, s.created_at, NULL, NULL, f.first_effect, f.id IS NULL
  FROM (SELECT DISTINCT ON (id) * FROM customer_rows WHERE id IS NOT NULL
        ORDER BY id, created_at DESC, email DESC NULLS LAST) s
  LEFT JOIN (SELECT id, min(takes_effect) AS first_effect FROM timed GROUP BY id) f USING (id))
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY change_seq NULLS FIRST) AS INTEGER) AS version,
       first_name, last_name, email, created_at, change_seq, valid_from, valid_to, is_current
FROM versions
"""
