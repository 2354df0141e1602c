"""Order facts: each order with its customer's details as they were when the order was created."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators.buckets import BucketedTable
from lakesmith.operators.loads import latest_per_key
from lakesmith.plans.customer_history import CUSTOMER_HISTORY_SQL, first_versions, with_changes
from lakesmith.session import new_run_dir
from lakesmith.sources.tables import read_table

ORDER = ["order_id", "customer_id", "order_date", "created_at", "total_amount", "status", "updated_at"]
CUSTOMER = ["customer_version", "first_name", "last_name", "email"]
FACTS = ("order_id bigint, customer_id bigint, order_date timestamp, created_at timestamp, total_amount decimal(10,2), "
         "status string, updated_at timestamp, customer_version int, first_name string, last_name string, email string")
CHANGES = ("change_seq bigint, op string, id bigint, first_name string, last_name string, email string, "
           "created_at timestamp, changed_at timestamp")


def with_customer_versions(orders: DataFrame, rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders with the version of their customer that was valid at their creation, or nulls.

    Only the versions of customers with such an order are worked out.
    """
    wanted = orders.select(F.col("customer_id").alias("id")).distinct()
    history = with_changes(first_versions(rows.join(wanted, "id", "left_semi")), changes.join(wanted, "id", "left_semi"))
    versions = history.where("version > 0").select(
        F.col("id").alias("version_of"), F.col("version").alias("customer_version"), *CUSTOMER[1:], "valid_from", "valid_to")
    valid = ((F.col("customer_id") == F.col("version_of"))
             & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("created_at")))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("created_at"))))
    return orders.join(versions, valid, "left").select(*ORDER, *CUSTOMER)


def update_facts(orders: DataFrame, rows: DataFrame, changes: DataFrame, folder: str, buckets: int = 32) -> DataFrame:
    """Take orders and customer changes into the table of facts under ``folder`` and return it.

    Both may come in any order and again: an order counts if it is newer than its fact,
    a change if its number is new.  Facts of changed customers are worked out again, and
    only buckets with such facts or with new orders are rewritten.  The changes are
    stored last, so a load that stopped half-way is made good by the next one.
    """
    spark = orders.sparkSession
    facts = BucketedTable(spark, os.path.join(folder, "facts"), FACTS, ["order_id"], buckets)
    feed = BucketedTable(spark, os.path.join(folder, "changes"), CHANGES, ["id"], buckets)
    known, stored = facts.read(), feed.read()
    added = (changes.dropDuplicates(["change_seq"]).join(stored.select("change_seq"), "change_seq", "left_anti")
             .select(stored.columns))
    newer = (latest_per_key(orders.select(*ORDER), ["order_id"], ["updated_at"])
             .join(known.select("order_id", F.col("updated_at").alias("known_at")), "order_id", "left")
             .where("known_at IS NULL OR updated_at > known_at").select(*ORDER))
    affected = (known.join(added.select(F.col("id").alias("customer_id")).distinct(), "customer_id", "left_semi")
                .join(newer.select("order_id"), "order_id", "left_anti").select(*ORDER))
    pending = with_customer_versions(newer.union(affected), rows, stored.union(added))
    facts.merge(pending, lambda old, new: old.join(new.select("order_id"), "order_id", "left_anti").unionByName(new),
                _next(facts))
    feed.merge(added, lambda old, new: old.unionByName(new), _next(feed))
    return facts.read().drop("updated_at")


def _next(table: BucketedTable) -> int:
    return (table.mark() or 0) + 1


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last version of every order with its customer's details at its creation."""
    orders, rows, changes = (read_table(spark, data_dir, name) for name in ("order_rows", "customer_rows", "customer_changes"))
    return update_facts(orders, rows, changes, new_run_dir(spark, "order_facts"))


# Expected result, stated as DuckDB SQL over the same tables.
ORDER_FACTS_SQL = f"""
WITH history AS ({CUSTOMER_HISTORY_SQL}),
o AS (SELECT DISTINCT ON (order_id) * FROM order_rows ORDER BY order_id, updated_at DESC)
SELECT o.order_id, o.customer_id, o.order_date, o.created_at, o.total_amount, o.status,
       h.version AS customer_version, h.first_name, h.last_name, h.email
FROM o LEFT JOIN history h ON h.id = o.customer_id AND (h.valid_from IS NULL OR h.valid_from <= o.created_at)
                          AND (h.valid_to IS NULL OR h.valid_to > o.created_at)
"""
