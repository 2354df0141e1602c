"""Source order rows: conforming, filtering, versions, quality and loading.

``order_rows`` holds one row per order version (a later ``updated_at``
moves the status on); exact copies of a version can occur.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.functions import rules
from lakesmith.operators import cleaning, quality
from lakesmith.operators.loads import VersionedTable, latest_per_key, merge_upsert, upsert_table
from lakesmith.operators.sinks import write_counted, write_report_rows
from lakesmith.session import new_run_dir
from lakesmith.sources.tables import read_table, table_path

AS_OF = "2026-03-31T00:00:00Z"

# Declared schema of the source order table.
ORDER_SCHEMA = ("order_id bigint, customer_id bigint, order_date timestamp, "
                "total_amount decimal(10,2), status string, created_at timestamp, "
                "updated_at timestamp")
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status",
                 "created_at", "updated_at"]


def _orders(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "order_rows", *cols)


# Order rules ---------------------------------------------------------------

def amount_category(amount) -> Column:
    return rules.band(amount, *rules.AMOUNT_BANDS)


def priority_score(amount: Column, is_recent: Column, status_upper: Column) -> Column:
    """3/2/1 for amounts above 500/200/50; +2 when recent; +2 PENDING or +1 PROCESSING; cap 10."""
    return rules.capped_sum([
        rules.tiered_points(amount, [(500, 3), (200, 2), (50, 1)]),
        F.when(is_recent, 2).otherwise(0),
        F.when(status_upper == "PENDING", 2).when(status_upper == "PROCESSING", 1).otherwise(0),
    ], 10)


def order_issues(amount: Column, status: Column) -> Column:
    return rules.issue_list([("missing_amount", amount.isNull()),
                             ("missing_status", status.isNull()),
                             ("negative_amount", amount < 0)])


def conform_orders_from(orders: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Warehouse order records with bands, recency, priority and quarantine issues."""
    amount = F.col("total_amount").cast("double")
    status_upper = F.upper(F.col("status"))
    recent = rules.recent_flag("order_date", as_of)
    return orders.select(
        F.lit("order").alias("record_type"),
        F.concat(F.lit("ORD_"), F.col("order_id").cast("string")).alias("record_id"),
        "customer_id", "order_date",
        amount.alias("amount"),
        status_upper.alias("status_upper"),
        amount_category(amount).alias("amount_category"),
        recent.alias("is_recent"),
        priority_score(amount, recent, status_upper).alias("priority_score"),
        "updated_at",
        order_issues(amount, F.col("status")).alias("issues"),
    )


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_orders_from(_orders(spark, data_dir))


# Filters and renderings ----------------------------------------------------

def order_status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders pending or processing, above 50, not of customer 1."""
    return cleaning.filter_conditions(_orders(spark, data_dir), [
        {"column": "status", "operator": "in", "value": ["pending", "processing"]},
        {"column": "total_amount", "operator": "greater_than", "value": 50},
        {"column": "customer_id", "operator": "not_equals", "value": 1},
    ])


def order_value_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with 0 <= amount <= 1000; nulls dropped."""
    df = _orders(spark, data_dir, "order_id", "customer_id", "total_amount", "status", "updated_at")
    return cleaning.filter_range(df, "total_amount", 0, 1000)


def order_timestamp_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text renderings of the update and order times (UTC)."""
    df = _orders(spark, data_dir, "order_id", "updated_at", "order_date")
    return cleaning.format_timestamps(df, {
        "updated_day": ("updated_at", "yyyy-MM-dd"),
        "updated_hour": ("updated_at", "yyyy-MM-dd HH:00"),
        "updated_month": ("updated_at", "yyyy-MM"),
        "order_day_text": ("order_date", "dd/MM/yyyy"),
    }).drop("order_date")


def order_type_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured casts; unconvertible values become null."""
    status = F.trim(F.col("status"))
    return _orders(spark, data_dir, "order_id", "total_amount", "status").select(
        "order_id",
        F.col("order_id").cast("string").alias("order_id_text"),
        F.col("total_amount").cast("double").alias("amount_double"),
        F.col("total_amount").try_cast("int").alias("amount_int"),
        F.when(status.rlike(r"^[+-]?[0-9]+$"), status.try_cast("int")).alias("status_int"),
    )


# Versions -------------------------------------------------------------------

def version_ranks(versions: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Rank of each version within its order, newest first (ties share a rank), and the
    status of the next older row.

    Positions come from ``ordered_frames``, which splits an order with very many
    versions over several tasks; the rank of a row is one more than the first
    position of its ``updated_at`` within the order.
    """
    from lakesmith.operators.windows import DEFAULT_CHUNK_ROWS, finish_frames, ordered_frames
    order = [F.col("updated_at").desc()]
    # Slices must not decrease along the (descending) order: negate the second.
    newest_first_slice = -F.unix_seconds("updated_at")
    framed, w = ordered_frames(versions, ["order_id"], order, newest_first_slice,
                               0, 1, chunk_rows or DEFAULT_CHUNK_ROWS)
    with_next = finish_frames(framed.withColumn("prev_status", F.lead("status", 1).over(w)))
    first_pos = (with_next.groupBy("order_id", "updated_at")
                 .agg(F.min("__pos").alias("__first")))
    return (with_next.join(first_pos, ["order_id", "updated_at"])
            .select("order_id", "updated_at", "status",
                    (F.col("__first") + 1).cast("int").alias("version_rank"), "prev_status"))


def order_version_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each version within its order, newest first, and the next older status."""
    return version_ranks(_orders(spark, data_dir, "order_id", "updated_at", "status"))


def orders_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last version of each order, every column (nulls included)."""
    return latest_per_key(_orders(spark, data_dir), ["order_id"], ["updated_at"])


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: current orders and a summary of their amounts."""
    current = latest_per_key(_orders(spark, data_dir, "order_id", "customer_id",
                                     "total_amount", "updated_at"),
                             ["order_id"], ["updated_at"])
    amt = F.col("total_amount")
    return current.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(amt).alias("amount_count"),
        F.sum(amt).cast("decimal(20,2)").alias("amount_sum"),
        F.avg(amt.cast("double")).alias("amount_avg"),
        F.min(amt).alias("amount_min"),
        F.max(amt).alias("amount_max"))


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders within 1.5 IQR of the exact amount quartiles."""
    df = _orders(spark, data_dir, "order_id", "customer_id", "total_amount", "status", "updated_at")
    return cleaning.filter_outliers_iqr(df, "total_amount")


# Rank error of the approximate quartiles: about 1 / accuracy of n.
APPROX_ACCURACY = 1000


def order_amount_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the exact filter, with quartiles from a bounded-memory sketch."""
    df = _orders(spark, data_dir, "order_id", "customer_id", "total_amount", "status", "updated_at")
    return cleaning.filter_outliers_iqr(df, "total_amount", accuracy=APPROX_ACCURACY)


# Extraction -----------------------------------------------------------------

def recent_rows(df: DataFrame, ts_col: str, as_of: str, lookback: str, limit: int,
                tie_breaker: str) -> DataFrame:
    """Rows updated at or after ``as_of - lookback``, newest first, the first ``limit``,
    numbered by ``row_rank``.  The sort is a top-k (each task keeps ``limit`` rows)."""
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {lookback}")
    top = (df.where(F.col(ts_col) >= cutoff)
           .orderBy(F.col(ts_col).desc(), F.col(tie_breaker).asc())
           .limit(limit))
    # At most ``limit`` rows remain, so numbering them in one partition is bounded.
    w = Window.orderBy(F.col(ts_col).desc(), F.col(tie_breaker).asc())
    return top.select(F.row_number().over(w).alias("row_rank"), *df.columns)


def extract_recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 1000 order rows updated within the hour before the run."""
    return recent_rows(_orders(spark, data_dir), "updated_at", AS_OF, "1 HOUR", 1000, "order_id")


def incremental_extract(df: DataFrame, ts_col: str, state_dir: str, out_dir: str,
                        initial_mark: str) -> tuple[DataFrame, object]:
    """Rows strictly after the saved high-water mark; the mark advances after the write.

    The mark lives in a committed table under ``state_dir``; the rows are
    written first and the new mark is committed only after that write
    succeeded, so a stop between the two re-extracts (never skips) rows.
    Returns the written rows and the new mark.
    """
    spark = df.sparkSession
    marks = VersionedTable(spark, state_dir, "mark timestamp")
    saved = marks.read().agg(F.max("mark").alias("m")).first()["m"]
    mark = F.lit(saved) if saved is not None else F.lit(initial_mark).cast("timestamp")
    batch = df.where(F.col(ts_col) > mark)
    batch_path = out_dir
    batch.write.mode("overwrite").parquet(batch_path)
    written = spark.read.parquet(batch_path)
    new_mark = written.agg(F.max(ts_col).alias("m")).first()["m"]
    if new_mark is not None:
        marks.commit(spark.createDataFrame([(new_mark,)], "mark timestamp"))
    return written, new_mark if new_mark is not None else saved


def extract_incremental_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows changed after 2026-03-20T00:00:00Z, advancing a saved mark."""
    run = new_run_dir(spark, "extract_incremental_orders")
    rows, _ = incremental_extract(_orders(spark, data_dir), "updated_at",
                                  os.path.join(run, "state"), os.path.join(run, "batch_1"),
                                  "2026-03-20T00:00:00Z")
    return rows


# Quality ----------------------------------------------------------------------

ORDER_STATUS_PATTERN = "^(pending|processing|completed|shipped|cancelled)$"


def order_quality_report(orders: DataFrame) -> DataFrame:
    return quality.quality_suite(
        orders, null_columns=ORDER_COLUMNS, max_null_percentage=10,
        duplicate_keys=["order_id"], max_duplicate_percentage=5,
        ranges=[{"column": "total_amount", "min_value": 0, "max_value": 10000}],
        patterns=[{"column": "status", "pattern": ORDER_STATUS_PATTERN}])


def order_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long-form quality report over the source orders, saved as JSON."""
    report = order_quality_report(_orders(spark, data_dir))
    path = os.path.join(new_run_dir(spark, "order_quality_suite"), "report")
    report.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(report.schema).json(path)


def order_issue_counts(orders: DataFrame) -> DataFrame:
    conformed = orders.select(order_issues(F.col("total_amount"), F.col("status")).alias("issues"))
    return _issue_counts(conformed, "order")


def _issue_counts(with_issues: DataFrame, record_type: str) -> DataFrame:
    """Rows per issue plus an 'ANY' row (rows with at least one issue), per record type."""
    per_issue = (with_issues.select(F.explode("issues").alias("issue"))
                 .groupBy("issue").agg(F.count(F.lit(1)).alias("row_count")))
    any_row = (with_issues.agg(F.count_if(F.size("issues") > 0).alias("row_count"))
               .select(F.lit("ANY").alias("issue"), "row_count"))
    return (per_issue.unionByName(any_row)
            .select(F.lit(record_type).alias("record_type"), "issue", "row_count"))


def record_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per data-quality issue for orders and product items, with the rows removed."""
    from lakesmith.plans.products import product_item_issues_table
    orders = order_issue_counts(_orders(spark, data_dir, "total_amount", "status"))
    products = _issue_counts(product_item_issues_table(spark, data_dir), "product")
    return orders.unionByName(products)


# Load ---------------------------------------------------------------------------

ORDER_TARGET_SCHEMA = (
    "record_id string, customer_id bigint, order_date timestamp, total_amount decimal(10,2), "
    "status string, created_at timestamp, updated_at timestamp, amount_category string, "
    "is_recent boolean, priority_score int, transformation_timestamp timestamp, "
    "load_timestamp timestamp")


def load_orders(orders: DataFrame, target: VersionedTable, quarantine_dir: str, log_dir: str,
                as_of: str = AS_OF, run_time: dt.datetime | None = None) -> dict:
    """Quarantine, conform and upsert order rows into the orders table.

    Exact repeats count once.  Rejected rows go to the quarantine folder
    with their reasons.  Per record id the latest row (by ``updated_at``)
    supplies every column except ``created_at``, which stays the earliest
    one -- also against rows already in the table.  One load-log row with
    total, loaded and failed counts is appended.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    distinct = orders.dropDuplicates()
    amount = F.col("total_amount")
    tagged = distinct.withColumn("issues", order_issues(amount, F.col("status")))
    rejected = tagged.where(F.size("issues") > 0)
    failed = write_counted(rejected.withColumn("quarantined_at", F.lit(run_time)),
                           quarantine_dir, "order_quarantine")
    good = tagged.where(F.size("issues") == 0).drop("issues")
    recent = rules.recent_flag("order_date", as_of)
    status = F.upper(F.col("status"))
    conformed = good.select(
        F.concat(F.lit("ORD_"), F.col("order_id").cast("string")).alias("record_id"),
        "customer_id", "order_date", "total_amount", status.alias("status"),
        "created_at", "updated_at",
        amount_category(amount).alias("amount_category"),
        recent.alias("is_recent"),
        priority_score(amount.cast("double"), recent, status).alias("priority_score"),
        F.lit(run_time).alias("transformation_timestamp"),
        F.lit(run_time).alias("load_timestamp"))
    cols = conformed.columns
    per_key = (conformed.groupBy("record_id")
               .agg(F.max_by(F.struct(*cols), F.struct("updated_at")).alias("last"),
                    F.min_by(F.col("created_at"), F.struct("updated_at")).alias("first_created")))
    changes = per_key.select(*[F.col("first_created").alias(c) if c == "created_at"
                               else F.col(f"last.{c}").alias(c) for c in cols])
    current = target.read()
    merged = merge_upsert(current.select(*cols), changes, ["record_id"], keep_target=["created_at"])
    path = target.commit(merged)
    total = distinct.count()
    loaded = total - failed
    log = orders.sparkSession.createDataFrame(
        [(f"load_{run_time:%Y%m%d_%H%M%S}", run_time, total, loaded, failed,
          "success" if failed == 0 else "partial")],
        "load_id string, load_timestamp timestamp, total_records bigint, "
        "successful_records bigint, failed_records bigint, status string")
    write_report_rows(log, log_dir)
    return {"table_path": path, "total": total, "loaded": loaded, "failed": failed}


def order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read with the declared schema, quarantine, conform and upsert; return the table."""
    run = new_run_dir(spark, "order_load")
    source = spark.read.schema(ORDER_SCHEMA).parquet(table_path(data_dir, "order_rows"))
    target = VersionedTable(spark, os.path.join(run, "orders"), ORDER_TARGET_SCHEMA)
    result = load_orders(source, target, os.path.join(run, "quarantine"),
                         os.path.join(run, "load_log"))
    return spark.read.parquet(result["table_path"])




# Expected results, stated as DuckDB SQL over the same tables.

CONFORM_ORDERS_SQL = """
WITH b AS (
  SELECT *, CAST(total_amount AS DOUBLE) AS amount, upper(status) AS su,
         coalesce(order_date > TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 8 DAY, false) AS rec
  FROM order_rows)
SELECT 'order' AS record_type, 'ORD_' || order_id AS record_id, customer_id, order_date, amount,
       su AS status_upper,
       CASE WHEN amount IS NULL THEN NULL WHEN amount < 50 THEN 'low' WHEN amount < 200 THEN 'medium'
            ELSE 'high' END AS amount_category,
       rec AS is_recent,
       CAST(least(CASE WHEN amount > 500 THEN 3 WHEN amount > 200 THEN 2 WHEN amount > 50 THEN 1 ELSE 0 END
             + CASE WHEN rec THEN 2 ELSE 0 END
             + CASE WHEN su = 'PENDING' THEN 2 WHEN su = 'PROCESSING' THEN 1 ELSE 0 END, 10) AS INTEGER)
         AS priority_score,
       updated_at,
       list_filter([CASE WHEN amount IS NULL THEN 'missing_amount' END,
                    CASE WHEN status IS NULL THEN 'missing_status' END,
                    CASE WHEN amount < 0 THEN 'negative_amount' END], lambda x: x IS NOT NULL) AS issues
FROM b
"""

ORDER_STATUS_FILTER_SQL = """
SELECT * FROM order_rows
WHERE status IN ('pending', 'processing') AND total_amount > 50 AND customer_id <> 1
"""

ORDER_VALUE_RANGE_FILTER_SQL = """
SELECT order_id, customer_id, total_amount, status, updated_at FROM order_rows
WHERE total_amount BETWEEN 0 AND 1000
"""

ORDER_TIMESTAMP_FORMATS_SQL = """
SELECT order_id, updated_at, strftime(updated_at, '%Y-%m-%d') AS updated_day,
       strftime(updated_at, '%Y-%m-%d %H:00') AS updated_hour, strftime(updated_at, '%Y-%m') AS updated_month,
       strftime(order_date, '%d/%m/%Y') AS order_day_text
FROM order_rows
"""

ORDER_TYPE_CASTS_SQL = """
SELECT order_id, CAST(order_id AS VARCHAR) AS order_id_text, CAST(total_amount AS DOUBLE) AS amount_double,
       CAST(trunc(total_amount) AS INTEGER) AS amount_int,
       CASE WHEN regexp_full_match(trim(status), '[+-]?[0-9]+') THEN TRY_CAST(trim(status) AS INTEGER) END
         AS status_int
FROM order_rows
"""

ORDER_VERSION_RANK_SQL = """
SELECT order_id, updated_at, status,
       CAST(rank() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS INTEGER) AS version_rank,
       lead(status) OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS prev_status
FROM order_rows
"""

ORDERS_LATEST_VERSION_SQL = """
SELECT DISTINCT ON (order_id) * FROM order_rows ORDER BY order_id, updated_at DESC
"""

CUSTOMER_ORDER_TOTALS_SQL = """
WITH cur AS (SELECT DISTINCT ON (order_id) * FROM order_rows ORDER BY order_id, updated_at DESC)
SELECT customer_id, count(*) AS orders, count(total_amount) AS amount_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS amount_sum, avg(total_amount) AS amount_avg,
       min(total_amount) AS amount_min, max(total_amount) AS amount_max
FROM cur GROUP BY customer_id
"""

ORDER_AMOUNT_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(CAST(total_amount AS DOUBLE), 0.25) AS q1,
                  quantile_cont(CAST(total_amount AS DOUBLE), 0.75) AS q3
           FROM order_rows WHERE total_amount IS NOT NULL)
SELECT order_id, customer_id, total_amount, status, updated_at,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM order_rows, q
WHERE total_amount IS NOT NULL AND total_amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

EXTRACT_RECENT_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC, order_id) AS INTEGER) AS row_rank, *
FROM order_rows WHERE updated_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 1 HOUR
ORDER BY updated_at DESC, order_id LIMIT 1000
"""

EXTRACT_INCREMENTAL_ORDERS_SQL = """
SELECT * FROM order_rows WHERE updated_at > TIMESTAMPTZ '2026-03-20 00:00:00+00'
"""

RECORD_QUARANTINE_SUMMARY_SQL = """
WITH o AS (SELECT total_amount IS NULL AS m_amt, status IS NULL AS m_st, total_amount < 0 AS neg
           FROM order_rows),
items AS (SELECT unnest(data) AS it FROM product_feeds),
p AS (SELECT it.id IS NULL AS m_id, it.price IS NULL AS m_pr, it.price < 0 AS neg
      FROM items WHERE it IS NOT NULL),
c AS (
  SELECT 'order' AS record_type, 'missing_amount' AS issue, count(*) FILTER (WHERE m_amt) AS row_count FROM o
  UNION ALL SELECT 'order', 'missing_status', count(*) FILTER (WHERE m_st) FROM o
  UNION ALL SELECT 'order', 'negative_amount', count(*) FILTER (WHERE neg) FROM o
  UNION ALL SELECT 'product', 'missing_record_id', count(*) FILTER (WHERE m_id) FROM p
  UNION ALL SELECT 'product', 'missing_price', count(*) FILTER (WHERE m_pr) FROM p
  UNION ALL SELECT 'product', 'negative_price', count(*) FILTER (WHERE neg) FROM p)
SELECT * FROM c WHERE row_count > 0
UNION ALL SELECT 'order', 'ANY', count(*) FILTER (WHERE m_amt OR m_st OR coalesce(neg, false)) FROM o
UNION ALL SELECT 'product', 'ANY', count(*) FILTER (WHERE m_id OR m_pr OR coalesce(neg, false)) FROM p
"""


# Orders and products in one load --------------------------------------------------

# Record types and the warehouse tables they load into; other types are skipped.
ROUTES = {"order": "orders", "product": "products"}


def load_routed(records: dict[str, tuple[DataFrame, list[str]]], root: str) -> DataFrame:
    """Upsert conformed records into the table of their type, and return counts per type.

    ``records`` maps a record type to its rows and the columns that order the
    rows of one record; the last one wins.  Rows with issues are quarantined.
    Each type's rows are written once, and both the load and the counts read
    what was written.  The counts are appended to ``run_log`` under ``root``.
    """
    logs = []
    run_time = dt.datetime.now(dt.timezone.utc)
    for record_type, (rows, order) in records.items():
        spark, table_name = rows.sparkSession, ROUTES[record_type]
        staged_path = new_run_dir(spark, f"staged_{table_name}")
        rows.write.parquet(staged_path)
        staged = spark.read.schema(rows.schema).parquet(staged_path)
        changes = latest_per_key(staged.where(F.size("issues") == 0).drop("issues"), ["record_id"], order)
        upsert_table(VersionedTable(spark, os.path.join(root, table_name), changes.schema), changes, ["record_id"])
        logs.append(staged.agg(F.count(F.lit(1)).alias("total"),
                               F.count_if(F.size("issues") == 0).alias("loaded"),
                               F.count_if(F.size("issues") > 0).alias("quarantined"))
                    .select(F.lit(record_type).alias("record_type"), F.lit(table_name).alias("target_table"),
                            "total", "loaded", "quarantined"))
    counts = reduce(DataFrame.unionByName, logs)
    write_report_rows(counts.withColumn("load_timestamp", F.lit(run_time)), os.path.join(root, "run_log"))
    return counts


def orders_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform orders and product items, quarantine by issue, load both tables and
    count the rows that each one received."""
    from lakesmith.plans.products import conform_items, explode_items
    orders = conform_orders_from(_orders(spark, data_dir))
    items = conform_items(explode_items(read_table(spark, data_dir, "product_feeds"),
                                        keep_null_items=False))
    return load_routed({"order": (orders, ["updated_at"]), "product": (items, ["feed_id", "position"])},
                       new_run_dir(spark, "orders_products_load"))


ORDERS_PRODUCTS_LOAD_SQL = """
WITH o AS (SELECT total_amount IS NULL OR status IS NULL OR total_amount < 0 AS bad FROM order_rows),
items AS (SELECT unnest(data) AS it FROM product_feeds),
p AS (SELECT it.id IS NULL OR it.price IS NULL OR it.price < 0 AS bad FROM items WHERE it IS NOT NULL)
SELECT 'order' AS record_type, 'orders' AS target_table, count(*) AS total,
       count(*) FILTER (WHERE NOT coalesce(bad, false)) AS loaded,
       count(*) FILTER (WHERE coalesce(bad, false)) AS quarantined FROM o
UNION ALL
SELECT 'product', 'products', count(*), count(*) FILTER (WHERE NOT coalesce(bad, false)),
       count(*) FILTER (WHERE coalesce(bad, false)) FROM p
"""

ORDER_QUALITY_SUITE_SQL = """
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE order_id IS NULL) AS order_id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
  count(*) FILTER (WHERE order_date IS NULL) AS order_date, count(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
  count(*) FILTER (WHERE status IS NULL) AS status, count(*) FILTER (WHERE created_at IS NULL) AS created_at,
  count(*) FILTER (WHERE updated_at IS NULL) AS updated_at,
  (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_rows)) AS d,
  count(*) FILTER (WHERE total_amount < 0) AS below, count(*) FILTER (WHERE total_amount > 10000) AS above,
  count(*) FILTER (WHERE status IS NOT NULL AND NOT regexp_matches(status, '^(pending|processing|completed|shipped|cancelled)$')) AS mism
  FROM order_rows),
nul AS (SELECT n, column_name, c FROM t UNPIVOT (c FOR column_name IN
        (order_id, customer_id, order_date, total_amount, status, created_at, updated_at))),
pct AS (SELECT *, CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * c / n END AS p FROM nul),
dup AS (SELECT n, d, n - d AS dc, CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * (n - d) / n END AS dp FROM t),
verdict AS (SELECT (SELECT bool_and(p <= 10) FROM pct) AND (SELECT dp <= 5 FROM dup) AS ok)
SELECT 'nulls' AS "check", column_name, 'null_count' AS metric, CAST(c AS DOUBLE) AS value, p <= 10 AS passed FROM pct
UNION ALL SELECT 'nulls', column_name, 'null_pct', p, p <= 10 FROM pct
UNION ALL SELECT 'duplicates', 'order_id', 'total', n, dp <= 5 FROM dup
UNION ALL SELECT 'duplicates', 'order_id', 'distinct', d, dp <= 5 FROM dup
UNION ALL SELECT 'duplicates', 'order_id', 'duplicate_count', dc, dp <= 5 FROM dup
UNION ALL SELECT 'duplicates', 'order_id', 'duplicate_pct', dp, dp <= 5 FROM dup
UNION ALL SELECT 'range', 'total_amount', 'below_min', below, NULL FROM t
UNION ALL SELECT 'range', 'total_amount', 'above_max', above, NULL FROM t
UNION ALL SELECT 'pattern', 'status', 'mismatch_count', mism, NULL FROM t
UNION ALL SELECT 'pattern', 'status', 'mismatch_pct', CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * mism / n END, NULL FROM t
UNION ALL SELECT 'overall', '*', 'total_rows', n, (SELECT ok FROM verdict) FROM t
UNION ALL SELECT 'overall', '*', 'total_columns', 7, (SELECT ok FROM verdict) FROM t
"""
