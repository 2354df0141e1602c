"""Customer rows of the source database: cleaning, checks, sync and change feed."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions import strings
from lakesmith.operators import cleaning, quality
from lakesmith.operators.loads import VersionedTable, apply_changes, merge_upsert
from lakesmith.operators.sinks import write_counted, write_report_rows
from lakesmith.session import new_run_dir
from lakesmith.sources.tables import read_table

AS_OF = "2026-03-31T00:00:00Z"
CUSTOMER_COLUMNS = ["id", "first_name", "last_name", "email", "created_at"]
# Well-formed address, matched case-insensitively over the whole value.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# Validation pattern matched from the first character only (case-sensitive).
EMAIL_PREFIX_PATTERN = r"[a-z0-9._%+-]+@[a-z0-9-]+\."


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_rows")


def conform_customers_from(rows: DataFrame, run_time=None) -> DataFrame:
    """Space-trimmed upper-case names, well-formed emails only, rows with an id."""
    email = F.col("email")
    run_ts = F.lit(run_time) if run_time is not None else F.current_timestamp()
    return rows.where(F.col("id").isNotNull()).select(
        "id",
        F.upper(strings.trim_spaces("first_name")).alias("first_name"),
        F.upper(strings.trim_spaces("last_name")).alias("last_name"),
        F.when(strings.matches_whole(email, EMAIL_PATTERN, ignore_case=True), email).alias("email"),
        "created_at",
        run_ts.alias("processed_at"))


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_customers_from(_customers(spark, data_dir))


def customer_first_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest-created row per id (null ids are one group), ties broken by
    email, first name and last name with nulls last."""
    return cleaning.first_per_key(_customers(spark, data_dir), ["id"], [
        ("created_at", "asc"), ("email", "asc_nulls_last"),
        ("first_name", "asc_nulls_last"), ("last_name", "asc_nulls_last")])


def customer_email_pattern_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose email matches the validation pattern from its first character."""
    return cleaning.filter_pattern_prefix(_customers(spark, data_dir), "email", EMAIL_PREFIX_PATTERN)


def customer_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space normalised names, an upper-case full name and an ASCII-only last name."""
    first = strings.normalize_space("first_name")
    last = strings.normalize_space("last_name")
    return _customers(spark, data_dir).select(
        "id", first.alias("first_name_norm"), last.alias("last_name_norm"),
        F.upper(F.concat(first, F.lit(" "), last)).alias("full_name_upper"),
        strings.remove_special("last_name").alias("last_name_ascii"))


def customer_post_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rows with an email and rows with an upper-case first name, after cleaning."""
    clean = conform_customers(spark, data_dir)
    return quality.condition_counts(clean, {
        "non_null_emails": F.col("email").isNotNull(),
        "uppercase_names": F.coalesce(F.col("first_name") == F.upper("first_name"), F.lit(False)),
    })


def customer_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_nulls(_customers(spark, data_dir), CUSTOMER_COLUMNS, 10)


def customer_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_duplicates(_customers(spark, data_dir), ["id"], 5)


# Sync of the last day's customers into the clean table ------------------------

CLEAN_TARGET_SCHEMA = ("id bigint, first_name string, last_name string, email string, "
                       "etl_processed_at timestamp, etl_batch_id string")


def sync_customers(rows: DataFrame, target: VersionedTable, run_dir: str, as_of: str = AS_OF,
                   run_time: dt.datetime | None = None, batch_id: str | None = None) -> dict:
    """Extract the last day's rows, apply the case rules, require an email, keep one
    row per id, upsert on id, back the rows up as Parquet and log the counts."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    batch_id = batch_id or f"batch_{run_time:%Y%m%d_%H%M%S}"
    day_start = F.date_trunc("day", F.lit(as_of).cast("timestamp")) - F.expr("INTERVAL 1 DAY")
    extracted = rows.where(F.col("created_at") >= day_start)
    shaped = extracted.select(
        "id", F.upper("first_name").alias("first_name"), F.upper("last_name").alias("last_name"),
        F.lower("email").alias("email"), "created_at").where(F.col("email").isNotNull())
    unique = cleaning.first_per_key(shaped, ["id"], [("created_at", "asc"), ("email", "asc")])
    keyed = unique.where(F.col("id").isNotNull())
    changes = keyed.select("id", "first_name", "last_name", "email",
                           F.lit(run_time).alias("etl_processed_at"),
                           F.lit(batch_id).alias("etl_batch_id"))
    backup = os.path.join(run_dir, "backup", batch_id)
    transformed = write_counted(changes, backup, "customer_backup")
    merged = merge_upsert(target.read().select(*changes.columns),
                          rows.sparkSession.read.parquet(backup), ["id"])
    path = target.commit(merged)
    read = extracted.count()
    failed = unique.where(F.col("id").isNull()).count()
    log = rows.sparkSession.createDataFrame(
        [(batch_id, run_time, read, transformed, failed)],
        "batch_id string, run_time timestamp, rows_read bigint, rows_loaded bigint, rows_failed bigint")
    write_report_rows(log, os.path.join(run_dir, "run_log"))
    return {"table_path": path, "read": read, "loaded": transformed, "failed": failed}


def customer_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "customer_sync")
    target = VersionedTable(spark, os.path.join(run, "customers_clean"), CLEAN_TARGET_SCHEMA)
    result = sync_customers(_customers(spark, data_dir), target, run)
    return spark.read.parquet(result["table_path"])


# Change feed --------------------------------------------------------------------

def customer_snapshot(rows: DataFrame) -> DataFrame:
    """Per id the latest-created row (ties: larger email); null ids are dropped."""
    keyed = rows.where(F.col("id").isNotNull())
    return (keyed.groupBy("id")
            .agg(F.max_by(F.struct(*CUSTOMER_COLUMNS),
                          F.struct("created_at", F.col("email").isNotNull(), "email")).alias("r"))
            .select("r.*"))


def cdc_apply_table(snapshot_rows: DataFrame, changes: DataFrame, table: VersionedTable) -> DataFrame:
    """Apply the change feed on the snapshot and commit the result as a new version.

    New changes are applied incrementally: the last applied sequence is kept
    beside the table, and a rerun applies only changes after it on top of the
    committed table, so a restart neither loses nor repeats changes.
    """
    spark = changes.sparkSession
    value_cols = ["first_name", "last_name", "email", "created_at"]
    state = VersionedTable(spark, table.root + "_applied", "last_seq bigint")
    applied = state.read().agg(F.max("last_seq").alias("s")).first()["s"]
    if table.current_path() is None or applied is None:
        base = customer_snapshot(snapshot_rows)
        pending = changes
    else:
        base = table.read().drop("last_change_seq")
        pending = changes.where(F.col("change_seq") > F.lit(applied))
    result = apply_changes(base, pending, ["id"], "change_seq", "op", value_cols)
    if table.current_path() is not None and applied is not None:
        prior = table.read().select("id", F.col("last_change_seq").alias("prior_seq"))
        result = (result.join(prior, "id", "left")
                  .withColumn("last_change_seq", F.coalesce("last_change_seq", "prior_seq"))
                  .drop("prior_seq"))
    path = table.commit(result.select("id", *value_cols, "last_change_seq"))
    top = changes.agg(F.max("change_seq").alias("s")).first()["s"]
    if top is not None:
        state.commit(spark.createDataFrame([(int(top),)], "last_seq bigint"))
    return spark.read.parquet(path)


def customer_cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current customer table after the change feed, committed atomically."""
    run = new_run_dir(spark, "customer_cdc_apply")
    table = VersionedTable(spark, os.path.join(run, "customers_current"))
    return cdc_apply_table(_customers(spark, data_dir),
                           read_table(spark, data_dir, "customer_changes"), table)


# Expected results, stated as DuckDB SQL over the same tables.

CUSTOMER_FIRST_PER_ID_SQL = """
SELECT DISTINCT ON (id) id, first_name, last_name, email, created_at FROM customer_rows
ORDER BY id, created_at, email NULLS LAST, first_name NULLS LAST, last_name NULLS LAST
"""

CUSTOMER_EMAIL_PATTERN_FILTER_SQL = """
SELECT * FROM customer_rows WHERE regexp_matches(email, '^[a-z0-9._%+-]+@[a-z0-9-]+\\.')
"""

CUSTOMER_NULL_CHECK_SQL = """
WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE id IS NULL) AS id,
  count(*) FILTER (WHERE first_name IS NULL) AS first_name,
  count(*) FILTER (WHERE last_name IS NULL) AS last_name,
  count(*) FILTER (WHERE email IS NULL) AS email,
  count(*) FILTER (WHERE created_at IS NULL) AS created_at FROM customer_rows),
u AS (SELECT n, column_name, null_count FROM t
      UNPIVOT (null_count FOR column_name IN (id, first_name, last_name, email, created_at)))
SELECT column_name, null_count,
       CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * null_count / n END AS null_pct,
       (CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * null_count / n END) <= 10 AS passed
FROM u
"""

CUSTOMER_DUPLICATE_CHECK_SQL = """
WITH t AS (SELECT count(*) AS total_rows,
                  (SELECT count(*) FROM (SELECT DISTINCT id FROM customer_rows)) AS distinct_keys
           FROM customer_rows)
SELECT total_rows, distinct_keys, total_rows - distinct_keys AS duplicate_rows,
       CASE WHEN total_rows = 0 THEN 0.0 ELSE 100.0 * (total_rows - distinct_keys) / total_rows END
         AS duplicate_pct,
       (CASE WHEN total_rows = 0 THEN 0.0 ELSE 100.0 * (total_rows - distinct_keys) / total_rows END) <= 5
         AS passed
FROM t
"""

CUSTOMER_POST_LOAD_AUDIT_SQL = """
WITH c AS (
  SELECT upper(trim(first_name, ' ')) AS first_name,
         CASE WHEN regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}', 'i')
              THEN email END AS email
  FROM customer_rows WHERE id IS NOT NULL)
SELECT count(*) AS total_records, count(email) AS non_null_emails,
       count(*) FILTER (WHERE first_name = upper(first_name)) AS uppercase_names
FROM c
"""

CUSTOMER_CDC_APPLY_SQL = """
WITH snap AS (
  SELECT DISTINCT ON (id) id, first_name, last_name, email, created_at FROM customer_rows
  WHERE id IS NOT NULL ORDER BY id, created_at DESC, email DESC NULLS LAST),
ch AS (SELECT DISTINCT * FROM customer_changes),
last AS (SELECT DISTINCT ON (id) * FROM ch ORDER BY id, change_seq DESC)
SELECT s.id, s.first_name, s.last_name, s.email, s.created_at, CAST(NULL AS BIGINT) AS last_change_seq
FROM snap s WHERE s.id NOT IN (SELECT id FROM last)
UNION ALL
SELECT id, first_name, last_name, email, created_at, change_seq FROM last WHERE op <> 'D'
"""

# Unicode white space as Java's (?U)\s matches it.
_WS_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CUSTOMER_NAME_CLEANUP_SQL = f"""
WITH n AS (
  SELECT id, last_name,
         regexp_replace(regexp_replace(first_name, '{_WS_CLASS}+', ' ', 'g'), '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS f,
         regexp_replace(regexp_replace(last_name, '{_WS_CLASS}+', ' ', 'g'), '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS l
  FROM customer_rows)
SELECT id, f AS first_name_norm, l AS last_name_norm, upper(f || ' ' || l) AS full_name_upper,
       regexp_replace(last_name, '[^A-Za-z0-9\\t\\n\\x{{0B}}\\f\\r \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]', '', 'g') AS last_name_ascii
FROM n
"""
