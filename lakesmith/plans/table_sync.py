"""Sync a table by a configuration of rules that run strictly in list order.

Column rules change values, validation rules remove rows and report how many, and
cleansing rules repair what is left.  The result replaces all rows of the target.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions import strings
from lakesmith.operators import cleaning
from lakesmith.operators.loads import VersionedTable, latest_per_key
from lakesmith.operators.rows import conform_to_schema
from lakesmith.operators.sinks import write_counted, write_report_rows
from lakesmith.session import new_run_dir
from lakesmith.sources.tables import read_table

#: What each rule does to ``column``, given its own settings.
VALUE_RULES = {
    "trim": lambda column, rule: strings.trim_whitespace(column),
    "lower": lambda column, rule: F.lower(column),
    "upper": lambda column, rule: F.upper(column),
    "replace": lambda column, rule: strings.replace_literal(column, rule["old"], rule["new"]),
    "cast": lambda column, rule: F.col(column).try_cast(rule["type"]),
    "remove_special": lambda column, rule: strings.remove_special(column),
    "normalize_space": lambda column, rule: strings.normalize_space(column),
    "fill_null": lambda column, rule: F.coalesce(F.col(column), F.lit(rule["value"])),
}
ROW_RULES = {
    "not_null": lambda df, rule: df.where(F.col(rule["column"]).isNotNull()),
    "range": lambda df, rule: cleaning.filter_range(df, rule["column"], rule["min"], rule["max"]),
    "pattern": lambda df, rule: cleaning.filter_pattern_prefix(df, rule["column"], rule["pattern"]),
    "date_format": lambda df, rule: cleaning.reformat_date(df, rule["column"], rule["format"]),
    "remove_outliers": lambda df, rule: cleaning.filter_outliers_iqr(df, rule["column"], rule.get("factor", 1.5))
                                                .drop("lower_fence", "upper_fence"),
}


def apply_rule(df: DataFrame, rule: Mapping, newest_first: str | None = None) -> DataFrame:
    """The rows after one rule; a rule for a column that the table lacks changes nothing.

    ``unique`` keeps the first row of a key: the newest one by the column ``newest_first``,
    and an arbitrary one without it.
    """
    name, column = rule["rule"], rule["column"]
    if name not in VALUE_RULES and name not in ROW_RULES and name != "unique":
        raise ValueError(f"unknown rule {name!r}")
    if column not in df.columns:
        return df
    if name == "unique":
        return latest_per_key(df, [column], [newest_first]) if newest_first else cleaning.dedupe_keys(df, [column])
    if name in ROW_RULES:
        return ROW_RULES[name](df, rule)
    return df.withColumn(column, VALUE_RULES[name](column, rule))


def sync_table(rows: DataFrame, config: Mapping, target: VersionedTable, run_dir: str,
               run_time: dt.datetime | None = None, batch_id: str | None = None) -> DataFrame:
    """Apply all rules and replace the target's rows, whose columns and types stay as they are.

    ``run_dir`` gets the rows as a Parquet ``backup``, the rows that each validation
    rule removed as ``removed``, rows that do not fit the target as ``refused``, and a
    row per run in ``run_log``.
    """
    spark = rows.sparkSession
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    batch_id = batch_id or f"batch_{run_time:%Y%m%d_%H%M%S}"
    newest_first = config.get("newest_first")
    for rule in config.get("columns", ()):
        rows = apply_rule(rows, rule, newest_first)
    removed, read = [], rows.count()
    left = read
    for place, rule in enumerate(config.get("validation", ())):
        rows = apply_rule(rows, rule, newest_first)
        before, left = left, rows.count() if rule["column"] in rows.columns else left
        removed.append((batch_id, place, rule["rule"], rule["column"], before - left))
    for rule in config.get("cleansing", ()):
        rows = apply_rule(rows, rule, newest_first)
    backup = os.path.join(run_dir, "backup", batch_id)
    processed = write_counted(rows.withColumns({"etl_processed_at": F.lit(run_time), "etl_batch_id": F.lit(batch_id)}),
                              backup, "table_backup")
    accepted, refused = conform_to_schema(spark.read.parquet(backup), target.schema)
    target.commit(accepted)
    processed -= write_counted(refused, os.path.join(run_dir, "refused", batch_id), "table_refused")
    write_report_rows(spark.createDataFrame(removed, "batch_id string, place int, rule string, column string, rows_removed bigint"),
                      os.path.join(run_dir, "removed"))
    write_report_rows(spark.createDataFrame([(batch_id, run_time, read, processed, read - processed)],
                                            "batch_id string, run_time timestamp, rows_read bigint, rows_processed bigint, rows_failed bigint"),
                      os.path.join(run_dir, "run_log"))
    return target.read()


ORDER_SYNC = {
    "newest_first": "updated_at",
    "columns": [{"rule": "trim", "column": "status"}, {"rule": "lower", "column": "status"}, {"rule": "upper", "column": "channel"}],
    "validation": [{"rule": "not_null", "column": "customer_id"}, {"rule": "unique", "column": "order_id"},
                   {"rule": "range", "column": "total_amount", "min": 0, "max": 10_000}, {"rule": "not_null", "column": "discount"}],
    "cleansing": [{"rule": "remove_outliers", "column": "total_amount"}, {"rule": "fill_null", "column": "status", "value": "unknown"}],
}
ORDER_SYNC_TARGET = ("order_id bigint, customer_id bigint, order_date timestamp, total_amount decimal(10,2), status string, "
                     "created_at timestamp, updated_at timestamp, etl_processed_at timestamp, etl_batch_id string")


def configured_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the newest version of each order by rules and let them replace the target's rows."""
    run = new_run_dir(spark, "configured_table_sync")
    target = VersionedTable(spark, os.path.join(run, "orders"), ORDER_SYNC_TARGET)
    return sync_table(read_table(spark, data_dir, "order_rows"), ORDER_SYNC, target, run)


# Expected orders, without the columns of the run, as DuckDB SQL over the same tables.
SYNCED_ORDERS_SQL = r"""
WITH newest AS (
  SELECT DISTINCT ON (order_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status)
  FROM order_rows WHERE customer_id IS NOT NULL ORDER BY order_id, updated_at DESC),
valid AS (SELECT * FROM newest WHERE total_amount BETWEEN 0 AND 10000),
quartiles AS (SELECT quantile_cont(CAST(total_amount AS DOUBLE), 0.25) AS q1,
                     quantile_cont(CAST(total_amount AS DOUBLE), 0.75) AS q3 FROM valid)
SELECT order_id, customer_id, order_date, total_amount, coalesce(status, 'unknown') AS status, created_at, updated_at
FROM valid, quartiles WHERE total_amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""
