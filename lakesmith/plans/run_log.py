"""Run several loads one after the other and record each of them in one log."""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators.loads import VersionedTable
from lakesmith.operators.sinks import write_report_rows
from lakesmith.plans.customers import CLEAN_TARGET_SCHEMA, sync_customers
from lakesmith.plans.lake import land_envelopes
from lakesmith.plans.orders import ORDER_TARGET_SCHEMA, load_orders
from lakesmith.plans.products import PRODUCT_TARGET_SCHEMA, load_products
from lakesmith.session import new_run_dir
from lakesmith.sources.tables import read_table

LOG = ("load_id string, job string, source string, load_timestamp timestamp, total_records bigint, "
       "successful_records bigint, failed_records bigint, files bigint, errors bigint, load_duration_seconds int, "
       "status string, message string")
#: A load gets the rows of its source and the folder of its tables, and returns counts by their names in the log.
Load = Callable[[DataFrame, str], Mapping[str, int]]


def _orders(rows: DataFrame, folder: str) -> Mapping[str, int]:
    target = VersionedTable(rows.sparkSession, os.path.join(folder, "orders"), ORDER_TARGET_SCHEMA)
    done = load_orders(rows, target, os.path.join(folder, "order_quarantine"), os.path.join(folder, "order_log"))
    return {"total_records": done["total"], "successful_records": done["loaded"], "failed_records": done["failed"]}


def _products(rows: DataFrame, folder: str) -> Mapping[str, int]:
    target = VersionedTable(rows.sparkSession, os.path.join(folder, "products"), PRODUCT_TARGET_SCHEMA)
    done = load_products(rows, target, os.path.join(folder, "product_run"))
    failed = done["quarantined"] + done["rejected"]
    return {"total_records": done["total"], "successful_records": done["total"] - failed, "failed_records": failed}


def _customers(rows: DataFrame, folder: str) -> Mapping[str, int]:
    target = VersionedTable(rows.sparkSession, os.path.join(folder, "customers"), CLEAN_TARGET_SCHEMA)
    done = sync_customers(rows, target, os.path.join(folder, "customer_run"))
    return {"total_records": done["read"], "successful_records": target.read().count(), "failed_records": done["failed"]}


def _lake(rows: DataFrame, folder: str) -> Mapping[str, int]:
    done = land_envelopes(rows, "processed/", os.path.join(folder, "extract"), dt.datetime.now(dt.timezone.utc).date())
    return {"total_records": done["elements"], "successful_records": done["rows_written"],
            "failed_records": done["elements"] - done["rows_written"], "files": done["files_read"], "errors": done["files_skipped"]}


LOADS: dict[str, tuple[str, Load]] = {
    "order_load": ("order_rows", _orders),
    "product_load": ("product_feeds", _products),
    "customer_sync": ("customer_rows", _customers),
    "extract_and_land": ("lake_files", _lake),
}


def run_loads(spark: SparkSession, data_dir: str, folder: str, loads: Mapping[str, tuple[str, Load]] = LOADS) -> DataFrame:
    """Run all loads into the tables under ``folder``; returns this run's rows of its ``log``.

    A load that fails is logged with its message, and the others go on.  Another run
    adds rows to the log, while the keyed tables get no row twice.
    """
    log, rows = os.path.join(folder, "log"), []
    for job, (source, load) in loads.items():
        started, begun = dt.datetime.now(dt.timezone.utc), time.monotonic()
        counts, status, message = {}, "success", None
        try:
            counts = load(read_table(spark, data_dir, source), folder)
        except Exception as error:
            status, message = "error", f"{type(error).__name__}: {error}"[:1000]
        numbers = [int(counts.get(name, 0)) for name in ("total_records", "successful_records", "failed_records", "files", "errors")]
        rows.append((f"{job}_{uuid.uuid4().hex[:12]}", job, source, started, *numbers, int(time.monotonic() - begun), status, message))
        write_report_rows(spark.createDataFrame(rows[-1:], LOG), log)
    return spark.read.schema(LOG).parquet(log).where(F.col("load_id").isin([row[0] for row in rows]))


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order, product, customer and lake loads, and return what the log says of them."""
    return run_loads(spark, data_dir, new_run_dir(spark, "run_log")).drop("message")
