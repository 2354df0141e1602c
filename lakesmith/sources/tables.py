"""Readers for the raw tables a pipeline receives as Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; naming columns prunes the scan."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df
