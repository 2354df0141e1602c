"""Writers: files, partitioned zones, time-partitioned landings and reports."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMATS = ("parquet", "json", "csv", "orc", "text")
# Quotes are doubled, and white space around a value belongs to it.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def spread_by(df: DataFrame, *cols: str, min_partitions: int = 64) -> DataFrame:
    """Hash-partition rows by the folder columns of a partitioned write into an explicit
    number of tasks (at least the shuffle partition count), so each folder is written by
    one task while many folders are written in parallel.  An explicit count keeps
    adaptive execution from merging a small output into a single writing task."""
    n = max(min_partitions, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *cols)


def write_files(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                options: Mapping[str, str] | None = None,
                partition_by: Sequence[str] = (), shuffle_by_partition: bool = False,
                compression: str | None = None) -> None:
    """Write a table as Parquet, JSON Lines, headered CSV or another named format.

    ``shuffle_by_partition`` first hash-partitions the rows by the partition
    columns so each task writes few directories (fewer, larger files).
    """
    opts = dict(options or {})
    if fmt == "csv":
        opts = CSV_OPTIONS | opts
    if compression:
        opts["compression"] = compression
    if partition_by and shuffle_by_partition:
        df = spread_by(df, *partition_by)
    writer = df.write.mode(mode).options(**opts).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_counted(df: DataFrame, path: str, name: str, **kwargs) -> int:
    """Write like :func:`write_files` and return the number of rows written.

    The count is read back from the written files (Parquet footers hold row
    counts, so no data is rescanned).  ``Observation`` would avoid even that,
    but in Spark 4.1 an observed session can no longer be serialised inside
    fitted ML models of the same session.
    """
    write_files(df, path, **kwargs)
    fmt = kwargs.get("fmt", "parquet")
    return df.sparkSession.read.format(fmt).load(path).count()


def with_time_partitions(df: DataFrame, ts_col, hourly: bool = False) -> DataFrame:
    """Add ``year``, ``month``, ``day`` (and ``hour``) text columns for a dated layout."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    out = df.withColumns({"year": F.date_format(ts, "yyyy"), "month": F.date_format(ts, "MM"),
                          "day": F.date_format(ts, "dd")})
    return out.withColumn("hour", F.date_format(ts, "HH")) if hourly else out


def dated_path(root: str, when, hourly: bool = False) -> str:
    """``root/yyyy/MM/dd`` (``/HH``) for a Python datetime."""
    parts = [root, f"{when:%Y}", f"{when:%m}", f"{when:%d}"]
    if hourly:
        parts.append(f"{when:%H}")
    return os.path.join(*parts)


def write_report_rows(df: DataFrame, path: str) -> None:
    """Append report rows (a history table) as Parquet."""
    df.write.mode("append").parquet(path)
