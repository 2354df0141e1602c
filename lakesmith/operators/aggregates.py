"""Grouped aggregates.

Catalyst plans every aggregate here as a partial (map-side) aggregate
followed by a final one, so a hot group key is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FUNCS = {
    "count": F.count,
    "sum": F.sum,
    "avg": F.avg,
    "mean": F.avg,
    "max": F.max,
    "min": F.min,
    "stddev": F.stddev_samp,
    "variance": F.var_samp,
}


def group_count(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Rows per group as ``count``; an empty ``group_by`` returns the input unchanged."""
    if not group_by:
        return df
    return df.groupBy(*group_by).count()


def group_aggregate(df: DataFrame, group_by: Sequence[str],
                    aggregations: Mapping[str, Sequence[str]]) -> DataFrame:
    """``{column: [fn, ...]}`` aggregated per group into ``<column>_<fn>`` columns.

    Functions: count (non-null values), sum, avg, max, min, and the sample
    statistics stddev and variance (null for a one-row group).  Unknown
    function names are rejected.
    """
    exprs: list[Column] = []
    for column, fns in aggregations.items():
        for fn in fns:
            if fn not in _FUNCS:
                raise ValueError(f"unknown aggregate function {fn!r}")
            exprs.append(_FUNCS[fn](F.col(column)).alias(f"{column}_{fn}"))
    if not exprs:
        return group_count(df, group_by)
    return df.groupBy(*group_by).agg(*exprs) if group_by else df.agg(*exprs)


def duration_by_query(log: DataFrame, as_of: str, days: int = 7, query_col: str = "query_id",
                      start_col: str = "started_at", duration_col: str = "duration_ms") -> DataFrame:
    """Mean duration and run count per query over the ``days`` before ``as_of``,
    slowest first."""
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {days} DAYS")
    return (log.where(F.col(start_col) >= cutoff)
            .groupBy(query_col)
            .agg(F.avg(duration_col).alias("mean_duration"), F.count(F.lit(1)).alias("runs"))
            .orderBy(F.col("mean_duration").desc(), F.col(query_col)))
