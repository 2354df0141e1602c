"""Row-set operations: ordering, top-k, unions, routing, typed conformance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.functions import strings


def sort_rows(df: DataFrame, order: Sequence[tuple[str, str]]) -> DataFrame:
    """Total order with explicit null placement: ``asc`` puts nulls last and ``desc``
    puts them first (the database convention)."""
    cols: list[Column] = []
    for name, direction in order:
        c = F.col(name)
        cols.append(c.asc_nulls_last() if direction == "asc" else c.desc_nulls_first())
    return df.orderBy(*cols)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "row_rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered from 1; each task keeps at most ``k``
    rows before the final merge."""
    from pyspark.sql import Window
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; columns missing from a frame are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def trim_all_strings(df: DataFrame) -> DataFrame:
    """Strip Unicode white space around every top-level string column."""
    return df.select(*[strings.trim_whitespace(c).alias(c) if isinstance(t, T.StringType) else F.col(c)
                       for c, t in ((f.name, f.dataType) for f in df.schema.fields)])


def conform_to_schema(df: DataFrame, ddl: str, lengths: Mapping[str, int] | None = None,
                      required: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split rows into those a typed table accepts and those it refuses.

    Each target column is cast with ``try_cast``; a value that does not
    convert, a string longer than its limit or a null required column makes
    the row refused, with the first reason in ``reject_reason``.
    """
    schema = df.sparkSession.createDataFrame([], ddl).schema
    cast_cols, reasons = [], []
    for field in schema.fields:
        src = F.col(field.name) if field.name in df.columns else F.lit(None)
        cast = src.try_cast(field.dataType)
        cast_cols.append(cast.alias(field.name))
        reasons.append(F.when(src.isNotNull() & cast.isNull(), F.lit(f"bad_{field.name}")))
        if lengths and field.name in lengths:
            reasons.append(F.when(F.char_length(cast) > lengths[field.name],
                                  F.lit(f"{field.name}_too_long")))
        if field.name in required:
            reasons.append(F.when(cast.isNull(), F.lit(f"missing_{field.name}")))
    reason = F.coalesce(*reasons) if reasons else F.lit(None).cast("string")
    checked = df.select(*cast_cols, reason.alias("reject_reason"))
    accepted = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    return accepted, checked.where(F.col("reject_reason").isNotNull())


def clustered_for_load(df: DataFrame, distribution_key: str, sort_keys: Sequence[str]) -> DataFrame:
    """Lay rows out by a distribution key and sort within each file, as a warehouse table
    with distribution and sort keys expects."""
    return df.repartition(distribution_key).sortWithinPartitions(*sort_keys)


def envelopes(df: DataFrame, batch_rows: int, producer: str, key_col: str) -> DataFrame:
    """Group records into JSON documents of about ``batch_rows`` records each, with the
    record count, creation time and producer.

    Records go to ``ceil(rows / batch_rows)`` documents by a hash of ``key_col``
    (a unique record key), so the assignment is the same on any recomputation.
    """
    total = df.count()
    documents = max(1, -(-total // batch_rows))
    batch = F.pmod(F.xxhash64(F.col(key_col)), F.lit(documents))
    cols = list(df.columns)
    return (df.withColumn("__batch", batch).groupBy("__batch")
            .agg(F.collect_list(F.struct(*cols)).alias("records"),
                 F.count(F.lit(1)).alias("record_count"))
            .select(F.to_json(F.struct(
                F.col("records").alias("data"),
                F.struct("record_count", F.current_timestamp().alias("created_at"),
                         F.lit(producer).alias("producer")).alias("metadata"))).alias("document")))
