"""Data-quality checks.

Every check is one aggregate over its input: the counts of all columns and
rules are computed in a single scan and then unpivoted into long form, so
the cost does not grow with the number of columns checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pct(count: Column, total: Column) -> Column:
    """100 * count / total, 0 for an empty table."""
    return F.when(total > 0, F.lit(100.0) * count / total).otherwise(F.lit(0.0))


def _long(wide: DataFrame, rows: Sequence[Sequence[Column]], names: Sequence[str]) -> DataFrame:
    """Unpivot one wide row into one output row per entry of ``rows``."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows]
    return wide.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Long table ``(column_name, total_rows, null_count, null_pct)`` in one scan.

    Only SQL nulls count; empty strings and white space are values.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    total = F.col("__total")
    rows = [[F.lit(c), total, F.col(f"__n{i}"), _pct(F.col(f"__n{i}"), total)]
            for i, c in enumerate(columns)]
    return _long(wide, rows, ["column_name", "total_rows", "null_count", "null_pct"])


def check_nulls(df: DataFrame, columns: Sequence[str] | None = None,
                max_null_percentage: float = 10.0) -> DataFrame:
    """Null count and percentage per column, passing at or below the limit."""
    return (null_counts(df, columns)
            .select("column_name", "null_count", "null_pct",
                    (F.col("null_pct") <= max_null_percentage).alias("passed")))


def null_profile(df: DataFrame, source_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Null profile of every column, tagged with the source name."""
    return (null_counts(df, columns)
            .select(F.lit(source_name).alias("source_name"), "column_name", "total_rows",
                    "null_count", "null_pct"))


def check_duplicates(df: DataFrame, key_columns: Sequence[str] | None = None,
                     max_duplicate_percentage: float = 5.0) -> DataFrame:
    """Totals, distinct keys (a null key is a value), duplicates and a verdict."""
    keys = list(key_columns or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_distinct(F.struct(*keys)).alias("distinct_keys"))
    dup = F.col("total_rows") - F.col("distinct_keys")
    return wide.select("total_rows", "distinct_keys", dup.alias("duplicate_rows"),
                       _pct(dup, F.col("total_rows")).alias("duplicate_pct"),
                       (_pct(dup, F.col("total_rows")) <= max_duplicate_percentage).alias("passed"))


def range_counts(column: str, min_value=None, max_value=None) -> list[Column]:
    c = F.col(column)
    below = F.count_if(c < min_value) if min_value is not None else F.lit(0).cast("bigint")
    above = F.count_if(c > max_value) if max_value is not None else F.lit(0).cast("bigint")
    return [below, above]


def check_ranges(df: DataFrame, ranges: Sequence[dict]) -> DataFrame:
    """Rows strictly below and strictly above each column's bounds; nulls in neither."""
    aggs = []
    for i, r in enumerate(ranges):
        below, above = range_counts(r["column"], r.get("min_value"), r.get("max_value"))
        aggs += [below.alias(f"__b{i}"), above.alias(f"__a{i}")]
    wide = df.agg(*aggs)
    rows = [[F.lit(r["column"]), F.col(f"__b{i}"), F.col(f"__a{i}")] for i, r in enumerate(ranges)]
    return _long(wide, rows, ["column_name", "below_min", "above_max"])


def check_patterns(df: DataFrame, patterns: Sequence[dict]) -> DataFrame:
    """Non-null values with no (unanchored) match, as a count and a percentage of all rows."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, p in enumerate(patterns):
        c = F.col(p["column"])
        aggs.append(F.count_if(c.isNotNull() & ~c.rlike(p["pattern"])).alias(f"__m{i}"))
    wide = df.agg(*aggs)
    rows = [[F.lit(p["column"]), F.col(f"__m{i}"), _pct(F.col(f"__m{i}"), F.col("__total"))]
            for i, p in enumerate(patterns)]
    return _long(wide, rows, ["column_name", "mismatch_count", "mismatch_pct"])


def quality_suite(df: DataFrame, null_columns: Sequence[str] | None = None,
                  max_null_percentage: float = 10.0,
                  duplicate_keys: Sequence[str] | None = None,
                  max_duplicate_percentage: float = 5.0,
                  ranges: Sequence[dict] = (), patterns: Sequence[dict] = ()) -> DataFrame:
    """Null, duplicate, range and pattern checks plus an overall verdict, in one scan.

    Long form ``(check, column_name, metric, value, passed)``.  ``passed`` is
    repeated on each metric row of a check and column; range and pattern
    checks carry no verdict; the overall verdict is the AND of all verdicts.
    """
    null_columns = list(null_columns if null_columns is not None else df.columns)
    total = F.count(F.lit(1))
    aggs = [total.alias("__total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(null_columns)]
    if duplicate_keys:
        aggs.append(F.count_distinct(F.struct(*duplicate_keys)).alias("__distinct"))
    for i, r in enumerate(ranges):
        below, above = range_counts(r["column"], r.get("min_value"), r.get("max_value"))
        aggs += [below.alias(f"__b{i}"), above.alias(f"__a{i}")]
    for i, p in enumerate(patterns):
        c = F.col(p["column"])
        aggs.append(F.count_if(c.isNotNull() & ~c.rlike(p["pattern"])).alias(f"__m{i}"))
    wide = df.agg(*aggs)
    t = F.col("__total")
    rows, verdicts = [], []
    none = F.lit(None).cast("boolean")
    for i, c in enumerate(null_columns):
        n = F.col(f"__n{i}")
        ok = _pct(n, t) <= max_null_percentage
        verdicts.append(ok)
        rows += [[F.lit("nulls"), F.lit(c), F.lit("null_count"), n.cast("double"), ok],
                 [F.lit("nulls"), F.lit(c), F.lit("null_pct"), _pct(n, t), ok]]
    if duplicate_keys:
        d = F.col("__distinct")
        dup = t - d
        ok = _pct(dup, t) <= max_duplicate_percentage
        verdicts.append(ok)
        key_name = F.lit(",".join(duplicate_keys))
        rows += [[F.lit("duplicates"), key_name, F.lit(m), v.cast("double"), ok]
                 for m, v in [("total", t), ("distinct", d), ("duplicate_count", dup),
                              ("duplicate_pct", _pct(dup, t))]]
    for i, r in enumerate(ranges):
        rows += [[F.lit("range"), F.lit(r["column"]), F.lit("below_min"), F.col(f"__b{i}").cast("double"), none],
                 [F.lit("range"), F.lit(r["column"]), F.lit("above_max"), F.col(f"__a{i}").cast("double"), none]]
    for i, p in enumerate(patterns):
        m = F.col(f"__m{i}")
        rows += [[F.lit("pattern"), F.lit(p["column"]), F.lit("mismatch_count"), m.cast("double"), none],
                 [F.lit("pattern"), F.lit(p["column"]), F.lit("mismatch_pct"), _pct(m, t), none]]
    overall = F.lit(True)
    for v in verdicts:
        overall = overall & v
    rows += [[F.lit("overall"), F.lit("*"), F.lit("total_rows"), t.cast("double"), overall],
             [F.lit("overall"), F.lit("*"), F.lit("total_columns"), F.lit(float(len(df.columns))), overall]]
    return _long(wide, rows, ["check", "column_name", "metric", "value", "passed"])


def table_gate(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Gate a table before transformation.

    One row per required column: ``present``, its ``null_count`` (null when
    absent) and ``severity`` FAIL when absent, WARN when it has nulls, else OK;
    plus a ``'*'`` row that fails when the table is empty.
    """
    present = [c for c in required_columns if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(present)]
    wide = df.agg(*aggs)
    rows = []
    for c in required_columns:
        if c in present:
            n = F.col(f"__n{present.index(c)}")
            rows.append([F.lit(c), F.lit(True), n,
                         F.when(n > 0, F.lit("WARN")).otherwise(F.lit("OK"))])
        else:
            rows.append([F.lit(c), F.lit(False), F.lit(None).cast("bigint"), F.lit("FAIL")])
    rows.append([F.lit("*"), F.lit(True), F.lit(None).cast("bigint"),
                 F.when(F.col("__total") == 0, F.lit("FAIL")).otherwise(F.lit("OK"))])
    return _long(wide, rows, ["column_name", "present", "null_count", "severity"])


def gate_passed(gate: DataFrame) -> bool:
    """True when no gate row failed (a one-row aggregate reaches the driver)."""
    return gate.agg(F.count_if(F.col("severity") == "FAIL").alias("f")).first()["f"] == 0


def completeness_score(name, state, party) -> Column:
    """100 with name, state and party; 80 with name and state; 60 with a name; else 40."""
    n, s, p = (F.col(x) if isinstance(x, str) else x for x in (name, state, party))
    return (F.when(n.isNotNull() & s.isNotNull() & p.isNotNull(), 100)
            .when(n.isNotNull() & s.isNotNull(), 80)
            .when(n.isNotNull(), 60).otherwise(40).cast("int"))


def condition_counts(df: DataFrame, conditions: dict[str, Column],
                     total_name: str = "total_records") -> DataFrame:
    """One row: the row count and the number of rows meeting each named condition."""
    aggs = [F.count(F.lit(1)).alias(total_name)]
    aggs += [F.count_if(cond).alias(name) for name, cond in conditions.items()]
    return df.agg(*aggs)
