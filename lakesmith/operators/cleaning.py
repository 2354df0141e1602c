"""Row filters, fills, casts, de-duplication and text renderings.

Filters are plain predicates so Catalyst can push them into the Parquet
scan.  Statistics a rule needs (means, quartiles) are computed by one
aggregate and applied as literals, so the filter still pushes down and no
join is needed.  "First" or "latest" row per key is an aggregate
(``min_by``/``max_by`` over a struct), which combines map-side: a hot key
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.functions import strings

_OPERATORS = ("equals", "not_equals", "greater_than", "less_than", "in", "not_in")


def condition(column: str, operator: str, value) -> Column:
    """One comparison; a null operand never passes."""
    c = F.col(column)
    if operator == "equals":
        return c == F.lit(value)
    if operator == "not_equals":
        return c != F.lit(value)
    if operator == "greater_than":
        return c > F.lit(value)
    if operator == "less_than":
        return c < F.lit(value)
    if operator == "in":
        return c.isin(list(value))
    if operator == "not_in":
        return ~c.isin(list(value))
    raise ValueError(f"unknown operator {operator!r}; expected one of {_OPERATORS}")


def filter_conditions(df: DataFrame, conditions: Sequence[Mapping]) -> DataFrame:
    """Keep rows meeting every ``{column, operator, value}`` condition (AND).

    A condition that is null (a null operand) drops the row, as in SQL; the
    plain conjunction lets every comparison reach the Parquet scan.
    """
    out = df
    for cond in conditions:
        out = out.where(condition(cond["column"], cond["operator"], cond.get("value")))
    return out


def filter_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Inclusive optional bounds; nulls are dropped once a bound is set."""
    c = F.col(column)
    pred = F.lit(True)
    if min_value is not None:
        pred = pred & (c >= F.lit(min_value))
    if max_value is not None:
        pred = pred & (c <= F.lit(max_value))
    return df.where(pred)


def filter_not_null(df: DataFrame, columns: Sequence[str], nan_is_null: bool = False) -> DataFrame:
    pred = F.lit(True)
    for name in columns:
        c = F.col(name)
        ok = c.isNotNull()
        if nan_is_null and dict(df.dtypes)[name] in ("double", "float"):
            ok = ok & ~F.isnan(c)
        pred = pred & ok
    return df.where(pred)


def filter_pattern_prefix(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows whose value matches the pattern from its first character; nulls drop."""
    return df.where(strings.matches_from_start(column, pattern))


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls of each named column with its constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Means of the non-null values of each column, one aggregate, scalars to the driver."""
    row = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def fill_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the column mean; integral columns truncate it; an all-null
    column stays null."""
    means = column_means(df, columns)
    types = dict(df.dtypes)
    out = {}
    for c in columns:
        if means[c] is None:
            continue
        fill = F.lit(means[c])
        if types[c] in ("int", "bigint", "smallint", "tinyint"):
            fill = fill.cast(types[c])
        out[c] = F.coalesce(F.col(c), fill)
    return df.withColumns(out) if out else df


def dedupe_keys(df: DataFrame, key_columns: Sequence[str] | None = None) -> DataFrame:
    """One arbitrary row per key (all columns when no key is given)."""
    return df.dropDuplicates(list(key_columns)) if key_columns else df.dropDuplicates()


def _order_key(order: Sequence[tuple[str, str]]) -> Column:
    """Struct that sorts ascending in the requested order.

    ``order`` holds ``(column, spec)`` with spec one of ``asc``, ``asc_nulls_last``,
    ``desc``.  A leading null flag puts nulls where asked.
    """
    parts = []
    for column, spec in order:
        c = F.col(column)
        if spec == "asc":
            parts += [c.isNotNull(), c]            # nulls first
        elif spec == "asc_nulls_last":
            parts += [c.isNull(), c]
        elif spec == "desc":
            raise ValueError("use latest_per_key for descending order")
        else:
            raise ValueError(f"unknown order spec {spec!r}")
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def first_per_key(df: DataFrame, key_columns: Sequence[str],
                  order: Sequence[tuple[str, str]]) -> DataFrame:
    """The first row of each key in the given order; null keys form one group.

    Planned as a partial + final aggregate of ``min_by``, so hot keys are
    combined before the shuffle.
    """
    cols = df.columns
    picked = (df.groupBy(*key_columns)
              .agg(F.min_by(F.struct(*cols), _order_key(order)).alias("__row")))
    return picked.select("__row.*")


def cast_columns(df: DataFrame, conversions: Mapping[str, str]) -> DataFrame:
    """Cast columns; values that do not convert become null instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in conversions.items()})


def format_timestamps(df: DataFrame, formats: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add text renderings: ``{output: (timestamp column, Spark date pattern)}``."""
    return df.withColumns({out: F.date_format(F.col(src), pattern)
                           for out, (src, pattern) in formats.items()})


# strftime directives mapped to Spark date patterns.
STRFTIME_TO_SPARK = {"%Y": "yyyy", "%m": "MM", "%d": "dd", "%H": "HH", "%M": "mm",
                     "%S": "ss", "%y": "yy", "%b": "MMM", "%B": "MMMM", "%a": "EEE",
                     "%A": "EEEE", "%j": "DDD", "%p": "a", "%I": "hh", "%f": "SSSSSS", "%%": "%"}


def strftime_pattern(fmt: str) -> str:
    """Translate a strftime pattern; unmapped directives are rejected."""
    out, i = [], 0
    while i < len(fmt):
        if fmt[i] == "%":
            code = fmt[i:i + 2]
            if code not in STRFTIME_TO_SPARK:
                raise ValueError(f"unsupported directive {code!r}")
            out.append(STRFTIME_TO_SPARK[code])
            i += 2
        else:
            ch = fmt[i]
            out.append(f"'{ch}'" if ch.isalpha() else ("''" if ch == "'" else ch))
            i += 1
    return "".join(out)


def reformat_date(df: DataFrame, column: str, fmt: str) -> DataFrame:
    """Parse a column and rewrite it with a strftime pattern; bad values become null."""
    parsed = F.col(column).cast("string").try_cast("timestamp")
    return df.withColumn(column, F.date_format(parsed, strftime_pattern(fmt)))


def iqr_fences(df: DataFrame, column: str, k: float = 1.5,
               accuracy: int | None = None) -> tuple[float | None, float | None]:
    """Interquartile fences ``(Q1 - k*IQR, Q3 + k*IQR)`` from one aggregate.

    Exact quartiles (linear interpolation) by default; with ``accuracy`` the
    quartiles are approximate with rank error about ``1/accuracy``.
    """
    c = F.col(column).cast("double")
    if accuracy is None:
        q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.75)))
    else:
        q = F.percentile_approx(c, [0.25, 0.75], accuracy)
    row = df.where(F.col(column).isNotNull()).agg(q.alias("q")).first()
    if row["q"] is None:
        return None, None
    q1, q3 = row["q"]
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def filter_outliers_iqr(df: DataFrame, column: str, k: float = 1.5,
                        accuracy: int | None = None) -> DataFrame:
    """Keep non-null rows within the fences (inclusive), adding the two fences."""
    lo, hi = iqr_fences(df, column, k, accuracy)
    if lo is None:
        return df.where(F.lit(False)).withColumns(
            {"lower_fence": F.lit(None).cast("double"), "upper_fence": F.lit(None).cast("double")})
    c = F.col(column)
    return (df.where(c.isNotNull() & (c >= F.lit(lo)) & (c <= F.lit(hi)))
            .withColumns({"lower_fence": F.lit(lo), "upper_fence": F.lit(hi)}))
