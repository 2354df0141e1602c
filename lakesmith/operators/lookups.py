"""Left lookups against dimension tables.

A dimension is broadcast only after a bounded count proves it small; a
larger one falls back to a shuffled join, where adaptive execution splits
partitions skewed by a hot key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every executor (a few hundred
# bytes per row keeps a broadcast table in the tens of megabytes).
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when the table has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap when the
    table is large.  Streaming tables are never broadcast by this check.
    """
    if dim.isStreaming:
        return False
    return dim.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(dim)`` when its size is proven small, else ``dim`` unchanged."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def left_lookup(facts: DataFrame, dim: DataFrame, fact_key: str | Column, dim_key: str,
                attributes: Mapping[str, tuple[str, object]],
                max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach dimension attributes by a left equi-join.

    ``attributes`` maps each output column to ``(dimension column, default)``.
    On a miss the output columns are null; on a match a null attribute takes
    its default (``None`` keeps it null).  The dimension must be unique per key.
    """
    key_col = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    matched = "__lookup_matched"
    dim_cols = [F.col(dim_key).alias("__lookup_key"), F.lit(True).alias(matched)]
    for out_name, (src, _default) in attributes.items():
        dim_cols.append(F.col(src).alias(f"__lookup_{out_name}"))
    small = sized_broadcast(dim.select(*dim_cols), max_broadcast_rows)
    joined = facts.join(small, key_col == F.col("__lookup_key"), "left")
    outputs = []
    for out_name, (_src, default) in attributes.items():
        value = F.col(f"__lookup_{out_name}")
        if default is not None:
            value = F.when(F.col(matched), F.coalesce(value, _default_literal(default)))
        outputs.append(value.alias(out_name))
    keep = [c for c in facts.columns if c not in attributes]
    return joined.select(*[F.col(c) for c in keep], *outputs)


def _default_literal(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dict):
        return F.create_map().cast("map<string,string>") if not value else F.create_map(
            *[F.lit(x) for kv in value.items() for x in kv])
    if isinstance(value, (list, tuple)):
        return F.array(*[F.lit(v) for v in value]).cast("array<string>") if value else \
            F.array().cast("array<string>")
    return F.lit(value)
