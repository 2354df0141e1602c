"""Read each document together with the one that follows it in the order of ids."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

#: Characters of results that are passed on together.
CHUNK_CHARS = 4_000_000
#: Where a document without an id stands.
NO_ID = -2 ** 63


def with_successors(docs: DataFrame, read: Callable[[Iterable[tuple]], Iterator[tuple]], schema: str,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What ``read`` makes of the ``id, text, next_text`` of all documents, which it gets one by one.

    The last document is followed by the first, and a single one by itself.  Null
    texts are empty, documents without an id come first, and those with the same id
    follow each other by text.  An empty table gives an empty result.

    Ids are cut into ranges at some of their values.  Each range also gets the row
    that the next one begins with, and is then read in order, a text at a time.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(id_col, F.lit(NO_ID)).cast("long").alias("key"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.min("key"), F.percentile_approx("key", [i / parts for i in range(parts)], 10_000)).first()
    cuts = np.unique([x for x in (found[0], *(found[1] or [])) if x is not None] or [0])

    @F.pandas_udf("array<struct<range: int, last: boolean>>")
    def ranges(keys: pd.Series) -> pd.Series:
        at = np.searchsorted(cuts, keys.to_numpy(), side="right") - 1
        first = cuts[at] == keys.to_numpy()
        return pd.Series([[{"range": a, "last": False}] + [{"range": (a - 1) % len(cuts), "last": True}] * bool(f)
                          for a, f in zip(at.tolist(), first)])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        before = None
        for batch in batches:
            for row in zip(*batch.columns):
                now = tuple(x.as_py() for x in row)
                # The row that a range borrows from the next one only ends it.
                if before is not None and before[0] == now[0] and not before[1]:
                    yield before[2], before[3], now[3]
                before = now

    names = to_arrow_schema(_parse_datatype_string(schema))

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in read(pairs(batches)):
            rows.append(dict(zip(names.names, row)))
            size += sum(len(x) for x in row if isinstance(x, str))
            if size > CHUNK_CHARS:
                yield pa.RecordBatch.from_pylist(rows, names)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, names)

    return (docs.select("id", "key", "text", F.inline(ranges("key")))
            .repartition(parts, "range").sortWithinPartitions("range", "last", "key", "text")
            .select("range", "last", "id", "text").mapInArrow(results, schema))
