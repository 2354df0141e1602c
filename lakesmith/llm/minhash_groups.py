"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a sketch retains a text's smallest
hashes.  Inverted lists say which texts retain the same value.  In each list the
union of two sketches estimates their similarity, and texts that may be similar
are brought together.  Their whole shingle sets then decide.

Texts with the same shingle set are one node from the start.  A list that very
many texts share, such as that of a common passage, says little.  Its texts meet in
the lists of their rarest values instead: two sketches that are alike share so many
values that one of them is among the rarest of both.  Only texts that consist mostly
of common passages still stand in long lists, and those are compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.components import connected_components
from lakesmith.llm.shared import RollingHash, distinct, landed, shuffles_freed
from lakesmith.sources.tables import read_table

WORDS = 3
#: Hundredths of the union that two sets share at least.
SIMILAR = 85
#: Cells of the table that tells rare values from common ones.
RARITY_CELLS = 2 ** 17
#: Hashes that a sketch retains.
RETAINED = 64
#: Estimates are four standard deviations below the similarity at least; exact sets decide.
LEAST_ESTIMATE = 0.67
#: Sketches with that estimate differ in fewer values than this, so they share one of as many values of each.
RAREST = RETAINED - math.ceil(LEAST_ESTIMATE * RETAINED) + 1
#: Bits that the values of a sketch mark, and the share of them that similar texts have in common at least.
MARKS = 1024
LEAST_MARKED = 0.6
#: Smallest values that put a text in a list.  Similar texts share some, and some that follow each other.
LISTED = 20
#: Bits of the table that marks candidate documents: 16 MB at any size of the input.
TABLE_BITS = 2 ** 27
LONG_LIST = 512
#: Sketches, and shingles, that are compared with as many others in one block.
BLOCK_SKETCHES = 1024
BLOCK_SHINGLES = 500_000
#: Texts of a block from which every two are compared at once.
LARGE_BLOCK = 32
#: Texts that share a value from which it is a column of a matrix, and columns of one product.
COLUMN_TEXTS = 64
COLUMNS = 2048
#: Rows and shingles of one task call, about.
CALL_ROWS = 20_000
CALL_SHINGLES = 2_000_000
#: Bits of a shingle's hash beside the number of its pair.
HASH_BITS = np.uint64(40)
FULL = np.uint64(2 ** 64 - 1)


def shingle_set(text: str | None, rolling: RollingHash) -> np.ndarray:
    """The different shingle hashes of a whole text in order, A-Z lower-cased; a short text is one shingle."""
    words = text.encode().lower().split() if text else []
    return distinct(rolling.windows(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))))


def set_id(hashes: np.ndarray) -> int:
    """A number for a shingle set; 0 for the empty one."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - 2 ** 63 if len(hashes) else 0


def sketched(docs: DataFrame) -> DataFrame:
    """``id, size, node, values`` for the ``id, text`` of each document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash(WORDS)
        for batch in batches:
            sizes, nodes, values = [], [], []
            for text in batch.column("text"):
                hashes = shingle_set(text.as_py(), rolling)
                sizes.append(len(hashes))
                nodes.append(set_id(hashes))
                values.append(hashes[:RETAINED].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                              pa.array(values, pa.list_(pa.int64()))], ["id", "size", "node", "values"])

    return docs.mapInArrow(read, f"id {docs.schema['id'].dataType.simpleString()}, size long, node long, values array<long>")


def connected(alike: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric matrix of links is connected to."""
    root, left = np.arange(len(alike)), np.ones(len(alike), bool)
    for start in range(len(alike)):
        reached = np.array([start] if left[start] else [], np.int64)
        left[start] = False
        while len(reached):
            reached = np.flatnonzero(alike[reached].any(axis=0) & left)
            root[reached], left[reached] = start, False
    return root


def shared_values(row: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """How many values every two of ``n`` rows share, if each row has a value once.

    Values of many rows are counted by matrix products, the others pair by pair.
    """
    order = np.argsort(value)
    row, value = row[order], value[order]
    start = np.flatnonzero(np.append(True, value[1:] != value[:-1])[:len(value)])
    texts = np.diff(np.append(start, len(value)))
    wide = texts >= COLUMN_TEXTS
    column = np.repeat(np.where(wide, np.cumsum(wide) - 1, -1), texts)
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(wide.sum()), COLUMNS):
        inside = (column >= low) & (column < low + COLUMNS)
        held = np.zeros((n, min(COLUMNS, int(wide.sum()) - low)), np.float32)
        held[row[inside], column[inside] - low] = 1
        common += held @ held.T
    later = np.flatnonzero(column < 0)
    for apart in range(1, COLUMN_TEXTS):
        later = later[later >= apart]
        later = later[value[later] == value[later - apart]]
        if not len(later):
            break
        np.add.at(common, (row[later], row[later - apart]), np.float32(1))
        np.add.at(common, (row[later - apart], row[later]), np.float32(1))
    return common


def linked(group: np.ndarray, alike: Callable[[np.ndarray, np.ndarray], np.ndarray],
           all_alike: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows which are alike within sorted groups.

    ``alike`` compares pairs of rows, and ``all_alike`` every two of the given rows.
    Large groups are compared as a whole.  In the others each row is compared in
    turn with all later ones that are not connected to it yet, in all groups at once.
    """
    every = np.arange(len(group))
    new = np.ones(len(group), bool)
    new[1:] = group[1:] != group[:-1]
    first = np.maximum.accumulate(np.where(new, every, 0))
    root, above, marked = every.copy(), every.copy(), np.zeros(len(group), bool)
    size = np.bincount(first, minlength=len(group))
    for start in np.flatnonzero(size > LARGE_BLOCK).tolist():
        rows = every[start:start + size[start]]
        root[rows] = start + connected(all_alike(rows))
    active, turn = every[size[first] <= LARGE_BLOCK], 0
    while len(later := active[active > first[active] + turn]):
        pivot = first[later] + turn
        apart = root[pivot] != root[later]
        a, b = pivot[apart], later[apart]
        close = alike(a, b)
        a, b = root[a[close]], root[b[close]]
        np.minimum.at(above, a, b)
        above[b] = above[a]
        root[active] = above[root[active]]
        above[a], above[b] = a, b
        marked[first[active[root[active] != root[first[active]]]]] = True
        active = active[marked[first[active]]]
        marked[first[active]] = False
        turn += 1
    child = root != every
    return every[child], root[child]


def estimates(sketches: np.ndarray, sizes: np.ndarray) -> tuple[Callable, Callable]:
    """Whether pairs of rows, and every two of given rows, may be similar, by the sketch of their union: all of it up to the smaller last value.

    Most pairs of a list are so different that their sizes or a few bits per value tell.
    """
    bound = np.where(sketches[:, -1] == FULL, FULL - np.uint64(1), sketches[:, -1])
    marks = np.zeros((len(sketches), MARKS), bool)
    row, column = np.nonzero(sketches != FULL)
    marks[row, (sketches[row, column] % np.uint64(MARKS)).astype(np.int64)] = True
    bits, marked = np.packbits(marks, axis=1).view(np.uint64), marks.sum(axis=1)

    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = 100 * np.minimum(sizes[a], sizes[b]) >= SIMILAR * np.maximum(sizes[a], sizes[b])
        for part in _parts(np.flatnonzero(found)):
            common = np.bitwise_count(bits[a[part]] & bits[b[part]]).sum(axis=1)
            found[part] = common >= LEAST_MARKED * np.minimum(marked[a[part]], marked[b[part]])
        for part in _parts(np.flatnonzero(found)):
            x, y = a[part], b[part]
            both = np.sort(np.concatenate([sketches[x], sketches[y]], axis=1), axis=1)
            inside = both <= np.minimum(bound[x], bound[y])[:, None]
            common = (inside[:, 1:] & (both[:, 1:] == both[:, :-1])).sum(axis=1)
            found[part] = common >= LEAST_ESTIMATE * (inside.sum(axis=1) - common)
        return found

    def all_alike(rows: np.ndarray) -> np.ndarray:
        rows_of, at = np.nonzero(sketches[rows] != FULL)
        common = shared_values(rows_of, sketches[rows][rows_of, at], len(rows))
        # Values of each column's row up to the last one of each line's row.
        inside = np.stack([np.searchsorted(sketch, bound[rows], side="right").astype(np.float32) for sketch in sketches[rows]], axis=1)
        inside += inside.diagonal()[:, None].copy()
        both = np.where(bound[rows][:, None] <= bound[rows], inside, inside.T)
        return near_sizes(sizes[rows]) & (common >= LEAST_ESTIMATE * (both - common))
    return alike, all_alike


def near_sizes(sizes: np.ndarray) -> np.ndarray:
    """Whether every two sizes are near enough for similar sets."""
    return 100 * np.minimum(sizes[:, None], sizes) >= SIMILAR * np.maximum(sizes[:, None], sizes)


def _parts(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, 1 + len(rows) // CALL_ROWS)


def exact(sets: list[np.ndarray]) -> tuple[Callable, Callable]:
    """Whether the shingle sets of pairs of rows, and of every two of given rows, are similar."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    hashes = np.concatenate([np.empty(0, np.uint64), *sets]) >> np.uint64(64) - HASH_BITS
    starts = np.cumsum(sizes) - sizes

    def numbered(rows: np.ndarray) -> np.ndarray:
        pair = np.repeat(np.arange(len(rows)), sizes[rows])
        at = np.arange(len(pair)) + (starts[rows] - np.cumsum(sizes[rows]) + sizes[rows])[pair]
        return pair.astype(np.uint64) << HASH_BITS | hashes[at]

    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = 100 * np.minimum(sizes[a], sizes[b]) >= SIMILAR * np.maximum(sizes[a], sizes[b])
        near = np.flatnonzero(found)
        chunk = np.cumsum(sizes[a[near]] + sizes[b[near]]) // CALL_SHINGLES
        for pairs in np.split(near, np.flatnonzero(np.diff(chunk)) + 1):
            both = np.sort(np.concatenate([numbered(a[pairs]), numbered(b[pairs])]))
            twice = (both[1:][both[1:] == both[:-1]] >> HASH_BITS).astype(np.int64)
            common = np.bincount(twice, minlength=len(pairs))
            found[pairs] = 100 * common >= SIMILAR * (sizes[a[pairs]] + sizes[b[pairs]] - common)
        return found

    def all_alike(rows: np.ndarray) -> np.ndarray:
        own = sizes[rows]
        common = shared_values(np.repeat(np.arange(len(rows)), own), np.concatenate([sets[row] for row in rows]), len(rows))
        return 100 * common.astype(np.int64) >= SIMILAR * (own[:, None] + own - common.astype(np.int64))
    return alike, all_alike


def shared_lists(texts: DataFrame) -> DataFrame:
    """``list, node, n``: lists of at least two nodes, such that all nodes whose sketches may be alike meet in one.

    A list has the nodes that retain the same two values in a row.  If they are
    many, they are listed by their rarest values instead.
    """
    keys = F.transform(F.slice("values", 1, LISTED),
                       lambda value, at: F.xxhash64(value, F.coalesce(F.get("values", at + 1), F.lit(0))))
    rows = texts.select(F.explode(keys).alias("list"), "node")
    lists = landed(different_lists(rows), "inverted-lists")
    short = rows.join(lists.where(F.col("n") <= LONG_LIST), "list").select("list", "node", "n")
    long = lists.where(F.col("n") > LONG_LIST).select("list")
    if long.isEmpty():
        return short
    return short.union(rarest_lists(texts.join(rows.join(long, "list").select("node").distinct(), "node")))


def different_lists(rows: DataFrame) -> DataFrame:
    """``list, n``: how many nodes each list has, if several; lists with the same nodes count once."""
    return (rows.groupBy("list").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("all"), F.min("node").alias("first"))
            .where("n > 1").groupBy("n", "all", "first").agg(F.min("list").alias("list")).select("list", "n"))


def rarest_lists(texts: DataFrame) -> DataFrame:
    """``list, node, n``: the nodes that have the same value among the ``RAREST`` that fewest of the texts retain.

    How many texts retain a value is read from a table of fixed size, in which values may share
    a cell.  Any order finds all that are alike if it is the same for all texts.
    """
    cells = texts.select(F.explode("values").alias("value")).groupBy(F.pmod("value", F.lit(RARITY_CELLS)).alias("cell"))
    retained = np.zeros(RARITY_CELLS, np.int64)
    for cell, n in cells.agg(F.count("*").alias("n")).collect():
        retained[cell] = n
    held = texts.sparkSession.sparkContext.broadcast(retained)

    @F.pandas_udf("array<long>")
    def rarest(values: pd.Series) -> pd.Series:
        def first(sketch: np.ndarray) -> np.ndarray:
            n = held.value[sketch % RARITY_CELLS]
            order = np.lexsort((sketch, n))[:RAREST]
            return sketch[order[n[order] > 1]]
        return values.map(first)

    rows = landed(texts.select(F.explode(rarest("values")).alias("list"), "node"), "rarest-values")
    return rows.join(different_lists(rows), "list").select("list", "node", "n")


def in_blocks(rows: DataFrame, group: str, blocks) -> DataFrame:
    """``node, block``: groups cut into as many blocks as given, every two of which are compared together."""
    own = F.pmod(F.xxhash64("node"), "blocks")
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    return (rows.withColumn("blocks", F.greatest(F.lit(1), F.ceil(blocks)).cast("long"))
            .select("node", group, own.alias("own"), F.explode(others).alias("other"))
            .select("node", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("block")))


def likely_links(texts: DataFrame) -> DataFrame:
    """``a, b``: links that connect all nodes whose sketches may belong to similar texts."""
    blocks = landed(in_blocks(shared_lists(texts), "list", F.col("n") / BLOCK_SKETCHES), "listed-blocks")
    calls = 1 + blocks.count() // CALL_ROWS

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "node"])
        sketches = np.full((len(rows), RETAINED), FULL)
        for row, values in zip(sketches, rows["values"]):
            row[:len(values)] = values.view(np.uint64)
        node = rows["node"].to_numpy()
        a, b = linked(rows["block"].to_numpy(), *estimates(sketches, rows["size"].to_numpy()))
        return pd.DataFrame({"a": node[a], "b": node[b]})

    return (blocks.join(texts.select("node", "size", "values"), "node").groupBy(F.pmod("block", F.lit(calls)).alias("call"))
            .applyInPandas(links, "a long, b long").distinct())


def marked_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``id, text`` of all given documents and of few others, by a bit table of fixed size."""
    def bit(name: str):
        return F.pmod(F.xxhash64(name), F.lit(TABLE_BITS))

    position = ids.select((bit("id") + 1).alias("bit"))
    table = (position.groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toPandas())
    marks = np.zeros((TABLE_BITS // 2 ** 15 + 1, 2 ** 12), np.uint8)
    for bucket, bits in table.itertuples(index=False):
        marks[bucket] = np.frombuffer(bits, np.uint8)
    held = docs.sparkSession.sparkContext.broadcast(marks[1:].ravel())

    @F.pandas_udf("boolean")
    def marked(bits: pd.Series) -> pd.Series:
        at = bits.to_numpy()
        return pd.Series((held.value[at // 8] >> (at % 8) & 1).astype(bool))

    return docs.where(marked(bit("id")))


def similar_links(docs: DataFrame, texts: DataFrame, likely: DataFrame) -> DataFrame:
    """``a, b``: links that connect all similar nodes, by the whole texts of one document each."""
    groups = texts.select("id", "node", "size").join(likely.withColumnRenamed("component", "likely"), "node")
    sizes = groups.groupBy("likely").agg(F.sum("size").alias("shingles"), F.count("*").alias("n"))
    groups = landed(groups.join(sizes, "likely"), "likely-groups")
    blocks = in_blocks(groups, "likely", F.greatest(F.col("shingles") / BLOCK_SHINGLES, F.col("n") / BLOCK_SKETCHES))
    total = groups.agg(F.sum("size")).first()[0] or 0
    calls = 1 + total // CALL_SHINGLES

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows, rolling = rows.sort_values(["block", "node"]), RollingHash(WORDS)
        sets = [shingle_set(text, rolling) for text in rows["text"]]
        node = rows["node"].to_numpy()
        # Another text may have the same document id.
        own = np.array([set_id(s) == n for s, n in zip(sets, node.tolist())])
        sets, rows, node = [s for s, o in zip(sets, own) if o], rows[own], node[own]
        a, b = linked(rows["block"].to_numpy(), *exact(sets))
        return pd.DataFrame({"a": node[a], "b": node[b]})

    first = groups.select(F.col("id").alias("first_id"), "node")
    return (first.join(marked_documents(docs, groups), F.col("first_id").eqNullSafe(F.col("id"))).select("node", "text")
            .join(blocks, "node").groupBy(F.pmod("block", F.lit(calls)).alias("call")).applyInPandas(links, "a long, b long"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id, kept``: one row per document.

    Documents are linked if their shingle sets share ``SIMILAR`` hundredths of their
    union; ``component_id`` is the smallest id that links reach, and ``kept`` marks
    that document.  Texts without words have no shingles and are linked with nothing.
    Repeated rows keep their rows; a null id is never the smallest, unless its
    component has no other.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = landed(sketched(docs), "sketches")
    texts = marked.where("size > 0").dropDuplicates(["node"])
    texts = landed(texts, "distinct-sketches")
    with shuffles_freed(docs.sparkSession):
        likely = connected_components(likely_links(texts), "a", "b")
        roots = connected_components(similar_links(docs, texts, likely), "a", "b")
    rooted = (marked.select("id", "size", "node").join(roots.withColumnRenamed("component", "root"), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    least = rooted.where("size > 0").groupBy("root").agg(F.min("id").alias("least_id"), F.count("*").alias("n")).where("n > 1")
    component = F.when(F.col("size") > 0, F.coalesce("least_id", "id")).otherwise(F.col("id"))
    return (rooted.join(least, "root", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of all documents."""
    return similar_documents(read_table(spark, data_dir, "documents", "doc_id", "text"))
