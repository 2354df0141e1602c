"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are compared inside shards.  Two 64-bit values at most ``r`` bits
apart agree on all but ``r`` of any blocks the bits are cut into, so every
choice of blocks that may agree gives one shard key, and any close pair meets
in at least one shard.  Inside a shard a vantage-point tree finds the pairs: it
splits the fingerprints by Hamming distance to one of them, and the triangle
inequality leaves only those near the boundary to be compared across it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.components import connected_components
from lakesmith.llm.shared import landed, told_by_key
from lakesmith.sources.tables import read_table

SEED = 42
#: The bits of every byte value, lowest first, and where the counts of each of eight bytes begin.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_OFFSETS = np.arange(8) * 256
#: Fingerprints that share a shard key by chance, at most, when keys are chosen.
CHANCE_SHARD = 256
#: Rows of shard members that one task call gets on average.
CALL_ROWS = 100_000
#: Sets up to this size are compared directly instead of split further.
LEAF = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, A-Z lower-cased; 0 without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist())], np.uint64)
    per_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_OFFSETS).ravel(), minlength=8 * 256)
    counts = (per_byte.reshape(8, 256) @ BYTE_BITS).ravel()
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return of(text)


class Groups:
    """Union-find over array positions."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, at: np.ndarray) -> np.ndarray:
        found = self.parent[at]
        while True:
            above = self.parent[found]
            if (above == found).all():
                self.parent[at] = found
                return found
            found = above

    def link(self, a: int, b: int) -> None:
        low, high = sorted(self.roots(np.array([a, b])).tolist())
        self.parent[high] = low


def link_close(points: np.ndarray, members: np.ndarray, radius: int, groups: Groups) -> None:
    """Link all members of a shard that are at most ``radius`` bits apart, by a vantage-point tree."""
    todo = [(members, None)]
    while todo:
        a, b = todo.pop()
        if len(a) * len(a if b is None else b) <= LEAF * LEAF:
            _compare(points, a, a if b is None else b, radius, groups)
            continue
        far = np.bitwise_count(points[a] ^ points[a[0]])
        if b is None:
            cut = int(np.median(far))
            inner, outer = far <= cut, far > cut
            if not outer.any():
                _compare(points, a, a, radius, groups)
                continue
            todo += [(a[inner], None), (a[outer], None),
                     (a[inner & (far > cut - radius)], a[outer & (far <= cut + radius)])]
        elif len(a) and len(b):
            far_b = np.bitwise_count(points[b] ^ points[a[0]])
            cut = int(np.median(far_b))
            in_a, in_b = far <= cut, far_b <= cut
            parts = [(a[in_a], b[in_b]), (a[~in_a], b[~in_b]),
                     (a[in_a & (far > cut - radius)], b[~in_b & (far_b <= cut + radius)]),
                     (a[~in_a & (far <= cut + radius)], b[in_b & (far_b > cut - radius)])]
            if sum(len(x) * len(y) for x, y in parts) > 0.9 * len(a) * len(b):
                _compare(points, a, b, radius, groups)
            else:
                todo += parts


def _compare(points: np.ndarray, a: np.ndarray, b: np.ndarray, radius: int, groups: Groups) -> None:
    step = max(1, 1_000_000 // max(1, len(b)))
    for start in range(0, len(a), step):
        rows = a[start:start + step]
        close = np.bitwise_count(points[rows][:, None] ^ points[b][None, :]) <= radius
        for i in np.flatnonzero(close.sum(axis=1) > (a is b)):
            near = b[close[i]]
            apart = np.unique(groups.roots(near))
            mine = groups.roots(rows[i:i + 1])[0]
            for root in apart[apart != mine].tolist():
                groups.link(mine, root)


def shard_keys(n: int, radius: int) -> list[int]:
    """Bit masks such that two values at most ``radius`` bits apart agree under one of them.

    More data gets longer masks, so that shards of unrelated values stay small;
    the pairs found are the same for any choice.
    """
    for blocks in range(radius + 1, 2 * radius + 2):
        if n >> (64 * (blocks - radius) // blocks) < CHANCE_SHARD:
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def close_links(values: DataFrame, column: str, radius: int) -> DataFrame:
    """``a, b``: links that connect all distinct values at most ``radius`` bits apart.

    Not every close pair is a row: within a shard each value links to one other
    of its group, which keeps the result no longer than the shards.
    """
    n = values.count()
    masks = shard_keys(n, radius)
    calls = -(-n * len(masks) // CALL_ROWS)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        order = np.lexsort((rows["key"].to_numpy(), rows["mask"].to_numpy()))
        key, mask = rows["key"].to_numpy()[order], rows["mask"].to_numpy()[order]
        points = rows["value"].to_numpy()[order]
        borders = np.flatnonzero((np.diff(key) != 0) | (np.diff(mask) != 0)) + 1
        groups = Groups(len(points))
        bits = points.view(np.uint64)
        for start, end in zip([0, *borders.tolist()], [*borders.tolist(), len(points)]):
            if end - start > 1:
                link_close(bits, np.arange(start, end), radius, groups)
        every = np.arange(len(points))
        roots = groups.roots(every)
        linked = roots != every
        return pd.DataFrame({"a": points[linked], "b": points[roots[linked]]})

    keys = F.array(*[F.struct(F.lit(i).alias("mask"),
                              F.col(column).bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("key"))
                     for i, m in enumerate(masks)])
    return (values.select(F.col(column).alias("value"), F.inline(keys))
            .groupBy(F.pmod(F.xxhash64("mask", "key"), F.lit(max(1, calls))).alias("call"))
            .applyInPandas(links, "a long, b long"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``id, value, root, component_id`` of each document: its fingerprint and its group's least fingerprint and id."""
    marked = landed(docs.select(F.col(id_col).alias("id"),
                                fingerprints(F.col(text_col), shingle_words).alias("value")), "fingerprints")
    values = marked.groupBy("value").agg(F.min("id").alias("first_id"))
    values = landed(values, "distinct-fingerprints")
    # Written first, the links are not found and joined by two Python processes for each core at a time.
    links = landed(close_links(values.select("value"), "value", max_bits), "close-links")
    roots = connected_components(links, "a", "b")
    rooted = (values.join(roots, F.col("value") == F.col("node"), "left")
              .withColumn("root", F.coalesce("component", "value")))
    least = rooted.where("component is not null").groupBy("root").agg(F.min("first_id").alias("least_id"))
    groups = (rooted.join(least, "root", "left")
              .select("value", "root", F.coalesce("least_id", "first_id").alias("component_id")))
    return marked.join(groups, "value").select("id", "value", "root", "component_id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``id, fingerprint, component_id``: one row per document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and ``component_id`` is the smallest id that links reach.  Texts that
    are null or without words have fingerprint 0 and are linked like others.
    Repeated rows keep their rows; a null id keeps its row and is never the
    smallest, unless its component has no other id.  An empty table gives an
    empty result.
    """
    return (_grouped(docs, id_col, text_col, shingle_words, max_bits)
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"))


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, all columns unchanged.

    Where different texts share an id, each is judged with its own group; of equal
    rows one stays.  Documents without an id stay, since their group cannot name them.
    """
    groups = landed(_grouped(docs, "doc_id", "text", shingle_words, max_bits).where("id is not null"), "grouped")
    first = groups.groupBy("root").agg(F.min(F.struct("id", "value")).alias("first")).select("first.*")
    ids = landed(groups.groupBy("id").agg(F.count("*").alias("n")).join(first, "id", "left"), "first-of-groups")
    # Few ids stand for several rows; those rows' fingerprints tell which of them was chosen.
    single = F.when((F.col("n") == 1) | F.col("value").isNull(), F.col("value").isNotNull())
    rows = docs.where("doc_id is not null").select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("key"))
    told = told_by_key(rows, ids.select(F.xxhash64("id").alias("key"), single.alias("chosen")))
    open_ = landed(told.where("chosen is null").select("row"), "open-rows")
    first = ids.where("value is not null")
    alone = open_.join(first.where("n = 1"), F.col("row.doc_id") == F.col("id"), "left_semi")
    again = open_.join(first.where("n > 1").select("id").distinct(), F.col("row.doc_id") == F.col("id"))
    chosen = (again.withColumn("value", fingerprints(F.col("row.text"), shingle_words))
              .join(first.where("n > 1").select("id", "value"), ["id", "value"]).dropDuplicates(["id", "value"]).select("row"))
    return (told.where("chosen").select("row").union(alone).union(chosen).select("row.*")
            .union(docs.where("doc_id is null")))
