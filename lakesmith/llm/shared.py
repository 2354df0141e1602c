"""Helpers that several text operators use."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.session import new_run_dir

#: Factor of the polynomial over bytes, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
#: Bits of a table that marks keys: 16 MB at any size of the input.
KEY_BITS = 2 ** 27


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write a frame under the shared work folder and read it back.

    The written table cuts the lineage: a lost executor costs a reread, not a
    new computation, and values such as partition numbers stay as they are.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """A name like the given one that no column of the frame has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def told_by_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows with a column ``chosen``, for rows and keys that have a long named ``key``.

    ``keys`` says for every key of the rows whether it is ``chosen``, or null where
    the key does not tell.  Two bit tables of fixed size carry this to the rows, which
    therefore are not shuffled: one marks what may be chosen, the other what the first
    one leaves open.  The few rows that both mark get null, and need a join.
    """
    maybe = _marks(keys.where("chosen is null or chosen"))
    open_ = _marks(_with_mark(keys, maybe, "maybe").where("maybe and (chosen is null or not chosen)"))
    chosen = F.when(~F.col("maybe"), F.lit(False)).when(~F.col("open"), F.lit(True))
    return (_with_mark(_with_mark(rows, maybe, "maybe"), open_, "open")
            .withColumn("chosen", chosen).drop("maybe", "open"))


def _key_bit() -> Column:
    return F.pmod("key", F.lit(KEY_BITS)) + 1


def _marks(keys: DataFrame) -> DataFrame:
    """``bucket, bits``: the table in which each key sets a bit."""
    return landed(keys.select(F.bitmap_bucket_number(_key_bit()).alias("bucket"), F.bitmap_bit_position(_key_bit()).alias("position"))
                  .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits")), "marks")


def _with_mark(rows: DataFrame, marks: DataFrame, name: str) -> DataFrame:
    """The rows with a column that says whether the bit of their key is set."""
    position = F.bitmap_bit_position(_key_bit()).cast("int")
    byte = F.conv(F.hex(F.substr("bits", F.shiftright(position, 3) + 1, F.lit(1))), 16, 10).cast("long")
    return (rows.join(F.broadcast(marks), F.bitmap_bucket_number(_key_bit()) == F.col("bucket"), "left")
            .select(*rows.columns, F.coalesce(F.getbit(byte, position % 8) == 1, F.lit(False)).alias(name)))


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let each action free its shuffle files as it ends, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """64-bit hashes of every window of ``width`` bytes or numbers, in a few array steps for any width."""

    def __init__(self, width: int):
        self.width = width
        self._up = self._down = np.empty(0, np.uint64)

    def windows(self, data: bytes | np.ndarray) -> np.ndarray:
        """Hashes in text order; shorter data is one window, empty data has none."""
        if not len(data):
            return np.empty(0, np.uint64)
        n = len(data)
        if n > len(self._up):
            self._up, self._down = _powers(_BASE, 2 * n), _powers(_INVERSE, 2 * n)
        units = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        terms = (units.astype(np.uint64) + np.uint64(1)) * self._up[:n]
        sums = np.cumsum(terms, dtype=np.uint64)
        if n > self.width:
            heads = sums[self.width - 1:].copy()
            heads[1:] -= sums[:n - self.width]
            sums = heads * self._down[:n - self.width + 1]
        else:
            sums = sums[-1:]
        return mixed(sums)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h
