"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

Anchors are compared with all rows.  Scores are exact integers, though the matrix
products run in 32-bit floats: vectors are multiplied modulo a few small primes,
so that no sum exceeds what a float holds exactly, and the Chinese remainder
theorem gives the signed score back.

Anchors are taken in slices of bounded size.  A slice is held by every task while
the vectors stream past it, and each task passes on only its best rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.llm.shared import landed

#: A component counts in steps of one in so many.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: Hundredths of a positive's score that a negative's has, at least and at most.
WINDOW = (50, 95)
#: Components that are multiplied before their sum is reduced.
CHUNK_DIMS = 256
#: With so many components and halves of these primes, sums stay below 2**24.
PRIMES = [p for p in range(511, 2, -2) if all(p % q for q in range(3, 23, 2) if q < p)]
#: Squared lengths from here on could take scores out of a long.
LONGEST = 2.0 ** 62
#: Bytes of the anchors that are held at once.
SLICE_BYTES = 32 * 2 ** 20
#: Scores that a task holds at once.
CHUNK_SCORES = 2_000_000
NONE = -2 ** 63


class ResidueProducts:
    """Exact products of integer matrices whose results are at most ``bound`` in size."""

    def __init__(self, bound: int):
        self.primes, reach = [], 1
        while reach <= 2 * bound:
            self.primes.append(PRIMES[len(self.primes)])
            reach *= self.primes[-1]

    def residues(self, rows: np.ndarray) -> list[np.ndarray]:
        """A float matrix per prime."""
        return [_centred(rows, p).astype(np.float32) for p in self.primes]

    def product(self, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """``a @ b.T`` of the matrices behind the residues.

        The result is written as digits around zero, one per prime, each worth the
        product of the primes before it.
        """
        total, worth = np.zeros((len(a[0]), len(b[0])), np.int64), 1
        for p, x, y in zip(self.primes, a, b):
            own = sum((x[:, i:i + CHUNK_DIMS] @ y[:, i:i + CHUNK_DIMS].T).astype(np.int64)
                      for i in range(0, x.shape[1], CHUNK_DIMS))
            digit = _centred((own - total) % p * pow(worth, -1, p), p)
            # Digits of the last primes are small, so a worth beyond 64 bits only ever wraps around.
            total += digit * np.uint64(worth % 2 ** 64).astype(np.int64)
            worth *= p
        return total


def _centred(values: np.ndarray, p: int) -> np.ndarray:
    """The remainders modulo ``p`` that lie around zero."""
    return (values + p // 2) % p - p // 2


def best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``n`` best allowed columns of each row; the first of equal ones wins."""
    scores, every = np.where(allowed, scores, NONE), np.arange(len(scores))
    found = np.full((2, len(scores), n), NONE)
    for i in range(min(n, scores.shape[1])):
        at = scores.argmax(axis=1)
        found[0, :, i], found[1, :, i] = scores[every, at], ids[at]
        scores[every, at] = NONE
    return found[0], found[1]


def merged(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The best of two results of ``best``; of equal scores, smaller ids come first."""
    scores, ids = (np.concatenate(x, axis=-1) for x in zip(a, b))
    order = np.lexsort((ids, np.where(scores == NONE, 2 ** 63 - 1, -scores)))[..., :a[0].shape[-1]]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def _best_rows(vectors: DataFrame, anchors: dict[str, np.ndarray], products: ResidueProducts, lows: np.ndarray,
               highs: np.ndarray, same_label: bool, n: int) -> DataFrame:
    """``anchor, goal, score, id``: the best rows of every task with scores in each of an anchor's ranges."""
    held = vectors.sparkSession.sparkContext.broadcast((anchors, products.residues(anchors["parts"]), lows, highs))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, residues, lows, highs = held.value
        size, goals = lows.shape
        found = np.full((2, size, goals, n), NONE)
        for rows in map(_arrays, batches):
            order = np.argsort(rows["id"])
            ids, labels = rows["id"][order], rows["label"][order]
            own = products.residues(rows["parts"][order])
            step = max(1, CHUNK_SCORES // max(1, len(ids)))
            for start in range(0, size if len(ids) else 0, step):
                part = slice(start, start + step)
                scores = products.product([x[part] for x in residues], own)
                same = anchors["label"][part, None] == labels
                fits = same & (anchors["id"][part, None] != ids) if same_label else ~same
                for goal in range(goals):
                    inside = fits & (scores >= lows[part, goal, None]) & (scores <= highs[part, goal, None])
                    found[:, part, goal] = merged(tuple(found[:, part, goal]), best(scores, inside, ids, n))
        at = np.nonzero(found[0] != NONE)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchors["id"][at[0]], at[1], found[0][at], found[1][at])],
                                         ["anchor", "goal", "score", "id"])

    return vectors.mapInArrow(read, "anchor long, goal long, score long, id long")


def _arrays(batch: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
    ids, labels, parts = (batch.column(name) for name in ("id", "label", "parts"))
    parts = parts.combine_chunks() if isinstance(parts, pa.ChunkedArray) else parts
    return {"id": ids.to_numpy(), "label": labels.to_numpy(),
            "parts": parts.flatten().to_numpy().reshape(len(ids), -1) if len(ids) else np.empty((0, 1), np.int64)}


def _ranked(rows: DataFrame, n: int) -> DataFrame:
    """The best ``n`` rows per anchor and goal over all tasks, with their ``rank``."""
    order = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def whole_vectors(vectors: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``id, label, parts, squares`` of the rows that take part, one per id."""
    parts = F.transform(vector_col, lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
    squares = F.aggregate("parts", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x.cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), parts.alias("parts"))
            .groupBy("id").agg(F.min(F.struct("label", "parts")).alias("row")).select("id", "row.*")
            .withColumn("squares", squares).where(F.col("squares") < LONGEST))


def hard_negatives(vectors: DataFrame, is_anchor: Callable[[Column], Column], id_col: str = "vec_id",
                   label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` tells by the id which rows are anchors.  A score is the inner
    product of two vectors in whole steps.  An anchor's positives are its best other
    rows of the same label; a positive's negatives are the best rows of other labels
    whose scores lie in ``WINDOW``.  Higher scores come first, then smaller ids.

    Rows without an id, a label or a vector, and vectors with a null or infinite
    component, take no part, nor do those so long that scores leave a long.  Of
    rows with one id the least counts.  Short vectors end in zeros.  Where there are
    fewer rows than asked for, all are returned; an empty table gives an empty result.
    """
    rows = landed(whole_vectors(vectors, id_col, label_col, vector_col), "whole-vectors")
    dims, squares, anchors = rows.agg(F.max(F.size("parts")), F.max("squares"), F.count_if(is_anchor(F.col("id")))).first()
    dims = max(1, dims or 0)
    products = ResidueProducts(int(squares or 0) + 1)
    short = F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("parts"))
    rows = rows.select("id", "label", F.concat("parts", short).alias("parts"))
    slices = -(-anchors * dims * 8 // SLICE_BYTES)
    found = []
    for number in range(max(1, slices)):
        own = F.pmod(F.xxhash64("id"), F.lit(max(1, slices))) == number
        held = _arrays(rows.where(is_anchor(F.col("id")) & own).toArrow())
        found.append(_mined(rows, held, products))
    return reduce(DataFrame.union, found)


def _mined(rows: DataFrame, anchors: dict[str, np.ndarray], products: ResidueProducts) -> DataFrame:
    """The hard negatives of one slice of anchors."""
    size = len(anchors["id"])
    positives = landed(_ranked(_best_rows(rows, anchors, products, np.full((size, 1), NONE + 1), np.full((size, 1), 2 ** 62),
                                          True, POSITIVES), POSITIVES), "positives")
    place = {anchor: at for at, anchor in enumerate(anchors["id"].tolist())}
    lows, highs = np.full((size, POSITIVES), 1), np.full((size, POSITIVES), 0)
    for anchor, rank, score in positives.select("anchor", "rank", "score").toArrow().to_pandas().itertuples(index=False):
        low, high = (int(score) * part for part in WINDOW)
        lows[place[anchor], rank - 1], highs[place[anchor], rank - 1] = -(-low // 100), high // 100
    negatives = _ranked(_best_rows(rows, anchors, products, lows, highs, False, NEGATIVES), NEGATIVES)
    positives = positives.select("anchor", (F.col("rank") - 1).cast("long").alias("goal"), F.col("id").alias("positive_id"),
                                 F.col("score").alias("positive_score"))
    return (negatives.join(positives, ["anchor", "goal"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
