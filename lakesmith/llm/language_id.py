"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes with the
counts of the bytes that followed them in a labelled sample.  A text costs, per
byte, the bits of its probability in the longest known context, plus the bits
of an escape for each longer context that never saw that byte.  The counts are
frozen after training, so the code length of a text is a sum over its byte
strings; the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.sources.tables import read_table

#: Longest context in bytes; with the byte that follows, a string fits 32 bits.
ORDER = 3
#: Documents per language that the counts are taken from, about.
TRAINING_ROWS = 500


def byte_strings(text: str, order: int) -> np.ndarray:
    """Every byte of the text with the ``order`` bytes before it, as one number each."""
    data = np.frombuffer(b"\n" * order + text.encode(), np.uint8).astype(np.uint32)
    n = len(data) - order
    codes = np.zeros(n, np.uint32)
    for i in range(order + 1):
        codes = (codes << np.uint32(8)) | data[i:i + n]
    return codes


@dataclass
class ContextTrees:
    """Bits per byte string and language: ``costs[k]`` for strings with ``k`` bytes of context, and
    ``escapes[k]`` for contexts of ``k`` bytes; both with their sorted keys."""
    languages: list[str]
    keys: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> ContextTrees:
        """Freeze the counts ``lang, code, n`` of byte strings of full length."""
        languages = sorted(counts["lang"].unique())
        column = np.searchsorted(languages, counts["lang"].to_numpy())
        trees = cls(languages, [], [], [], [])
        full = counts["code"].to_numpy().astype(np.uint32)
        for order in range(ORDER + 1):
            codes = full & np.uint32((1 << 8 * (order + 1)) - 1)
            keys, row = np.unique(codes, return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, (row, column), counts["n"].to_numpy())
            contexts, above = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, above, seen)
            np.add.at(kinds, above, seen > 0)
            known = total > 0
            escapes = np.where(known, np.log2(np.where(known, total + kinds, 1) / np.where(known, kinds, 1)), 0)
            shorter = trees.costs_of(keys & np.uint32((1 << 8 * order) - 1), order - 1)
            costs = np.where(seen > 0, np.log2(np.maximum((total + kinds)[above], 1) / np.maximum(seen, 1)), escapes[above] + shorter)
            for held, new in ((trees.keys, keys), (trees.costs, costs.astype(np.float32)),
                              (trees.contexts, contexts), (trees.escapes, escapes.astype(np.float32))):
                held.append(new)
        return trees

    def costs_of(self, codes: np.ndarray, order: int) -> np.ndarray:
        """Bits of each byte string with ``order`` bytes of context, one column per language."""
        if order < 0:
            return np.full((len(codes), len(self.languages)), 8.0)
        found, row = _find(self.keys[order], codes)
        costs = self.costs[order][row].astype(np.float64)
        if not found.all():
            missing = codes[~found]
            known, above = _find(self.contexts[order], missing >> np.uint32(8))
            costs[~found] = (self.costs_of(missing & np.uint32((1 << 8 * order) - 1), order - 1)
                             + self.escapes[order][above] * known[:, None])
        return costs

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits of the whole text in each language."""
        codes, n = np.unique(byte_strings(text, ORDER), return_counts=True)
        return n @ self.costs_of(codes, ORDER)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the shortest code and its probability; ``und`` without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def _find(keys: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
    return keys[row] == codes, row


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          rows_per_language: int = TRAINING_ROWS) -> ContextTrees:
    """Count byte strings over whole texts of about ``rows_per_language`` documents of each language.

    Which documents count follows from a hash of their id, so reruns agree.
    Rows without a text or language are left out; without any row, no language
    is learned and every prediction is ``und``.
    """
    rows = (labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .where("text is not null and lang is not null"))
    shares = {row.lang: rows_per_language / row.n for row in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    limit = F.lit(0.0)
    for lang, share in shares.items():
        limit = F.when(F.col("lang") == lang, F.lit(1e6 * share)).otherwise(limit)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < limit).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                codes, n = np.unique(np.concatenate([byte_strings(t, ORDER) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "code": codes.astype(np.int64), "n": n})

    counts = sample.mapInPandas(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    return ContextTrees.from_counts(counts.toPandas())


def predicted(text: Column, trees: ContextTrees) -> Column:
    """A struct ``lang, score`` for a text column."""
    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([trees.predict(t) for t in texts], columns=["lang", "score"])
    return of(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from three quarters of them by id."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    trees = train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predicted(F.col("text"), trees).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))
