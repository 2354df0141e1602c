"""Prepare a corpus for training: filter, remove repeats, mix the sources and pack.

Every stage takes ``(spark, docs, data_dir)`` and returns the table that the next
stage reads; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakesmith.llm.line_dedupe import without_repeated_lines
from lakesmith.llm.packing import pack
from lakesmith.llm.quality_ledger import keep_good_documents
from lakesmith.llm.shared import landed
from lakesmith.llm.simhash_groups import one_per_group
from lakesmith.llm.source_mix import mixed_documents
from lakesmith.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail a quality rule go."""
    return keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that repeat, exactly or nearly, stay once in the corpus."""
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return one_per_group(docs)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are left out or repeated until sources have their target sizes."""
    return mixed_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are tokenized and placed in training sequences."""
    return pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("mixture", mixture),
    ("sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = landed(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
