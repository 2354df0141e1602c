"""Mix document sources to target weights by balanced sampling.

A source's target, divided by its size, says how often each of its documents is
taken on average.  The whole part of that number is taken for certain; the
fraction is an inclusion probability.  The cube method turns the fractions into
zeros and ones: it moves three documents at a time along the direction that
changes neither the expected number of documents nor their expected words,
until one of them is decided.  So a sample has the totals of its expectation,
up to the last two documents of a source, which are decided to lie nearest.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.llm.shared import landed, told_by_key
from lakesmith.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Documents that one task call balances, about.
CALL_DOCUMENTS = 5_000
EDGE = 1e-9


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` per source.

    Sources in code-point order, null last, get the weights in turn and share the
    total size by them.  What exceeds ``most_copies`` times a source's size is
    shared among the others by weight, until no target exceeds it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = landed(sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))),
                  "sources")
    level, before = 0.0, None
    most = most_copies * F.col("source_size")
    while level != before:
        full = F.col("weight") * F.lit(level) >= most
        room, weight = rows.agg(F.sum("source_size") - F.coalesce(F.sum(F.when(full, most)), F.lit(0)),
                                F.sum(F.when(~full, F.col("weight")))).first()
        level, before = (max(level, room / weight) if weight else level), level
    return rows.select("source", "source_size", F.least(F.col("weight") * F.lit(level), most).cast("double").alias("target"))


def decided(sizes: list[float], chances: list[float], seed: int, land: bool) -> list[float]:
    """Move inclusion chances to 0 or 1, keeping their sum and the expected total size.

    At most two chances stay between 0 and 1; with ``land`` they are decided too.
    """
    chances = list(chances)
    draw = random.Random(seed).random
    open_ = []
    for i, chance in enumerate(chances):
        if not EDGE < chance < 1 - EDGE:
            chances[i] = float(round(chance))
            continue
        open_.append(i)
        while len(open_) == 3:
            a, b, c = open_
            step = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
            if not any(step):
                step = (1.0, -1.0, 0.0)
            ahead = min(((1 - chances[k]) / s if s > 0 else -chances[k] / s) for k, s in zip(open_, step) if s)
            back = min((chances[k] / s if s > 0 else (chances[k] - 1) / s) for k, s in zip(open_, step) if s)
            move = ahead if draw() * (ahead + back) < back else -back
            for k, s in zip(open_, step):
                chances[k] += move * s
                if not EDGE < chances[k] < 1 - EDGE:
                    chances[k] = float(round(chances[k]))
            open_ = [k for k in open_ if 0 < chances[k] < 1]
    if land and open_:
        wanted = sum(sizes[k] * chances[k] for k in open_)
        options = [[float(bits >> i & 1) for i in range(len(open_))] for bits in range(2 ** len(open_))]
        best = min(options, key=lambda taken: abs(sum(sizes[k] * t for k, t in zip(open_, taken)) - wanted))
        for k, taken in zip(open_, best):
            chances[k] = taken
    return chances


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``id, size, source_size, target, copies``: how often the mix takes each document.

    Sizes are words.  ``copies`` is a whole number up to ``most_copies`` and the
    same in every run.  Null sources are one source, null texts have size 0 and
    count as documents, repeated rows and null ids are drawn like others.  An
    empty table gives an empty result.
    """
    return _drawn(docs, id_col, text_col, source_col, weights, most_copies).select(
        F.col("id").alias(id_col), "size", "source_size", "target", _copies().alias("copies"))


def _copies() -> Column:
    return (F.col("whole") + F.col("chance")).cast("int")


def _drawn(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[int, ...],
           most_copies: int) -> DataFrame:
    """``id, source, size, source_size, target, whole, chance``: copies that all documents of the source get, and one more or none."""
    rows = landed(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size")), "document-sizes")
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(per_source.select("source", "source_size"), weights, most_copies)
    sources = targets.join(per_source.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    drawn = (rows.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("whole", F.floor(rate + F.lit(EDGE))).withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0)))
             .withColumn("calls", F.ceil(F.col("n") / CALL_DOCUMENTS))
             .withColumn("call", F.pmod(F.xxhash64("id", "size"), F.col("calls"))).drop("n"))
    fields = "id {}, source {}, size long, source_size long, target double, whole long, chance double, calls long, call long".format(
        rows.schema["id"].dataType.simpleString(), rows.schema["source"].dataType.simpleString())
    drawn = drawn.select(*[f.split()[0] for f in fields.split(", ")])

    def balance(part: pd.DataFrame) -> pd.DataFrame:
        part = part.assign(order=pd.util.hash_array(part["id"].to_numpy(), categorize=False)).sort_values(["order", "size"])
        land = part["calls"].iloc[0] == 1
        part["chance"] = decided(part["size"].tolist(), part["chance"].tolist(), int(part["call"].iloc[0]), bool(land))
        return part.drop(columns="order")

    done = None
    while True:
        drawn = landed(drawn.groupBy("source", "call").applyInPandas(balance, fields), "draws")
        over = F.col("chance").isin(0.0, 1.0)
        done = drawn.where(over) if done is None else done.union(drawn.where(over))
        drawn = drawn.where(~over)
        if drawn.isEmpty():
            break
        drawn = (drawn.withColumn("calls", F.ceil(2 * F.col("calls") / CALL_DOCUMENTS))
                 .withColumn("call", F.pmod("call", "calls")))
    return done.drop("calls", "call")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of all documents."""
    return mix(read_table(spark, data_dir, "documents", "doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, all columns unchanged.

    Rows that share an id are drawn together, as one document of their joint size.
    """
    drawn = _drawn(docs, "doc_id", "text", "source", WEIGHTS, MOST_COPIES)
    whole = landed(drawn.groupBy("source").agg(F.max("whole").alias("whole")), "source-copies")
    one_more = F.when(F.count("*") == 1, F.max("chance") > 0)
    shares = landed(drawn.groupBy("id").agg(F.max(_copies()).alias("copies"), one_more.alias("chosen")), "document-copies")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("key"))
    told = told_by_key(rows, shares.select(F.xxhash64("id").alias("key"), "chosen"))
    by_source = (told.where("chosen is not null").join(whole, F.col("row.source").eqNullSafe(F.col("source")))
                 .select("row", (F.col("whole") + F.col("chosen").cast("int")).cast("int").alias("copies")))
    by_id = (told.where("chosen is null").join(shares.drop("chosen"), F.col("row.doc_id").eqNullSafe(F.col("id")))
             .select("row", "copies"))
    return (by_source.union(by_id).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
