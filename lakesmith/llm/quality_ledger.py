"""Quality rules kept as a ledger of failure bits.

Every text is measured once.  The ledger stores the measurements and one
integer whose bits say which rules the text fails.  A policy is a named set of
rules: applying another version of it, or asking what each rule costs, reads
the stored bits and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.sources.tables import read_table

SPACES = b" \t\n\r\v\f"
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_upper")
MEASURE_SCHEMA = ", ".join(f"{name} long" for name in MEASURES)


@dataclass(frozen=True)
class Rule:
    """``failed`` gets the struct of measurements and says where a text fails the rule."""
    name: str
    failed: Callable[[Column], Column]


#: The position of a rule is its bit in every stored ledger: append, never reorder.
RULES = (
    Rule("too_few_words", lambda m: m.n_words < 10),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    Rule("many_symbols", lambda m: 100 * m.n_symbols > 20 * m.n_words),
    Rule("repeated_lines", lambda m: 10 * m.n_dup_lines > 3 * m.n_lines),
    Rule("long_words", lambda m: m.word_chars > 15 * m.n_words),
    Rule("shouting", lambda m: 10 * m.n_upper > 4 * m.word_chars),
)

POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": tuple(rule.name for rule in RULES),
}


def measured(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    if not text:
        return (0,) * len(MEASURES)
    data = text.encode()
    words = data.split()
    solid = len(data.translate(None, SPACES))
    seen, lines, repeated = set(), 0, 0
    for line in data.split(b"\n"):
        if line.strip(SPACES):
            lines += 1
            repeated += line in seen
            seen.add(line)
    return (len(words), len(text) - (len(data) - solid), len(data) - len(data.translate(None, SYMBOLS)),
            lines, repeated, repeat_words(words), len(data) - len(data.translate(None, UPPER)))


def repeat_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words found at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + ids[i:i + n]
        windows ^= windows >> np.uint64(29)
    if (np.diff(np.sort(windows)) != 0).all():
        return 0
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    starts = np.flatnonzero(twice)
    return int(np.minimum(np.diff(starts, append=starts[-1] + width), width).sum())


def measurements(text: Column) -> Column:
    """The measurements of a text column, as a struct."""
    @F.pandas_udf(MEASURE_SCHEMA)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measured(t) for t in texts], columns=list(MEASURES), dtype="int64")
    return of(text)


def failure_bits(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """One bit per rule, set where the measurements fail it."""
    return reduce(Column.bitwiseOR, [F.when(rule.failed(m), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
                                     for bit, rule in enumerate(rules)])


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``id, <measurements>, failures``: one row per document, each rule evaluated once.

    Words are runs of anything but ASCII white space.  A null text has no
    words.  Repeated rows and null ids keep their rows; other columns of the
    table are not read.
    """
    rows = docs.select(F.col(id_col), measurements(F.col(text_col)).alias("m"))
    return rows.select(id_col, "m.*", failure_bits(F.col("m"), rules).alias("failures"))


def mask(rules_of_policy: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules; an unknown name is an error."""
    bits = {rule.name: 1 << bit for bit, rule in enumerate(rules)}
    return sum(bits[name] for name in set(rules_of_policy))


def passes(policy: str, failures: Column | None = None) -> Column:
    """Whether the failure bits, by default those of a ledger row, hold none of the policy's rules."""
    failures = F.col("failures") if failures is None else failures
    return failures.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``rule, n_failed, n_failed_alone``: what each rule of a policy rejects, and what it
    alone rejects (the documents that return if the rule is dropped).

    The ledger is first counted per combination of bits, of which there are at
    most two to the power of the number of rules.
    """
    names = POLICIES[policy]
    bits = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask((name,), rules)).cast("long").alias("bit"))
                     for name in names])
    sets = (rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask(names, rules))).alias("failed"))
            .agg(F.count("*").alias("n")))
    return (sets.select("failed", "n", F.inline(bits))
            .groupBy("rule")
            .agg(F.sum(F.expr("if(failed & bit <> 0, n, 0)")).alias("n_failed"),
                 F.sum(F.expr("if(failed = bit, n, 0)")).alias("n_failed_alone")))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and verdicts of all documents."""
    rows = ledger(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures")


def keep_good_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that fail no rule of the policy, with all their columns unchanged."""
    return docs.where(passes(policy, failure_bits(measurements(F.col("text")))))
