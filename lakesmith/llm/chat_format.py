"""Format conversations as training text with a loss mask.

A template declares the marks around a turn, which roles are trained on, and
which role may follow which.  The order of roles is checked by a finite-state
machine whose state is the role that spoke last.  The result is a list of text
segments, each with a flag that says whether the model learns to write it.
Marks that occur inside a role or text are escaped, so formatted text can be
read back exactly.  Everything here is column expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written and ordered.

    ``follows`` maps the last role (empty at the start) to the roles that may
    come next; a conversation may end after a role in ``last``.  ``reserved``
    are strings besides the template's own marks that must not appear in texts.
    No mark may contain another one or begin within another one's end.
    """
    open: str = "<|turn|>"
    says: str = "<|says|>"
    close: str = "<|end|>"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user", "tool"), "tool": ("assistant",)})
    last: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def _marks(self, backslash: str) -> str:
        """Matches ``backslash`` behind the first character of a mark that may hold more of them."""
        rests = defaultdict(list)
        for mark in (self.open, self.says, self.close, *self.reserved):
            rests[mark[0]].append(re.escape(mark[1:]))
        return "|".join(rf"(?<={re.escape(first)}){backslash}(?=\\*(?:{'|'.join(rest)}))"
                        for first, rest in rests.items())

    def escaped(self, text: Column) -> Column:
        """Put one more backslash into every mark in a text."""
        return F.regexp_replace(text, F.lit(self._marks("")), F.lit(r"\\"))

    def unescaped(self, text: Column) -> Column:
        """Take one backslash out of every mark that holds one."""
        return F.regexp_replace(text, F.lit(self._marks(r"\\")), F.lit(""))


def format_conversations(turns: DataFrame, template: Template = Template(), conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv, n_turns, segments, in_order``: one row per conversation.

    ``segments`` is an array of ``text, loss``; joined, their texts are the
    formatted conversation.  ``in_order`` is false where a role may not follow
    the one before it or end the conversation; such conversations are formatted
    too.  Null roles and texts are empty.  Turns with equal numbers, and
    repeated rows, are all kept and ordered by role and text; null numbers come
    first, and null conversations are one.  An empty table gives an empty result.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    moves = F.array(*[F.lit(f"{before}\n{role}") for before, roles in template.follows.items() for role in roles])
    checked = rows.select(
        "conv", "role", "text", F.row_number().over(order).alias("place"),
        F.array_contains(moves, F.concat(F.lag("role", 1, "").over(order), F.lit("\n"), "role")).alias("allowed"),
        F.lead("role").over(order).isNull().alias("ends"))
    header = F.concat(F.lit(template.open), template.escaped(F.col("role")), F.lit(template.says))
    parts = F.array(_segment(header, F.lit(False)),
                    _segment(template.escaped(F.col("text")), F.col("role").isin(*template.trained)),
                    _segment(F.lit(template.close), F.lit(False)))
    allowed = F.col("allowed") & (~F.col("ends") | F.col("role").isin(*template.last))
    return (checked.select("conv", "place", parts.alias("parts"), allowed.alias("allowed"))
            .groupBy("conv")
            .agg(F.count("*").alias("n_turns"),
                 F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("place", "parts"))),
                                       lambda t: t.parts)).alias("segments"),
                 F.bool_and("allowed").alias("in_order"))
            .withColumnRenamed("conv", conv_col))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def formatted(segments: Column) -> Column:
    """The conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The ``role, text`` turns of a formatted conversation, as they were before formatting."""
    ended = F.split(text, re.escape(template.close))
    halves = F.transform(F.slice(ended, 1, F.size(ended) - 1), lambda t: F.split(t, re.escape(template.says)))
    return F.transform(halves, lambda t: F.struct(
        template.unescaped(F.substring(t[0], len(template.open) + 1, 2 ** 31 - 1)).alias("role"),
        template.unescaped(t[1]).alias("text")))


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, as it was before formatting."""
    learned = F.transform(F.filter(segments, lambda s: s.loss), lambda s: template.unescaped(s.text))
    return F.array_join(learned, "")


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations, read them back and digest what was read, one row each."""
    rows = format_conversations(turns, template).withColumn("formatted", formatted(F.col("segments")))
    said = F.transform(read_turns(F.col("formatted"), template),
                       lambda t: reduce(F.concat, [t.role, F.lit("\n"), t.text, F.lit("\n")]))
    learned = learned_text(F.col("segments"), template)
    return (rows.select("conv_id", "formatted", "in_order", said.alias("said"), learned.alias("learned"))
            .select("conv_id", F.size("said").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars"), "in_order"))
