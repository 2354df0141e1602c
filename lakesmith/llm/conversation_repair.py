"""Repair the order of turns in conversations by the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Turns may be kept, deleted or given another
role, and empty turns may be inserted.  Of equally cheap repairs, that whose
edits spell the least string wins.

Rows are cut into frames of bounded size, so a conversation may span many tasks.
In a frame, costs between all states come from doubling min-plus products.  The
edits that lie on a cheapest path form a graph, in which an edit's letter leaves
each node one way; its nodes are ranked by their next 1, 2, 4, ... letters, and
the ranks decide between repairs of equal cost.  Pieces of a conversation that
several frames hold are put together from their costs and ranks alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.shared import landed

#: Rows of a frame, as a power of two.
FRAME_BITS = 13
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: What has been read of a conversation: nothing, a system turn, or lastly a user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a user or assistant turn leads, whichever of them the state allows.
FOLLOWS = np.array([USER, USER, ASSISTANT, USER])
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
#: First letters of roles, and the state that a kept turn leads to from each state; -1: not allowed.
INITIALS = "sua"
KEPT = np.array([[SYSTEM, -1, -1, -1], [USER, USER, -1, USER], [-1, -1, ASSISTANT, -1], [-1] * 4])
#: What is wrong with a turn; from DUPLICATE on it has to go.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
#: Edits by their letters, which are in the order that decides between equal costs.
EDITS = np.frombuffer(b"\0DIKR", np.uint8)
DELETE, INSERT, KEEP, REROLE = range(4)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
NEVER = 2 ** 40
#: What it costs to complete a conversation after each state.
CLOSING = np.array([0, 2 * INSERT_COST, INSERT_COST, 0])
#: Positions of audits that are read at once.
CHUNK = 1_000_000


def _edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """State after each edit, and its cost, by edit, kind of row (4 * first letter + fault) and state."""
    after = np.tile(np.arange(4), (4, 16, 1))
    cost = np.full((4, 16, 4), NEVER)
    fault = np.arange(16) % 4
    cost[DELETE] = DELETE_COST
    stays = fault < DUPLICATE
    extra = (TRUNCATED_COST * (fault == TRUNCATED))[:, None]
    kept = KEPT[np.arange(16) // 4]
    after[KEEP] = np.maximum(kept, 0)
    cost[KEEP] = np.where(stays[:, None] & (kept >= 0), extra, NEVER)
    after[REROLE] = FOLLOWS
    cost[REROLE] = np.where(stays[:, None], REROLE_COST + extra, NEVER)
    return after, cost


AFTER, COST = _edit_tables()
HERE = np.where(np.eye(4, dtype=bool), 0, NEVER)


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least costs over a first and then a second stretch (min-plus matrix products)."""
    return np.minimum((a[..., :, :, None] + b[..., None, :, :]).min(axis=-2), NEVER)


def _row_costs() -> np.ndarray:
    """Least cost from state to state over one row of each kind, with inserts before it."""
    insert = HERE.copy()
    insert[np.arange(4), FOLLOWS] = INSERT_COST
    row = np.full((16, 4, 4), NEVER)
    for edit in (DELETE, KEEP, REROLE):
        np.minimum.at(row, (np.arange(16)[:, None], np.arange(4), AFTER[edit]), COST[edit])
    return _then(_then(insert, insert), row)


ROW_COSTS = _row_costs()


def remaining_costs(kind: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each row, the least cost from each state before it to each state after row ``last``."""
    cost, every, reach = ROW_COSTS[kind], np.arange(len(kind)), 1
    while len(more := np.flatnonzero(every + reach <= last)):
        cost[more] = _then(cost[more], cost[more + reach])
        reach *= 2
    return cost


class LeastPaths:
    """The least of the cheapest edit strings from every node.

    A node is a row, the state before it and the state to end in; the last node
    is the end.  ``rank`` orders the nodes by their whole strings.
    """

    def __init__(self, kind: np.ndarray, last: np.ndarray):
        n, states = len(kind), np.arange(4)
        self.cost = cost = remaining_costs(kind, last)
        every = np.arange(n)
        inside = every < last
        follow = np.concatenate([cost, HERE[None]])[np.where(inside, every + 1, n)]
        self.end = 16 * n
        node = (every[:, None, None] * 4 + states[:, None]) * 4 + states
        found, step = np.zeros((n, 4, 4), np.int64), np.full((n, 4, 4), self.end)
        for edit in (REROLE, KEEP, INSERT, DELETE):
            if edit == INSERT:
                value, target = INSERT_COST + cost[:, FOLLOWS], node[:, FOLLOWS]
            else:
                after = AFTER[edit][kind]
                value = COST[edit][kind][:, :, None] + follow[every[:, None], after]
                target = np.where(inside[:, None, None], ((every[:, None] + 1) * 4 + after)[:, :, None] * 4 + states, self.end)
            cheapest = (value == cost) & (cost < NEVER)
            found[cheapest], step[cheapest] = edit + 1, target[cheapest]
        self.edit = np.append(found.ravel(), 0)
        self.steps = [np.append(step.ravel(), self.end)]
        rank = self.edit
        while (step := self.steps[-1]).min() < self.end:
            # Twice as many letters: first those ranked before, then those after them.
            rank = np.unique(rank * (rank.max() + 1) + rank[step], return_inverse=True)[1]
            self.steps.append(step[step])
        self.rank = rank[:-1].reshape(n, 4, 4)

    def audits(self, row: np.ndarray, before: np.ndarray, after: np.ndarray, rows: np.ndarray) -> list[str]:
        """The edit strings of the given nodes, each over as many rows as given."""
        out = np.empty(len(row), object)
        # A row takes at most two inserts and an edit.
        levels = np.minimum(np.ceil(np.log2(3 * rows)).astype(int), len(self.steps) - 1)
        for level in np.unique(levels).tolist():
            own = np.flatnonzero(levels == level)
            for part in np.array_split(own, 1 + (len(own) << level) // CHUNK):
                at = ((row[part] * 4 + before[part]) * 4 + after[part])[:, None]
                for step in reversed(self.steps[:level]):
                    at = np.stack([at, step[at]], axis=2).reshape(len(at), -1)
                out[part] = [line.tobytes().rstrip(b"\0").decode() for line in EDITS[self.edit[at]]]
        return out.tolist()


PIECES = ("conv string, place long, entry int, exit int, whole boolean, cost long, rank long, audit string, "
          "blank long, duplicate long, truncated long")


def frame_pieces(rows: pd.DataFrame) -> pd.DataFrame:
    """The cheapest edits of each conversation's rows in one frame.

    A conversation inside the frame has one row.  The first and the last may go on
    in another frame: they have a row per pair of states that they can begin and end in.
    """
    rows = rows.sort_values("place")
    conv, kind, place = (rows[c].to_numpy() for c in ("conv", "kind", "place"))
    new = np.ones(len(rows), bool)
    new[1:] = [a != b for a, b in zip(conv[1:], conv[:-1])]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(rows)))
    paths = LeastPaths(kind, np.repeat(first + size - 1, size))
    open_ = np.zeros(len(first), bool)
    open_[[0, -1]] = True
    inner = np.flatnonzero(~open_)
    total = paths.cost[first[inner], START] + CLOSING
    rank = np.where(total == total.min(axis=1)[:, None], paths.rank[first[inner], START], NEVER)
    pairs = np.argwhere(paths.cost[first[open_]] < NEVER)
    part = np.concatenate([inner, np.flatnonzero(open_)[pairs[:, 0]]])
    entry = np.concatenate([np.full(len(inner), START), pairs[:, 1]])
    exit_ = np.concatenate([rank.argmin(axis=1), pairs[:, 2]])
    at, fault = first[part], kind % 4
    counts = {name: np.add.reduceat(fault == value, first, dtype=np.int64)[part]
              for name, value in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
    return pd.DataFrame({"conv": conv[at], "place": place[at], "entry": entry, "exit": exit_, "whole": ~open_[part],
                         "cost": paths.cost[at, entry, exit_], "rank": paths.rank[at, entry, exit_],
                         "audit": paths.audits(at, entry, exit_, size[part]), **counts})


def chosen_pieces(rows: pd.DataFrame) -> pd.DataFrame:
    """``place, entry, exit``: the states in which the cheapest repair of a conversation passes from frame to frame."""
    places, piece = np.unique(rows["place"].to_numpy(), return_inverse=True)
    cost, rank = np.full((2, len(places), 4, 4), NEVER)
    at = piece, rows["entry"].to_numpy(), rows["exit"].to_numpy()
    cost[at], rank[at] = rows["cost"], rows["rank"]
    exits, rest = np.zeros((len(places), 4), int), CLOSING
    for i in reversed(range(len(places))):
        total = cost[i] + rest
        rest = total.min(axis=1)
        exits[i] = np.where(total == rest[:, None], rank[i], NEVER).argmin(axis=1)
    entry, found = START, []
    for place, after in zip(places.tolist(), exits.tolist()):
        found.append((place, entry, after[entry]))
        entry = after[entry]
    return pd.DataFrame(found, columns=["place", "entry", "exit"])


RESULT = ("conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


class Repair:
    """Reads a conversation's edits and turns in order, and holds no text."""

    def __init__(self, conv: str | None):
        self.conv, self.counts, self.audits, self.digest = conv, np.zeros(4, np.int64), [], hashlib.sha256()
        self.state, self.joint, self.initial, self.illegal = START, "", None, 0
        self.turns, self.least, self.turn = 0, None, None
        self.edits: Iterator[str] = iter(())

    def edit_by(self, audit: str, counts: list[int]) -> None:
        self.audits.append(audit)
        self.counts += counts
        self.edits = iter(audit)

    def read(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.turn:
            self.turns, self.turn = self.turns + 1, turn
            self.least = turn if self.least is None else self.least
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        while (edit := next(self.edits)) == "I":
            self._insert()
        if edit == "R":
            self.state = int(FOLLOWS[self.state])
            self._write(ROLE_OF[self.state], text)
        elif edit == "K":
            self.state = int(KEPT[INITIALS.index(role[0]), self.state])
            self._write(role, text)

    def _insert(self) -> None:
        self.state = int(FOLLOWS[self.state])
        self._write(ROLE_OF[self.state], "")

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{self.joint}{role}:{text}".encode())
        self.joint = "\n"

    def result(self) -> tuple:
        """Completes the conversation and reports on it."""
        cost, *faults = self.counts.tolist()
        while self.state not in (START, ASSISTANT):
            self._insert()
            self.audits.append("I")
            cost += INSERT_COST
        gaps = self.turn - self.least + 1 - self.turns if self.turns else 0
        return self.conv, gaps, *faults, self.illegal, cost, "".join(self.audits), self.digest.hexdigest()


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in RESULT.split(", ")])

    def written(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    now = None
    for batch in batches:
        done = []
        for conv, audit, counts, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now.conv != conv:
                if now is not None:
                    done.append(now.result())
                now = Repair(conv)
            if audit is None:
                now.read(turn, role, text)
            else:
                now.edit_by(audit, counts)
        yield written(done)
    if now is not None:
        yield written([now.result()])


def with_kinds(rows: DataFrame) -> DataFrame:
    """``place, conv, kind``: the first letter of each turn's role and the first fault that it has.

    A turn is blank without any character but white space, a duplicate if the
    conversation has the same role and text before, and truncated if its last
    character is no full stop, exclamation or question mark.
    """
    said = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = (F.when(said == "", BLANK).when(F.right(said, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED))
    initial = F.position(F.left("role", F.lit(1)), F.lit(INITIALS))
    initial = F.when((F.col("role") == "") | (initial == 0), len(INITIALS)).otherwise(initial - 1)
    turns = rows.select("place", "conv", initial.alias("initial"), fault.alias("fault"),
                        F.xxhash64("role", "text").alias("said"), F.hash("text", "role").alias("also"))
    first = turns.groupBy("conv", "said", "also").agg(F.min("place").alias("first")).select("first")
    fault = F.when((F.col("fault") != BLANK) & F.col("first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    return (turns.join(first, F.col("place") == F.col("first"), "left")
            .select("place", "conv", (F.col("initial") * 4 + fault).alias("kind")))


def repaired_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation with its faults, the cheapest edits and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that are no
    system-user, user-assistant or assistant-user pair.  ``audit`` holds a letter
    per edit (Delete, Insert, Keep, Rerole), and ``repaired_sha256`` digests the
    repaired ``role:text`` turns, one per line.

    Turns are taken by number, those without one first, and by role and text where
    numbers are equal.  Null roles and texts are empty, and rows without a conversation id
    make one conversation.  An empty table gives an empty result.
    """
    rows = turns.select(F.col(conv_col).cast("string").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = landed(rows.repartitionByRange("conv", "turn", "role", F.left("text", F.lit(16)))
                  .sortWithinPartitions("conv", "turn", "role", "text")
                  .withColumn("place", F.monotonically_increasing_id()), "turns-in-order")
    pieces = landed(with_kinds(rows).groupBy(F.shiftright("place", FRAME_BITS).alias("frame"))
                    .applyInPandas(frame_pieces, PIECES), "edited-pieces")
    ends = pieces.where("not whole")
    chosen = (ends.select("conv", "place", "entry", "exit", "cost", "rank").groupBy("conv")
              .applyInPandas(chosen_pieces, "place long, entry int, exit int"))
    edits = pieces.where("whole").union(ends.join(chosen, ["place", "entry", "exit"]).select(*pieces.columns))
    script = edits.select("conv", "place", "audit", F.array("cost", "blank", "duplicate", "truncated").alias("counts"))
    both = script.unionByName(rows, allowMissingColumns=True)
    return (both.repartition("conv").sortWithinPartitions("conv", "place", F.col("audit").isNull())
            .select("conv", "audit", "counts", "turn", "role", "text").mapInArrow(_repairs, RESULT)
            .withColumn("conv", F.col("conv").cast(turns.schema[conv_col].dataType)).withColumnRenamed("conv", conv_col))
