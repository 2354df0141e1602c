"""Repaired conversations against a search over all edit strings, on made-up turns."""

import hashlib
import heapq
import random
import re

import pytest

from lakesmith.llm import conversation_repair
from lakesmith.llm.conversation_repair import repaired_conversations

TURNS = "conv_id long, turn long, role string, text string, place string, kind int"


def plain_repair(turns):
    """The least of the cheapest edit strings, by a search that tries every edit in turn."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    faults, seen = [], set()
    for _, role, text in turns:
        said = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen
                      else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, out = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        # What follows depends on the last role only.
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", i, roles + role[0], (*out, f"{role}:")))
        if i < len(turns):
            _, own, text = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, out))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, roles + (own[:1] or "-"), (*out, f"{own}:{text}")))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, roles + role[0], (*out, f"{role}:{text}")))
        heap = [h for h in heap if re.fullmatch("(s?(ua)*u?)?", h[3])]
        heapq.heapify(heap)
    numbers = [t for t, _, _ in turns if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up(seed, n):
    pick = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "Why?", "so", "and then", "", " \n", "Fine. ", "é."]
    return [(i if pick.random() < 0.9 else None, pick.choice(roles), pick.choice(texts) + (f" {i}." if i % 3 else ""))
            for i in range(n) if pick.random() < 0.8]


@pytest.mark.parametrize("frame_bits", [13, 2])
def test_repairs_match_a_search_over_all_edits(spark, monkeypatch, frame_bits):
    monkeypatch.setattr(conversation_repair, "FRAME_BITS", frame_bits)
    talks = {seed: made_up(seed, seed % 14) for seed in range(120)}
    talks[200] = [(0, "system", "Hi.")]
    talks[201] = [(None, "user", "a."), (None, "user", "a."), (7, "assistant", "b."), (7, "assistant", "b.")]
    talks = {conv: turns for conv, turns in talks.items() if turns}
    rows = spark.createDataFrame([(c, *t, "p", 1) for c, turns in talks.items() for t in turns], TURNS)
    found = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(rows.repartition(3)).collect()}
    assert found == {conv: plain_repair(turns) for conv, turns in talks.items()}


def test_odd_rows(spark):
    assert repaired_conversations(spark.createDataFrame([], TURNS)).count() == 0
    rows = spark.createDataFrame([(None, None, None, None, None, None), (None, 1, "user", "Hi.", None, None)], TURNS)
    (found,) = repaired_conversations(rows).collect()
    assert tuple(found)[:8] == (None, 0, 1, 0, 0, 1, 4, "DD")
    long = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(20_000)], TURNS.rsplit(",", 2)[0])
    (found,) = repaired_conversations(long).collect()
    assert (found.cost, found.audit) == (0, "K" * 20_000)
