"""Near-duplicate documents against a comparison of all pairs, on made-up texts."""

import itertools
import random
import re

import numpy as np
import pytest

from lakesmith.llm import minhash_groups
from lakesmith.llm.minhash_groups import similar_documents

DOCS = "doc_id long, text string, node string, size string, list int"


def prose(seed, n):
    pick = random.Random(seed)
    return [pick.choice("abcdefgh") + pick.choice("aeiou") + pick.choice("klmnrst") for _ in range(n)]


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_components(rows):
    sets = [plain_set(text) for _, text, *_ in rows]
    least = list(range(len(rows)))
    pairs = [(i, j) for i, j in itertools.combinations(range(len(rows)), 2)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    while any(least[i] != least[j] for i, j in pairs):
        for i, j in pairs:
            least[i] = least[j] = min(least[i], least[j])
    return [(row[0], len(s), rows[at][0], row[0] == rows[at][0]) for row, s, at in zip(rows, sets, least)]


def edited(words, seed, changes):
    pick, words = random.Random(seed), list(words)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"w{pick.randrange(10 ** 6)}"
    return " ".join(words)


TEXTS = [None, "", " \n\t", "a", "A", "one two", "One\ttwo ", "one two three", "x" * 50_000, "é ß ü É", "No\x0bbreak here"]
#: Copies with more and more changes, around the similarity that links them.
TEXTS += [edited(prose(f, 160), i, i % 9) for f in range(6) for i in range(20)]
#: Different texts with one passage in common.
TEXTS += [" ".join(prose(100 + i, 30) + prose(7, 60) + prose(200 + i, 40)) for i in range(60)]
TEXTS += [" ".join(prose(8, 9000)), edited(prose(8, 9000), 1, 200)]


@pytest.mark.parametrize("few", [False, True])
def test_components_match_all_pairs(spark, monkeypatch, few):
    if few:
        # Long lists and large groups, as very large tables have them.
        for name, value in {"LONG_LIST": 5, "BLOCK_SKETCHES": 4, "BLOCK_SHINGLES": 700, "CALL_SHINGLES": 3000}.items():
            monkeypatch.setattr(minhash_groups, name, value)
    rows = [(i, text, "n", "s", 1) for i, text in enumerate(TEXTS)]
    found = similar_documents(spark.createDataFrame(rows, DOCS).repartition(4)).collect()
    assert sorted(map(tuple, found)) == plain_components(rows)


def test_alike_sketches_of_common_values_meet(spark, monkeypatch):
    """Two sketches meet in a list although many share each of their values and every sixth one differs."""
    monkeypatch.setattr(minhash_groups, "LONG_LIST", 3)
    pick = random.Random(5)
    sketches = [[3 * at + pick.randrange(3) for at in range(minhash_groups.RETAINED)] for _ in range(3000)]
    sketches.append([3 * (v // 3) + (v + (at % 6 == 5)) % 3 for at, v in enumerate(sketches[0])])
    texts = spark.createDataFrame(list(enumerate(sketches)), "node long, values array<long>")
    lists = minhash_groups.shared_lists(texts).where("node in (0, 3000)").groupBy("list").count()
    assert lists.where("count = 2").count() > 0


def test_large_groups_are_compared_like_pairs():
    pick = np.random.default_rng(3)
    base = pick.integers(0, 2 ** 63, 400, np.uint64)
    sets = [np.unique(np.concatenate([base[pick.random(400) > pick.choice([0.02, 0.07, 0.12])],
                                      pick.integers(0, 2 ** 63, pick.integers(0, 40), np.uint64)])) for _ in range(150)]
    sets += [base[:5], base[:5], base[:6], np.concatenate([s[:30] for s in sets])[:70]]
    sets = [np.unique(s) for s in sets]
    sketches = np.full((len(sets), minhash_groups.RETAINED), minhash_groups.FULL)
    for row, values in zip(sketches, sets):
        row[:len(values)] = values[:minhash_groups.RETAINED]
    rows = np.arange(len(sets))
    a, b = (x.ravel() for x in np.meshgrid(rows, rows, indexing="ij"))
    other = a != b
    for alike, all_alike in (minhash_groups.exact(sets), minhash_groups.estimates(sketches, np.array([*map(len, sets)]))):
        pairs = alike(a[other], b[other])
        assert pairs.any() and not pairs.all()
        assert (all_alike(rows).ravel()[other] == pairs).all()


def test_odd_rows(spark):
    text = " ".join(prose(1, 40))
    rows = [(3, text), (3, text), (None, text), (3, "other words of the same document"), (5, "Other words of the same document"), (None, None)]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], DOCS)
    found = sorted(map(tuple, similar_documents(docs).collect()), key=str)
    assert found == sorted([(3, 38, 3, True), (3, 38, 3, True), (None, 38, 3, False), (3, 4, 3, True), (5, 4, 3, False),
                            (None, 0, None, True)], key=str)
    assert similar_documents(docs.where("false")).count() == 0
