"""Hard negatives against a plain comparison of all rows."""

import math
import random

import numpy as np
import pytest

from lakesmith.llm import hard_negatives as mining

VECTORS = "vec_id long, embedding array<float>, label int, score string, id int, goal string"


def plain_negatives(rows, every):
    whole = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            own = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            whole[i] = min(whole.get(i, own), own)
    found = set()
    for anchor in (i for i in whole if i % every == 0):
        label, vector = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, (own, other) in whole.items())
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            near = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("slice_bytes", [mining.SLICE_BYTES, 200])
def test_negatives_match_a_plain_comparison(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(mining, "SLICE_BYTES", slice_bytes)
    pick = random.Random(3)
    rows = [(i, [round(pick.uniform(-0.2, 1), 1) for _ in range(6)], pick.randrange(4), "s", 1, "g") for i in range(150)]
    rows += [(200 + i, rows[i % 3][1], i % 3, "s", 1, "g") for i in range(30)] + rows[:5]
    rows += [(300, None, 1, None, None, None), (301, [1.0, None], 1, None, None, None), (302, [float("nan")] * 6, 1, "", 0, ""),
             (310, [1.0] * 6, None, "", 0, ""), (None, [1.0] * 6, 1, "", 0, ""), (320, [float("inf")] * 6, 1, "", 0, ""),
             (330, [0.9, 0.9], 1, "", 0, ""), (340, [], 1, "", 0, ""), (5, [0.1] * 6, 0, "", 0, "")]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(5)
    found = [tuple(r) for r in mining.hard_negatives(vectors, lambda i: i % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == plain_negatives(rows, 10)
    assert mining.hard_negatives(vectors.where("false"), lambda i: i % 10 == 0).count() == 0


@pytest.mark.parametrize("largest", [1, 300, 2 ** 20, 2 ** 27])
def test_residue_products_are_exact(largest):
    pick = np.random.default_rng(largest)
    a, b = pick.integers(-largest, largest + 1, (2, 40, 300))
    a[0], b[0], b[1] = largest, largest, -largest
    products = mining.ResidueProducts(300 * largest ** 2)
    assert (products.product(products.residues(a), products.residues(b)) == a @ b.T).all()
