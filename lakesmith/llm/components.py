"""Connected components of a graph held as an edge table.

Every round replaces the edges of a node by edges to its smallest neighbour,
first for the larger neighbours, then for the smaller ones, until each
component is a star around its smallest node.  Between rounds each task joins
the edges that it reads by union-find, which saves rounds.  Minima are
pre-aggregated, so a node with very many edges is no single task, and each
round is written to the shared work folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.shared import landed

#: Edges that a task joins at once.
CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that has an edge to another one.

    Nodes are longs, and ``component`` is the smallest node of the component.
    Edges may repeat, run either way or loop; edges with a null end are ignored.
    Nodes without an edge are absent, so an empty edge table gives an empty result.
    """
    pairs = edges.select(F.col(left).alias("node"), F.col(right).alias("component")).where("node <> component")
    pairs, state = _joined(pairs)
    while state[0]:
        before = state
        pairs, state = _joined(landed(_small_star(_large_star(pairs)), "component-stars"))
        if state == before:
            break
    return pairs.union(pairs.select("component", "component").distinct())


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the edges ``a, b`` with the smallest node that each is connected to, if another one."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((above := root[root]) != root).any():
            root = above
    child = root != np.arange(len(nodes))
    return nodes[child], nodes[root[child]]


def _joined(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges after each task has joined those it reads, and a digest of them."""
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.to_numpy(np.int64))
            size += len(batch)
            if size >= CHUNK_EDGES:
                yield joined(held)
                held, size = [], 0
        if held:
            yield joined(held)

    def joined(held: list[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("node", "component"), stars(*np.concatenate(held).T))))

    pairs = landed(pairs.mapInPandas(join, "node long, component long"), "components")
    row = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component")),
                    F.sum(F.shiftright(F.xxhash64("component", "node"), 24))).first()
    return pairs, tuple(row)


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node around it."""
    both = pairs.union(pairs.select("component", "node"))
    least = both.groupBy("node").agg(F.min("component").alias("least"))
    return (both.join(least, "node").where("component > node")
            .select(F.col("component").alias("node"), F.least("node", "least").alias("component")))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link the smaller neighbours of a node, and the node, to the smallest of them."""
    least = pairs.groupBy("node").agg(F.min("component").alias("least"))
    return (pairs.join(least, "node").where("component <> least")
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
            .union(least).distinct())
