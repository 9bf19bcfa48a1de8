"""Connected components of links between documents.

Links are joined within each partition first, where they need no shuffle, and then
across partitions with joins only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.session import cut_lineage


def joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node that links reach, but for the smallest of each component, with that smallest node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[: len(a)], at[len(a) :]
    least = np.arange(len(nodes))
    while True:
        apart = least[u] != least[v]
        if not apart.any():
            linked = np.flatnonzero(least != np.arange(len(nodes)))
            return nodes[linked], nodes[least[linked]]
        u, v = u[apart], v[apart]
        low, high = np.minimum(least[u], least[v]), np.maximum(least[u], least[v])
        np.minimum.at(least, high, low)
        while (least[least] != least).any():
            least = least[least]


def _join_partitions(links: DataFrame) -> DataFrame:
    """Links that join the same nodes as ``links`` do, at most one for each node and partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = b = np.empty(0, np.int64)
        for batch in batches:
            new = [batch.column(c).to_numpy() for c in (0, 1)]
            a, b = joined(np.concatenate([a, new[0]]), np.concatenate([b, new[1]]))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return links.select("a", "b").mapInArrow(run, "a long, b long")


def _by_node(links: DataFrame) -> DataFrame:
    """Join ``links`` where all smaller neighbours of a node meet; a node has one link at most from each partition before."""
    return cut_lineage(_join_partitions(links.repartition("a")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` but the smallest.

    ``links`` holds pairs ``a``, ``b`` in any order and number. In each step a node's
    larger neighbours are linked to its smallest one, then all smaller neighbours of a
    node to each other, so long chains shorten by half or more. Steps are few and have
    few shuffles, because links are small and each shuffle has its price in files.
    """
    edges = _by_node(_join_partitions(links.where("a IS NOT NULL AND b IS NOT NULL")))
    while True:
        around = edges.union(edges.select("b", "a"))
        smaller = F.max(F.when(F.col("b") < F.col("a"), F.col("b")))
        near = around.groupBy("a").agg(F.min("b").alias("least"), smaller.alias("smaller"), F.max("b").alias("largest"))
        near = cut_lineage(near)  # a join of two stored tables lets Spark split a node with very many neighbours
        if near.where("smaller IS NOT NULL AND (least < smaller OR largest > a)").isEmpty():
            return near.where("least < a").select(F.col("a").alias("node"), F.col("least").alias("component"))
        least = near.select("a", F.least("a", "least").alias("least"))
        edges = _by_node(around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
