"""Connected components: of links within a task, and of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm.common import stored


def link_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a[i]`` and ``b[i]``; each item names its group's first item as its root."""
    a, b = roots[a], roots[b]
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        a, b = roots[a], roots[b]
    return roots


def _joined_in_tasks(links: DataFrame) -> DataFrame:
    """The same groups by fewer links: each task joins what its own links connect to the smallest node of that."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [np.stack([batch.column(c).to_numpy() for c in ("a", "b")]) for batch in batches]
        if pairs:
            nodes, ends = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
            ends = ends.reshape(2, -1)
            roots = link_roots(np.arange(len(nodes)), ends[0], ends[1])
            moved = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[roots[moved]])], names=["a", "b"])

    return links.mapInArrow(join, "a bigint, b bigint")


def smallest_reachable(nodes: DataFrame, links: DataFrame, node: str, value: str, folder: str) -> DataFrame:
    """Give each node the smallest ``value`` of all that its links reach, itself included.

    ``links``, a stored table, has node pairs ``a, b``. In each round tasks join the groups within their own links, and
    every node takes the smallest name that a task gave it, until no link joins two names. Names are hashes, so that
    no order of the nodes makes long chains. Both sides of each join come straight from a shuffle, so that adaptive
    execution can split the links of a node that has very many.
    """
    named = nodes.select(F.col(node).alias("node"), F.xxhash64(node).alias("label"), F.col(value).alias("value"))
    edges = _joined_in_tasks(links.select(*(F.xxhash64(c).alias(c) for c in ("a", "b"))))
    turn = 0
    while not edges.isEmpty():
        to = stored(edges.groupBy(F.col("a").alias("label")).agg(F.min("b").alias("to")), folder, f"to-{turn}")
        for side in ("a", "b"):
            edges = edges.join(to.withColumnRenamed("label", side), side, "left").withColumn(side, F.coalesce("to", side)).drop("to")
        edges = _joined_in_tasks(stored(edges.where("a != b").distinct(), folder, f"edges-{turn}"))
        named = named.join(to, "label", "left").withColumn("label", F.coalesce("to", "label")).drop("to")
        turn += 1
    if not turn:
        return nodes.select(node, value)
    named = stored(named, folder, "labels")
    least = stored(named.groupBy("label").agg(F.min("value").alias("least_value")), folder, "least")
    return stored(named.join(least, "label").select(F.col("node").alias(node), F.col("least_value").alias(value)), folder, "reached")
