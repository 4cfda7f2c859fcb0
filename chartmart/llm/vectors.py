"""Vectors in tasks: reading them into matrices, and merging lists of best hits as a tree."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Partial lists that one merge takes.
FAN_IN = 16
#: Queries whose partial lists meet in one merge, on average.
MERGED_QUERIES = 4096
#: A small table is dealt to all task slots in shards of this size at least.
LEAST_SHARD = 250


def usable(vectors: DataFrame, key: str, vector: str, is_query: Column) -> DataFrame:
    """Rows that take part, as ``id, is_query, vector``.

    Left out: a null id or vector, and one with a null, infinite or undefined component.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite).select(
        F.col(key).cast("bigint").alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.col(vector).cast("array<double>").alias("vector"))


def search_shards(rows: DataFrame, shard_rows: int, query_rows: int, search: Callable, count: int, score: str) -> DataFrame:
    """Run ``search(queries, candidates)`` for each block of queries and each shard of all rows, and merge the lists.

    ``search`` gets two tables ``id, vector`` and returns scores and ids, a row of hits for each query. Small tables
    still give every task slot a shard.
    """
    spark = rows.sparkSession
    total, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    slots = min(int(spark.conf.get("spark.sql.shuffle.partitions")), total // LEAST_SHARD)
    shards, blocks = max(-(-total // shard_rows), slots, 1), max(-(-queries // query_rows), 1)
    own = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    candidates = rows.select(own.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "vector")
    asked = rows.where("is_query").dropDuplicates(["id"]).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("part"), block.alias("block"),
        F.col("id").alias("id"), F.col("vector").alias("vector"))  # new columns: a cogroup mixes up shared ones

    def run(key: tuple[pa.Scalar, ...], queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)]
        if len(queries) and len(candidates):
            scores, ids = search(queries, candidates)
            real = ids >= 0
            found = [ids[real]], [scores[real]], [real.sum(axis=1)]
        ends = pa.array(np.append(0, np.cumsum(np.concatenate(found[2]))), pa.int32())
        kind = pa.int64() if score == "bigint" else pa.float64()
        return pa.table({"query": queries.column("id") if len(found[2][0]) else pa.array([], pa.int64()),
                         "part": pa.array([key[0].as_py()] * len(found[2][0]), pa.int32()),
                         "ids": pa.ListArray.from_arrays(ends, pa.array(found[0][0])),
                         "scores": pa.ListArray.from_arrays(ends, pa.array(found[1][0]).cast(kind))})

    lists = asked.groupBy("part", "block").cogroup(candidates.groupBy("part", "block")).applyInArrow(
        run, f"query bigint, part int, ids array<bigint>, scores array<{score}>")
    return merge_lists(lists, count, shards, score, queries)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row for each vector. Vectors of one table must have one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(column) and len(flat) != len(column) * len(column[0]):
        raise ValueError("vectors differ in length")
    return flat.reshape(len(column), -1)


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores of each row and their ids, best first, ties to the smaller id.

    A partial selection finds the last score that counts; all of its ties are looked at.
    """
    if scores.shape[1] > 4 * count:
        edge = np.partition(scores, scores.shape[1] - count, axis=1)[:, -count][:, None]
        width = int((scores >= edge).sum(axis=1).max())
        if width <= scores.shape[1] // 2:
            chosen = np.argsort(scores < edge, axis=1, kind="stable")[:, :width]
            scores, ids = np.take_along_axis(scores, chosen, 1), np.take_along_axis(np.broadcast_to(ids, scores.shape), chosen, 1)
    ids = np.broadcast_to(ids, scores.shape)
    order = np.lexsort([ids, -scores], axis=1)[:, :count]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def merge_lists(partial: DataFrame, count: int, parts: int, score: str, queries: int) -> DataFrame:
    """Merge lists ``query, part, ids, scores`` of numbered parts, some parts at a time, until each query has one."""

    def merge(table: pa.Table) -> pa.Table:
        query = np.repeat(table.column("query").to_numpy(), pa.compute.list_value_length(table.column("ids")).to_numpy())
        ids, scores = (pa.compute.list_flatten(table.column(c)).to_numpy() for c in ("ids", "scores"))
        order = np.lexsort([ids, -scores, query])
        query, ids, scores = query[order], ids[order], scores[order]
        found, starts = np.unique(query, return_index=True)
        kept = np.arange(len(query)) - starts[np.searchsorted(found, query)] < count
        bounds = pa.array(np.append(0, np.cumsum(np.bincount(np.searchsorted(found, query[kept]), minlength=len(found)))), pa.int32())
        return pa.table({"query": found, "part": pa.array([table.column("part")[0].as_py() // FAN_IN] * len(found), pa.int32()),
                         "ids": pa.ListArray.from_arrays(bounds, pa.array(ids[kept])),
                         "scores": pa.ListArray.from_arrays(bounds, pa.array(scores[kept]))})

    groups = -(-queries // MERGED_QUERIES) or 1
    while parts > 1:
        partial = partial.groupBy(F.floor(F.col("part") / FAN_IN), F.pmod(F.xxhash64("query"), F.lit(groups))).applyInArrow(
            merge, f"query bigint, part int, ids array<bigint>, scores array<{score}>")
        parts = -(-parts // FAN_IN)
    return partial


def ranked(lists: DataFrame, key: str) -> DataFrame:
    """A row for each hit: ``query_id, rank, key, score``."""
    return lists.select("query", F.posexplode(F.arrays_zip("ids", "scores")).alias("place", "hit")).select(
        F.col("query").alias("query_id"), (F.col("place") + 1).alias("rank"), F.col("hit.ids").alias(key), F.col("hit.scores").alias("score"))
