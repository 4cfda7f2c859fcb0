"""Best-fit packing of tokenized documents into sequences of a fixed length, by a tree of merges."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm.common import slices, stored
from chartmart.llm.vocabulary import byte_level_encoder

PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, bin bigint, place bigint, "
          "fill int, open boolean, leaf int")
BINS = "leaf int, fill int, open boolean, parts array<struct<bin:bigint,base:bigint>>"
#: Tasks whose unfilled bins meet in one task of the next round.
FAN_IN = 16


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the place in it of each item, and how full each bin is."""
    bins, places = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    fills: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has room r
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(fills)
            fills.append(0)
        bins[item], places[item] = chosen, fills[chosen]
        fills[chosen] += size
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, places, np.array(fills, np.int64)


def open_bins(fills: np.ndarray, capacity: int) -> np.ndarray:
    """The bins worth passing on: the emptiest ones, one more than tasks that meet.

    After best fit at most one bin is half full or less, and only such bins can join one from another task. So
    no task can ask another for more partners than there are tasks, and the emptiest take any item that fits.
    """
    chosen = np.zeros(len(fills), bool)
    emptiest = np.argsort(fills, kind="stable")[: FAN_IN + 1]
    chosen[emptiest] = fills[emptiest] < capacity
    return chosen


def pack(docs: DataFrame, vocabulary: str, folder: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Pack documents, each with ``end_id`` behind its ids, into sequences of at most ``capacity`` ids.

    Only longer documents are cut, into full pieces behind a first one that takes the rest. Each partition packs
    its pieces by best fit; its nearly full bins are final, and the others go through rounds that merge them as
    items. Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Null and empty
    texts have the end id alone; repeated rows and null keys are packed like any other row.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        leaf, encode = TaskContext.get().partitionId(), byte_level_encoder(vocabulary)
        keys, rows = [], []
        for batch in slices(batches, "text"):
            for row, ids in enumerate(encode(batch.column("text").to_pylist())):
                data = np.append(ids, end_id).astype("<u4").tobytes()
                n = len(data) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(len(keys) + row, i, a, b - a, zlib.crc32(data[4 * a : 4 * b]))
                         for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
            keys += batch.column("key").to_pylist()
        if not rows:
            return
        table = np.array(rows, np.int64)
        bins, places, fills = best_fit(table[:, 3], capacity)
        passed = open_bins(fills, capacity)
        for at in range(0, len(rows), 10_000):
            part, own = table[at : at + 10_000], bins[at : at + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i in part[:, 0].tolist()], pa.int64()), pa.array(part[:, 1], pa.int32()),
                 pa.array(part[:, 2]), pa.array(part[:, 3]), pa.array(part[:, 4]), pa.array((leaf << 36) + own),
                 pa.array(places[at : at + 10_000]), pa.array(fills[own], pa.int32()), pa.array(passed[own]),
                 pa.array([leaf] * len(part), pa.int32())],
                names=[column.split()[0] for column in PIECES.split(", ")])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["fill", "leaf"], kind="stable").reset_index(drop=True)
        bins, places, fills = best_fit(group["fill"].to_numpy(), capacity)
        parts: list[list[dict]] = [[] for _ in fills]
        for own, into, place in zip(group["parts"], bins.tolist(), places.tolist(), strict=True):
            parts[into] += [{"bin": p["bin"], "base": p["base"] + place} for p in own]
        return pd.DataFrame({"leaf": group["leaf"].iloc[0] // FAN_IN, "fill": fills.astype("int32"),
                             "open": open_bins(fills, capacity), "parts": parts})

    pieces = stored(docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
                    .mapInArrow(pack_partition, PIECES), folder, "pieces")
    waiting = pieces.where("open").groupBy("bin").agg(F.first("leaf").alias("leaf"), F.first("fill").alias("fill")).select(
        "leaf", "fill", F.lit(True).alias("open"), F.array(F.struct("bin", F.lit(0).cast("bigint").alias("base"))).alias("parts"))
    leaves = (pieces.agg(F.max("leaf")).first()[0] or 0) + 1
    moved = []
    level = 0
    while leaves > 1:
        merged = stored(waiting.groupBy(F.floor(F.col("leaf") / FAN_IN)).applyInPandas(merge, BINS), folder, f"round-{level}")
        leaves, level = -(-leaves // FAN_IN), level + 1
        waiting = merged.where("open")
        moved.append(merged if leaves == 1 else merged.where("not open"))
    result = pieces.withColumn("sequence_id", F.col("bin")).withColumn("offset", F.col("place"))
    if moved:
        final = moved[0]
        for more in moved[1:]:
            final = final.unionAll(more)
        bases = final.select(F.col("parts")[0]["bin"].alias("into"), F.explode("parts").alias("part")).select(
            F.col("part.bin").alias("bin"), "into", F.col("part.base").alias("base"))
        result = (pieces.join(bases, "bin", "left").withColumn("sequence_id", F.coalesce("into", "bin"))
                  .withColumn("offset", F.col("place") + F.coalesce("base", F.lit(0))))
    return result.select(F.col("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
