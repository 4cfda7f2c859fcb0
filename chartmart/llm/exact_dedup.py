"""Groups documents of equal text and says which one of each group stays.

Each task first gathers the copies among its own documents, in an index of live digests. Only one row for each group
of a task, without its members, is then sent to where all rows of its digest meet. So a text with very many copies
brings no more rows there than there are tasks, and the answers return to each task's groups by number.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm.common import stored
from chartmart.llm.cuckoo import DigestIndex

#: Documents that a task holds before it hands groups on, and digests that one task indexes in the end.
HELD = 1_000_000
SHARD = 2_000_000
#: Stands for a null id, which any other one is larger than.
NO_ID = -(2**63)
GATHERED = "part int, number bigint, digest binary, members bigint, largest bigint, ids array<bigint>"


def equal_texts(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its group: ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal if they are the same after A to Z are put in lower case; null counts as empty. The row with the
    largest id stays, a null id being the smallest; of rows that share text and id one stays. ``digest`` is the
    SHA-256 of the lower-cased text; texts of equal digests count as equal. Other columns are dropped.
    """
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(NO_ID)).alias("id"), F.unhex(F.sha2(lower, 256)).alias("digest"))
    groups = stored(rows.mapInArrow(_gather, GATHERED), folder, "gathered")
    shards = max(groups.count() // SHARD, groups.sparkSession.sparkContext.defaultParallelism)
    sent = groups.select("part", "number", "digest", "members", "largest").repartition(shards, "digest")
    answers = stored(sent.mapInArrow(_merge, "part int, number bigint, size bigint, keep bigint, holds boolean"), folder, "merged")
    member = groups.select("part", "number", "digest", F.posexplode("ids").alias("place", "id"))
    return member.join(answers, ["part", "number"]).select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), F.nullif("keep", F.lit(NO_ID)).alias("keep_id"),
        F.col("size").alias("group_size"), (F.col("holds") & (F.col("place") == 0)).alias("kept"), "digest")


def _digests(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def _entries(index: DigestIndex, digests: np.ndarray) -> np.ndarray:
    """The entry of each digest; new ones are added."""
    _, first, same = np.unique(digests.view("V32").ravel(), return_index=True, return_inverse=True)
    entries = index.find(digests[first])
    new = entries < 0
    entries[new] = index.add(digests[first[new]])
    return entries[same]


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal texts among a task's documents, members by descending id.

    When it holds many documents, it hands on texts seen once and takes them out of the index, so that it can go on
    gathering those with copies; if these alone are too many, it hands on all.
    """
    from pyspark import TaskContext

    part, index, ids, entries, held, number = TaskContext.get().partitionId(), DigestIndex(), [], [], 0, 0
    for batch in batches:
        if not len(batch):
            continue
        ids.append(batch.column("id").to_numpy())
        entries.append(_entries(index, _digests(batch.column("digest"))))
        held += len(batch)
        if held >= HELD:
            every, own = np.concatenate(entries), np.concatenate(ids)
            single = np.bincount(every)[every] == 1
            if single.sum() < held // 2:
                single[:] = True
            yield from _groups(part, number, index, own[single], every[single])
            index.remove(np.unique(every[single]))
            number += int(single.sum())
            ids, entries, held = [own[~single]], [every[~single]], int((~single).sum())
            if index.used > 4 * HELD:
                index, entries[0] = index.compacted(entries[0])
    if held:
        yield from _groups(part, number, index, np.concatenate(ids), np.concatenate(entries))


def _groups(part: int, number: int, index: DigestIndex, ids: np.ndarray, entries: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.lexsort((-1 - ids, entries))  # descending, and without overflow
    ids, entries = ids[order], entries[order]
    starts = np.flatnonzero(np.diff(entries, prepend=-1))
    ends = np.append(starts[1:], len(ids))
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), pa.array(ids))
    digests = pa.array([digest.tobytes() for digest in index.digests[entries[starts]]], pa.binary())
    yield pa.RecordBatch.from_arrays(
        [pa.array([part] * len(starts), pa.int32()), pa.array(np.arange(number, number + len(starts))), digests,
         pa.array(ends - starts), pa.array(ids[starts]), lists],
        names=["part", "number", "digest", "members", "largest", "ids"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer each task's group with the size of the whole group, the id that stays and whether it holds that one."""
    index, entries, columns = DigestIndex(), [], []
    for batch in batches:
        if len(batch):
            entries.append(_entries(index, _digests(batch.column("digest"))))
            columns.append([batch.column(c).to_numpy() for c in ("part", "number", "members", "largest")])
    if not entries:
        return
    entry = np.concatenate(entries)
    part, number, members, largest = (np.concatenate(column) for column in zip(*columns, strict=True))
    size, keep = np.zeros(index.used, np.int64), np.full(index.used, NO_ID)
    np.add.at(size, entry, members)
    np.maximum.at(keep, entry, largest)
    order = np.lexsort((number, part, -1 - largest, entry))
    holds = np.zeros(len(entry), bool)
    holds[order[np.flatnonzero(np.diff(entry[order], prepend=-1))]] = True
    yield pa.RecordBatch.from_arrays(
        [pa.array(part), pa.array(number), pa.array(size[entry]), pa.array(keep[entry]), pa.array(holds)],
        names=["part", "number", "size", "keep", "holds"])
