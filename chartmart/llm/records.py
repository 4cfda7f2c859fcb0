"""Token sequences in length-delimited record files, with an offset index for reads in any order.

A record is an 8-byte length, its masked CRC-32C, the payload and its masked CRC-32C, all little-endian: the
layout that record readers of training frameworks take. A payload is the number of ids in 4 bytes, then the ids, in
2 bytes each if they all fit, else in 4: its length tells which, so a file can be read without its index.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmart.llm.checksums import frames, payloads
from chartmart.llm.common import LAST_ID, slices, stored
from chartmart.llm.vocabulary import ranked_encoder
from chartmart.sources.files import file_system

INDEX = "doc_id bigint, file string, part int, offset bigint, size int, first bigint, n_tokens bigint"
READ_AT_ONCE = 8_000_000


def write_records(docs: DataFrame, vocabulary: str, end_id: int, folder: str, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Write every document as one record, in ascending order of its key over all files, and return the index.

    The index, kept in ``folder`` too, has the file, offset and size of each record, its number of ids and how
    many ids its file has before it. Each document ends with ``end_id``, so null and empty texts have that one
    id; rows with a null key come last; repeated rows get a record each. A task that is run again writes a new
    file; the index names those of finished tasks only.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encode = TaskContext.get().partitionId(), ranked_encoder(vocabulary)
        name = f"part-{part:05d}-{uuid.uuid4().hex[:12]}.records"
        system, path = file_system(folder)
        system.create_dir(path)
        offset = first = 0
        last = np.array([end_id], "<u4").tobytes()
        with system.open_output_stream(f"{path}/{name}") as out:
            for batch in slices(batches, "text"):
                ids = [np.frombuffer(x + last, "<u4") for x in encode(batch.column("text").to_pylist())]
                wide = any(x.max() > 65535 for x in ids)
                framed = frames([len(x).to_bytes(4, "little") + x.astype("<u4" if wide else "<u2").tobytes() for x in ids])
                out.write(b"".join(framed))
                sizes, counts = np.array([*map(len, framed)]), np.array([*map(len, ids)])
                n, ends, firsts = len(batch), offset + np.cumsum(sizes), first + np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array([name] * n), pa.array([part] * n, pa.int32()),
                     pa.array(ends - sizes), pa.array(sizes, pa.int32()),
                     pa.array(firsts - counts), pa.array(counts)],
                    names=["doc_id", "file", "part", "offset", "size", "first", "n_tokens"])
                offset, first = int(ends[-1]), int(firsts[-1])

    order = F.coalesce(F.col("key"), F.lit(LAST_ID))
    ordered = (docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
               .repartitionByRange(order).sortWithinPartitions(order))
    return stored(ordered.mapInArrow(write, INDEX), folder, "index")


def record_ids(payload: bytes) -> np.ndarray:
    """The ids of a record's payload."""
    count = int.from_bytes(payload[:4], "little")
    return np.frombuffer(payload, f"<u{(len(payload) - 4) // max(count, 1) or 2}", count, 4)


def read_file(path: str) -> Iterator[np.ndarray]:
    """The sequences of one record file from front to back, without its index."""
    system, local = file_system(path)
    with system.open_input_stream(local) as source:
        while length := source.read(8):
            yield record_ids(payloads([length + source.read(int.from_bytes(length, "little") + 8)])[0])


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that an index, or any part of one, names: ``doc_id, start, ids binary``.

    ``start`` counts the ids of all records before it; ``ids`` has unsigned 32-bit little-endian integers.
    Records are read file by file in the order of their offsets, and both checksums are checked.
    """
    files = index.groupBy("file", "part").agg(F.sum("n_tokens").alias("total"))  # one row for each file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        name, source = None, None
        for batch in slices_of_size(batches):
            framed = []
            rows = batch.to_pydict()
            for file, offset, size in zip(rows["file"], rows["offset"], rows["size"], strict=True):
                if file != name:
                    name, source = file, system.open_input_file(f"{path}/{file}")
                source.seek(offset)
                framed.append(source.read(size))
            ids = [record_ids(payload).astype("<u4").tobytes() for payload in payloads(framed)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(ids, pa.binary())],
                                             names=["doc_id", "start", "ids"])

    placed = index.join(starts, "file").select(
        "doc_id", "file", "offset", "size", (F.col("before") + F.col("first")).alias("start"))
    return (placed.repartition("file").sortWithinPartitions("file", "offset")
            .mapInArrow(read, "doc_id bigint, start bigint, ids binary"))


def slices_of_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = np.cumsum(batch.column("size").to_numpy()) // READ_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a)
