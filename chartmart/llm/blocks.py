"""Documents packed into blocks: one stored row for each few megabytes of whole documents.

A job that sends small questions about a document's content elsewhere, and gets the answers back, joins them to
blocks instead of rows. A block keeps all columns of its documents, in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm.common import slices, stored

BLOCK_BYTES = 2_000_000
BLOCK = ["part", "block"]


def write_blocks(docs: DataFrame, folder: str, text: str = "text") -> DataFrame:
    """Store documents as ``part int, block int, rows binary``; a text beyond the block size stands alone."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in slices(batches, text, BLOCK_BYTES):
            if held and size + batch.nbytes > BLOCK_BYTES:
                yield _row(part, block, held)
                block, held, size = block + 1, [], 0
            held.append(batch)
            size += batch.nbytes
        if held:
            yield _row(part, block, held)

    return stored(docs.mapInArrow(pack, "part int, block int, rows binary"), folder, "blocks")


def _row(part: int, block: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    table = pa.Table.from_batches(held).combine_chunks()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
        names=["part", "block", "rows"])


def unpack(rows: bytes) -> pa.RecordBatch:
    """The documents of a block."""
    return pa.ipc.open_stream(rows).read_all().combine_chunks().to_batches()[0]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, and where each ends; a null text has none."""
    sizes = pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = b"".join(text.as_buffer() for text in texts if text.is_valid)
    return np.frombuffer(joined, np.uint8), np.cumsum(sizes)


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Each block with its answers, an array of structs of their other columns."""
    names = [name for name in answers.columns if name not in BLOCK]
    return blocks.join(answers.groupBy(*BLOCK).agg(F.collect_list(F.struct(*names)).alias("answers")), BLOCK, "left")
