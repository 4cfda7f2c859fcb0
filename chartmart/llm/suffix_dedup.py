"""Removes passages of bytes that an earlier document has too."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartmart.llm import column_bwt
from chartmart.llm.blocks import text_bytes
from chartmart.llm.repeats import Windows, covered, cut_repeats

SPANS = "n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,stop:bigint>>, kept binary"


def remove_shared_bytes(docs: DataFrame, folder: str, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which a document of smaller id also has.

    Texts are whole UTF-8 bytes and are judged as given, not after cuts. The Burrows-Wheeler transform of each shard,
    built column by column, gives equal strings. Returns ``key, n_bytes, n_removed, spans, kept``: the removed spans
    and the remaining bytes, which may end within a character. Null texts count as empty. Rows of equal id don't
    remove from each other; null ids come after all others. Other columns are left out.
    """

    def cut(rows: pa.RecordBatch, runs: np.ndarray) -> pa.RecordBatch:
        data, ends = text_bytes(rows.column(text))
        starts = np.append(0, ends[:-1])
        gone = covered(runs, starts, len(data), length)
        edge = np.append(gone, False) & ~np.append(False, gone)
        edge[starts[starts < len(data)]] = gone[starts[starts < len(data)]]
        stop = np.append(False, gone) & ~np.append(gone, False)
        stop[ends] |= np.append(False, gone)[ends]
        first, last = np.flatnonzero(edge), np.flatnonzero(stop)
        row = np.searchsorted(ends, first, "right")
        spans = pa.StructArray.from_arrays([pa.array(first - starts[row]), pa.array(last - starts[row])], ["start", "stop"])
        kept_before = np.append(0, np.cumsum(~gone))
        kept = pa.Array.from_buffers(pa.binary(), len(rows), [
            None, pa.py_buffer(np.append(0, kept_before[ends]).astype("<i4").tobytes()), pa.py_buffer(data[~gone].tobytes())])
        sizes = ends - starts
        return pa.RecordBatch.from_arrays(
            [rows.column(key), pa.array(sizes), pa.array(sizes - np.diff(np.append(0, kept_before[ends]))),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(rows) + 1)), pa.int32()), spans), kept],
            names=[key, "n_bytes", "n_removed", "spans", "kept"])

    windows = Windows(length, max(1, length // 2), False, "u1", text_bytes, column_bwt.earliest)
    return cut_repeats(docs.select(key, text), windows, cut, f"`{key}` {docs.schema[key].dataType.simpleString()}, {SPANS}",
                       folder, key, text)
