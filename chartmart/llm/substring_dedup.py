"""Removes passages of words that start earlier in the collection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm import fm_index
from chartmart.llm.anchors import word_hashes
from chartmart.llm.blocks import text_bytes
from chartmart.llm.repeats import Windows, covered, cut_repeats


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, _, _, ends = word_hashes(*text_bytes(texts))
    return hashes, ends


def remove_repeated_words(docs: DataFrame, folder: str, length: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word that a window of ``length`` words covers which also starts earlier.

    Earlier is a smaller id, or a smaller place in the same document. Words are runs of characters other than ASCII
    white space and are compared by 64-bit hashes; texts are judged as given, not after cuts. An FM-index for each
    shard finds equal windows. Returns all columns, with the kept words joined by one space as ``text``, and
    ``n_words`` and ``n_removed``, which replace columns of these names. Documents without a removed word keep their
    text as it is, null included. Null ids come last; rows of equal id count as one place.
    """
    docs = docs.drop("n_words", "n_removed")

    def cut(rows: pa.RecordBatch, runs: np.ndarray) -> pa.RecordBatch:
        data, text_ends = text_bytes(rows.column(text))
        _, first, last, ends = word_hashes(data, text_ends)
        starts = np.append(0, ends[:-1])
        gone = covered(runs, starts, len(first), length)
        removed = np.diff(np.append(0, np.append(0, np.cumsum(gone))[ends]))
        texts = rows.column(text).to_pylist()
        for row in np.flatnonzero(removed).tolist():
            kept = np.flatnonzero(~gone[starts[row] : ends[row]]) + starts[row]
            texts[row] = b" ".join([data[a:b].tobytes() for a, b in zip(first[kept], last[kept], strict=True)]).decode()
        columns = [pa.array(texts, pa.string()) if name == text else rows.column(name) for name in rows.schema.names]
        return pa.RecordBatch.from_arrays([*columns, pa.array(ends - starts), pa.array(removed)],
                                          names=[*rows.schema.names, "n_words", "n_removed"])

    windows = Windows(length, max(1, length // 5), True, "<u8", _words, fm_index.earliest)
    schema = docs.withColumns({"n_words": F.lit(0).cast("bigint"), "n_removed": F.lit(0).cast("bigint")}).schema
    return cut_repeats(docs, windows, cut, schema, folder, key, text)
