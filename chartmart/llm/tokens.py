"""Byte-pair encoding of documents, and decoding back to text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm.common import slices
from chartmart.llm.vocabulary import decoder, encoder

SLICE = 1_500_000


def encode_and_decode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, its token ids and the text that they decode to: ``key, ids array<int>, decoded``.

    Merges follow a segment tree of pair ranks. Null and empty texts have no ids and decode to the empty
    text. Repeated rows and null keys give one row each; other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, to_text = encoder(vocabulary), decoder(vocabulary)
        for batch in slices(batches, "text", SLICE):
            encoded = to_ids(batch.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, encoded)]) // 4
            ids = np.frombuffer(b"".join(encoded), "<i4")
            texts = [to_text(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), lists, pa.array(texts, pa.string())],
                                             names=[key, "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        encode, f"`{key}` {kind}, ids array<int>, decoded string")
