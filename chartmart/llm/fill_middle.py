"""Reorders documents for fill-in-the-middle training, and puts them back together.

A document is cut at two places into prefix, middle and suffix, and written with the middle last. Cuts are wanted in
lines or characters, but texts are bytes. An index of the exceptions converts between the two: it holds only the
characters of more than one byte, with how many bytes they have beyond the first, so plain ASCII is plain arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmart.llm.blocks import text_bytes
from chartmart.llm.common import slices

#: What stands before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
OUTPUT = "doc_id bigint, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class WideCharacters:
    """Where UTF-8 text has characters of more than one byte; converts offsets in bytes and in characters."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.character = self.at - self.excess[:-1]

    def characters(self, byte: np.ndarray) -> np.ndarray:
        return byte - self.excess[np.searchsorted(self.at, byte)]

    def bytes(self, character: np.ndarray) -> np.ndarray:
        return character + self.excess[np.searchsorted(self.character, character)]


def _draws(key: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 for each document, from a digest of the seed and its key."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint").alias(f"draw{i}") for i in range(4)]


def cut_places(data: np.ndarray, ends: np.ndarray, draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many units each text has, and the two places, in bytes and in characters, where it is cut.

    ``data`` holds the texts one after another and ``ends`` where each one stops.
    """
    starts, wide = np.concatenate([[0], ends[:-1]]), WideCharacters(data)
    if unit == "line":
        breaks = np.flatnonzero(data == 10)
        before, through = np.searchsorted(breaks, starts), np.searchsorted(breaks, ends)
        open_end = (ends > starts) & (np.concatenate([[10], data])[ends] != 10)
        units = through - before + open_end
        chosen = np.sort(draws % (units + 1)[:, None])
        after = np.concatenate([breaks + 1, [0]])[np.clip(before[:, None] + chosen - 1, 0, len(breaks))]
        cuts = np.where(chosen == 0, starts[:, None], np.where(chosen == units[:, None], ends[:, None], after))
    else:
        first = wide.characters(starts)
        units = wide.characters(ends) - first
        cuts = wide.bytes(first[:, None] + np.sort(draws % (units + 1)[:, None]))
    return units, cuts, wide.characters(cuts) - wide.characters(starts)[:, None]


def fill_in_middle(docs: DataFrame, seed: int, unit: str = "line", percent: int = 100, suffix_first_percent: int = 50,
                   marks: tuple[str, str, str] = MARKS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write each document with its middle last.

    Returns ``doc_id, n_units, form, prefix_chars, middle_chars, output``. ``unit`` is ``line`` (with its line feed) or
    ``character``. ``percent`` of the documents are reordered, and of those ``suffix_first_percent`` begin with the
    suffix (form ``spm``), the others with the prefix (``psm``). All choices follow from ``seed`` and the document's
    key, so that every run gives the same result, repeated rows too; a null key draws as an empty one. Null and empty
    texts, and those that contain a mark, stay as they are (``plain``): their part sizes are null. Other columns are
    dropped.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unknown unit {unit}")
    if any(mark[0] in other[1:] for mark in marks for other in marks) or len(set(marks)) < 3:
        raise ValueError("marks differ, and the first character of a mark stands nowhere else in one")
    prefix_mark, suffix_mark, middle_mark = (mark.encode() for mark in marks)

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, ends = text_bytes(batch.column("text"))
            draws = np.stack([batch.column(f"draw{i}").to_numpy() for i in range(4)], axis=1)
            units, cuts, sizes = cut_places(data, ends, draws[:, :2], unit)
            whole, forms, outputs = data.tobytes(), [], []
            wanted = (draws[:, 2] % 100 < percent).tolist()
            suffix_first = (draws[:, 3] % 100 < suffix_first_percent).tolist()
            start = 0
            for row, (end, (a, b)) in enumerate(zip(ends.tolist(), cuts.tolist(), strict=True)):
                own = whole[start:end]
                if not own or not wanted[row] or prefix_mark in own or suffix_mark in own or middle_mark in own:
                    forms.append("plain")
                    outputs.append(own)
                else:
                    first, last = (prefix_mark, whole[start:a]), (suffix_mark, whole[b:end])
                    forms.append("spm" if suffix_first[row] else "psm")
                    order = (*last, *first) if suffix_first[row] else (*first, *last)
                    outputs.append(b"".join((*order, middle_mark, whole[a:b])))
                start = end
            plain = np.array(forms) == "plain"
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(units, pa.int64()), pa.array(forms, pa.string()),
                 pa.array(sizes[:, 0], pa.int64(), mask=plain), pa.array(sizes[:, 1] - sizes[:, 0], pa.int64(), mask=plain),
                 pa.array(outputs, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"), *_draws(key, seed)).mapInArrow(reorder, OUTPUT)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of the given form was made from."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))
