"""Near-copies by SimHash fingerprints: an exact comparison in tiles, and the groups that the links form."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm.anchors import word_hashes
from chartmart.llm.blocks import text_bytes
from chartmart.llm.common import slices, stored
from chartmart.llm.components import link_roots, smallest_reachable

SEED = 42
SLICE = 2_000_000
#: Shingles whose bits are counted at once.
STEP = 50_000
#: Fingerprints that meet in one task, copies for other cells included.
TASK_PRINTS = 250_000
TILE = 2048
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text: the bits that more than half of its shingles' hashes have."""
    data, ends = text_bytes(texts)
    _, starts, stops, word_ends = word_hashes(data, ends)
    out = np.zeros(len(texts), np.uint64)
    if not len(starts):
        return out
    sizes = stops - starts
    to = np.cumsum(sizes + 1) - sizes - 1  # words by one space
    joined = np.full(int(to[-1] + sizes[-1]), 32, np.uint8)
    inside = np.arange(sizes.sum()) + np.repeat(to - (np.cumsum(sizes) - sizes), sizes)
    joined[inside] = LOWER[data[np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)]]
    plain = joined.tobytes()
    word_starts = np.append(0, word_ends[:-1])
    words = word_ends - word_starts
    counts = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + word_starts[owner]
    last = np.minimum(first + shingle, word_ends[owner]) - 1
    ones = np.zeros((len(texts), 64), np.int64)
    for at in range(0, len(owner), STEP):
        part = slice(at, at + STEP)
        pieces = map(plain.__getitem__, map(slice, to[first[part]].tolist(), (to + sizes)[last[part]].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, itertools.repeat(SEED)), "<u8", len(owner[part]))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        rows, cuts = np.unique(owner[part], return_index=True)
        ones[rows] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int64)
    set_bits = (2 * ones > counts[:, None]).astype(np.uint8)
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64)


def cells(prints: np.ndarray) -> np.ndarray:
    """Population counts of the four quarters, as one number."""
    quarters = np.bitwise_count(prints.astype("<u8").view("<u2")).reshape(-1, 4).astype(np.int64) + 8
    return quarters @ np.array([1 << 24, 1 << 16, 1 << 8, 1])


def reach(distance: int) -> np.ndarray:
    """Steps to cells whose counts differ by the distance at most, each pair of cells once, and to the own cell."""
    steps = [s for s in itertools.product(range(-distance, distance + 1), repeat=4)
             if sum(map(abs, s)) <= distance and s >= (0, 0, 0, 0)]
    return np.array(steps) @ np.array([1 << 24, 1 << 16, 1 << 8, 1])


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints ``print`` at ``distance`` or fewer differing bits.

    Fingerprints whose quarters differ in their population counts by more than the distance in sum can't be near, so
    each is compared only in its own tile and those within reach. A tile gives one link for each fingerprint that
    has one there, not all pairs.
    """
    steps = reach(distance)
    groups = -(-prints.count() * len(steps) // TASK_PRINTS) or 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy().view(np.uint64)
            homes = cells(values)
            cell = (homes[:, None] + steps).ravel()
            group = (cell * 0x9E3779B1 >> 12) % groups
            order = np.argsort(group, kind="stable")
            found, cuts = np.unique(group[order], return_index=True)
            record = np.zeros(len(cell), TILED)
            record["cell"], record["print"] = cell, np.repeat(values, len(steps))
            record["home"] = np.tile(steps == 0, len(values))
            parts = [part.tobytes() for part in np.split(record[order], cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(parts, pa.binary())], names=["group", "tiled"])

    def compare(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table.column("tiled").to_pylist()), TILED)
        rows = rows[np.lexsort([~rows["home"], rows["cell"]])]
        values = np.ascontiguousarray(rows["print"])
        cuts = np.append(np.flatnonzero(np.append(True, np.diff(rows["cell"]) != 0)), len(rows))
        before = np.append(0, np.cumsum(rows["home"]))
        homes = before[cuts[1:]] - before[cuts[:-1]]
        found = [np.zeros((0, 2), np.uint64)]
        for tile in np.flatnonzero((homes > 0) & (np.diff(cuts) > 1)).tolist():
            found.append(_tile_links(values[cuts[tile] : cuts[tile + 1]], int(homes[tile]), distance))
        both = np.concatenate(found).view(np.int64)
        return pa.table({"a": both[:, 0], "b": both[:, 1]})

    return (prints.mapInArrow(deal, "group int, tiled binary").groupBy("group")
            .applyInArrow(compare, "a bigint, b bigint"))


TILED = np.dtype([("print", "<u8"), ("cell", "<u4"), ("home", "?")])


def _tile_links(values: np.ndarray, homes: int, distance: int) -> np.ndarray:
    roots = np.arange(len(values))
    for i in range(0, homes, TILE):
        for j in range(i, len(values), TILE):
            near = np.bitwise_count(values[i : min(i + TILE, homes), None] ^ values[None, j : j + TILE]) <= distance
            a, b = np.nonzero(near)
            other = a + i != b + j
            if other.any():
                roots = link_roots(roots, a[other] + i, b[other] + j)
    moved = np.flatnonzero(roots != np.arange(len(roots)))
    return np.stack([values[moved], values[roots[moved]]], axis=1)


def near_copies(docs: DataFrame, folder: str, shingle: int = 3, distance: int = 3, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Each document's fingerprint and the smallest id of the near-copies that it reaches: ``key, fingerprint, component_id``.

    Shingles are ``shingle`` words, split at ASCII white space, with A-Z in lower case; fewer words make one shingle.
    Fingerprints link at ``distance`` or fewer differing bits. Texts without a word, null ones too, have the
    fingerprint zero and link like any other. Repeated rows give a row each. Null ids are never the smallest; a group
    with no other id has a null ``component_id``. Other columns are left out.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            prints = pa.array(fingerprints(batch.column("text"), shingle).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("key"), prints], names=["key", "print"])

    kind = docs.schema[key].dataType.simpleString()
    signed = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(sign, f"key {kind}, print bigint"),
                    folder, "prints")
    distinct = stored(signed.groupBy("print").agg(F.min("key").alias("least")), folder, "distinct")
    linked = stored(links(distinct.select("print"), distance), folder, "links")
    grouped = smallest_reachable(distinct, linked, "print", "least", folder)
    return signed.join(grouped, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id"))


def keep_one_of_each(docs: DataFrame, folder: str, shingle: int = 3, distance: int = 3, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The document of the smallest id of each group of near-copies, with all columns; rows without an id all stay."""
    groups = near_copies(docs, folder, shingle, distance, key, text)
    kept = groups.where(F.col(key) == F.col("component_id")).select(key)
    return (docs.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)
            .unionAll(docs.where(F.col(key).isNull())))
