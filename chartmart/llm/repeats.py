"""Finds the windows of documents that also start earlier in the collection, wherever the copies are stored.

1. Every block of documents cuts its texts into segments by content (``anchors``) and asks which keys other blocks
   have too. Only hashes travel; a key of one block alone can't have a repeated window of another.
2. Segments of shared keys go to shards by key. A shard indexes its distinct segments and finds the earliest place
   of each window in them, by the index that the caller gives.
3. The runs of repeated windows go back to the blocks, which cut them out.

A key that very many documents share costs a block one hash, one copy of the segment and a few bytes a place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm.anchors import FACTORS, segments
from chartmart.llm.blocks import BLOCK, unpack, with_answers, write_blocks
from chartmart.llm.common import LAST_ID, shuffles_removed, stored

#: Blocks whose keys or segments meet in one group, on average.
BLOCKS_A_GROUP = 8
#: Blocks whose keys meet in one bucket, once there are many buckets: keys are small, and each block writes to every bucket.
BLOCKS_A_BUCKET = 64
MANY_BUCKETS = 64
#: Segments that a block compares at once.
COMPARED = 8_000
#: Symbols that one index takes.
INDEX_SYMBOLS = 1_500_000
PLACE = np.dtype([("id", "<i8"), ("row", "<i4"), ("start", "<i4"), ("text", "<i4")])
HEAD = np.dtype([("size", "<i4"), ("key", "<i4")])
RUN = np.dtype([("row", "<i4"), ("start", "<i4"), ("count", "<i4")])


@dataclass(frozen=True)
class Windows:
    """What is compared: windows of ``length`` symbols of the type ``symbol``.

    Only windows that have a gram of ``gram`` symbols in common are compared. Longer grams leave fewer segments that
    share a phrase but no window, and make segments shorter and more.
    ``symbols`` turns a batch's texts into an array and the ends of the texts in it. ``earliest`` is an index over
    many segments. With ``within``, a window also repeats an earlier one of its own document.
    """

    length: int
    gram: int
    within: bool
    symbol: str
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    earliest: Callable[[np.ndarray, np.ndarray, np.ndarray, int, int], np.ndarray]


def row_ids(batch: pa.RecordBatch, key: str) -> np.ndarray:
    """Ids in the order that decides what is earlier; null ids come last."""
    return batch.column(key).cast(pa.int64()).fill_null(LAST_ID).to_numpy(zero_copy_only=False)


def cut_repeats(docs: DataFrame, windows: Windows, cut: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
                schema: str, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply ``cut`` to all documents, a block at a time, with the repeated windows as ``RUN`` records.

    ``cut`` returns record batches of ``schema``. Work tables go to ``folder``.
    """
    blocks = write_blocks(docs, folder, text)
    count = blocks.count()
    groups, buckets = -(-count // BLOCKS_A_GROUP) or 1, key_buckets(count)
    hashes = blocks.mapInArrow(_key_sender(windows, buckets, text), "bucket int, part int, block int, keys binary")
    shared = hashes.groupBy("bucket").applyInArrow(_shared_keys, "bucket int, part int, block int, shared binary")
    asked = with_answers(blocks, shared).mapInArrow(
        _segment_sender(windows, buckets, groups, key, text), "shard int, part int, block int, texts binary, heads binary, places binary")
    repeated = asked.groupBy("shard").applyInArrow(_index_runner(windows), "part int, block int, runs binary")
    with shuffles_removed(docs.sparkSession):  # they hold all blocks and segments, and the cut shuffles the blocks again
        repeated = stored(repeated, folder, "repeats")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, answers in _each_block(batches):
            runs = np.concatenate([np.zeros(0, RUN), *(np.frombuffer(a["runs"], RUN) for a in answers)])
            yield cut(rows, runs)

    return with_answers(blocks, repeated).mapInArrow(finish, schema)


def key_buckets(blocks: int) -> int:
    """Buckets that keys are dealt to."""
    return max(1, min(-(-blocks // BLOCKS_A_GROUP), max(MANY_BUCKETS, -(-blocks // BLOCKS_A_BUCKET))))


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[dict]]]:
    for batch in batches:
        for i in range(len(batch)):
            yield unpack(batch.column("rows")[i].as_buffer()), batch.column("answers")[i].as_py() or []


def _grouped(values: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the values by group, the groups that occur, and where each starts."""
    group = ((values >> np.uint64(32)) % np.uint64(groups)).astype(np.int32)
    order = np.argsort(group, kind="stable")
    found, starts = np.unique(group[order], return_index=True)
    return order, found, np.append(starts, len(order))


def _key_sender(windows: Windows, buckets: int, text: str) -> Callable:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows = unpack(batch.column("rows")[i].as_buffer())
                keys = np.unique(segments(*windows.symbols(rows.column(text)), windows.length, windows.gram)[2])
                order, found, starts = _grouped(keys, buckets)
                low = (keys[order] & np.uint64(0xFFFFFFFF)).astype("<u4")
                blobs = [low[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield _rows_of(batch, i, {"bucket": pa.array(found, pa.int32())}, {"keys": pa.array(blobs, pa.binary())})

    return send


def _rows_of(batch: pa.RecordBatch, i: int, before: dict[str, pa.Array], after: dict[str, pa.Array]) -> pa.RecordBatch:
    count = len(next(iter(after.values())))
    own = {name: pa.array([batch.column(name)[i].as_py()] * count, pa.int32()) for name in BLOCK}
    return pa.RecordBatch.from_pydict(before | own | after)


def _shared_keys(table: pa.Table) -> pa.Table:
    """Which keys of each block, in their order, another block has too, as bits."""
    blobs = table.column("keys").to_pylist()
    keys = np.frombuffer(b"".join(blobs), "<u4")
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    shared = np.zeros(len(keys), bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    ends = np.cumsum([len(blob) // 4 for blob in blobs])
    bits = [np.packbits(part).tobytes() for part in np.split(shared, ends[:-1])]
    return table.drop_columns(["keys"]).append_column("shared", pa.array(bits, pa.binary()))


def _segment_sender(windows: Windows, buckets: int, groups: int, key: str, text: str) -> Callable:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows = unpack(batch.column("rows")[i].as_buffer())
                symbols, ends = windows.symbols(rows.column(text))
                starts, counts, values, again = segments(
                    symbols, ends, windows.length, windows.gram, windows.within)
                keys, which, times = np.unique(values, return_inverse=True, return_counts=True)
                wanted = _answered(keys, batch.column("answers")[i].as_py() or [], buckets) | (times > 1)
                chosen = np.flatnonzero(wanted[which] | again)
                if not len(chosen):
                    continue
                starts, counts, values = starts[chosen], counts[chosen], values[chosen]
                row = np.searchsorted(ends, starts, "right")
                places = np.zeros(len(chosen), PLACE)
                places["id"], places["row"] = row_ids(rows, key)[row], row
                places["start"] = starts - np.append(0, ends)[row]
                yield from _by_shard(batch, i, symbols, starts, counts + windows.length - 1, values, places, groups)

    return send


def _answered(keys: np.ndarray, answers: list[dict], buckets: int) -> np.ndarray:
    """Whether each key of a block, in ascending order, is shared."""
    wanted = np.zeros(len(keys), bool)
    order, found, starts = _grouped(keys, buckets)
    by_bucket = {answer["bucket"]: np.frombuffer(answer["shared"], np.uint8) for answer in answers}
    for bucket, a, b in zip(found.tolist(), starts[:-1], starts[1:], strict=True):
        wanted[order[a:b]] = np.unpackbits(by_bucket[bucket], count=b - a)
    return wanted


def _matrix(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row for each piece of the symbols, zeros behind."""
    columns = np.arange(int(sizes.max()))
    taken = symbols[np.minimum(starts[:, None] + columns, len(symbols) - 1)]
    taken[columns >= sizes[:, None]] = 0
    return taken


def _distinct(texts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row of each distinct text and the number of each row's text; hashes find them, a comparison confirms."""
    hashes = sizes.astype(np.uint64)
    for column in range(texts.shape[1]):
        hashes = (hashes ^ texts[:, column]) * FACTORS[42]
        hashes ^= hashes >> np.uint64(30)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    if not ((texts == texts[first[which]]).all() and (sizes == sizes[first[which]]).all()):
        return np.arange(len(texts)), np.arange(len(texts))
    return first, which


def _by_shard(batch: pa.RecordBatch, i: int, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
              values: np.ndarray, places: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    order, found, bounds = _grouped(values, groups)
    starts, sizes, values, places = starts[order], sizes[order], values[order], places[order]
    columns: dict[str, list[bytes]] = {"texts": [], "heads": [], "places": []}
    for shards in np.split(np.arange(len(found)), np.flatnonzero(np.diff(bounds[:-1] // COMPARED)) + 1):
        at = bounds[shards[0] : shards[-1] + 2]
        own = slice(at[0], at[-1])
        at = at - at[0]
        rows = _matrix(symbols, starts[own], sizes[own])
        first, which = _distinct(rows, sizes[own])
        rank = np.argsort(first)  # texts in the order of their shards; equal ones are in the same
        first, which = first[rank], np.argsort(rank)[which]
        heads, placed = np.zeros(len(first), HEAD), places[own]
        heads["size"], heads["key"] = sizes[own][first], values[own][first] & np.uint64(0x7FFFFFFF)
        texts = np.searchsorted(first, at)  # before each shard
        placed["text"] = which - np.repeat(texts[:-1], np.diff(at))
        flat = rows[first][np.arange(rows.shape[1]) < heads["size"][:, None]]
        ends = np.append(0, np.cumsum(heads["size"], dtype=np.int64))[texts]
        for n in range(len(shards)):
            columns["texts"].append(zstandard.compress(flat[ends[n] : ends[n + 1]].tobytes(), 1))
            columns["heads"].append(_packed(heads[texts[n] : texts[n + 1]]))
            columns["places"].append(_packed(placed[at[n] : at[n + 1]]))
    yield _rows_of(batch, i, {"shard": pa.array(found, pa.int32())},
                   {name: pa.array(values, pa.binary()) for name, values in columns.items()})


def _packed(records: np.ndarray) -> bytes:
    """Records compressed with their first bytes side by side, then their second, and so on, as these vary least."""
    return zstandard.compress(records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes(), 1)


def _unpacked(blob: bytes, kind: np.dtype) -> bytes:
    return np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(kind.itemsize, -1).T.tobytes()


def _joined(column: pa.ChunkedArray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All records of a column of packed blobs, and the row of each."""
    blobs = [_unpacked(blob, kind) for blob in column.to_pylist()]
    return (np.frombuffer(b"".join(blobs), kind),
            np.repeat(np.arange(len(blobs)), [len(blob) // kind.itemsize for blob in blobs]))


def _index_runner(windows: Windows) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        texts = b"".join(zstandard.decompress(blob) for blob in table.column("texts").to_pylist())
        symbols = np.frombuffer(texts, windows.symbol)
        heads, head_rows = _joined(table.column("heads"), HEAD)
        places, place_rows = _joined(table.column("places"), PLACE)
        sizes = heads["size"].astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        text = np.searchsorted(head_rows, np.arange(len(table)))[place_rows] + places["text"]
        code = np.unique(places["id"], return_inverse=True)[1].astype(np.int64)
        if windows.within:
            code = code << 32 | places["start"]
        order = np.argsort(heads["key"], kind="stable")
        keys = heads["key"][order]
        share = np.cumsum(sizes[order]) // INDEX_SYMBOLS  # of an index; all texts of a key belong in one
        share = share[np.searchsorted(keys, keys)]
        index_of = np.empty(len(order), np.int64)
        index_of[order] = share
        by_index = np.argsort(index_of[text], kind="stable")
        cuts = np.flatnonzero(np.diff(index_of[text][by_index])) + 1
        found, rows = [], []
        for chosen in np.split(by_index, cuts):
            used, which = np.unique(text[chosen], return_inverse=True)
            matrix = _matrix(symbols, starts[used], sizes[used])
            first, same = _distinct(matrix, sizes[used])
            which = same[which]
            least = np.full(len(first), np.iinfo(np.int64).max)
            np.minimum.at(least, which, code[chosen])
            own = sizes[used][first]
            earliest = windows.earliest(matrix[first], own, least, int(windows.within), windows.length)
            for at in range(0, len(chosen), 100_000):
                part, texts = chosen[at : at + 100_000], which[at : at + 100_000]
                nth = np.arange(earliest.shape[1])
                later = earliest[texts] < code[part][:, None] + nth * int(windows.within)
                later &= nth <= (own[texts] - windows.length)[:, None]
                edges = np.diff(np.pad(later, ((0, 0), (1, 1))).astype(np.int8), axis=1)
                (place, begin), end = np.nonzero(edges == 1), np.nonzero(edges == -1)[1]
                runs = np.zeros(len(place), RUN)
                runs["row"], runs["start"] = places["row"][part[place]], places["start"][part[place]] + begin
                runs["count"] = end - begin
                found.append(runs)
                rows.append(place_rows[part[place]])
        runs, row = np.concatenate(found), np.concatenate(rows)
        order = np.argsort(row, kind="stable")
        bounds = np.searchsorted(row[order], np.arange(len(table) + 1))
        blobs = [runs[order[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return table.select(BLOCK).append_column("runs", pa.array(blobs, pa.binary()))

    return run


def covered(runs: np.ndarray, starts: np.ndarray, total: int, length: int) -> np.ndarray:
    """Which symbols of a block lie in a repeated window; ``starts`` has the first symbol of each row."""
    edges = np.zeros(total + 1, np.int32)
    first = starts[runs["row"]] + runs["start"]
    np.add.at(edges, first, 1)
    np.add.at(edges, first + runs["count"] + length - 1, -1)
    return np.cumsum(edges[:-1]) > 0
