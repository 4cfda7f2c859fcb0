"""Groups spelling variants: words of a collection that a single edit turns into a much more frequent one.

Two words are near if they differ by exactly one inserted, deleted or replaced character, which is so when their
common prefix and suffix together reach the longer one's length less one. Dense blocks of padded characters are
compared with each other. A single edit leaves the first or the last half of the longer word alone, so only words that
share one of these meet in a block. Pieces that very many words share are cut into pairs of smaller sets of words, each
a unit of work of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm.common import slices, stored
from chartmart.operators.joins import bounded_broadcast

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000
#: Words that share a piece and are compared by one unit of work.
TILE = 20_000
BLOCK_WORDS, BLOCK_LETTERS = 256, 100_000
NEAR = "word string, near bigint, best_n bigint, best string"


def word_counts(docs: DataFrame, text: str = "text", letters: str = LETTERS) -> DataFrame:
    """How often each run of letters occurs in whole texts, A to Z in lower case: ``word, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, held = re.compile(letters), Counter()
        for batch in slices(batches, "text"):
            for value in batch.column("text").to_pylist():
                if value:
                    held.update(runs.findall(value.encode().lower().decode()))  # bytes lower A to Z only
            if len(held) > COUNTED:
                yield _counted(held)
                held = Counter()
        yield _counted(held)

    return (docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _counted(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])


def spelling_variants(docs: DataFrame, folder: str, text: str = "text", letters: str = LETTERS, shortest: int = 5,
                      least: int = 3, ratio: int = 2) -> DataFrame:
    """Each word with the word that it is a variant of: ``word, form, root, n, n_near, form_n``.

    Words are runs of ``letters`` with at least ``shortest`` characters that occur ``least`` times or more. The form of
    a word is its most frequent near word, the first in code point order of several, if that occurs at least ``ratio``
    times as often; else it is null. ``root`` follows forms to the last one, and is the word itself if it has none.
    Null and empty texts have no words; repeated rows count each time; other columns play no part. ``ratio`` is over 1,
    so forms never run in a circle.
    """
    words = stored(word_counts(docs, text, letters).where((F.col("n") >= least) & (F.length("word") >= shortest)), folder, "words")
    near = _tiles(words, folder).mapInArrow(_near_words, NEAR)
    none = words.select("word", F.lit(0).cast("bigint").alias("near"), F.lit(None).cast("bigint").alias("best_n"),
                        F.lit(None).cast("string").alias("best"), "n")
    best = F.min(F.when(F.col("best_n").isNotNull(), F.struct((-F.col("best_n")).alias("less"), "best")))
    merged = none.unionByName(near, allowMissingColumns=True).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("near").alias("n_near"), best.alias("_best"))
    often = -F.col("_best.less") >= ratio * F.col("n")
    formed = stored(merged.select("word", "n", "n_near", F.when(often, F.col("_best.best")).alias("form"),
                                  F.when(often, -F.col("_best.less")).alias("form_n")), folder, "forms")
    roots = _last_forms(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), folder)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _tiles(words: DataFrame, folder: str) -> DataFrame:
    """Every word once for each half that it may share with a near one, sorted so that those who share it meet.

    ``longer`` is the length of the longer word of a pair, ``at_end`` tells which half it is, and ``own`` to which set
    of the unit the word belongs.
    """
    ways = [F.struct((F.length("word") + more).alias("longer"), F.lit(at_end).alias("at_end"))
            for more in (0, 1) for at_end in (False, True)]
    half = (F.col("way.longer") / 2).cast("int")
    rows = words.select("word", "n", F.explode(F.array(*ways)).alias("way")).select(
        "word", "n", "way.*", F.when(F.col("way.at_end"), F.right("word", half)).otherwise(F.left("word", half)).alias("piece"))
    piece = ["longer", "at_end", "piece"]
    hot = stored(rows.groupBy(*piece).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > TILE)
                 .withColumn("sets", F.ceil(F.col("size") / TILE)).drop("size"), folder, "hot-pieces")
    sets = F.coalesce("sets", F.lit(1))
    own = F.pmod(F.xxhash64("word"), sets)
    spread = rows.join(bounded_broadcast(hot, hot.count()), piece, "left").select(
        "word", "n", *piece, own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), sets - 1)).alias("other"))
    unit = F.concat_ws(":", "longer", "at_end", F.least("own", "other"), F.greatest("own", "other"), "piece")
    spread = spread.select("word", "n", "longer", "at_end", "own", (F.col("own") == F.col("other")).alias("alone"), unit.alias("unit"))
    return spread.repartition("unit").sortWithinPartitions("longer", "unit")


def _whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows again, cut between units only."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        units = batch.column("unit")
        start = pa.compute.index(units, units[-1]).as_py()
        if held and (start or held[-1].column("unit")[-1] != units[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        elif start:
            yield pa.Table.from_batches([batch.slice(0, start)])
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a unit that has near words there, their number and the most frequent one."""
    for table in _whole_units(batches):
        words, n = table.column("word").to_pylist(), table.column("n").to_numpy()
        a, b = near_pairs(words, *(table.column(c).to_numpy() for c in ("longer", "at_end", "own", "alone")),
                          table.column("unit").combine_chunks().dictionary_encode().indices.to_numpy())
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), np.int64)
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        best = np.full(len(words), len(words))
        np.minimum.at(best, a, rank[b])
        found, near = np.flatnonzero(best < len(words)), np.bincount(a, minlength=len(words))
        top = order[best[found]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([words[i] for i in found.tolist()], pa.string()), pa.array(near[found], pa.int64()), pa.array(n[top]),
             pa.array([words[i] for i in top.tolist()], pa.string())], names=["word", "near", "best_n", "best"])


def near_pairs(words: list[str], longer: np.ndarray, at_end: np.ndarray, own: np.ndarray, alone: np.ndarray,
               unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words of one unit, by their places, that a single edit turns into each other.

    Rows are sorted by unit. A pair that shares both halves counts where it shares the first.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    cuts = [0]
    while cuts[-1] < len(words):
        ahead = min(cuts[-1] + BLOCK_WORDS, len(words))
        cuts.append(min(ahead, cuts[-1] + max(1, BLOCK_LETTERS // int(longer[ahead - 1]))))
    blocks = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    letters = [(_padded(words[block]), _padded([word[::-1] for word in words[block]])) for block in blocks]
    found = []
    for i, a in enumerate(blocks):
        for j, b in enumerate(blocks[i:], i):
            if j > i and unit[b.start] != unit[a.stop - 1]:
                break
            prefix, suffix = (_in_common(letters[i][side], letters[j][side]) for side in (0, 1))
            longest = np.maximum(sizes[a, None], sizes[b])
            near = (prefix + suffix >= longest - 1) & (longest == longer[a, None]) & (unit[a, None] == unit[b])
            near &= (alone[a, None] & alone[b]) | (own[a, None] != own[b])
            near &= ~at_end[a, None] | (prefix < longest // 2)
            if i == j:
                near = np.triu(near, 1)
            found.append(np.stack(np.nonzero(near)) + np.array([[a.start], [b.start]]))
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _padded(words: list[str]) -> np.ndarray:
    """A row of code points for each word, with zeros behind it; columns lie together."""
    points = np.array(words).view(np.uint32).reshape(len(words), -1)
    return np.asfortranarray(points.astype(np.uint8) if points.max() < 256 else points)


def _in_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first characters each word of one block shares with each of another."""
    width = min(a.shape[1], b.shape[1])
    same = np.ones((len(a), len(b)), bool)
    shared = np.zeros(same.shape, np.uint8 if width < 128 else np.int32)
    for column in range(width):
        same &= a[:, column, None] == b[:, column]
        if not same.any():
            break
        shared += same
    return shared


def _last_forms(roots: DataFrame, folder: str) -> DataFrame:
    """Follow forms to the last; each turn doubles the steps taken, and counts at least double with each step."""
    turn = 0
    while True:
        roots = stored(roots, folder, f"roots-{turn}")
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("after"))
        if roots.join(after, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(after, "root", "left").select("word", F.coalesce("after", "root").alias("root"))
        turn += 1
