"""Toxic passages and document scores, from documents labelled as a whole."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmart.llm.blocks import text_bytes
from chartmart.llm.chain_field import ChainField, fit, texts_features
from chartmart.llm.common import slices

#: Labelled documents that a model is fitted on, at most: toxic ones and others.
TOXIC_SAMPLE, OTHER_SAMPLE = 600, 1800


@dataclass
class Model:
    field: ChainField
    #: Turns the strongest words of a document into its score: constant, share of the strongest word, sum over words.
    final: np.ndarray

    def score(self, chances: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence(chances, ends) @ self.final, -30, 30)))


def evidence(chances: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Of each document: one, the highest chance of a word, and how many words are likely toxic, as a logarithm."""
    highest, total = np.zeros(len(ends)), np.zeros(len(ends))
    starts = np.append(0, ends[:-1])
    full = np.flatnonzero(ends > starts)
    if len(full):
        highest[full] = np.maximum.reduceat(chances, starts[full])
        total[full] = np.add.reduceat(np.where(chances >= 0.5, chances, 0), starts[full])
    return np.stack([np.ones(len(ends)), highest, np.log1p(total)], axis=1)


def telling_words(features: np.ndarray, ends: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Label words from documents' labels: toxic if a feature is in toxic documents far more often than by chance.

    In each toxic document only features near its most telling one count, as copies of a document also share its
    harmless words.
    """
    owner = np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends)))
    share = toxic.mean()
    if not len(features) or not 0 < share < 1:
        return np.zeros(len(features), np.int64)
    pairs = np.unique(features.astype(np.int64) * len(ends) + owner[:, None])
    found, which = np.unique(pairs // len(ends), return_inverse=True)
    inside = np.bincount(which, toxic[pairs % len(ends)])
    both = np.bincount(which)
    outside = both - inside
    surprise = (inside * np.log(np.maximum(inside, 1e-9) / (share * both))
                + outside * np.log(np.maximum(outside, 1e-9) / ((1 - share) * both)))
    surprise[(inside <= 0.8 * both) | (surprise < 1.2 * np.log(len(found)))] = 0
    told = surprise[np.searchsorted(found, features)].max(axis=1) * (toxic[owner] > 0)
    most = np.zeros(len(ends))
    np.maximum.at(most, owner, told)
    return ((told > 0) & (told >= most[owner] / 3)).astype(np.int64)


def learn(rows: list[tuple[str, int]]) -> Model:
    """Fit a model to texts with a label each, 1 for toxic."""
    rows = sorted(rows, key=lambda row: (-row[1], row[0] or ""))
    rows = list(dict.fromkeys((row[0], row[1]) for row in rows))  # exact copies say nothing new
    toxic = np.array([row[1] for row in rows], float)
    features, _, _, ends = texts_features(*text_bytes(pa.array([row[0] for row in rows], pa.string())))
    marked = telling_words(features, ends, toxic)
    some = int(2 * toxic.sum())  # the toxic documents, which come first, and as many others
    words = int(ends[:some][-1]) if some else 0
    field = fit(features[:words], ends[:some], marked[:words])
    facts = evidence(field.marked(features, ends), ends)
    final = np.array([-3.0, 0.0, 0.0])
    for _ in range(50 if len(rows) else 0):
        chance = 1 / (1 + np.exp(-facts @ final))
        curve = (facts * (chance * (1 - chance))[:, None]).T @ facts + 0.5 * np.eye(3)
        step = np.linalg.solve(curve, facts.T @ (toxic - chance) - 0.5 * final)
        final += step / max(1.0, np.abs(step).max())
    return Model(field, final)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``toxicity double`` and ``toxic_spans`` to documents; columns of these names are replaced.

    The score aggregates the words' chances to be toxic. Spans are runs of likely toxic words, as places of
    characters. Texts that are null or have no word get the score of a document without a sign, and no span.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    span = "array<struct<start:bigint,stop:bigint>>"
    schema = docs.withColumns({"toxicity": F.lit(0.0), "toxic_spans": F.lit(None).cast(span)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            data, ends = text_bytes(batch.column(text))
            features, starts, stops, word_ends = texts_features(data, ends)
            chances = model.field.marked(features, word_ends)
            likely = np.flatnonzero(chances >= 0.5)
            row = np.searchsorted(word_ends, likely, "right")
            joins = np.append(False, (np.diff(likely) == 1) & (np.diff(row) == 0))
            first = np.flatnonzero(~joins) if len(likely) else likely
            last = np.append(first[1:], len(likely)) - 1 if len(likely) else likely
            characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            base = characters[np.append(0, ends)[row[first]]]
            spans = pa.StructArray.from_arrays([pa.array(characters[starts[likely[first]]] - base),
                                                pa.array(characters[stops[likely[last]]] - base)], ["start", "stop"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[first], np.arange(len(batch) + 1)), pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(chances, word_ends)), lists],
                                             names=[*batch.schema.names, "toxicity", "toxic_spans"])

    return docs.mapInArrow(run, schema)


def held_out(key: str) -> Column:
    """A quarter of all ids, by their checksum, that models don't learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from_tables(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> Model:
    """Learn from documents with a label in another table, without those held out.

    The labels are sampled first, by a hash of the id, so only the texts of a bounded number of documents travel.
    """
    usable = labels.where(~held_out(key) & F.col(key).isNotNull()).select(key, "toxic")
    toxic, others = (usable.where(F.col("toxic") == value).orderBy(F.xxhash64(key), key).limit(count)
                     for value, count in ((1, TOXIC_SAMPLE), (0, OTHER_SAMPLE)))
    chosen = docs.select(key, "text").join(F.broadcast(toxic.unionAll(others)), key).dropDuplicates([key])
    return learn([(row["text"], row["toxic"]) for row in chosen.collect()])
