"""Approximate nearest neighbours by a navigable small-world graph in layers, one for each shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmart.llm.vectors import best, matrix, ranked, search_shards, usable

SHARD, QUERY_BLOCK = 100_000, 16_384
#: Links of a point in the upper layers; the lowest has twice as many.
LINKS = 12
#: Points that a search keeps in view while a graph is built.
BUILD_WIDTH = 48
#: Searches that advance together.
BATCH = 512


class LayeredGraph:
    """Points linked to near ones in layers, each with fewer points; a layer is a flat array of neighbours.

    Points go in by batches that search the graph built so far. A larger inner product is made a smaller distance by
    one more component, which gives all points the same length.
    """

    def __init__(self, points: np.ndarray, seed: int = 7):
        lengths = (points**2).sum(axis=1)
        self.points = np.hstack([points, np.sqrt(np.maximum(lengths.max() - lengths, 0))[:, None]]).astype(np.float32)
        levels = (-np.log(1 - np.random.default_rng(seed).random(len(points))) / np.log(LINKS)).astype(int)
        self.order = np.argsort(-levels, kind="stable")  # the highest first: the entry is in all layers
        heights = levels[self.order]
        self.neighbours = [np.full((int((heights >= level).sum()), LINKS * (1 + (level == 0))), -1, np.int32)
                           for level in range(int(heights[0]) + 1)]
        self.points = self.points[self.order]
        done = 1
        while done < len(points):
            batch = np.arange(done, min(len(points), done + min(done, BATCH)))
            self._insert(batch)
            done = int(batch[-1]) + 1

    def _distances(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """From each query to its row of points; none is infinitely far."""
        found = -np.einsum("qd,qpd->qp", queries, self.points[points])
        found[points < 0] = np.inf
        return found

    def _insert(self, batch: np.ndarray) -> None:
        queries = self.points[batch]
        seen = np.zeros((len(batch), 1), np.int64)
        for level in reversed(range(len(self.neighbours))):
            members = len(self.neighbours[level])
            inside = batch < members
            seen = self._walk(queries, seen, level, BUILD_WIDTH if inside.any() else 1)
            new = batch[inside]
            if not len(new):
                continue
            mates = np.where(new[:, None] == new, -1, new)
            mates = np.take_along_axis(mates, np.argsort(self._pairs(new), axis=1)[:, : 2 * LINKS], 1)
            near = np.hstack([seen[inside], mates])
            width = self.neighbours[level].shape[1]
            self.neighbours[level][new] = self._choose(new, near, width)
            self._link_back(new, level, width)

    def _pairs(self, new: np.ndarray) -> np.ndarray:
        found = -self.points[new] @ self.points[new].T
        np.fill_diagonal(found, np.inf)
        return found

    def _link_back(self, new: np.ndarray, level: int, width: int) -> None:
        links = self.neighbours[level]
        to = links[new].ravel().astype(np.int64)
        source = np.repeat(new, width)[to >= 0]
        to = to[to >= 0]
        far = -np.einsum("ld,ld->l", self.points[source], self.points[to])
        order = np.lexsort([far, to])
        to, source = to[order], source[order]
        found, starts = np.unique(to, return_index=True)
        nth = np.arange(len(to)) - starts[np.searchsorted(found, to)]
        kept = nth < width
        incoming = np.full((len(found), width), -1, np.int64)
        incoming[np.searchsorted(found, to[kept]), nth[kept]] = source[kept]
        links[found] = self._choose(found, np.hstack([links[found], incoming]), width)

    def _choose(self, centres: np.ndarray, near: np.ndarray, width: int) -> np.ndarray:
        """Neighbours in different directions first: none that is nearer to a chosen one than to the centre."""
        near = _without_repeats(near)
        out = np.full((len(centres), width), -1, np.int64)
        for at in range(0, len(centres), BATCH):
            part = slice(at, at + BATCH)
            far = self._distances(self.points[centres[part]], near[part])
            order = np.argsort(far, axis=1, kind="stable")
            far, ids = np.take_along_axis(far, order, 1), np.take_along_axis(near[part], order, 1)
            vectors = self.points[ids]
            between = -vectors @ vectors.transpose(0, 2, 1)
            chosen = np.zeros(ids.shape, bool)
            for k in range(ids.shape[1]):
                hidden = (chosen & (between[:, k] < far[:, k, None])).any(axis=1)
                chosen[:, k] = ~hidden & (ids[:, k] >= 0) & (chosen.sum(axis=1) < width)
            rank = np.argsort(np.where(chosen, 0, 1) + 2 * (ids < 0), axis=1, kind="stable")[:, :width]
            out[part, : rank.shape[1]] = np.take_along_axis(ids, rank, 1)
        return out

    def _walk(self, queries: np.ndarray, seen: np.ndarray, level: int, width: int) -> np.ndarray:
        """Search a layer from the given points: the nearest ``width`` that following neighbours leads to."""
        links = self.neighbours[level]
        far = self._distances(queries, seen)
        if seen.shape[1] < width:
            gap = width - seen.shape[1]
            seen, far = np.pad(seen, ((0, 0), (0, gap)), constant_values=-1), np.pad(far, ((0, 0), (0, gap)), constant_values=np.inf)
        order = np.argsort(far, axis=1)[:, :width]
        seen, far = np.take_along_axis(seen, order, 1), np.take_along_axis(far, order, 1)
        opened = seen < 0
        active = np.arange(len(queries))
        while len(active):
            steps = np.argsort(opened[active], axis=1, kind="stable")[:, :2]  # the nearest two not yet opened
            at = np.take_along_axis(seen[active], steps, 1)
            fresh = ~np.take_along_axis(opened[active], steps, 1)
            opened[active[:, None], steps] = True
            more = np.where((fresh & (at >= 0))[:, :, None], links[at], -1).reshape(len(active), -1).astype(np.int64)
            more[(more[:, :, None] == seen[active][:, None, :]).any(axis=2)] = -1
            more = _without_repeats(more)
            distance = self._distances(queries[active], more)
            all_far = np.hstack([far[active], distance])
            order = np.argsort(all_far, axis=1, kind="stable")[:, :width]
            far[active] = np.take_along_axis(all_far, order, 1)
            seen[active] = np.take_along_axis(np.hstack([seen[active], more]), order, 1)
            opened[active] = np.take_along_axis(np.hstack([opened[active], more < 0]), order, 1)
            active = active[~opened[active].all(axis=1)]
        return seen

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Points near each query, as rows of the matrix that the graph was built from; -1 where there are fewer."""
        queries = np.hstack([queries, np.zeros((len(queries), 1))]).astype(np.float32)
        out = []
        for at in range(0, len(queries), BATCH):
            part = queries[at : at + BATCH]
            seen = np.zeros((len(part), 1), np.int64)
            for level in reversed(range(len(self.neighbours))):
                seen = self._walk(part, seen, level, width if level == 0 else 4)
            out.append(np.where(seen >= 0, self.order[seen], -1))
        return np.concatenate(out)


def _without_repeats(ids: np.ndarray) -> np.ndarray:
    order = np.argsort(ids, axis=1, kind="stable")
    ordered = np.take_along_axis(ids, order, 1)
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
    out = np.empty_like(ids)
    np.put_along_axis(out, order, ordered, 1)
    return out


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, width: int = 96, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """About the ``count`` rows of the largest inner product with each query: ``query_id, rank, key, score``.

    Every shard of the rows has a graph; a search keeps ``width`` points in view and the shards' hits are merged.
    Scores are exact doubles of the original vectors. Equal vectors are one point with its smallest ids, so ties go
    to the smaller id. A query never finds rows of its own id. Vectors that are null or zero or have a null or
    infinite component take no part. A repeated row is found once. Other columns are left out.
    """

    def search(queries: pa.Table, candidates: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        asked, rows = matrix(queries.column("vector")), matrix(candidates.column("vector"))
        own, ids = queries.column("id").to_numpy(), candidates.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        order = order[np.append(True, np.diff(ids[order]) > 0)]
        rows, ids = np.ascontiguousarray(rows[order]) + 0.0, ids[order]
        _, first, point = np.unique(rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel(), return_index=True, return_inverse=True)
        by_point = np.argsort(point, kind="stable")
        nth = np.arange(len(ids)) - np.searchsorted(point[by_point], np.arange(len(first)))[point[by_point]]
        kept = nth <= count
        held = np.full((len(first), int(nth[kept].max()) + 1), -1)
        held[point[by_point][kept], nth[kept]] = ids[by_point][kept]
        near = LayeredGraph(rows[first]).search(asked, max(width, count + 1))
        scores, hits = [], []
        for at in range(0, len(asked), BATCH):
            part = near[at : at + BATCH]
            products = np.einsum("qd,qpd->qp", asked[at : at + BATCH], rows[first[part]])
            found = np.where(part[:, :, None] >= 0, held[part], -1).reshape(len(part), -1)
            products = np.repeat(products, held.shape[1], axis=1)
            gone = (found < 0) | (found == own[at : at + BATCH, None])
            top, which = best(np.where(gone, -np.inf, products), np.where(gone, -1, found), count)
            scores.append(top)
            hits.append(which)
        return np.concatenate(scores), np.concatenate(hits)

    rows = usable(vectors, key, vector, is_query).where(F.exists("vector", lambda x: x != 0))
    return ranked(search_shards(rows, SHARD, QUERY_BLOCK, search, count, "double"), key)
