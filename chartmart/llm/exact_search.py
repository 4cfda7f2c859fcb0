"""Exact search for the highest integer inner products, as tiled matrix products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from chartmart.llm.vectors import best, matrix, ranked, search_shards, usable

#: Rows of a shard, queries of a block, and both sides of one matrix product.
SHARD, QUERY_BLOCK, TILE = 65_536, 16_384, 2048
#: Doubles hold whole numbers below this one exactly.
WHOLE = 2.0**53


def top_products(vectors: DataFrame, is_query: Column, count: int = 5, scale: int = 256, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """Each query's ``count`` highest inner products with all other rows: ``query_id, rank, key, score``.

    Components count as ``floor(scale * x)``. ``is_query`` chooses the queries among the rows. Ties go to the smaller
    id; a query never finds rows of its own id. Rows with a null id, vector or component, or a component that isn't
    finite, take no part. Repeated candidates are each found; a repeated query is asked once. Other columns are
    left out.
    """

    def search(queries: pa.Table, candidates: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        asked, rows = (np.floor(scale * matrix(t.column("vector"))) for t in (queries, candidates))
        if np.abs(asked).max() * np.abs(rows).max() * rows.shape[1] >= WHOLE:
            asked, rows = asked.astype(np.int64), rows.astype(np.int64)
        own, ids = queries.column("id").to_numpy(), candidates.column("id").to_numpy()
        found = []
        for i in range(0, len(asked), TILE):
            scores = np.full((len(asked[i : i + TILE]), 0), 0, np.int64)
            hits = scores.copy()
            for j in range(0, len(rows), TILE):
                product = (asked[i : i + TILE] @ rows[j : j + TILE].T).astype(np.int64)
                same = own[i : i + TILE, None] == ids[j : j + TILE]
                product[same] = np.iinfo(np.int64).min + 1
                top, which = best(product, np.where(same, -1, ids[j : j + TILE]), count)
                scores, hits = best(np.hstack([scores, top]), np.hstack([hits, which]), count)
            found.append((scores, hits))
        return tuple(np.concatenate(side) for side in zip(*found, strict=True))

    return ranked(search_shards(usable(vectors, key, vector, is_query), SHARD, QUERY_BLOCK, search, count, "bigint"), key)
