"""Join helpers: broadcast a side only behind a proven bound on its size, and split hot keys
when the join has to shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.session import checkpoint_root

# A lookup side is broadcast when its row count is proven to stay below this bound. Rows of the
# lookups broadcast here are under ~120 bytes, so the cap keeps a broadcast well under 500 MB.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, row_bound: int | None,
                      max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast when ``row_bound`` proves it fits; else leave the join to a
    shuffle (sort-merge with adaptive skew splitting)."""
    if row_bound is not None and row_bound <= max_rows:
        return F.broadcast(small)
    return small


def counted_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a table that is cheap to count (a small registry read straight from Parquet)
    when its counted size fits."""
    return bounded_broadcast(small, small.count(), max_rows)


# A key with at least this many rows on the large side is hot: its rows are spread over
# ceil(rows / HOT_KEY_ROWS) buckets, about one advisory-sized task each (plays rows are ~64 bytes).
HOT_KEY_ROWS = 2_000_000


def hot_keys(big: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS) -> tuple[DataFrame, int]:
    """Keys with at least ``hot_rows`` rows in ``big`` and the buckets each is split into.

    The count reads one column and combines map-side. There are at most rows/hot_rows hot keys;
    they are checkpointed to the shared checkpoint folder, so the count is computed once.
    """
    checkpoint_root(big.sparkSession)
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") >= F.lit(hot_rows)).select(
        key, F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int").alias("_buckets")).checkpoint()
    return hot, hot.count()


def skew_split_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                    hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Shuffled join of ``big`` to a lookup with one row per ``key``, hot keys split.

    Rows of a hot key are spread over its buckets by a hash of the whole row (deterministic, so
    a retried task sends each row to the same bucket) and the key's lookup row is repeated once
    per bucket, so every row still meets exactly one lookup row. Other keys keep bucket 0 and
    their single lookup row. ``how`` is ``inner`` or ``left``. Rows with a null key match nothing:
    they skip the shuffle, and a left join gives them back without lookup values.
    """
    unmatched = big.where(F.col(key).isNull())
    joined = _split_join(big.where(F.col(key).isNotNull()), lookup, key, how, hot_rows)
    return joined.unionByName(unmatched, allowMissingColumns=True) if how == "left" else joined


def _split_join(big: DataFrame, lookup: DataFrame, key: str, how: str, hot_rows: int) -> DataFrame:
    hot, hot_count = hot_keys(big, key, hot_rows)
    if hot_count == 0:
        return big.join(lookup, key, how)
    buckets = bounded_broadcast(hot, hot_count)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    tagged = big.join(buckets, key, "left").withColumn(
        "_salt", F.when(F.col("_buckets").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_buckets")).cast("int"))
    ).drop("_buckets")
    spread = lookup.join(buckets, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1))).drop("_buckets")
    return tagged.join(spread, [key, "_salt"], how).drop("_salt")
