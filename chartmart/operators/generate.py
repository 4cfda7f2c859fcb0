"""Repeatable stand-in data: hourly grids, uniform draws with replacement, synthetic plays.

Draws are hashes of (seed, purpose, draw number), reduced modulo the number of keys, and then
joined to densely numbered keys. Dense numbering avoids a single global window: keys are
hash-bucketed, numbered inside their bucket, and offset by the counts of the buckets before
them (one small row per bucket). The result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartmart.functions.dates import HOURS_PER_GRID, day_start, plus_hours
from chartmart.functions.draws import uniform_index
from chartmart.operators.joins import bounded_broadcast

KEY_BUCKETS = 1024
DEFAULT_PLAYS_PER_DAY = 500


def hour_grid(days: DataFrame) -> DataFrame:
    """25 instants per date: midnight through the next midnight, both included."""
    slots = F.sequence(F.lit(0), F.lit(HOURS_PER_GRID - 1))
    return days.select("run_date", F.explode(slots).alias("slot")).select(
        "run_date", F.col("slot").cast("int").alias("slot"),
        plus_hours(day_start(F.col("run_date")), F.col("slot")).alias("slot_at"))


def dense_index(keys: DataFrame, key: str, group: list[str] | None = None,
                buckets: int = KEY_BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Number distinct keys 0..k-1 within each group, deterministically.

    Returns (indexed keys with ``idx``, group sizes with ``choices``). The key numbering window
    is per (group, bucket); the offsets window is per group over ``buckets`` rows.
    """
    group = group or []
    distinct = keys.select(*group, key).distinct()
    bucketed = distinct.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    within = Window.partitionBy(*group, "_bucket").orderBy(key)
    numbered = bucketed.withColumn("_rn", F.row_number().over(within) - 1)
    sizes = numbered.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(running), F.lit(0)))
    indexed = numbered.join(offsets.select(*group, "_bucket", "_offset"), [*group, "_bucket"]).select(
        *group, key, (F.col("_offset") + F.col("_rn")).alias("idx"))
    totals = sizes.groupBy(*group).agg(F.sum("_size").alias("choices"))
    return indexed, totals


def sample_with_replacement(spark: SparkSession, keys: DataFrame, key: str, n: int, seed: int,
                            purpose: str = "sample") -> DataFrame:
    """Exactly ``n`` draws (0..n-1), each a uniformly drawn key; an empty key set is an error."""
    indexed, totals = dense_index(keys, key)
    count = totals.agg(F.sum("choices")).first()[0] or 0
    if count == 0:
        raise ValueError(f"cannot draw from an empty set of {key} values")
    draws = spark.range(n).select(F.col("id").alias("draw"))
    picked = draws.withColumn("idx", uniform_index(seed, purpose, [F.col("draw")], F.lit(count)))
    return picked.join(bounded_broadcast(indexed, count), "idx").select("draw", key)


def synthetic_plays(spark: SparkSession, listeners: DataFrame, snapshots: DataFrame,
                    n: int = DEFAULT_PLAYS_PER_DAY, seed: int = 0) -> DataFrame:
    """``n`` stand-in plays per run date: a listener, a song of that day's charts and one of the
    day's 25 hourly instants, each drawn independently, uniformly, with replacement.

    The rows come from one ``range(days * n)``: row i is draw i mod n of day number i div n,
    so no join multiplies days by draws.
    """
    users, user_totals = dense_index(listeners, "user_id")
    user_count = user_totals.agg(F.sum("choices")).first()[0] or 0
    if user_count == 0:
        raise ValueError("cannot generate plays: the listener table is empty")
    songs, song_totals = dense_index(snapshots, "song_id", group=["run_date"])
    # Days are numbered by one window over the per-day totals: one row per run date.
    day_order = Window.orderBy("run_date")
    days = song_totals.select("run_date", "choices", (F.row_number().over(day_order) - 1).alias("day_no"))
    day_count = days.count()
    if day_count == 0:
        raise ValueError("cannot generate plays: there is no accepted chart run to draw songs from")
    rows = spark.range(day_count * n).select(
        (F.col("id") / F.lit(n)).cast("bigint").alias("day_no"), (F.col("id") % F.lit(n)).alias("draw"))
    rows = rows.join(bounded_broadcast(days, day_count), "day_no")
    day_key: Column = F.col("run_date").cast("string")
    drawn = rows.select(
        "run_date", "draw",
        uniform_index(seed, "user", [day_key, F.col("draw")], F.lit(user_count)).alias("user_idx"),
        uniform_index(seed, "song", [day_key, F.col("draw")], F.col("choices")).alias("song_idx"),
        uniform_index(seed, "hour", [day_key, F.col("draw")], F.lit(HOURS_PER_GRID)).alias("slot"))
    with_user = drawn.join(bounded_broadcast(users.withColumnRenamed("idx", "user_idx"), user_count), "user_idx")
    song_bound = song_totals.agg(F.sum("choices")).first()[0] or 0
    with_song = with_user.join(
        bounded_broadcast(songs.withColumnRenamed("idx", "song_idx"), song_bound), ["run_date", "song_idx"])
    return with_song.select(
        "run_date", "draw", "user_id", "song_id",
        plus_hours(day_start(F.col("run_date")), F.col("slot")).alias("played_at"))
