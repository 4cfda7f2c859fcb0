"""Integrity checks of a finished mart: unique keys, resolvable facts, plays accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_CHECKS = (
    "chart_songs_key_unique", "albums_key_unique", "artists_key_unique", "dates_key_unique",
    "facts_unknown_song", "facts_unknown_album", "facts_unknown_artist", "facts_unknown_hour",
    "plays_unaccounted",
)


class MartIntegrityError(RuntimeError):
    pass


def _duplicate_keys(table: DataFrame, keys: list[str]) -> DataFrame:
    return table.agg((F.count(F.lit(1)) - F.count_distinct(*keys)).alias("v"))


def _unknown(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Facts whose key is missing from the dimension (a null key counts as missing).

    Facts are counted per key first, combining map-side, so the anti join sees one row per
    distinct key and a hot song, album or artist is never shuffled row by row.
    """
    per_key = facts.groupBy(fact_key).agg(F.count(F.lit(1)).alias("_n"))
    keys = dim.select(F.col(dim_key).alias(fact_key)).distinct()
    return per_key.join(keys, fact_key, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("v"))


def mart_integrity(spark: SparkSession, chart_songs: DataFrame, albums: DataFrame, artists: DataFrame,
                   dates: DataFrame, facts: DataFrame, plays: DataFrame, drops: DataFrame) -> DataFrame:
    """Nine rows (check_name, violations); every count is 0 for a correct mart."""
    checks = [
        _duplicate_keys(chart_songs, ["chart_id", "song_id"]),
        _duplicate_keys(albums, ["album_id"]),
        _duplicate_keys(artists, ["artist_id"]),
        _duplicate_keys(dates, ["date_id"]),
        _unknown(facts, chart_songs, "song_id", "song_id"),
        _unknown(facts, albums, "album_id", "album_id"),
        _unknown(facts, artists, "artist_id", "artist_id"),
        _unknown(facts, dates, "played_at_id", "date_id"),
        plays.select(F.lit(1).alias("s"))
        .unionByName(facts.select(F.lit(-1).alias("s")))
        .unionByName(drops.select(F.lit(-1).alias("s")))
        .agg(F.abs(F.coalesce(F.sum("s"), F.lit(0))).alias("v")),
    ]
    rows = None
    for name, check in zip(AUDIT_CHECKS, checks):
        row = check.select(F.lit(name).alias("check_name"), F.col("v").cast("bigint").alias("violations"))
        rows = row if rows is None else rows.unionByName(row)
    return rows


def assert_clean(spark: SparkSession, audit: DataFrame) -> DataFrame:
    """Fail when any check has violations. The nine audit rows are collected to decide and
    returned as they were computed, so the audit runs once."""
    rows = audit.collect()
    failing = [(r["check_name"], r["violations"]) for r in rows if r["violations"] != 0]
    if failing:
        raise MartIntegrityError(f"mart integrity checks failed: {failing}")
    return spark.createDataFrame(rows, audit.schema)
