"""Play events as received: de-duplication, lateness and per-listener activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.schemas import PLAY_COLUMNS


def play_dedup(plays: DataFrame) -> DataFrame:
    """One row per play_id. Re-deliveries are identical rows; genuine repeats have new ids."""
    return plays.select(*PLAY_COLUMNS).distinct()


def late_play_report(plays: DataFrame) -> DataFrame:
    played_day = F.to_date(F.col("played_at"))
    days_late = F.datediff(F.col("run_date"), played_day)
    return plays.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("played_at").isNull()).alias("null_time"),
        F.count_if(played_day < F.col("run_date")).alias("late"),
        F.count_if(played_day == F.col("run_date")).alias("on_time"),
        F.count_if(played_day > F.col("run_date")).alias("ahead"),
        F.max(F.when(played_day < F.col("run_date"), days_late)).cast("int").alias("max_days_late"))


def listener_activity_summary(plays: DataFrame) -> DataFrame:
    """Per listener: distinct play ids, distinct songs, first and last play time.

    Re-deliveries share a play_id and its song, so plays are first counted for each song. Two distinct counts in one
    aggregate would hold every play twice in memory.
    """
    songs = plays.where(F.col("user_id").isNotNull()).groupBy("user_id", "song_id").agg(
        F.count_distinct("play_id").alias("plays"), F.min("played_at").alias("first"), F.max("played_at").alias("last"))
    return songs.groupBy("user_id").agg(
        F.sum("plays").alias("plays"), F.count("song_id").alias("songs"),
        F.min("first").alias("first_played_at"), F.max("last").alias("last_played_at"))


def listener_ids(listeners: DataFrame) -> DataFrame:
    return listeners.select("user_id").distinct()
