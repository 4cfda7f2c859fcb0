"""Insert-only dimensions: albums, lead artists and clock hours.

An id seen with several spellings on one day keeps the smallest attribute combination (text by
code point, null lowest), so each id has exactly one row. Across days the first day wins and
later spellings never replace it: one ``min(struct(run_date, attributes))`` per id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.functions.dates import day_start, hour_key, hour_key_parts, plus_hours

ALBUM_ATTRIBUTES = ["album_name", "album_release_date", "album_total_tracks"]
ARTIST_ATTRIBUTES = ["artist_name"]


def _rows_distinct(snapshots: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    best = F.min(F.struct(*attributes)).alias("_best")
    return (snapshots.groupBy("run_date", key).agg(best)
            .select("run_date", key, *[F.col(f"_best.{a}").alias(a) for a in attributes]))


def album_rows_distinct(snapshots: DataFrame) -> DataFrame:
    return _rows_distinct(snapshots, "album_id", ALBUM_ATTRIBUTES)


def artist_rows_distinct(snapshots: DataFrame) -> DataFrame:
    return _rows_distinct(snapshots, "artist_id", ARTIST_ATTRIBUTES)


def _first_seen(snapshots: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    first = F.min(F.struct("run_date", *attributes)).alias("_first")
    return (snapshots.groupBy(key).agg(first)
            .select(key, *[F.col(f"_first.{a}").alias(a) for a in attributes],
                    F.col("_first.run_date").alias("valid_from")))


def album_dimension(snapshots: DataFrame) -> DataFrame:
    """Every album ever in a run with its first day's attributes; valid_from is that day."""
    return _first_seen(snapshots, "album_id", ALBUM_ATTRIBUTES)


def artist_dimension(snapshots: DataFrame) -> DataFrame:
    return _first_seen(snapshots, "artist_id", ARTIST_ATTRIBUTES)


def _new_on(snapshots: DataFrame, day: dt.date, key: str, attributes: list[str]) -> DataFrame:
    today = _rows_distinct(snapshots.where(F.col("run_date") == F.lit(day)), key, attributes)
    earlier = snapshots.where(F.col("run_date") < F.lit(day)).select(key)
    return (today.join(earlier, key, "left_anti")
            .select(key, *attributes, F.lit(day).alias("valid_from")))


def new_albums(snapshots: DataFrame, day: dt.date) -> DataFrame:
    return _new_on(snapshots, day, "album_id", ALBUM_ATTRIBUTES)


def new_artists(snapshots: DataFrame, day: dt.date) -> DataFrame:
    return _new_on(snapshots, day, "artist_id", ARTIST_ATTRIBUTES)


def insert_new(existing: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Candidate rows whose key the dimension does not hold yet (the rows to append)."""
    return candidates.join(existing.select(key), key, "left_anti")


def play_hours(plays: DataFrame) -> DataFrame:
    """Distinct hour keys of non-null play times."""
    return plays.where(F.col("played_at").isNotNull()).select(
        hour_key(F.col("played_at")).alias("date_id")).distinct()


def hour_rows(date_ids: DataFrame) -> DataFrame:
    return date_ids.select("date_id", *hour_key_parts(F.col("date_id")))


def hour_dimension(plays: DataFrame) -> DataFrame:
    """One row per clock hour with a play; the key sorts in time order."""
    return hour_rows(play_hours(plays))


def listener_dimension(plays: DataFrame, charted: DataFrame, listeners: DataFrame) -> DataFrame:
    """Listeners who played a song of the day's charts within the day, with the first date on which they did.

    ``charted`` has one row for each run date and song. The day's last midnight counts; late plays don't.
    """
    start = day_start(F.col("run_date"))
    in_day = F.col("played_at").between(start, plus_hours(start, F.lit(24)))
    first = plays.where(in_day & F.col("user_id").isNotNull()).join(charted, ["run_date", "song_id"], "left_semi").groupBy("user_id").agg(
        F.min("run_date").alias("valid_from"))
    return listeners.distinct().join(first, "user_id")
