"""Every version of an album's or artist's attributes, with the dates between which it was valid.

The insert-only dimensions keep the first version only. Versions follow an id through the run dates on which it
appears, at most one row for each, so the windows here stay small however many charts name the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartmart.operators.dimensions import ALBUM_ATTRIBUTES, ARTIST_ATTRIBUTES, album_rows_distinct, artist_rows_distinct


def _versions(rows: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Number the versions of each key; ``rows`` have one row for each key and run date.

    A version starts when any attribute differs from the key's previous appearance, nulls being equal. Attributes that
    return to earlier values make a new version. ``valid_to`` is the start of the next one, null for the current one.
    """
    in_time = Window.partitionBy(key).orderBy("run_date")
    values = F.struct(*attributes)
    before = F.lag(values).over(in_time)
    starts = rows.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values))
    return starts.select(key, F.row_number().over(in_time).cast("int").alias("version_no"), *attributes,
                         F.col("run_date").alias("valid_from"), F.lead("run_date").over(in_time).alias("valid_to"))


def album_history(snapshots: DataFrame) -> DataFrame:
    return _versions(album_rows_distinct(snapshots), "album_id", ALBUM_ATTRIBUTES)


def artist_history(snapshots: DataFrame) -> DataFrame:
    return _versions(artist_rows_distinct(snapshots), "artist_id", ARTIST_ATTRIBUTES)


def valid_on(rows: DataFrame, history: DataFrame, key: str, day: str = "run_date") -> DataFrame:
    """Rows with the attributes that their key had on their date; null before its first version."""
    versions = history.drop("version_no")
    current = (F.col("valid_from") <= F.col(day)) & (F.col("valid_to").isNull() | (F.col(day) < F.col("valid_to")))
    return rows.join(versions.withColumnRenamed(key, "_key"), (F.col(key) == F.col("_key")) & current, "left").drop("_key", "valid_from", "valid_to")
