"""How many different listeners a song reached over past days, from one small summary for each song and date.

A summary is a sketch of the date's listeners. Sketches of several dates merge into one of all their listeners, so any
range of dates is answered without the plays, and a new date adds its own summaries only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

#: Sketches have 2**13 registers: a standard error of about 1.2%, and 8 KB at most.
REGISTERS = 13
SUMMARIES = StructType([StructField("run_date", DateType()), StructField("song_id", StringType()), StructField("plays", LongType()),
                        StructField("listeners", BinaryType())])


def listener_summaries(facts: DataFrame) -> DataFrame:
    """One row per song and run date with its plays and the sketch of its listeners."""
    return facts.groupBy("run_date", "song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.hll_sketch_agg("user_id", REGISTERS).alias("listeners"))


def rolling_reach(summaries: DataFrame, windows: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Plays and estimated listeners of the calendar days up to each date on which a song was played.

    The windows hold a song's dates, one row each.
    """
    by_day = Window.partitionBy("song_id").orderBy(F.datediff("run_date", F.lit("1970-01-01").cast("date")))
    frames = {days: by_day.rangeBetween(1 - days, 0) for days in windows}
    return summaries.select(
        "run_date", "song_id", *[F.sum("plays").over(frame).alias(f"plays_{days}d") for days, frame in frames.items()],
        *[F.hll_sketch_estimate(F.hll_union_agg("listeners").over(frame)).alias(f"listeners_{days}d") for days, frame in frames.items()])


def reach_between(summaries: DataFrame, first, last) -> DataFrame:
    """Plays and estimated listeners of each song over any range of dates, both included."""
    return summaries.where(F.col("run_date").between(F.lit(first), F.lit(last))).groupBy("song_id").agg(
        F.sum("plays").alias("plays"), F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners"))
