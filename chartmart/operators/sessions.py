"""Listening sessions: a listener's plays without a longer pause between them.

Plays of one half hour of the clock are never more than 30 minutes apart, so each such half hour is one piece of a
session whatever it holds. Plays travel once, to be reduced to one row for each piece and song; only these rows travel
again, to be put in order and merged for each listener.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartmart.functions.dates import hour_key

PAUSE = "INTERVAL '30' MINUTE"


def listener_sessions(plays: DataFrame) -> DataFrame:
    """One row per listener and session: its first and last play, its plays and their distinct songs.

    A session goes on as long as the next play comes within 30 minutes, that included, across midnight and batch dates.
    Re-delivered plays count once. Plays without a listener or a time belong to none.
    """
    piece = ["user_id", "half_hour"]
    half_hour = hour_key(F.col("played_at")) * 2 + (F.minute("played_at") >= 30).cast("int")
    timed = plays.where("user_id IS NOT NULL AND played_at IS NOT NULL").select("user_id", half_hour.alias("half_hour"), "song_id", "played_at", "play_id")
    songs = timed.repartition(*piece).groupBy(*piece, "song_id").agg(
        F.min("played_at").alias("first"), F.max("played_at").alias("last"), F.count_distinct("play_id").alias("plays"))
    in_time, in_piece = Window.partitionBy("user_id").orderBy("half_hour"), Window.partitionBy(*piece).orderBy("song_id")
    whole_piece = in_piece.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Of a piece, one row alone can start a session.
    numbered = songs.repartition("user_id").select("*", (F.row_number().over(in_piece) == 1).alias("leads"), F.min("first").over(whole_piece).alias("begins"))
    numbered = numbered.withColumn("before", F.max("last").over(in_time.rangeBetween(Window.unboundedPreceding, -1)))
    starts = F.col("leads") & F.coalesce(F.col("begins") > F.col("before") + F.expr(PAUSE), F.lit(True))
    numbered = numbered.withColumn("starts", starts.cast("int")).withColumn("session_no", F.sum("starts").over(in_time).cast("int"))
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("plays").alias("plays"),
        F.count_distinct("song_id").alias("songs"))
