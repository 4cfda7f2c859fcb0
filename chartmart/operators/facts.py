"""The fact load: resolve each play to listener, song, album, artist and hour keys.

A song is charted by date X once it is in any run snapshot dated on or before X; its album and
lead artist come from its earliest snapshot row (date, then chart, then position). The song
lookup has one row per charted song, bounded by the sum of chart sizes over landed chart days,
so it is broadcast when that bound, or else its counted size, is small and the plays, the largest
and most skewed table, are never shuffled for the lookup. Otherwise the join shuffles, and songs with very many
plays are split over several buckets with their lookup row repeated per bucket, so no task
gets a hot song's plays whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.functions.dates import hour_key, time_parts
from chartmart.operators.joins import BROADCAST_MAX_ROWS, HOT_KEY_ROWS, bounded_broadcast, skew_split_join
from chartmart.schemas import FACT_COLUMNS
from chartmart.session import checkpoint_root

DROP_REASONS = ("null_played_at", "null_song", "not_yet_charted", "never_charted")


def snapshot_row_bound(payloads: DataFrame, charts: DataFrame) -> int:
    """Upper bound on run snapshot rows: chart size summed over landed (chart, day) pairs.

    Reads two metadata columns only; no body is parsed.
    """
    days = payloads.select("chart_id", "run_date").distinct()
    total = days.join(charts.select("chart_id", "chart_size"), "chart_id").agg(
        F.sum("chart_size").alias("bound")).first()["bound"]
    return int(total or 0)


def song_lookup(snapshots: DataFrame) -> DataFrame:
    """One row per charted song: first charted date and the album and artist of that row."""
    first = F.min(F.struct("run_date", "chart_id", "position", "album_id", "artist_id"))
    return snapshots.groupBy("song_id").agg(first.alias("_f")).select(
        "song_id", F.col("_f.run_date").alias("first_charted"),
        F.col("_f.album_id").alias("album_id"), F.col("_f.artist_id").alias("artist_id"))


def _looked_up(plays: DataFrame, lookup: DataFrame, row_bound: int | None, how: str,
               hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    if row_bound is not None and row_bound > BROADCAST_MAX_ROWS:
        # The bound sums chart rows over all days; a long history may still name few songs.
        checkpoint_root(lookup.sparkSession)
        lookup = lookup.checkpoint()
        row_bound = lookup.count()
    if row_bound is not None and row_bound <= BROADCAST_MAX_ROWS:
        return plays.join(bounded_broadcast(lookup, row_bound), "song_id", how)
    return skew_split_join(plays, lookup, "song_id", how, hot_rows)


def play_song_lookup(plays: DataFrame, lookup: DataFrame, row_bound: int | None = None) -> DataFrame:
    rows = _looked_up(plays, lookup, row_bound, "inner")
    return rows.where(F.col("first_charted") <= F.col("run_date")).select(
        "play_id", "run_date", "song_id", "album_id", "artist_id")


def play_facts(plays: DataFrame, lookup: DataFrame, row_bound: int | None = None,
               hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """One fact per play with a time whose song is charted by the play's batch date.

    Repeated rows each give a fact; user_id is copied, not looked up.
    """
    rows = _looked_up(plays.where(F.col("played_at").isNotNull()), lookup, row_bound, "inner", hot_rows)
    return rows.where(F.col("first_charted") <= F.col("run_date")).select(
        "run_date", "play_id", "user_id", "song_id", "album_id", "artist_id",
        hour_key(F.col("played_at")).alias("played_at_id")).select(*FACT_COLUMNS)


def dropped_plays(plays: DataFrame, lookup: DataFrame, row_bound: int | None = None,
                  hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every play that gives no fact, with why: facts plus drops account for all plays."""
    rows = _looked_up(plays, lookup.select("song_id", "first_charted"), row_bound, "left", hot_rows)
    reason = (F.when(F.col("played_at").isNull(), F.lit("null_played_at"))
              .when(F.col("song_id").isNull(), F.lit("null_song"))
              .when(F.col("first_charted") > F.col("run_date"), F.lit("not_yet_charted"))
              .when(F.col("first_charted").isNull(), F.lit("never_charted")))
    return rows.select("play_id", "run_date", "user_id", "song_id", "played_at",
                       reason.alias("reason")).where(F.col("reason").isNotNull())


def play_reconciliation(plays: DataFrame, lookup: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Per batch date: plays received, facts loaded and drops by reason, in one pass."""
    rows = _looked_up(plays, lookup.select("song_id", "first_charted"), row_bound, "left")
    outcome = (F.when(F.col("played_at").isNull(), F.lit("null_played_at"))
               .when(F.col("song_id").isNull(), F.lit("null_song"))
               .when(F.col("first_charted") > F.col("run_date"), F.lit("not_yet_charted"))
               .when(F.col("first_charted").isNull(), F.lit("never_charted"))
               .otherwise(F.lit("fact")))
    tagged = rows.select("run_date", outcome.alias("outcome"))
    return tagged.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("plays"),
        *[F.count_if(F.col("outcome") == name).alias(name if name != "fact" else "facts")
          for name in ("fact",) + DROP_REASONS])


def play_time_parts(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("played_at").isNotNull()).select("play_id", *time_parts(F.col("played_at")))


def play_hours_distinct(plays: DataFrame) -> DataFrame:
    timed = plays.where(F.col("played_at").isNotNull())
    return (timed.groupBy("run_date", hour_key(F.col("played_at")).alias("date_id"))
            .agg(F.count(F.lit(1)).alias("plays")))


def hour_keys(plays: DataFrame) -> DataFrame:
    timed = plays.where(F.col("played_at").isNotNull()).select("played_at").distinct()
    return timed.select("played_at", hour_key(F.col("played_at")).alias("date_id"))


def play_hour_lookup(plays: DataFrame) -> DataFrame:
    """The hour-dimension key of each timed play. The key is computed, not joined, because the
    dimension is keyed by the same arithmetic: every timed play meets exactly one hour row."""
    return plays.where(F.col("played_at").isNotNull()).select(
        "play_id", "run_date", hour_key(F.col("played_at")).alias("date_id"))
