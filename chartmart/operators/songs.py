"""The chart-song table and the chart-history reports built on run snapshots.

The chart-song table is what a day-by-day load leaves: insert-only attributes from the song's
first run in a chart, a counter of runs containing it, and an exit stamp. It is computed here in
closed form with one aggregate per (chart_id, song_id), so a whole history costs one shuffle
instead of one pass per day. Per-chart run order comes from the small run table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartmart.operators.joins import counted_broadcast
from chartmart.operators.runs import chart_runs
from chartmart.schemas import CHART_SONG_COLUMNS

SONG_ATTRIBUTES = ["song_name", "artist_id", "album_id", "song_duration_ms", "explicit", "popularity"]


def _on_or_before(snapshots: DataFrame, day: dt.date | None) -> DataFrame:
    return snapshots if day is None else snapshots.where(F.col("run_date") <= F.lit(day))


def song_counters(snapshots: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Counting upsert after every run up to ``day``: first-seen attributes, entry date, count."""
    rows = _on_or_before(snapshots, day)
    first = F.min(F.struct("run_date", *SONG_ATTRIBUTES))
    agg = rows.groupBy("chart_id", "song_id").agg(
        first.alias("_first"), F.count(F.lit(1)).cast("int").alias("days_in_charts"),
        F.max("run_date").alias("last_seen"))
    return agg.select(
        "chart_id", "song_id",
        *[F.col(f"_first.{c}").alias("song_popularity" if c == "popularity" else c) for c in SONG_ATTRIBUTES],
        F.col("_first.run_date").alias("entered_charts"), "days_in_charts",
        F.col("_first.run_date").alias("valid_from"), "last_seen")


def song_counting_upsert(snapshots: DataFrame, day: dt.date) -> DataFrame:
    cols = [c for c in CHART_SONG_COLUMNS if not c.startswith("left_charts")]
    return song_counters(snapshots, day).select(*cols)


def chart_songs(snapshots: DataFrame, day: dt.date | None = None) -> DataFrame:
    """The chart-song table after all runs (up to ``day``), with both exit stamps.

    left_charts (restamp) is the chart's latest run date for songs absent from it;
    left_charts_first_absence is the chart's first run after the song's last run.
    """
    rows = _on_or_before(snapshots, day)
    counters = song_counters(rows)
    runs = chart_runs(rows)
    latest = runs.groupBy("chart_id").agg(F.max("run_date").alias("latest_run"))
    next_run = runs.select("chart_id", F.col("run_date").alias("last_seen"), "next_run")
    joined = counters.join(latest, "chart_id").join(next_run, ["chart_id", "last_seen"])
    absent = F.col("last_seen") < F.col("latest_run")
    return joined.select(
        *[c for c in CHART_SONG_COLUMNS if not c.startswith("left_charts")],
        F.when(absent, F.col("latest_run")).alias("left_charts"),
        F.when(absent, F.col("next_run")).alias("left_charts_first_absence"))


def chart_exit_restamp(snapshots: DataFrame) -> DataFrame:
    return chart_songs(snapshots).select("chart_id", "song_id", "left_charts")


def chart_exit_first_absence(snapshots: DataFrame) -> DataFrame:
    return chart_songs(snapshots).select(
        "chart_id", "song_id", F.col("left_charts_first_absence").alias("left_charts"))


def absent_song_flags(snapshots: DataFrame, day: dt.date) -> DataFrame:
    """Songs known to each chart with a run on ``day``, flagged when missing from that run."""
    rows = _on_or_before(snapshots, day)
    known = rows.groupBy("chart_id", "song_id").agg(F.max("run_date").alias("last_seen"))
    charts_today = rows.where(F.col("run_date") == F.lit(day)).select("chart_id").distinct()
    return (known.join(charts_today, "chart_id", "left_semi")
            .select("chart_id", "song_id", (F.col("last_seen") < F.lit(day)).alias("absent")))


def _indexed_presence(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with the run's index in its chart (run table joined on (chart, date))."""
    runs = chart_runs(snapshots)
    return snapshots.select("chart_id", "run_date", "song_id", "position").join(
        runs, ["chart_id", "run_date"])


def chart_run_lengths(snapshots: DataFrame) -> DataFrame:
    """Stints: maximal series of consecutive runs of a chart containing the song.

    Gaps and islands: run index minus the song's own row number is constant within a stint.
    The window is per (chart, song), at most one row per run of that chart.
    """
    rows = _indexed_presence(snapshots)
    per_song = Window.partitionBy("chart_id", "song_id").orderBy("run_idx")
    islands = rows.withColumn("_island", F.col("run_idx") - F.row_number().over(per_song))
    stints = islands.groupBy("chart_id", "song_id", "_island").agg(
        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
        F.count(F.lit(1)).cast("int").alias("runs"), F.min("position").alias("best_position"),
        F.max("run_idx").alias("_last_idx"))
    runs = chart_runs(snapshots).select("chart_id", F.col("run_idx").alias("_last_idx"),
                                        F.col("next_run").alias("exited_on"))
    numbered = Window.partitionBy("chart_id", "song_id").orderBy("first_run")
    return (stints.join(runs, ["chart_id", "_last_idx"])
            .select("chart_id", "song_id", F.row_number().over(numbered).cast("int").alias("stint_no"),
                    "first_run", "last_run", "runs", "exited_on",
                    F.col("best_position").cast("int").alias("best_position")))


def chart_movement_summary(snapshots: DataFrame) -> DataFrame:
    """Per run: new, stayed, re-entered, exited and still-out counts.

    Each snapshot row learns its song's previous run index in the chart (a per-song window);
    per-run flag counts then give the rest through windows over the chart's small run table:
    exited(r) = size(r-1) - stayed(r); still_out(r) = new up to r-2 - (size(r-1) - new(r-1))
    - reentered(r).
    """
    rows = _indexed_presence(snapshots)
    per_song = Window.partitionBy("chart_id", "song_id").orderBy("run_idx")
    prev = F.lag("run_idx").over(per_song)
    flagged = rows.select("chart_id", "run_date", "run_idx", prev.alias("prev_idx"))
    per_run = flagged.groupBy("chart_id", "run_date", "run_idx").agg(
        F.count(F.lit(1)).alias("size"),
        F.count_if(F.col("prev_idx").isNull()).alias("new_songs"),
        F.count_if(F.col("prev_idx") == F.col("run_idx") - 1).alias("stayed"),
        F.count_if(F.col("prev_idx") < F.col("run_idx") - 1).alias("reentered"))
    by_run = Window.partitionBy("chart_id").orderBy("run_idx")
    cumulative_new = F.sum("new_songs").over(by_run.rowsBetween(Window.unboundedPreceding, -2))
    prev_size = F.lag("size").over(by_run)
    prev_new = F.lag("new_songs").over(by_run)
    exited = F.coalesce(prev_size - F.col("stayed"), F.lit(0))
    still_out = F.coalesce(cumulative_new - (prev_size - prev_new) - F.col("reentered"), F.lit(0))
    return per_run.select("chart_id", "run_date", "new_songs", "stayed", "reentered",
                          exited.cast("bigint").alias("exited"), still_out.cast("bigint").alias("still_out"))


def song_peak_positions(snapshots: DataFrame) -> DataFrame:
    """Best position per (chart, song), first date there, runs held there and all runs."""
    per_position = snapshots.groupBy("chart_id", "song_id", "position").agg(
        F.min("run_date").alias("first_date"), F.count(F.lit(1)).alias("held"))
    return per_position.groupBy("chart_id", "song_id").agg(
        F.min(F.struct("position", "first_date", "held")).alias("_peak"),
        F.sum("held").cast("int").alias("runs")).select(
        "chart_id", "song_id", F.col("_peak.position").cast("int").alias("peak_position"),
        F.col("_peak.first_date").alias("first_peak_date"),
        F.col("_peak.held").cast("int").alias("runs_at_peak"), "runs")


def artist_chart_days(snapshots: DataFrame) -> DataFrame:
    """Per chart and lead artist: runs led, distinct songs, most songs in one run, first/last run."""
    per_run = snapshots.groupBy("chart_id", "artist_id", "run_date").agg(
        F.count(F.lit(1)).alias("in_run"))
    runs = per_run.groupBy("chart_id", "artist_id").agg(
        F.count(F.lit(1)).alias("runs"), F.max("in_run").alias("max_songs_in_run"),
        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"))
    songs = snapshots.groupBy("chart_id", "artist_id").agg(F.count_distinct("song_id").alias("songs"))
    return runs.join(songs, ["chart_id", "artist_id"]).select(
        "chart_id", "artist_id", "runs", "songs", "max_songs_in_run", "first_run", "last_run")


def song_market_reach(snapshots: DataFrame, charts: DataFrame) -> DataFrame:
    """Per run date and song: how many charts and distinct markets carried it, and its best
    position that day.

    A song appears at most once per chart run, so a (date, song) group holds at most one row per
    chart, whatever the play volume; the chart registry (one row per chart) is joined by
    broadcast behind a counted bound.
    """
    markets = counted_broadcast(charts.select("chart_id", "market"))
    rows = snapshots.select("run_date", "chart_id", "song_id", "position").join(markets, "chart_id")
    return rows.groupBy("run_date", "song_id").agg(
        F.count(F.lit(1)).alias("charts"), F.count_distinct("market").alias("markets"),
        F.min("position").alias("best_position"))
