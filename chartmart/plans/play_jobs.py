"""Jobs over play events and the fact table.

Each job takes a SparkSession and the folder holding the raw tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmart.operators import dimensions as dims
from chartmart.operators import facts as fx
from chartmart.operators import plays as pp
from chartmart.operators import reach
from chartmart.operators import reports as rp
from chartmart.operators import sessions
from chartmart.operators.audit import assert_clean, mart_integrity
from chartmart.operators.joins import bounded_broadcast
from chartmart.plans.inputs import facts, load_inputs, raw, snapshots
from chartmart.plans.mart import Mart, replay, song_lookup_from_chart_songs
from chartmart.plans.store import Commit, TableStore
from chartmart.schemas import FACT_COLUMNS, FACTS, LISTENER_DIMENSION
from chartmart.session import fresh_work_dir


def _lookup(spark: SparkSession, folder: str):
    t = raw(spark, folder)
    return t, fx.song_lookup(snapshots(t)), fx.snapshot_row_bound(t.chart_payloads, t.charts)


def play_fact_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the facts of all batches in the folder by run date, and return the table in ``target``.

    A batch date that the table has already is replaced, in one new version of the table.
    """
    t = raw(spark, folder)
    store = TableStore(spark, target or fresh_work_dir(spark, "facts"))
    written = store.write_dated(facts(t).select(*FACT_COLUMNS), "facts")
    dates = [row["run_date"].isoformat() for row in t.plays.select("run_date").distinct().collect() if row["run_date"]]
    commit = store.update(lambda commit: commit.replace_dates("facts", dates, written))
    return store.read_dated(commit, "facts", FACTS).select(*FACT_COLUMNS)


def song_reach_rolling(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Listeners that each song reached over the past 7 and 28 days, estimated from stored summaries.

    Summaries of dates that ``target`` has already are replaced.
    """
    t = raw(spark, folder)
    store = TableStore(spark, target or fresh_work_dir(spark, "reach"))
    written = store.write_dated(reach.listener_summaries(facts(t)), "listener_summaries")
    dates = [row["run_date"].isoformat() for row in t.plays.select("run_date").distinct().collect()]
    commit = store.update(lambda commit: commit.replace_dates("listener_summaries", dates, written))
    return reach.rolling_reach(store.read_dated(commit, "listener_summaries", reach.SUMMARIES))


def play_song_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t, lookup, bound = _lookup(spark, folder)
    return fx.play_song_lookup(t.plays, lookup, bound)


def dropped_play_report(spark: SparkSession, folder: str) -> DataFrame:
    t, lookup, bound = _lookup(spark, folder)
    return fx.dropped_plays(t.plays, lookup, bound)


def play_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t, lookup, bound = _lookup(spark, folder)
    return fx.play_reconciliation(t.plays, lookup, bound)


def play_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    return fx.play_time_parts(raw(spark, folder).plays)


def play_hours_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return fx.play_hours_distinct(raw(spark, folder).plays)


def hour_key(spark: SparkSession, folder: str) -> DataFrame:
    return fx.hour_keys(raw(spark, folder).plays)


def play_hour_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return fx.play_hour_lookup(raw(spark, folder).plays)


def song_daily_plays(spark: SparkSession, folder: str) -> DataFrame:
    return rp.song_daily_plays(facts(raw(spark, folder)))


def artist_play_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rp.artist_play_totals(facts(raw(spark, folder)))


def album_play_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = raw(spark, folder)
    return rp.album_play_totals(facts(t), dims.album_dimension(snapshots(t)))


def song_release_age(spark: SparkSession, folder: str) -> DataFrame:
    t = raw(spark, folder)
    bound = fx.snapshot_row_bound(t.chart_payloads, t.charts)
    return rp.song_release_age(facts(t), dims.album_dimension(snapshots(t)), bound)


def top_songs_by_plays(spark: SparkSession, folder: str) -> DataFrame:
    return rp.top_songs_by_plays(facts(raw(spark, folder)))


def hourly_play_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rp.hourly_play_profile(facts(raw(spark, folder)))


def distinct_listeners_per_song(spark: SparkSession, folder: str) -> DataFrame:
    return rp.distinct_listeners_per_song(facts(raw(spark, folder)))


def approx_distinct_listeners_per_song(spark: SparkSession, folder: str) -> DataFrame:
    return rp.approx_distinct_listeners_per_song(facts(raw(spark, folder)))


def gender_play_share(spark: SparkSession, folder: str) -> DataFrame:
    t = raw(spark, folder)
    return rp.gender_play_share(facts(t), t.listeners)


def country_play_share(spark: SparkSession, folder: str) -> DataFrame:
    t = raw(spark, folder)
    return rp.country_play_share(facts(t), t.listeners)


def approx_listener_play_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return rp.approx_listener_play_quantiles(raw(spark, folder).plays)


def approx_top_songs_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return rp.approx_top_songs_per_day(raw(spark, folder).plays)


def listener_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pp.listener_activity_summary(raw(spark, folder).plays)


def listener_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's plays, grouped into sessions without a pause of more than 30 minutes."""
    return sessions.listener_sessions(raw(spark, folder).plays)


def play_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return pp.play_dedup(raw(spark, folder).plays)


def late_play_report(spark: SparkSession, folder: str) -> DataFrame:
    return pp.late_play_report(raw(spark, folder).plays)


def listener_id_scan(spark: SparkSession, folder: str) -> DataFrame:
    return pp.listener_ids(raw(spark, folder).listeners)


def listener_dimension_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Add listeners of charted songs that the dimension in ``target`` lacks; rows that it has stay as they are."""
    t = raw(spark, folder)
    charted = snapshots(t).select("run_date", "song_id").distinct()
    found = dims.listener_dimension(t.plays, bounded_broadcast(charted, fx.snapshot_row_bound(t.chart_payloads, t.charts)), t.listeners)
    store = TableStore(spark, target or fresh_work_dir(spark, "listeners"))

    def add(commit: Commit) -> None:
        new = dims.insert_new(store.read_table(commit, "listeners", LISTENER_DIMENSION), found, "user_id")
        written = store.write(new.select(*LISTENER_DIMENSION.fieldNames()), "listeners")
        commit.tables["listeners"] = [*commit.tables.get("listeners", []), written]

    return store.read_table(store.update(add), "listeners", LISTENER_DIMENSION)


def hour_dimension_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    from chartmart.plans.chart_jobs import _dimension_version
    from chartmart.schemas import HOURS
    return _dimension_version(spark, "dates", dims.hour_dimension(raw(spark, folder).plays), HOURS, target)


def mart_integrity_audit(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Audit the newest published mart in ``target``; fails when any check finds a violation.

    The stored tables are checked, against the plays of the dates that they hold. A mart that isn't there yet is
    built from the whole input first.
    """
    t = raw(spark, folder)
    mart = Mart(spark, target or fresh_work_dir(spark, "audit"))
    commit = mart.store.latest() or replay(mart, load_inputs(t))
    songs, facts_stored = mart.table("chart_songs", commit), mart.table("facts", commit)
    plays = t.plays.where(F.col("run_date").cast("string").isin(commit.loaded_dates))
    drops = fx.dropped_plays(plays, song_lookup_from_chart_songs(songs), fx.snapshot_row_bound(t.chart_payloads, t.charts))
    audit = mart_integrity(spark, songs, mart.table("albums", commit), mart.table("artists", commit),
                           mart.table("dates", commit), facts_stored, plays, drops)
    return assert_clean(spark, audit)
