"""Jobs over landed chart responses and the chart history they give.

Each job takes a SparkSession and the folder holding the raw tables and returns a DataFrame.
Jobs that write (ingest, dimensions, replay) write below the session's checkpoint folder or a
folder given by the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmart.operators import dimensions as dims
from chartmart.operators import history
from chartmart.operators import payloads as pl
from chartmart.operators import runs as rn
from chartmart.operators import songs
from chartmart.operators.forecast import chart_exit_forecast as exit_forecast
from chartmart.operators.profile import response_fields
from chartmart.plans.inputs import default_day, raw, snapshots
from chartmart.plans.store import Commit, TableStore, run_together
from chartmart.operators.generate import hour_grid as grid_of
from chartmart.schemas import ALBUMS, ARTISTS, REJECTS, RUN_SNAPSHOTS, STAGED_SNAPSHOT
from chartmart.session import fresh_work_dir


def payload_scan(spark: SparkSession, folder: str) -> DataFrame:
    return pl.payload_scan(raw(spark, folder).chart_payloads)


def response_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the raw responses by path and type."""
    return response_fields(raw(spark, folder).chart_payloads)


def payload_json_parse(spark: SparkSession, folder: str) -> DataFrame:
    return pl.payload_kinds(raw(spark, folder).chart_payloads)


def chart_items_explode(spark: SparkSession, folder: str) -> DataFrame:
    return pl.chart_items(raw(spark, folder).chart_payloads)


def chart_first_n(spark: SparkSession, folder: str) -> DataFrame:
    t = raw(spark, folder)
    return pl.chart_first_n(t.chart_payloads, t.charts)


def chart_flatten(spark: SparkSession, folder: str) -> DataFrame:
    t = raw(spark, folder)
    return pl.chart_flatten(t.chart_payloads, t.charts)


def lead_artist_pick(spark: SparkSession, folder: str) -> DataFrame:
    t = raw(spark, folder)
    return pl.lead_artist_pick(t.chart_payloads, t.charts)


def release_date_normalize(spark: SparkSession, folder: str) -> DataFrame:
    t = raw(spark, folder)
    return pl.release_date_normalize(t.chart_payloads, t.charts)


def release_date_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = raw(spark, folder)
    return pl.release_date_repair_audit(t.chart_payloads, t.charts)


def chart_shape_gate(spark: SparkSession, folder: str) -> DataFrame:
    t = raw(spark, folder)
    return pl.chart_shape_gate(t.chart_payloads, t.charts)


def duplicate_song_gate(spark: SparkSession, folder: str) -> DataFrame:
    t = raw(spark, folder)
    return pl.duplicate_song_gate(t.chart_payloads, t.charts)


def payload_rejects(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rejected payloads with their first failed check; raw bodies go to a quarantine folder."""
    t = raw(spark, folder)
    target = quarantine_dir or fresh_work_dir(spark, "quarantine")
    pl.payload_rejects(t.chart_payloads, t.charts, keep_body=True).select(*REJECTS.fieldNames()) \
        .hint("rebalance", "run_date").write.mode("errorifexists").partitionBy("run_date").parquet(target)
    stored = spark.read.schema(REJECTS).parquet(target)
    return stored.select("payload_id", "chart_id", "run_date", "landed_at", "reason")


def run_snapshot_select(spark: SparkSession, folder: str) -> DataFrame:
    t = raw(spark, folder)
    return rn.run_snapshot_select(t.chart_payloads, t.charts)


def chart_payload_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Gate, choose and flatten every landed payload into the run snapshot.

    Rejects go to quarantine with their reason; the snapshot is written partitioned by run date,
    one folder per date, and a commit names the folder of each date, so ingesting a date again
    replaces that date's partition and nothing else.
    """
    t = raw(spark, folder)
    store = TableStore(spark, target or fresh_work_dir(spark, "ingest"))
    rejects = pl.payload_rejects(t.chart_payloads, t.charts, keep_body=True).select(*REJECTS.fieldNames())
    written = run_together({
        "quarantine": lambda: store.write_dated(rejects, "quarantine", "ingest"),
        "run_snapshots": lambda: store.write_dated(rn.run_snapshots(t.chart_payloads, t.charts), "run_snapshots", "ingest"),
    })
    dates = [r["run_date"].isoformat() for r in t.chart_payloads.select("run_date").distinct().collect()]

    def enter(commit: Commit) -> None:
        for table, folders in written.items():
            commit.replace_dates(table, dates, folders)

    return store.read_dated(store.update(enter), "run_snapshots", RUN_SNAPSHOTS).select(
        "chart_id", "run_date", "position", "payload_id", *STAGED_SNAPSHOT.fieldNames()[3:])


def chart_song_ids(spark: SparkSession, folder: str) -> DataFrame:
    return rn.chart_song_ids(snapshots(raw(spark, folder)))


def chart_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = raw(spark, folder)
    return rn.chart_coverage_gaps(t.chart_payloads, t.charts)


def payload_landing_delay(spark: SparkSession, folder: str) -> DataFrame:
    t = raw(spark, folder)
    return rn.payload_landing_delay(t.chart_payloads, t.charts)


def chart_run_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return songs.chart_run_lengths(snapshots(raw(spark, folder)))


def chart_movement_summary(spark: SparkSession, folder: str) -> DataFrame:
    return songs.chart_movement_summary(snapshots(raw(spark, folder)))


def song_peak_positions(spark: SparkSession, folder: str) -> DataFrame:
    return songs.song_peak_positions(snapshots(raw(spark, folder)))


def artist_chart_days(spark: SparkSession, folder: str) -> DataFrame:
    return songs.artist_chart_days(snapshots(raw(spark, folder)))


def song_market_reach(spark: SparkSession, folder: str) -> DataFrame:
    t = raw(spark, folder)
    return songs.song_market_reach(snapshots(t), t.charts)


def song_counting_upsert(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    t = raw(spark, folder)
    return songs.song_counting_upsert(snapshots(t), day or default_day(t.chart_payloads, t.charts))


def absent_song_flags(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    t = raw(spark, folder)
    return songs.absent_song_flags(snapshots(t), day or default_day(t.chart_payloads, t.charts))


def chart_exit_restamp(spark: SparkSession, folder: str) -> DataFrame:
    return songs.chart_exit_restamp(snapshots(raw(spark, folder)))


def chart_exit_first_absence(spark: SparkSession, folder: str) -> DataFrame:
    return songs.chart_exit_first_absence(snapshots(raw(spark, folder)))


def album_rows_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return dims.album_rows_distinct(snapshots(raw(spark, folder)))


def artist_rows_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return dims.artist_rows_distinct(snapshots(raw(spark, folder)))


def new_albums(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    t = raw(spark, folder)
    return dims.new_albums(snapshots(t), day or default_day(t.chart_payloads, t.charts))


def new_artists(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    t = raw(spark, folder)
    return dims.new_artists(snapshots(t), day or default_day(t.chart_payloads, t.charts))


def _dimension_version(spark: SparkSession, name: str, rows: DataFrame, schema, target: str | None) -> DataFrame:
    """Write a dimension as a new version folder and publish it; earlier versions stay as they are."""
    store = TableStore(spark, target or fresh_work_dir(spark, name))
    written = store.write(rows.select(*schema.fieldNames()), name)
    return store.read_table(store.update(lambda commit: commit.tables.update({name: [written]})), name, schema)


def album_dimension_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _dimension_version(spark, "albums", dims.album_dimension(snapshots(raw(spark, folder))), ALBUMS, target)


def artist_dimension_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _dimension_version(spark, "artists", dims.artist_dimension(snapshots(raw(spark, folder))), ARTISTS, target)


def album_history_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every version of each album's and artist's attributes, in one new version of both tables."""
    snaps = snapshots(raw(spark, folder))
    store = TableStore(spark, target or fresh_work_dir(spark, "histories"))
    histories = {"album_history": history.album_history(snaps), "artist_history": history.artist_history(snaps)}
    written = run_together({name: lambda name=name, rows=rows: [store.write(rows, name)] for name, rows in histories.items()})
    commit = store.update(lambda commit: commit.tables.update(written))
    return store.read_table(commit, "album_history", histories["album_history"].schema)


def chart_exit_forecast(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """How likely each song of the latest third of run dates is to leave its chart by the next run.

    The run snapshots are stored first, as learning and forecasting both read them.
    """
    store = TableStore(spark, target or fresh_work_dir(spark, "forecast"))
    snaps = snapshots(raw(spark, folder)).select("chart_id", "run_date", "song_id", "position")
    return exit_forecast(store.read([store.write(snaps, "run_snapshots")], snaps.schema))


def hour_grid(spark: SparkSession, folder: str) -> DataFrame:
    return grid_of(raw(spark, folder).chart_payloads.select("run_date").distinct())

