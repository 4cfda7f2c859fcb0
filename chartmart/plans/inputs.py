"""Shared inputs of the jobs: raw tables of a folder and the derivations most jobs start from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmart.operators.facts import play_facts, snapshot_row_bound, song_lookup
from chartmart.operators.runs import run_selection, run_snapshots
from chartmart.plans.mart import LoadInputs
from chartmart.sources.tables import RawTables, load_raw_tables


def raw(spark: SparkSession, folder: str) -> RawTables:
    return load_raw_tables(spark, folder)


def load_inputs(tables: RawTables) -> LoadInputs:
    return LoadInputs(tables.chart_payloads, tables.charts, tables.plays)


def snapshots(tables: RawTables) -> DataFrame:
    return run_snapshots(tables.chart_payloads, tables.charts)


def facts(tables: RawTables) -> DataFrame:
    """The fact table over the whole input, broadcasting the song lookup within its bound."""
    bound = snapshot_row_bound(tables.chart_payloads, tables.charts)
    return play_facts(tables.plays, song_lookup(snapshots(tables)), bound)


def run_dates(payloads: DataFrame) -> list[dt.date]:
    """Distinct run dates of the landed payloads, ascending (one small row per day)."""
    return sorted(r["run_date"] for r in payloads.select("run_date").distinct().collect())


def chart_run_dates(payloads: DataFrame, charts: DataFrame) -> list[dt.date]:
    """Dates on which at least one chart has an accepted payload, ascending."""
    runs = run_selection(payloads, charts).where(F.col("payload_id").isNotNull())
    return sorted(r["run_date"] for r in runs.select("run_date").distinct().collect())


def default_day(payloads: DataFrame, charts: DataFrame) -> dt.date:
    """The day a single-date job runs for when none is given: the latest date with a run."""
    dates = chart_run_dates(payloads, charts)
    if not dates:
        raise ValueError("no chart payload has been accepted")
    return dates[-1]


def on_day(df: DataFrame, day: dt.date) -> DataFrame:
    return df.where(F.col("run_date") == F.lit(day))
