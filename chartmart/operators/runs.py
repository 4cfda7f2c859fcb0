"""Runs: which landed payload becomes the day's chart, and the run snapshot it yields.

A run is a (chart_id, run_date) with at least one accepted payload; the latest landed accepted
payload wins, ties going to the larger payload id. The choice is an aggregate per chart and day
on payload metadata, so the bulky item arrays are not shuffled to make it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartmart.operators.payloads import explode_items, gated_payloads, snapshot_fields
from chartmart.schemas import STAGED_SNAPSHOT_COLUMNS


def run_selection(payloads: DataFrame, charts: DataFrame) -> DataFrame:
    """Per (chart_id, run_date) landed: landed and accepted counts and the chosen payload."""
    gated = gated_payloads(payloads, charts).select(
        "chart_id", "run_date", "payload_id", "landed_at", "accepted")
    winner = F.max(F.when(F.col("accepted"), F.struct("landed_at", "payload_id")))
    return (gated.groupBy("chart_id", "run_date")
            .agg(F.count(F.lit(1)).alias("landed"),
                 F.count_if(F.col("accepted")).alias("accepted"),
                 winner["payload_id"].alias("payload_id")))


def run_snapshot_select(payloads: DataFrame, charts: DataFrame) -> DataFrame:
    sel = run_selection(payloads, charts)
    return sel.select("chart_id", "run_date", "landed", "accepted", "payload_id",
                      F.col("payload_id").isNotNull().alias("is_run"))


def chosen_pages(payloads: DataFrame, charts: DataFrame) -> DataFrame:
    """The accepted payload of every run, with its kept items (one row per run).

    Ranking accepted payloads within their (chart, day) keeps one parse of each body; only the
    accepted payloads of a day meet in one task, a handful per chart and day.
    """
    gated = gated_payloads(payloads, charts).where(F.col("accepted"))
    order = Window.partitionBy("chart_id", "run_date").orderBy(
        F.col("landed_at").desc(), F.col("payload_id").desc())
    return (gated.select("chart_id", "run_date", "payload_id", "landed_at", "kept")
            .withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1).drop("_rank"))


def run_snapshots(payloads: DataFrame, charts: DataFrame, with_payload_id: bool = True) -> DataFrame:
    """The run snapshot: one row per item of each run's accepted payload, release dates
    normalised, all text exactly as sent."""
    pages = chosen_pages(payloads, charts)
    rows = explode_items(pages, F.col("kept"), ["chart_id", "run_date", "payload_id"])
    fields = snapshot_fields(F.col("item.track"), True)
    head = ["chart_id", "run_date", "position"] + (["payload_id"] if with_payload_id else [])
    return rows.select(*head, *fields)


def staged_snapshot(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(*STAGED_SNAPSHOT_COLUMNS)


def chart_runs(snapshots: DataFrame) -> DataFrame:
    """One row per run with its 1-based index among the chart's runs and the next run's date.

    The window holds one row per run of one chart, a few hundred per year.
    """
    runs = snapshots.select("chart_id", "run_date").distinct()
    order = Window.partitionBy("chart_id").orderBy("run_date")
    return runs.select("chart_id", "run_date",
                       F.row_number().over(order).alias("run_idx"),
                       F.lead("run_date").over(order).alias("next_run"))


def chart_song_ids(snapshots: DataFrame) -> DataFrame:
    return (snapshots.groupBy("run_date", "song_id")
            .agg(F.count_distinct("chart_id").alias("charts")))


def chart_coverage_gaps(payloads: DataFrame, charts: DataFrame) -> DataFrame:
    """Calendar days strictly inside a chart's run span that are not runs."""
    sel = run_selection(payloads, charts)
    runs = sel.where(F.col("payload_id").isNotNull()).select("chart_id", "run_date")
    span = runs.groupBy("chart_id").agg(F.min("run_date").alias("first"), F.max("run_date").alias("last"))
    days = span.where(F.datediff("last", "first") > 1).select(
        "chart_id", F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1))).alias("gap_date"))
    gaps = days.join(runs.withColumnRenamed("run_date", "gap_date"), ["chart_id", "gap_date"], "left_anti")
    landed = sel.select("chart_id", F.col("run_date").alias("gap_date"), F.lit(True).alias("_landed"))
    return (gaps.join(landed, ["chart_id", "gap_date"], "left")
            .select("chart_id", "gap_date", F.coalesce("_landed", F.lit(False)).alias("landed")))


def payload_landing_delay(payloads: DataFrame, charts: DataFrame) -> DataFrame:
    gated = gated_payloads(payloads, charts).select(
        "chart_id", "run_date", "payload_id", "landed_at", "accepted")
    winner = F.max(F.when(F.col("accepted"), F.struct("landed_at", "payload_id")))
    agg = gated.groupBy("chart_id", "run_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("accepted")).alias("failed"),
        F.min("landed_at").alias("first_landed_at"),
        winner["landed_at"].alias("_chosen_at"))
    micros = F.timestamp_diff("MICROSECOND", F.col("run_date").cast("timestamp_ntz"), F.col("_chosen_at"))
    delay = F.floor(micros / F.lit(60_000_000))
    return agg.select("chart_id", "run_date", "attempts", "failed", "first_landed_at",
                      delay.cast("bigint").alias("delay_minutes"))
