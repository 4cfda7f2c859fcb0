"""How likely each charted song is to be missing from its chart's next run.

A logistic model of two things known on the day: how far down the chart the song stands, and in what share of the
chart's runs so far it has been. One distributed aggregate reduces the past to counts in at most a hundred cells; the
model is fitted to these on the driver and applied as a column expression.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartmart.operators.runs import chart_runs

STEPS = 10  # cells for each of the two features
#: Where the model starts and what it falls back to without a past: one song in five leaves.
PRIOR = np.array([np.log(0.25), 0.0, 0.0])


def forecast_dates(snapshots: DataFrame) -> list[dt.date]:
    """The last third of the run dates, rounded up, two at least."""
    dates = sorted(row["run_date"] for row in snapshots.select("run_date").distinct().collect())
    return dates[-max(2, -(-len(dates) // 3)):]


def chart_standing(snapshots: DataFrame) -> DataFrame:
    """Each song of each run with its features, and whether it ``left`` by the next run (null without one)."""
    per_song = Window.partitionBy("chart_id", "song_id").orderBy("run_idx")
    rows = snapshots.select("chart_id", "run_date", "song_id", "position").join(
        chart_runs(snapshots), ["chart_id", "run_date"]).join(
        snapshots.groupBy("chart_id", "run_date").agg(F.max("position").alias("size")), ["chart_id", "run_date"])
    stays = F.coalesce(F.lead("run_idx").over(per_song) == F.col("run_idx") + 1, F.lit(False))
    return rows.select("chart_id", "run_date", "song_id", "next_run", (F.col("position") / F.col("size")).alias("depth"),
                       (F.row_number().over(per_song) / F.col("run_idx")).alias("presence"),
                       F.when(F.col("next_run").isNotNull(), ~stays).alias("left"))


def fit_exits(standing: DataFrame, until: dt.date) -> np.ndarray:
    """Coefficients of the model, from songs whose next run is on or before ``until``."""
    past = standing.where(F.col("next_run") <= F.lit(until))
    cells = past.groupBy(F.ceil(F.col("depth") * STEPS), F.ceil(F.col("presence") * STEPS)).agg(
        F.avg("depth"), F.avg("presence"), F.count(F.lit(1)), F.count_if("left")).collect()
    table = np.array([row[2:] for row in cells], float).reshape(-1, 4)
    x, n, left = np.column_stack([np.ones(len(table)), table[:, :2]]), table[:, 2], table[:, 3]
    weights = PRIOR.copy()
    for _ in range(25):  # Newton's method, held near the prior by one song's weight
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (left - n * p) - (weights - PRIOR)
        weights = weights + np.linalg.solve(x.T @ (x * (n * p * (1 - p))[:, None]) + np.eye(3), gradient)
    return weights


def exit_probability(weights: np.ndarray) -> Column:
    start, depth, presence = map(float, weights)
    return 1 / (1 + F.exp(-(start + depth * F.col("depth") + presence * F.col("presence"))))


def chart_exit_forecast(snapshots: DataFrame) -> DataFrame:
    """The probability to leave for each song of the forecast dates' runs; learns up to the first of these dates."""
    dates = forecast_dates(snapshots)
    standing = chart_standing(snapshots)
    weights = fit_exits(standing, dates[0]) if dates else PRIOR
    return standing.where(F.col("run_date").isin(dates)).select("chart_id", "run_date", "song_id", exit_probability(weights).alias("exit_probability"))
