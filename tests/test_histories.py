"""Sessions, attribute versions and exit forecasts on made-up rows, and the forecast on held-out dates."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from chartmart.operators.forecast import chart_exit_forecast, chart_standing
from chartmart.operators.history import album_history, artist_history, valid_on
from chartmart.operators.sessions import listener_sessions
from chartmart.plans.inputs import raw, snapshots
from chartmart.schemas import PLAYS
from tests.conftest import at, day


def test_sessions_by_hand(spark):
    plays = [(1, 7, "a", at(1, 23, 50), day(1)), (1, 7, "a", at(1, 23, 50), day(1)),  # delivered twice
             (2, 7, "b", at(2, 0, 20), day(2)),  # exactly 30 minutes later
             (3, 7, "b", at(2, 0, 50) + dt.timedelta(microseconds=1), day(4)),
             (4, 7, None, at(2, 1, 5), day(2)), (5, 7, "a", None, day(2)), (6, None, "a", at(2, 1), day(2)),
             (7, 8, None, at(2, 1), day(2)), (8, 9, "a", dt.datetime(1970, 1, 1), day(2))]
    got = {tuple(r) for r in listener_sessions(spark.createDataFrame(plays, PLAYS)).collect()}
    assert got == {(7, 1, at(1, 23, 50), at(2, 0, 20), 2, 2), (7, 2, at(2, 0, 50) + dt.timedelta(microseconds=1), at(2, 1, 5), 2, 1),
                   (8, 1, at(2, 1), at(2, 1), 1, 0), (9, 1, dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1), 1, 1)}
    assert listener_sessions(spark.createDataFrame([], PLAYS)).count() == 0


def test_sessions_against_a_plain_version(spark):
    rng = random.Random(5)
    plays = [(n, rng.choice([1, 1, 1, 2, 3]), rng.choice("abc"), at(1, 0) + dt.timedelta(minutes=rng.choice([1, 5, 30]) * rng.randrange(300)), day(1))
             for n in range(400)]
    want, rows = set(), sorted(plays, key=lambda p: (p[1], p[3]))
    sessions = []
    for p in rows:
        if not sessions or sessions[-1][-1][1] != p[1] or p[3] - sessions[-1][-1][3] > dt.timedelta(minutes=30):
            sessions.append([])
        sessions[-1].append(p)
    count = {}
    for s in sessions:
        user = s[0][1]
        count[user] = count.get(user, 0) + 1
        want.add((user, count[user], s[0][3], s[-1][3], len(s), len({p[2] for p in s})))
    assert {tuple(r) for r in listener_sessions(spark.createDataFrame(plays, PLAYS).repartition(5)).collect()} == want


def test_a_return_to_old_values_is_a_new_version(spark):
    names = ["One", "One", "Two", None, None, "One"]
    rows = [(day(2 * n + 1), "x", name, dt.date(2020, 1, 1), 9, "p", "Ann") for n, name in enumerate(names)]
    rows += [(day(1), "x", "Two", None, 9, "p", "ann"), (day(2), "y", "Y", None, None, "q", None)]  # a second spelling on one day
    snaps = spark.createDataFrame(rows, "run_date date, album_id string, album_name string, album_release_date date, album_total_tracks int, artist_id string, artist_name string")
    history = album_history(snaps)
    got = sorted((r.album_id, r.version_no, r.album_name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect())
    assert got == [("x", 1, "One", 1, 5), ("x", 2, "Two", 5, 7), ("x", 3, None, 7, 11), ("x", 4, "One", 11, None), ("y", 1, "Y", 2, None)]
    assert sorted((r.artist_id, r.version_no, r.artist_name) for r in artist_history(snaps).collect()) == [("p", 1, "Ann"), ("q", 1, None)]
    asked = spark.createDataFrame([(day(d), a) for d, a in ((4, "x"), (5, "x"), (20, "x"), (1, "y"), (3, "z"))], "run_date date, album_id string")
    found = {(r.run_date.day, r.album_id): r.album_name for r in valid_on(asked, history, "album_id").collect()}
    assert found == {(4, "x"): "One", (5, "x"): "Two", (20, "x"): "One", (1, "y"): None, (3, "z"): None}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_on_held_out_dates(spark, data_dir, size):
    snaps = snapshots(raw(spark, f"{data_dir}/{size}")).select("chart_id", "run_date", "song_id", "position").cache()
    forecast = chart_exit_forecast(snaps)
    rows = forecast.join(chart_standing(snaps).select("chart_id", "run_date", "song_id", "left"), ["chart_id", "run_date", "song_id"]).collect()
    assert len(rows) == snaps.where(F.col("run_date") >= min(r.run_date for r in rows)).count()
    assert all(0 <= r.exit_probability <= 1 for r in rows)
    left, stayed = ([r.exit_probability for r in rows if r.left is side] for side in (True, False))
    better = sum((a > b) + (a == b) / 2 for a in left for b in stayed) / (len(left) * len(stayed))
    share, mean = len(left) / (len(left) + len(stayed)), sum(left + stayed) / (len(left) + len(stayed))
    assert better >= 0.7 and abs(share - mean) < 0.1, (better, share, mean)
    snaps.unpersist()


def test_forecast_without_a_past(spark):
    snaps = spark.createDataFrame([("c", day(1), "a", 1)], "chart_id string, run_date date, song_id string, position int")
    assert [r.exit_probability for r in chart_exit_forecast(snaps).collect()] == [pytest.approx(0.2)]
    assert chart_exit_forecast(snaps.limit(0)).count() == 0


def test_plays_travel_once_for_sessions(spark):
    plan = listener_sessions(spark.createDataFrame([(1, 7, "a", at(1, 1), day(1))], PLAYS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan  # the plays, then their pieces
