"""A four-day chart of size 3, worked out by hand, loaded every way the mart can be loaded."""

import datetime as dt

import pytest

from chartmart.operators.payloads import payload_rejects
from chartmart.plans import chart_jobs, play_jobs
from chartmart.plans.inputs import raw
from tests.conftest import at, day, page, track, write_tables

SONGS = {"a": ("X", "P"), "b": ("X", "P"), "c": ("Y", "Q"), "d": ("Z", "Q"), "e": ("Z", "R")}
RELEASE = {"X": "2022-05-20", "Y": "1985", "Z": "1985-09"}
CHARTS_BY_DAY = {1: [("a", 90), ("b", 80), ("c", 70)], 2: [("a", 91), ("c", 71), ("d", 60)],
                 3: [("a", 92), ("d", 61), ("e", 50)], 4: [("a", 93), ("b", 85), ("e", 51)]}
CHART = "chart0000000000000000A"


def scenario_payloads():
    rows = []
    for n, chart in CHARTS_BY_DAY.items():
        items = [track(s, SONGS[s][0], [SONGS[s][1]], RELEASE[SONGS[s][0]], p) for s, p in chart]
        rows.append((100 + n, CHART, day(n), at(n, 8), f"landing/{n}.json", page(items)))
    # A failed attempt after the good one on day 2 must not replace it.
    rows.append((200, CHART, day(2), at(2, 9), "landing/2b.json", '{"error": {"status": 429, "message": "slow"}}'))
    return rows


PLAYS = [
    (1, 1, "a", at(1, 10), day(1)), (2, 1, "a", at(1, 10), day(1)), (3, 2, "d", at(1, 11), day(1)),
    (4, 2, "b", at(2, 0), day(1)), (5, 1, "c", at(2, 0), day(2)), (6, 3, "b", at(2, 9), day(2)),
]


@pytest.fixture()
def folder(spark, scratch):
    charts = [(CHART, "GLOBAL", "Top 3", 3, "playlist0000000000000A", day(1))]
    return write_tables(spark, scratch + "/in", charts, scenario_payloads(), PLAYS)


EXPECTED = {
    "a": (90, day(1), 4, None, None), "b": (80, day(1), 2, None, None), "c": (70, day(1), 2, day(4), day(3)),
    "d": (60, day(2), 2, day(4), day(4)), "e": (50, day(3), 2, None, None),
}


def songs_of(df):
    return {r["song_id"]: (r["song_popularity"], r["entered_charts"], r["days_in_charts"], r["left_charts"],
                           r["left_charts_first_absence"]) for r in df.collect()}


def test_dimensions_and_facts(spark, folder):
    albums = {r["album_id"]: (r["album_release_date"], r["valid_from"])
              for r in chart_jobs.album_dimension_load(spark, folder).collect()}
    assert albums == {"X": (dt.date(2022, 5, 20), day(1)), "Y": (dt.date(1985, 1, 1), day(1)), "Z": (None, day(2))}
    artists = {r["artist_id"]: r["valid_from"] for r in chart_jobs.artist_dimension_load(spark, folder).collect()}
    assert artists == {"P": day(1), "Q": day(1), "R": day(3)}
    hours = sorted(r["date_id"] for r in play_jobs.hour_dimension_load(spark, folder).collect())
    assert hours == [2024010110, 2024010111, 2024010200, 2024010209]
    facts = play_jobs.play_fact_load(spark, folder).collect()
    assert sorted((r["play_id"], r["song_id"]) for r in facts) == [(1, "a"), (2, "a"), (4, "b"), (5, "c"), (6, "b")]
    drops = play_jobs.dropped_play_report(spark, folder).collect()
    assert [(r["play_id"], r["reason"]) for r in drops] == [(3, "not_yet_charted")]


def test_movement_and_stints(spark, folder):
    moves = {r["run_date"]: (r["new_songs"], r["stayed"], r["reentered"], r["exited"], r["still_out"])
             for r in chart_jobs.chart_movement_summary(spark, folder).collect()}
    assert moves == {day(1): (3, 0, 0, 0, 0), day(2): (1, 2, 0, 1, 0), day(3): (1, 2, 0, 1, 1),
                     day(4): (0, 2, 1, 1, 1)}
    stints = {(r["song_id"], r["stint_no"]): (r["first_run"], r["last_run"], r["runs"], r["exited_on"])
              for r in chart_jobs.chart_run_lengths(spark, folder).collect()}
    assert stints[("b", 1)] == (day(1), day(1), 1, day(2))
    assert stints[("b", 2)] == (day(4), day(4), 1, None)
    assert stints[("c", 1)] == (day(1), day(2), 2, day(3))


def test_integrity_audit_is_clean(spark, folder):
    rows = {r["check_name"]: r["violations"] for r in play_jobs.mart_integrity_audit(spark, folder).collect()}
    assert len(rows) == 9 and set(rows.values()) == {0}


def test_fact_load_replaces_dates(spark, folder, scratch):
    once = play_jobs.play_fact_load(spark, folder, target=scratch + "/facts").count()
    assert play_jobs.play_fact_load(spark, folder, target=scratch + "/facts").count() == once > 0


def test_payload_of_unknown_chart_is_rejected(spark, folder):
    t = raw(spark, folder)
    rejects = payload_rejects(t.chart_payloads, t.charts.limit(0)).select("reason").distinct().collect()
    assert "unknown_chart" in {r["reason"] for r in rejects}
