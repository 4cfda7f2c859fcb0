"""Values that jobs return for the made-up four-day chart, worked out by hand."""

import tempfile

import pytest

from chartmart.operators import facts as fx
from chartmart.operators.joins import BROADCAST_MAX_ROWS
from chartmart.operators.plays import listener_activity_summary
from chartmart.schemas import PLAYS as PLAY_SCHEMA
from tests.conftest import at, day, write_tables
from tests.test_scenario import CHART, PLAYS, scenario_payloads


@pytest.fixture(scope="module")
def chart_folder(spark):
    charts = [(CHART, "GLOBAL", "Top 3", 3, "playlist0000000000000A", day(1))]
    return write_tables(spark, tempfile.mkdtemp(prefix="chartmart-test-") + "/in", charts, scenario_payloads(), PLAYS)


H10, H11, H0, H9 = 2024010110, 2024010111, 2024010200, 2024010209
ITEMS = ["abc", "acd", "ade", "abe"]


def test_a_long_history_of_few_songs_is_broadcast(spark):
    plays = spark.createDataFrame([(1, 1, "a", at(1, 1), day(1)), (2, 1, None, at(1, 1), day(1))], "play_id long, user_id long, song_id string, played_at timestamp_ntz, run_date date")
    lookup = spark.createDataFrame([("a", day(1), "X", "P")], "song_id string, first_charted date, album_id string, artist_id string")
    facts = fx.play_facts(plays, lookup, BROADCAST_MAX_ROWS + 1)
    assert "BroadcastHashJoin" in facts._jdf.queryExecution().executedPlan().toString()
    assert [row.play_id for row in facts.collect()] == [1]
    drops = fx.dropped_plays(plays, lookup, None, hot_rows=1)  # without a bound the join shuffles
    assert [(row.play_id, row.reason) for row in drops.collect()] == [(2, "null_song")]


def test_listener_activity_reads_each_play_once(spark):
    plays = [(1, 7, "a", at(1, 1), day(1)), (1, 7, "a", at(1, 1), day(1)), (2, 7, "a", None, day(1)), (3, 7, None, at(1, 3), day(2)),
             (4, 7, "b", at(1, 2), day(2)), (5, None, "b", at(1, 2), day(2)), (6, 8, None, None, day(2))]
    summary = listener_activity_summary(spark.createDataFrame(plays, PLAY_SCHEMA))
    assert {tuple(r) for r in summary.collect()} == {(7, 4, 2, at(1, 1), at(1, 3)), (8, 1, 0, None, None)}
    assert "Expand" not in summary._jdf.queryExecution().executedPlan().toString()  # it would hold copies of each play
