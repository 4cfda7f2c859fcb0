"""Estimated reach of songs against exact counts."""

from pyspark.sql import functions as F

from chartmart.operators.reach import listener_summaries, reach_between, rolling_reach
from chartmart.plans import play_jobs
from tests.conftest import day


def exact(facts, days):
    return facts.select("run_date", "song_id").distinct().alias("d").join(facts.alias("f"), F.expr(
        f"d.song_id = f.song_id AND f.run_date BETWEEN date_sub(d.run_date, {days - 1}) AND d.run_date")).groupBy("d.run_date", "d.song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))


def test_estimates_are_near(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    facts = play_jobs.play_fact_load(spark, folder).select("run_date", "song_id", "user_id").cache()
    got = {(r.run_date, r.song_id): r for r in play_jobs.song_reach_rolling(spark, folder).collect()}
    for days in (7, 28):
        off = []
        rows = exact(facts, days).collect()
        assert len(rows) == len(got)
        for r in rows:
            mine = got[r.run_date, r.song_id]
            assert mine[f"plays_{days}d"] == r.plays
            off.append(abs(mine[f"listeners_{days}d"] - r.listeners) / max(r.listeners, 1) if abs(mine[f"listeners_{days}d"] - r.listeners) > 1 else 0)
        assert max(off) < 0.2 and sorted(off)[int(0.95 * len(off))] < 0.05
    facts.unpersist()


def test_calendar_days_and_unknown_listeners(spark):
    facts = spark.createDataFrame([(day(1), "a", 1), (day(1), "a", 1), (day(7), "a", 2), (day(8), "a", None), (day(15), "A", None)],
                                  "run_date date, song_id string, user_id bigint")
    summaries = listener_summaries(facts)
    assert sorted(tuple(r) for r in rolling_reach(summaries).collect()) == [
        (day(1), "a", 2, 2, 1, 1), (day(7), "a", 3, 3, 2, 2), (day(8), "a", 2, 4, 1, 2), (day(15), "A", 1, 1, 0, 0)]
    assert {tuple(r) for r in reach_between(summaries, day(7), day(15)).collect()} == {("a", 2, 1), ("A", 1, 0)}
