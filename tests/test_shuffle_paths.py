"""Joins past their broadcast bound: the shuffled plan, with hot keys split, gives the same rows."""

import os

import pytest

from chartmart.operators.facts import dropped_plays, play_facts, snapshot_row_bound, song_lookup
from chartmart.operators.joins import hot_keys, skew_split_join
from chartmart.plans.inputs import raw, snapshots

SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize("hot_rows", [1_000_000_000, 200])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_fact_lookup_without_broadcast_matches(spark, data_dir, where, hot_rows):
    folder = os.path.join(data_dir, where)
    if not os.path.isdir(folder):
        pytest.skip(f"no {where} tables here")
    t = raw(spark, folder)
    bound = snapshot_row_bound(t.chart_payloads, t.charts)
    lookup = song_lookup(snapshots(t))
    broadcast_facts = sorted(play_facts(t.plays, lookup, bound).collect())
    broadcast_drops = sorted(dropped_plays(t.plays, lookup, bound).collect())

    for k, v in SHUFFLE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        facts = play_facts(t.plays, lookup, None, hot_rows=hot_rows)
        shuffled_facts = sorted(facts.collect())
        shuffled_drops = sorted(dropped_plays(t.plays, lookup, None, hot_rows=hot_rows).collect())
        final_plan = facts._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in SHUFFLE_SETTINGS:
            spark.conf.unset(k)
    # The plays meet the song lookup in a shuffled join; only the chart registry is broadcast.
    assert "SortMergeJoin" in final_plan or "ShuffledHashJoin" in final_plan
    assert shuffled_facts == broadcast_facts
    assert shuffled_drops == broadcast_drops


def test_hot_keys_split_and_every_row_meets_its_lookup_once(spark):
    # Made-up rows: key "hot" holds most of them, "cold" a few, and a null key never matches.
    big = spark.createDataFrame([(i, "hot") for i in range(50)] + [(100 + i, "cold") for i in range(3)]
                                + [(200, None), (200, None)], "id long, k string")
    lookup = spark.createDataFrame([("hot", 1), ("cold", 2), ("unused", 3)], "k string, v int")
    hot, count = hot_keys(big, "k", hot_rows=10)
    assert count == 1 and hot.collect()[0]["_buckets"] == 5
    inner = sorted(tuple(r) for r in skew_split_join(big, lookup, "k", "inner", hot_rows=10).collect())
    assert inner == sorted(tuple(r) for r in big.join(lookup, "k", "inner").collect())
    left = sorted(skew_split_join(big, lookup, "k", "left", hot_rows=10).collect(), key=repr)
    assert left == sorted(big.join(lookup, "k", "left").collect(), key=repr)
