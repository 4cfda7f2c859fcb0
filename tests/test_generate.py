"""Laws of the draws: exact counts, keys from the set, independence from partitioning."""

import pytest
from pyspark.sql import functions as F

from chartmart.operators.generate import hour_grid, sample_with_replacement


def test_sample_exact_and_repeatable(spark):
    keys = spark.range(0, 50).select((F.col("id") * 7).alias("k"))
    a = sample_with_replacement(spark, keys, "k", 5000, seed=3)
    b = sample_with_replacement(spark, keys.repartition(7), "k", 5000, seed=3)
    assert a.count() == 5000 and a.select("draw").distinct().count() == 5000
    assert a.exceptAll(b).count() == 0
    counts = [r["count"] for r in a.groupBy("k").count().collect()]
    assert len(counts) == 50 and min(counts) > 50 and max(counts) < 160
    assert a.join(keys, "k", "left_anti").count() == 0
    c = sample_with_replacement(spark, keys, "k", 5000, seed=4)
    assert c.exceptAll(a).count() > 0


def test_sample_from_empty_set_fails(spark):
    with pytest.raises(ValueError):
        sample_with_replacement(spark, spark.range(0).withColumnRenamed("id", "k"), "k", 10, seed=1)


def test_hour_grid_has_25_slots(spark):
    days = spark.createDataFrame([("2024-03-31",), ("2024-10-27",)], "d string").selectExpr("to_date(d) AS run_date")
    grid = hour_grid(days).collect()
    assert len(grid) == 50
    last = [r for r in grid if r["slot"] == 24]
    assert sorted(str(r["slot_at"]) for r in last) == ["2024-04-01 00:00:00", "2024-10-28 00:00:00"]
