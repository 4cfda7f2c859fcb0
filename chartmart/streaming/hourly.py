"""Plays per clock hour, kept current as plays stream in.

Re-deliveries are dropped by the stream de-duplication. Each micro-batch of new,
unique plays then updates two versioned tables: the distinct (hour, listener) pairs, to which a
batch appends only pairs not seen before (only the stored pairs of the batch's dates are read), and the small
per-hour totals, rewritten with the batch's increments. Late plays update their own hour however
late they come; nothing is dropped for lateness. A batch already committed is skipped when a
restart replays it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from chartmart.functions.dates import hour_key
from chartmart.plans.store import Commit, TableStore
from chartmart.streaming.dedup import add_new_plays
from chartmart.streaming.sources import run_available

HOUR_LISTENERS = StructType([StructField("date_id", LongType()), StructField("played_on", DateType()), StructField("user_id", LongType())])
HOUR_COUNTS = StructType([StructField("date_id", LongType()), StructField("plays", LongType()),
                          StructField("listeners", LongType())])
#: A date with this many folders of listeners is written again as one.
COMPACT_AFTER_FOLDERS = 16


def apply_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    timed = batch.where(F.col("played_at").isNotNull()).select(
        hour_key(F.col("played_at")).alias("date_id"), F.to_date("played_at").alias("played_on"), "user_id")
    dates = [row["played_on"].isoformat() for row in timed.select("played_on").distinct().collect()]

    def add(commit: Commit) -> bool | None:
        if commit.marks.get("plays", -1) >= batch_id:
            return False
        plays_in = timed.groupBy("date_id").agg(F.count(F.lit(1)).alias("plays_in"))
        known = store.read_dated(commit, "hour_listeners", HOUR_LISTENERS, dates)
        pairs = timed.where(F.col("user_id").isNotNull()).distinct()
        new_pairs = store.write_dated(pairs.join(known, ["date_id", "user_id"], "left_anti"), "hour_listeners", f"b{batch_id}", "played_on")
        added = store.read([folder for folders in new_pairs.values() for folder in folders], HOUR_LISTENERS)
        piled = [day for day, folders in commit.partitions.get("hour_listeners", {}).items()
                 if day in new_pairs and len(folders) >= COMPACT_AFTER_FOLDERS]
        commit.add_dates("hour_listeners", new_pairs)
        if piled:
            whole = store.write_dated(store.read_dated(commit, "hour_listeners", HOUR_LISTENERS, piled), "hour_listeners", f"b{batch_id}", "played_on")
            commit.replace_dates("hour_listeners", piled, whole)
        new_listeners = added.groupBy("date_id").agg(F.count(F.lit(1)).alias("listeners_in"))
        totals = store.read_table(commit, "hour_counts", HOUR_COUNTS)
        merged = (totals.join(plays_in, "date_id", "full_outer").join(new_listeners, "date_id", "full_outer")
                  .select("date_id",
                          (F.coalesce("plays", F.lit(0)) + F.coalesce("plays_in", F.lit(0))).alias("plays"),
                          (F.coalesce("listeners", F.lit(0)) + F.coalesce("listeners_in", F.lit(0))).alias("listeners")))
        commit.tables["hour_counts"] = [store.write(merged, "hour_counts", f"b{batch_id}")]
        commit.marks["plays"] = batch_id

    store.update(add)


def hourly_counts_stream(spark: SparkSession, play_stream: DataFrame, state_dir: str, checkpoint: str):
    store, plays = TableStore(spark, state_dir), TableStore(spark, f"{state_dir}/unique")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        apply_batch(store, add_new_plays(plays, df, batch_id), batch_id)

    return run_available(play_stream.writeStream.foreachBatch(on_batch), checkpoint)


def read_hourly_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    store = TableStore(spark, state_dir)
    return store.read_table(store.latest(), "hour_counts", HOUR_COUNTS)
