"""Drop re-delivered plays while they stream in, however late a copy or a batch comes.

Copies of an event are identical, batch date included. So a micro-batch is compared only with the stored plays of the
dates it carries, and no play is dropped for being late. Each batch is one commit with a mark of its number; the
last batch, which a restart may bring again, is recognised, and its stored plays are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartmart.plans.store import Commit, TableStore
from chartmart.schemas import PLAY_COLUMNS, PLAYS
from chartmart.streaming.sources import run_available


def add_new_plays(store: TableStore, batch: DataFrame, batch_id: int) -> DataFrame:
    """Store the batch's plays that no earlier batch had, and return them."""

    def add(commit: Commit) -> bool | None:
        if commit.marks.get("plays", -1) >= batch_id:
            return False
        plays = batch.select(*PLAY_COLUMNS).distinct()
        dates = [row["run_date"].isoformat() for row in plays.select("run_date").distinct().collect()]
        known = store.read_dated(commit, "plays", PLAYS, dates).select("run_date", "play_id")
        new = plays.join(known, ["run_date", "play_id"], "left_anti").select(*PLAY_COLUMNS)
        written = store.write_dated(new, "plays", f"b{batch_id}")
        commit.add_dates("plays", written)
        commit.tables["newest"] = [folder for folders in written.values() for folder in folders]
        commit.marks["plays"] = batch_id

    return store.read_table(store.update(add), "newest", PLAYS)


def dedup_stream(spark: SparkSession, play_stream: DataFrame, state_dir: str, checkpoint: str):
    store = TableStore(spark, state_dir)
    return run_available(play_stream.writeStream.foreachBatch(lambda df, batch_id: add_new_plays(store, df, batch_id)), checkpoint)


def read_plays(spark: SparkSession, state_dir: str) -> DataFrame:
    store = TableStore(spark, state_dir)
    return store.read_dated(store.latest(), "plays", PLAYS)
