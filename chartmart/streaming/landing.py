"""Chart responses picked up as files while they land, each once, and stored as the payload table.

A response lands whole, as ``chart_id=<id>/run_date=<date>/payload_id=<id>/<landing time>.json``, and holds nothing but
the body that the source sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chartmart.plans.store import Commit, TableStore
from chartmart.schemas import CHART_PAYLOADS
from chartmart.session import few_listing_tasks
from chartmart.sources.files import empty_files
from chartmart.streaming.sources import run_available

FILES = "path string, modificationTime timestamp, length bigint, content binary"
NAME = r"chart_id=([^/]+)/run_date=([^/]+)/payload_id=([^/]+)/([^/]+)\.json$"
TIME = "yyyyMMdd'T'HHmmss.SSSSSS"
STORED = StructType([*CHART_PAYLOADS.fields, StructField("bytes", LongType())])


def response_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the files below a landing folder, oldest first."""
    reader = spark.readStream.format("binaryFile").schema(FILES).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(folder)


def payload_rows(files: DataFrame) -> DataFrame:
    """Files as rows of the payload table; whatever a file holds is its body."""
    part = [F.regexp_extract("path", NAME, i) for i in range(1, 5)]
    return files.select(part[2].cast("bigint").alias("payload_id"), part[0].alias("chart_id"), part[1].cast("date").alias("run_date"),
                        F.to_timestamp_ntz(part[3], F.lit(TIME)).alias("landed_at"), F.col("path").alias("source_file"),
                        F.col("content").cast("string").alias("body"), F.col("length").alias("bytes"))


def ingest_responses(spark: SparkSession, folder: str, target: str, files_per_batch: int | None = None) -> TableStore:
    """Store all responses that have landed since the last call, by run date.

    The stream's checkpoint knows the files already read. A batch that a restart brings again is recognised by its
    number. Spark's file sources leave empty files out, so these are taken from the folder's listing, once each.
    """
    store = TableStore(spark, f"{target}/payloads")

    def add(rows: DataFrame, mark: str, number: int) -> None:
        def change(commit: Commit) -> bool | None:
            if commit.marks.get(mark, -1) >= number:
                return False
            commit.add_dates("payloads", store.write_dated(rows, "payloads", f"{mark}-{number}"))
            commit.marks[mark] = number

        store.update(change)

    stream = response_files(spark, folder, files_per_batch)
    with few_listing_tasks(spark):
        run_available(stream.writeStream.foreachBatch(lambda files, batch: add(payload_rows(files), "batch", batch)), f"{target}/checkpoint")
    empty = empty_files(spark, folder).where(F.col("path").endswith(".json")).select("path", F.lit(0).cast("bigint").alias("length"), F.lit(b"").alias("content"))
    known = stored_payloads(store).where("bytes = 0").select("source_file")
    new = payload_rows(empty).join(known, "source_file", "left_anti").select(*STORED.fieldNames())
    if not new.isEmpty():
        latest = store.latest()
        add(new, "empty", (latest.marks.get("empty", -1) if latest else -1) + 1)
    return store


def stored_payloads(store: TableStore) -> DataFrame:
    return store.read_dated(store.latest(), "payloads", STORED)
