"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ids sort last when they are null.
LAST_ID = 2**63 - 1
#: Bytes of text that a task works on at a time.
SLICE_BYTES = 4_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the named text column holds about ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if len(batch) > start:
            yield batch.slice(start)


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a result to a shared work folder and read it back, so that later steps never compute it again."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query as soon as it ends, not at some later garbage collection."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def sha256_text(column: Column) -> Column:
    return F.sha2(column.cast("binary"), 256)
