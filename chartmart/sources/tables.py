"""Raw input tables: chart registry, landed chart responses, play events and listeners.

Each table is one Parquet dataset below a folder given by the caller. Reads are lazy, so
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("charts", "chart_payloads", "plays", "listeners")


@dataclass(frozen=True)
class RawTables:
    charts: DataFrame
    chart_payloads: DataFrame
    plays: DataFrame
    listeners: DataFrame


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(**{name: read_table(spark, folder, name) for name in TABLE_NAMES})
