import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from chartmart.schemas import CHART_PAYLOADS, CHARTS, LISTENERS, PLAYS
from chartmart.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("chartmart-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="chartmart-test-")


def track(song, album, artists, release, popularity=50, name=None):
    """A chart item in the response layout; every value is made up for the tests."""
    return {"added_at": "2023-12-01T00:00:00Z", "is_local": False, "track": {
        "id": song, "name": name or f"Song {song}", "duration_ms": 180000, "popularity": popularity,
        "explicit": False, "track_number": 1, "type": "track",
        "artists": [{"id": a, "name": f"Artist {a}", "type": "artist"} for a in artists],
        "album": {"id": album, "name": f"Album {album}", "release_date": release, "total_tracks": 10}}}


def page(items):
    return json.dumps({"href": "h", "limit": 3, "offset": 0, "total": len(items), "next": None,
                       "previous": None, "items": items})


def write_tables(spark, folder, charts, payloads, plays, listeners=()):
    """Write made-up raw tables in the layout the jobs read."""
    spark.createDataFrame(list(charts), CHARTS).write.parquet(f"{folder}/charts.parquet")
    spark.createDataFrame(list(payloads), CHART_PAYLOADS).write.parquet(f"{folder}/chart_payloads.parquet")
    spark.createDataFrame(list(plays), PLAYS).write.parquet(f"{folder}/plays.parquet")
    spark.createDataFrame(list(listeners), LISTENERS).write.parquet(f"{folder}/listeners.parquet")
    return folder


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def at(d: int, h: int, m: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, d, h, m)
