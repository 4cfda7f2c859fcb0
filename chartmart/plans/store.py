"""A versioned, append-only table store that several writers can share.

Tables are never changed in place. Every write goes to a new folder, and a version is a small commit record naming,
for each table, the folders that make it up; large tables have folders of their own for each date. The record is
written last and all at once, so a reader that follows the newest one sees either all tables of a load or none of them;
a stopped job leaves only unreferenced folders behind. A version number can be taken once: of two writers that publish
at the same moment, the second builds its change again on the version of the first.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartmart.sources.files import SharedFiles

COMMITS = "_commits"
#: Names the folder of one date; the date column itself stays in the files.
DATE_FOLDER = "day"
T = TypeVar("T")


class VersionTaken(Exception):
    """Another writer has published this version."""


@dataclass
class Commit:
    """``tables`` and ``partitions`` name folders; ``marks`` hold how far each input has been applied.

    ``log`` has what each daily load counted, by date.
    """

    version: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    partitions: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    loaded_dates: list[str] = field(default_factory=list)
    note: str = ""
    marks: dict[str, int] = field(default_factory=dict)
    log: dict[str, dict[str, int]] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> Commit:
        return Commit(**json.loads(text))

    def derive(self) -> Commit:
        """The next version, which holds the same until it is changed."""
        following = Commit.from_json(self.to_json())
        following.version, following.note = self.version + 1, ""
        return following

    def replace_dates(self, table: str, dates: Iterable[str], written: dict[str, list[str]]) -> None:
        """Let ``written`` take the place of all that the table holds for ``dates``."""
        parts, gone = self.partitions.get(table, {}), set(dates)
        self.partitions[table] = {day: folders for day, folders in parts.items() if day not in gone} | written

    def add_dates(self, table: str, written: dict[str, list[str]]) -> None:
        parts = self.partitions.setdefault(table, {})
        for day, folders in written.items():
            parts[day] = parts.get(day, []) + folders


def run_together(writes: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent writes as concurrent Spark jobs and return what each one returned.

    Small tables of one load each cost a job's fixed overhead; submitting them together lets the
    scheduler overlap them. Any failure is raised after all have finished, before anything is
    published.
    """
    if len(writes) <= 1:
        return {name: write() for name, write in writes.items()}
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = {name: pool.submit(write) for name, write in writes.items()}
        failed = {name: f.exception() for name, f in futures.items() if f.exception() is not None}
    for name, error in failed.items():
        error.add_note(f"while writing {name}")
        raise error
    return {name: f.result() for name, f in futures.items()}


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = SharedFiles(spark)

    def _record(self, version: int) -> str:
        return f"{self.root}/{COMMITS}/v{version:08d}.json"

    def versions(self) -> list[int]:
        names = self.files.names(f"{self.root}/{COMMITS}")
        return sorted(int(name[1:-5]) for name in names if name.startswith("v") and name.endswith(".json"))

    def commit(self, version: int) -> Commit:
        return Commit.from_json(self.files.read_text(self._record(version)))

    def commits(self) -> list[Commit]:
        """All published commits, oldest first. Loads need the newest one only."""
        return [self.commit(version) for version in self.versions()]

    def latest(self) -> Commit | None:
        found = self.versions()
        return self.commit(found[-1]) if found else None

    def publish(self, commit: Commit) -> Commit:
        """Write the commit record; this single write makes the new version visible."""
        if not self.files.create(self._record(commit.version), commit.to_json()):
            raise VersionTaken(f"version {commit.version} of {self.root}")
        return commit

    def update(self, change: Callable[[Commit], bool | None]) -> Commit:
        """Publish the newest version with ``change`` applied, which writes tables and enters their folders.

        If another writer publishes in the meantime, the change is made again on that version, so neither is lost. A
        change that returns False publishes nothing.
        """
        while True:
            latest = self.latest()
            commit = (latest or Commit()).derive()
            if change(commit) is False:
                return latest or Commit()
            try:
                return self.publish(commit)
            except VersionTaken:
                continue

    def new_folder(self, table: str, label: str = "") -> str:
        suffix = f"{label}-" if label else ""
        return f"{self.root}/{table}/{suffix}{uuid.uuid4().hex[:16]}"

    def write(self, df: DataFrame, table: str, label: str = "") -> str:
        path = self.new_folder(table, label)
        df.write.mode("errorifexists").parquet(path)
        return path

    def write_dated(self, df: DataFrame, table: str, label: str = "", column: str = "run_date",
                    rebalance: bool = True) -> dict[str, list[str]]:
        """Write ``df`` to a folder for each date that it has, and return these.

        With ``rebalance``, rows are first shuffled by date, and adaptive execution splits hot dates and merges small
        ones, so a write over many dates makes files of the advisory size instead of one for each task and date.
        """
        path, rows = self.new_folder(table, label), df.withColumn(DATE_FOLDER, F.col(column))
        if rebalance:
            rows = rows.hint("rebalance", DATE_FOLDER)
        rows.write.mode("errorifexists").partitionBy(DATE_FOLDER).parquet(path)
        start = f"{DATE_FOLDER}="
        return {name.removeprefix(start): [f"{path}/{name}"] for name in self.files.names(path) if name.startswith(start)}

    def read(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read_table(self, commit: Commit | None, table: str, schema: StructType) -> DataFrame:
        return self.read(commit.tables.get(table, []) if commit else [], schema)

    def read_dated(self, commit: Commit | None, table: str, schema: StructType,
                   dates: Iterable[str] | None = None) -> DataFrame:
        """All dates of a table, or those listed, as one scan of just their folders."""
        parts = commit.partitions.get(table, {}) if commit else {}
        chosen = parts if dates is None else {day: parts[day] for day in sorted(set(dates)) if day in parts}
        return self.read([folder for folders in chosen.values() for folder in folders], schema)
