"""Files in shared folders, on any file system that Spark can write to: small control files, and listings by tasks."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path or URI of a shared folder, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` of each file below a folder that holds nothing; tasks list the folders in it side by side."""
    shared = SharedFiles(spark)
    root = shared.full_path(folder)
    system, base = file_system(root)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("name").to_pylist():
                top = system.get_file_info(f"{base}/{name}")
                files = system.get_file_info(fs.FileSelector(top.path, recursive=True)) if top.type == fs.FileType.Directory else [top]
                empty = [root + file.path.removeprefix(base) for file in files if file.type == fs.FileType.File and file.size == 0]
                yield pa.RecordBatch.from_arrays([pa.array(empty, pa.string())], names=["path"])

    return spark.createDataFrame([(name,) for name in shared.names(folder)], "name string").mapInArrow(find, "path string")


class SharedFiles:
    """Lists folders, and reads and creates small text files, from the driver."""

    def __init__(self, spark: SparkSession):
        self._jvm, self._conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def _at(self, path: str):
        place = self._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self._conf), place

    def names(self, folder: str) -> list[str]:
        """Names in a folder, hidden ones left out; a folder that isn't there has none."""
        system, place = self._at(folder)
        found = [status.getPath().getName() for status in system.listStatus(place)] if system.exists(place) else []
        return sorted(name for name in found if not name.startswith("."))

    def full_path(self, path: str) -> str:
        """The path with its file system, as Spark names the files that it reads."""
        system, place = self._at(path)
        return system.makeQualified(place).toString()

    def read_text(self, path: str) -> str:
        system, place = self._at(path)
        source = system.open(place)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    def create(self, path: str, text: str) -> bool:
        """Create a file with its whole text at once; false, and nothing changed, if there is one of that name.

        Of several writers at the same moment one wins: a name is taken by a link on local and mounted file systems and
        by a rename elsewhere, which HDFS refuses for a name in use. Object stores that copy instead of renaming give
        no such promise.
        """
        system, place = self._at(path)
        ready = self._jvm.org.apache.hadoop.fs.Path(place.getParent(), f".{uuid.uuid4().hex}")
        out = system.create(ready, False)
        out.write(text.encode())
        out.close()
        if system.getScheme() == "file":
            try:
                os.link(ready.toUri().getPath(), place.toUri().getPath())
                return True
            except FileExistsError:
                return False
            finally:
                system.delete(ready, False)
        if not system.exists(place) and system.rename(ready, place):
            return True
        system.delete(ready, False)
        return False
