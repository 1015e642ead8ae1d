"""Folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from tallyweir.session import get_shared_folder


class Folder:
    """A folder path bound to a Spark session. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def is_empty(self) -> bool:
        fs, hadoop_path = self._resolve()
        return not (self.exists() and fs.listStatusIterator(hadoop_path).hasNext())

    def create(self) -> None:
        fs, hadoop_path = self._resolve()
        fs.mkdirs(hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """Return the names of the children that match a glob pattern."""
        fs, hadoop_path = (self / pattern)._resolve()
        return [
            status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
        ]

    def write_json(self, name: str, content: dict) -> None:
        """Write a small JSON file atomically. Raise ``FileExistsError`` if it already exists."""
        fs, target_path = (self / name)._resolve()
        _, temp_path = (self / f".{name}.{uuid.uuid4().hex}")._resolve()
        with closing(fs.create(temp_path)) as stream:
            stream.write(json.dumps(content).encode())
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self / name} has been written by another run")

    def read_json(self, name: str) -> dict:
        fs, hadoop_path = (self / name)._resolve()
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def _resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM, as PySpark has no wrapper."""
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


class OwnedFolder(Folder):
    """A new, randomly named folder. Only these are ever deleted, and only by their creator."""

    def __init__(self, parent: Folder, purpose: str):
        super().__init__(parent.spark, f"{parent}/{purpose}-{uuid.uuid4().hex}")

    def remove(self, child: str | None = None) -> None:
        """Recursively delete the folder, or only ``child`` if given."""
        fs, hadoop_path = (self if child is None else self / child)._resolve()
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    folder = OwnedFolder(Folder(spark, get_shared_folder(spark)), purpose)
    folder.create()
    try:
        yield folder
    finally:
        folder.remove()
