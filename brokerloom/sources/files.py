"""File utilities for any file system that Spark supports, and an append-only journal built on them."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brokerloom.operators.columns import create_empty_df


class Folder:
    """A directory accessed through the session's Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path(self.path))

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted entry names in this directory or ``subdir``, excluding those Spark treats as hidden."""
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path(self / subdir))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move(self, name: str, target: str) -> None:
        """Move an entry to ``target``, which must not already exist."""
        source = self._hadoop_path(self / name)
        destination = self._hadoop_path(target)
        if self._files.exists(destination) or not self._files.rename(
            source, destination
        ):
            raise FileExistsError(f"Could not move {self / name} to {target}")

    def read_text(self, name: str) -> str:
        """Read the entire contents of a small file."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self / name)


class ManagedFolders(Folder):
    """A directory that allocates unique subdirectories and can delete only those it allocated."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._made: set[str] = set()

    def new_name(self) -> str:
        """Allocate a unique subdirectory name without creating the directory."""
        name = uuid.uuid4().hex
        self._made.add(name)
        return name

    def name_inside(self, parent: str, child: str) -> str:
        """Register a child of a managed subdirectory so it can be deleted separately, and return its relative path."""
        if parent not in self._made:
            raise ValueError(f"{self / parent} was not made here")
        self._made.add(name := f"{parent}/{child}")
        return name

    def remove_own(self, keep: set[str]) -> None:
        """Delete the subdirectories allocated by this instance, except those in ``keep``."""
        for name in self._made - keep:
            self._files.delete(self._hadoop_path(self / name), True)
        self._made &= keep

    def remove_one(self, name: str) -> None:
        """Delete a single subdirectory if this instance allocated it."""
        self.remove_own(keep=self._made - {name})


class Journal:
    """A durable, append-only log of small JSON entries, one numbered file each. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._entries: list[dict] = []

    def entries(self) -> list[dict]:
        """Return all entries, oldest first. Entries are cached, so each file is read only once."""
        cached_count = len(self._entries)
        self._entries += map(
            self.entry, range(cached_count, self.length(at_least=cached_count))
        )
        return list(self._entries)

    def length(self, at_least: int = 0) -> int:
        """Count the entries by exponential search, using O(log n) existence checks and no directory listing."""
        step = 1
        while self._folder.has(self._name(at_least + step - 1)):
            step *= 2
        candidates = range(at_least + step // 2, at_least + step - 1)
        return candidates.start + bisect_left(
            candidates, True, key=lambda i: not self._folder.has(self._name(i))
        )

    def entry(self, index: int) -> dict:
        """Read the entry at the zero-based ``index``."""
        return json.loads(self._folder.read_text(self._name(index)))

    def read(self, schema: StructType) -> DataFrame:
        """Read the entries as a DataFrame."""
        return (
            self._spark.read.json(self._folder.path, schema)
            if self.length()
            else create_empty_df(self._spark, schema)
        )

    def record(self, entry: dict) -> None:
        """Append an entry. Fails if another writer has appended one since ``entries`` was last called."""
        self.write(len(self._entries), entry)
        self._entries.append(entry)

    def write(self, index: int, entry: dict) -> None:
        """Write an entry at the zero-based ``index``. Fails if one already exists there."""
        self._folder.write_text(self._name(index), json.dumps(entry))

    @staticmethod
    def _name(index: int) -> str:
        return f"{index + 1:08d}.json"
