"""Temporary storage for a job's intermediate files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from brokerloom.session import checkpoint_folder
from brokerloom.sources.files import ManagedFolders


class ScratchSpace:
    """Context manager that allocates temporary directories on shared storage and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folders = ManagedFolders(spark, checkpoint_folder(spark))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folders.remove_own(keep=set())

    def new_path(self) -> str:
        """Allocate a unique temporary path without creating the directory."""
        return self._folders / self._folders.new_name()

    def store(self, df: DataFrame, folders: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` as Parquet which, unlike a checkpoint, supports column pruning and predicate pushdown.

        ``folders`` lists the partition columns, which come last in the returned DataFrame.
        """
        path = self.new_path()
        df.write.partitionBy(list(folders)).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
