"""Parquet tables that are replaced as a whole.

Each replacement is written to a folder of its own and then marked complete.
Readers take the latest complete one. So a table that is read stays as it is,
a run that stops half-way changes nothing, and two runs that replace a table at
once cannot mix their files: the second one to start writing a version fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.shared import shared_folder

_ROWS, _COMPLETE = "rows-", "complete-"


class StoredTable:
    """A table in ``folder``; earlier versions stay there until somebody removes them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")

    def _files(self):
        return self._path(".").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, kind: str) -> list[int]:
        files, folder = self._files(), self._path(".")
        if not files.exists(folder):
            return []
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return sorted(int(name.removeprefix(kind)) for name in names if name.startswith(kind))

    def exists(self) -> bool:
        return bool(self._versions(_COMPLETE))

    def read(self) -> DataFrame:
        """The rows of the latest complete version; they do not change when the table is replaced."""
        versions = self._versions(_COMPLETE)
        if not versions:
            raise FileNotFoundError(f"no complete table in {self.folder}")
        return self.spark.read.parquet(f"{self.folder}/{_ROWS}{versions[-1]}")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the table's content (they may come from the table itself) and read them back."""
        version = max([0, *self._versions(_ROWS)]) + 1
        rows.write.mode("error").parquet(f"{self.folder}/{_ROWS}{version}")
        self._files().createNewFile(self._path(f"{_COMPLETE}{version}"))
        return self.spark.read.parquet(f"{self.folder}/{_ROWS}{version}")


def named_table(spark: SparkSession, name: str) -> StoredTable:
    """The table of this name in the session's shared folder."""
    return StoredTable(spark, f"{shared_folder(spark)}/tables/{name}")
