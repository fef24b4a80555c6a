"""Parquet folder source: one table per ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one table of the folder; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def list_folder_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables stored in a folder, from the file system listing (not the data).

    Only the folder's directory entries reach the driver; no table content is read.
    """
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(hadoop_conf)
    names = []
    for status in fs.listStatus(path):
        entry = status.getPath().getName()
        if entry.endswith(".parquet") and not entry.startswith((".", "_")):
            names.append(entry[: -len(".parquet")].lower())
    return sorted(names)
