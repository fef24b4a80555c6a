"""The cluster-wide folder this library writes tables and stream state into.

It is the folder named by the session's ``spark.checkpoint.dir`` setting, which
every executor can reach (with a local master and no setting, a new scratch
folder on this machine). Each job that needs room takes a new subfolder, so
runs never share or clear each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error when the session names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # A local master runs every executor on this machine, so a scratch folder here is shared.
        folder = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared folder (not created here)."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written once below the shared folder and read back, so that no later step computes them again."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_store(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a table that this library wrote; none if nothing has been written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system without reading data."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
