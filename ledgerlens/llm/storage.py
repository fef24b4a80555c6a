"""Intermediate tables that outlive the executor that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.sources.shared import new_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written once as Parquet to the session's shared folder and read back.

    Later steps neither compute them again nor depend on executors that may be lost.
    """
    spark = df.sparkSession
    folder = new_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def partitions_for(df: DataFrame, rows_each: int = 200_000) -> int:
    """How many partitions hold about `rows_each` rows of a stored table each, 8 at least."""
    return max(8, -(-df.count() // rows_each))
