"""Whole-row duplicate handling.

Rows are identical when every column is equal, NULL equal to NULL and NaN equal
to NaN (Spark's grouping semantics). Both operators aggregate with a map-side
partial count first, so a row repeated millions of times costs one hash entry
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.grid import expand_copies

_COPIES = "__copies"


def extra_copies(df: DataFrame) -> DataFrame:
    """Every copy of a whole row beyond its first: k identical rows give k - 1 rows.

    A row repeated very many times is re-emitted in chunks spread over tasks,
    so one hot row never generates all of its copies in one task.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg((F.count(F.lit(1)) - 1).alias(_COPIES)).where(F.col(_COPIES) > 0)
    return expand_copies(grouped, _COPIES, F.lit(1), "__copy").select(*cols)


def distinct_rows(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Each distinct whole row once. With ``key``, rows that are equal there must be copies, and only it is compared."""
    return df.dropDuplicates(key) if key else df.distinct()


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row, one column ``n_rows``: input rows minus distinct rows."""
    cols = df.columns
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(_COPIES))
        .agg(F.coalesce(F.sum(F.col(_COPIES) - 1), F.lit(0)).cast("bigint").alias("n_rows"))
    )


def repeated_rows(df: DataFrame) -> DataFrame:
    """The same rows as :func:`extra_copies`, found by a checksum of each row first.

    Whole rows are only grouped where another row has the same checksum, so wide
    rows without a copy are never moved. The table is read twice for that.
    """
    checksum = F.xxhash64(*df.columns)
    counts = df.groupBy(checksum.alias("__checksum")).agg(F.count(F.lit(1)).alias(_COPIES))
    repeated = counts.where(F.col(_COPIES) > 1).select("__checksum")
    return extra_copies(df.join(repeated, checksum == F.col("__checksum"), "left_semi"))
