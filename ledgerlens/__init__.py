"""ledgerlens: trade and sales data auditing and reporting on Spark.

The library is a set of DataFrame -> DataFrame functions built from Spark's
built-in expressions, plus job functions in :mod:`ledgerlens.jobs` that read
tables from a folder of Parquet files and return a result DataFrame.
"""

__all__ = []
