"""Exact medians of groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, groups: list[str], value: Column, part: Column, out: str) -> DataFrame:
    """Rows (*groups, out): the median of a group's values, the mean of the middle two if their number is even.

    ``part`` is a coarser number that never falls while the value rises. Equal values
    are counted first. A group only brings its parts together, and then the different
    values of the part that holds the middle. NULL is a group key like any other;
    rows without a value do not count.
    """
    keys = [*groups, "__part"]
    counts = df.withColumns({"__value": value, "__part": part}).where("__value IS NOT NULL").groupBy(*keys, "__value").agg(
        F.count(F.lit(1)).alias("__n"))
    group = Window.partitionBy(*groups)
    parts = counts.groupBy(*keys).agg(F.sum("__n").alias("__n")).withColumns({
        "__through": F.sum("__n").over(group.orderBy("__part").rowsBetween(Window.unboundedPreceding, 0)),
        "__all": F.sum("__n").over(group)})
    lower, upper = F.expr("(__all + 1) div 2"), F.expr("(__all + 2) div 2")
    before = F.col("__through") - F.col("__n")
    middle = parts.where((before < upper) & (F.col("__through") >= lower)).select(
        *[F.col(k).alias(f"__in_{k}") for k in keys], before.alias("__before"), "__all")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__in_{k}")) for k in keys])
    within = Window.partitionBy(*keys).orderBy("__value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(middle, same).withColumn("__through", F.col("__before") + F.sum("__n").over(within))
    first = ranked.where((F.col("__through") >= lower) & (before < upper))
    return first.groupBy(*groups).agg(((F.min("__value") + F.max("__value")) / 2).alias(out))
