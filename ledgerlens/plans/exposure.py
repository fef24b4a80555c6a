"""The most that each account traded within any 24 hours.

A window that ends with a trade covers the first part of one day and the last
part of the day before. So a day's amounts are summed from its start and from
its end, and a window is one sum of each kind. Nothing is ever subtracted, so a
tiny amount does not drown in the rounding of a huge one that has left the
window, and a very active account spreads over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import RANGE_HIGH, nan_as_null
from ledgerlens.functions.times import MICROS_PER_DAY
from ledgerlens.operators.dedupe import distinct_rows
from ledgerlens.operators.integrity import ACCOUNT_KEYS

# Sums this close to each other, in relation to their size, are compared exactly.
ROUNDING = 1e-12

# Decimals that hold usual volumes and contract sizes, and so their products and sums, exactly.
VOLUME, SIZE, AMOUNT = "decimal(20,10)", "decimal(17,4)", "decimal(38,14)"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _traded_amounts(trades: DataFrame) -> DataFrame:
    """Amount and number of trades per account and instant; repeated rows count once."""
    volume, size = (nan_as_null(F.col(c), trades.schema[c].dataType) for c in ("volume", "contractsize"))
    traded = distinct_rows(trades.where((volume > 0) & (size > 0) & F.col("close_time").isNotNull()))
    exact = F.try_multiply(F.col("volume").try_cast(VOLUME), F.col("contractsize").try_cast(SIZE))
    return traded.groupBy(*ACCOUNT_KEYS, "close_time").agg(
        F.sum(F.col("volume") * F.col("contractsize")).alias("amount"), F.try_sum(exact).cast(AMOUNT).alias("exact"),
        F.count(F.lit(1)).alias("n"))


def _first_peak(windows: DataFrame, group: list[str]) -> DataFrame:
    """The row of each group with the greatest amount, the first of equal ones.

    Doubles cannot tell a huge amount from the same with a tiny one added, so decimals decide between near ones.
    """
    greatest = F.max("amount").over(Window.partitionBy(*group))
    peaks = windows.withColumn("greatest", greatest).where(F.col("amount") >= F.col("greatest") * F.lit(1 - ROUNDING))
    first = F.min_by(F.struct("amount", "exact", "n", "close_time"), F.struct(-F.col("exact"), "close_time"))
    return peaks.groupBy(*group).agg(first.alias("peak")).select(*group, "peak.*")


def amounts_within_a_day(trades: DataFrame) -> DataFrame:
    """Per account and close time: amount and number of its trades in the 24 hours up to then.

    The window leaves out what closed exactly 24 hours earlier and holds all that closed at its end.
    """
    at = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), F.col("close_time"))
    sums = _traded_amounts(trades).withColumn("at", at).withColumn("day", F.floor(F.col("at") / MICROS_PER_DAY))
    day = Window.partitionBy(*ACCOUNT_KEYS, "day")
    sums = sums.withColumns({
        f"{value}_{part}": F.try_sum(value).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        for part, order in (("since_start", day.orderBy("at")), ("until_end", day.orderBy(F.desc("at"))))
        for value in ("amount", "exact", "n")
    })
    # A day later, an amount and all after it on its day are what is left of that day until the amount leaves.
    sides = ", ".join(f"amount{side} double, exact{side} {AMOUNT}, n{side} bigint" for side in ("", "_left"))
    kinds = f"struct<day bigint, at bigint, close_time timestamp_ntz, {sides}>"
    none = F.lit(None)
    trades_and_exits = F.array(
        F.struct("day", "at", "close_time", "amount_since_start", "exact_since_start", "n_since_start", none, none, none).cast(kinds),
        F.struct(F.col("day") + 1, F.col("at") + MICROS_PER_DAY, none, none, none, none,
                 "amount_until_end", "exact_until_end", "n_until_end").cast(kinds))
    both_days = sums.select(*ACCOUNT_KEYS, F.explode(trades_and_exits).alias("x")).select(*ACCOUNT_KEYS, "x.*")
    # From the latest back, what leaves at an instant comes after the trades of that instant, which no longer hold it.
    later = day.orderBy(F.desc("at"), F.col("close_time").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both_days.withColumns({
        value: F.try_add(F.col(value), F.coalesce(F.last(f"{value}_left", ignorenulls=True).over(later), F.lit(0).cast(kind)))
        for value, kind in (("amount", "double"), ("exact", AMOUNT), ("n", "bigint"))
    }).where(F.col("close_time").isNotNull()).select(*ACCOUNT_KEYS, "day", "close_time", "amount", F.col("exact").cast(AMOUNT).alias("exact"), "n")


def account_peak_exposure(trades: DataFrame, limit: float = RANGE_HIGH) -> DataFrame:
    """Each account's largest amount traded within 24 hours, and the first time that it was reached.

    An amount is volume times contract size, both above 0; other trades do not
    count. NULL is an account key like any other. ``over_limit`` tells whether the
    peak is above ``limit``.
    """
    # The first peak of each day, then of all days: an account's trades never meet in one task.
    daily = _first_peak(amounts_within_a_day(trades), [*ACCOUNT_KEYS, "day"])
    return _first_peak(daily, ACCOUNT_KEYS).select(
        *ACCOUNT_KEYS, F.col("amount").alias("peak_amount"), F.col("close_time").alias("peak_end"),
        F.col("n").alias("peak_trades"), (F.col("amount") > limit).alias("over_limit"))
