"""Daily trading series: valid trades, per-day aggregates and their rolling windows.

Everything here aggregates trades to one row per series and day first (with a
map-side partial aggregate), and runs windows only over those daily rows. A
series has at most one row per calendar day, so window partitions stay small
however skewed account activity is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import clean_symbol
from ledgerlens.operators.running import bucketed_running_sum, text_rank_in_groups

SERIES = ["login_hash", "server_hash", "symbol"]
DAY = "dt_report"

# The report's month-to-date period.
PERIOD_START = dt.date(2020, 8, 1)
PERIOD_END = dt.date(2020, 8, 31)


def valid_trades(trades: DataFrame) -> DataFrame:
    """Trades that count toward volume: volume not NULL and not 0, contract size not NULL.

    NaN is kept (it is not equal to 0); negative and huge volumes are kept.
    """
    return trades.where((F.col("volume") != 0) & F.col("contractsize").isNotNull())


def daily_volume_raw(trades: DataFrame) -> DataFrame:
    """Per close day, account and raw symbol: trade count and volume, labelled with the comma-free symbol.

    Two spellings that differ only by commas stay two rows with the same label,
    the way the report groups them.
    """
    valid = valid_trades(trades)
    return (
        valid.groupBy(F.to_date("close_time").alias(DAY), "login_hash", "server_hash", "symbol")
        .agg(F.count(F.lit(1)).alias("trade_count"), F.sum("volume").alias("daily_volume"))
        .select(
            DAY,
            "login_hash",
            "server_hash",
            clean_symbol(F.col("symbol")).alias("symbol"),
            "trade_count",
            "daily_volume",
            F.col("symbol").alias("raw_symbol"),
        )
    )


def daily_volume(trades: DataFrame) -> DataFrame:
    """One row per series (comma-free symbol) and close day with a valid trade: count and volume."""
    valid = valid_trades(trades).where(F.col("close_time").isNotNull())
    return valid.groupBy(
        F.to_date("close_time").alias(DAY),
        "login_hash",
        "server_hash",
        clean_symbol(F.col("symbol")).alias("symbol"),
    ).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("volume").alias("daily_volume"),
    )


def _series_days(series: list[str], days_back: int) -> Window:
    return (
        Window.partitionBy(*series)
        .orderBy(F.unix_date(F.col(DAY)))
        .rangeBetween(-days_back, 0)
    )


def rolling_7d(daily: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Add 7-calendar-day volume and active-day count (this day and the six before)."""
    w = _series_days(series, 6)
    return daily.withColumns(
        {
            "sum_volume_prev_7d": F.sum("daily_volume").over(w),
            "active_days_7d": F.count(F.lit(1)).over(w).cast("int"),
        }
    )


def period_to_date(
    daily: DataFrame,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    series: list[str] = SERIES,
    out: str = "sum_volume_2020_08",
) -> DataFrame:
    """Add the in-period volume up to each day: 0 before the period, the total after it."""
    in_period = F.col(DAY).between(F.lit(start), F.lit(end))
    w = (
        Window.partitionBy(*series)
        .orderBy(F.col(DAY))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn(
        out, F.sum(F.when(in_period, F.col("daily_volume")).otherwise(F.lit(0.0))).over(w)
    )


def login_rank_by_day(daily: DataFrame, out: str = "rank_count_prev_7d") -> DataFrame:
    """Per day, dense rank of login hashes in descending text order, a NULL login first."""
    return text_rank_in_groups(daily, [DAY], "login_hash", out).withColumn(out, F.col(out).cast("int"))


def running_volume_all(
    daily: DataFrame, order_keys: list[Column] | None = None, whole: DataFrame | None = None
) -> DataFrame:
    """Add the running volume over every series-day of every account, in day order.

    Ties within a day are ordered by ``order_keys``, the login first (login, server,
    symbol by default), ascending with NULL last. Each task sums the logins of a day
    that begin with the same two characters; logins are hashes, so these parts are even.
    If ``daily`` holds only some days, ``whole`` has the rows of all days.
    """
    if order_keys is None:
        order_keys = [F.col(c).asc_nulls_last() for c in SERIES]
    login = F.col("login_hash")
    part = F.when(F.col(DAY).isNotNull(), F.struct(
        F.unix_date(F.col(DAY)), login.isNull(), F.coalesce(F.substring(login, 1, 2), F.lit(""))))
    return bucketed_running_sum(daily, part, order_keys, F.col("daily_volume"), "sum_volume_prev_all", whole=whole)


def symbol_volume_rank(daily7: DataFrame, out: str = "rank_volume_symbol_prev_7d") -> DataFrame:
    """Dense rank of each login and symbol's daily rows, across servers, by 7-day volume, largest first."""
    w = Window.partitionBy("login_hash", "symbol").orderBy(F.col("sum_volume_prev_7d").desc())
    return daily7.withColumn(out, F.dense_rank().over(w).cast("int"))


def daily_metrics(trades: DataFrame) -> DataFrame:
    """All per-series daily metrics: counts, volumes, 7-day windows, running totals and login rank."""
    daily = daily_volume(trades)
    out = rolling_7d(daily)
    out = period_to_date(out)
    out = login_rank_by_day(out)
    out = running_volume_all(out)
    return out.select(
        DAY,
        *SERIES,
        "trade_count",
        "daily_volume",
        "sum_volume_prev_7d",
        "active_days_7d",
        "sum_volume_prev_all",
        "sum_volume_2020_08",
        "rank_count_prev_7d",
    )


def first_trade_time(trades: DataFrame) -> DataFrame:
    """Earliest close time per account and raw symbol over all trades, unfiltered."""
    return trades.groupBy(*SERIES).agg(F.min("close_time").alias("date_first_trade"))


def symbol_spelling_collisions(trades: DataFrame) -> DataFrame:
    """Account-days where several raw spellings share one comma-free symbol."""
    valid = valid_trades(trades).where(F.col("close_time").isNotNull())
    spellings = valid.select(
        F.to_date("close_time").alias(DAY),
        "login_hash",
        "server_hash",
        clean_symbol(F.col("symbol")).alias("clean"),
        "symbol",
    ).distinct()
    return (
        spellings.groupBy(DAY, "login_hash", "server_hash", F.col("clean").alias("symbol"))
        .agg(F.count(F.lit(1)).cast("int").alias("n_spellings"))
        .where(F.col("n_spellings") >= 2)
    )
