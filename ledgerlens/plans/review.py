"""Reviews that follow up on the audit and the daily report: what is open, late, missing or doubtful."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import nan_as_null
from ledgerlens.functions.text import clean_symbol
from ledgerlens.functions.times import MICROS_PER_DAY, holding_days
from ledgerlens.operators.daily import DAY, SERIES, valid_trades
from ledgerlens.operators.dedupe import distinct_rows
from ledgerlens.operators.grid import REPORT_END, REPORT_START
from ledgerlens.operators.integrity import ACCOUNT_KEYS
from ledgerlens.operators.median import exact_median
from ledgerlens.plans.audit import MAX_HOLDING_DAYS
from ledgerlens.plans.feed import parse_feed

# Days after a close day at which its volume is compared with the final one.
LAGS = (0, 1, 7, 30)


def _null_safe(keys: list[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in keys])


def end_of_day_positions(trades: DataFrame, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """What each account holds open at the midnight that ends a day, per comma-free symbol.

    A trade is open from the day it opened to the day before it closed. Repeated rows count once.
    """
    held = distinct_rows(valid_trades(trades).where(F.col("open_time").isNotNull() & F.col("close_time").isNotNull()))
    first = F.greatest(F.to_date("open_time"), F.lit(start))
    last = F.least(F.date_sub(F.to_date("close_time"), 1), F.lit(end))
    # Trades with the same days are one row before the days are made.
    spans = held.withColumns({"symbol": clean_symbol(F.col("symbol")), "first": first, "last": last}).where("first <= last").groupBy(
        *SERIES, "first", "last").agg(
        F.count(F.lit(1)).alias("n"), F.sum("volume").alias("volume"), F.sum(F.col("volume") * F.col("contractsize")).alias("amount"),
        F.min("open_time").alias("oldest"))
    return spans.withColumn(DAY, F.explode(F.sequence("first", "last"))).groupBy(DAY, *SERIES).agg(
        F.sum("n").alias("open_trades"), F.sum("volume").alias("open_volume"), F.sum("amount").alias("open_amount"),
        F.min("oldest").alias("oldest_open"))


def long_holding_analysis(trades: DataFrame, longest: int = MAX_HOLDING_DAYS) -> DataFrame:
    """Accounts with a trade held for over ``longest`` whole days, and how usual that is for them."""
    days = holding_days(F.col("open_time"), F.col("close_time"))
    held = distinct_rows(trades.where(F.col("open_time").isNotNull() & F.col("close_time").isNotNull())).withColumns(
        {"days": days, "held": F.timestamp_diff("MICROSECOND", F.col("open_time"), F.col("close_time"))})
    is_long = F.col("days") > longest
    accounts = held.groupBy(*ACCOUNT_KEYS).agg(
        F.count(F.lit(1)).alias("n_trades"), F.count_if(is_long).alias("n_long"), F.max("days").alias("longest_days"),
        F.array_sort(F.collect_set(F.when(is_long, F.col("symbol")))).alias("long_symbols")).where("n_long > 0")
    minute = F.floor(F.col("held") / 60_000_000)
    medians = exact_median(held, ACCOUNT_KEYS, F.col("held"), minute, "median").select(
        *[F.col(k).alias(f"of_{k}") for k in ACCOUNT_KEYS], (F.col("median") / MICROS_PER_DAY).alias("median_days"))
    return accounts.join(medians, _null_safe(ACCOUNT_KEYS, "of_")).select(
        *ACCOUNT_KEYS, "n_trades", "n_long", (F.col("n_long") / F.col("n_trades")).alias("long_share"), "median_days",
        "longest_days", "long_symbols")


def report_completeness(feed: DataFrame, lags: tuple[int, ...] = LAGS) -> DataFrame:
    """How much of each close day's final volume was known some days later.

    An arrival holds from when it was received until the next good one of its trade.
    ``completeness`` compares trade counts; it is above 1 if trades were withdrawn.
    """
    good = parse_feed(feed).where(F.col("reason").isNull())
    arrivals = Window.partitionBy("trade_id").orderBy("received_at", "file_name", "line_no")
    versions = valid_trades(good.withColumns(
        {"until": F.lead("received_at").over(arrivals), "is_last": F.lead("file_name").over(arrivals).isNull()}
    )).where(F.col("close_time").isNotNull()).withColumn(DAY, F.to_date("close_time"))

    def known(lag: int) -> Column:
        deadline = F.date_add(F.col(DAY), lag + 1).cast("timestamp_ntz")
        return (F.col("received_at") < deadline) & (F.col("is_last") | (F.col("until") >= deadline))

    sums = versions.groupBy(DAY).agg(
        F.count_if("is_last").alias("final_count"), F.sum(F.when(F.col("is_last"), F.col("volume"))).alias("final_volume"),
        *[F.count_if(known(lag)).alias(f"n{lag}") for lag in lags],
        *[F.coalesce(F.sum(F.when(known(lag), F.col("volume"))), F.lit(0.0)).alias(f"volume{lag}") for lag in lags],
    ).where("final_count > 0")
    by_lag = F.array(*[F.struct(
        F.lit(lag).alias("lag_days"), F.col(f"n{lag}").alias("trade_count"), F.col(f"volume{lag}").alias("daily_volume")) for lag in lags])
    return sums.select(DAY, F.explode(by_lag).alias("x"), "final_count", "final_volume").select(
        DAY, "x.*", "final_count", "final_volume", (F.col("x.trade_count") / F.col("final_count")).alias("completeness"))


def report_reconciliation(
    trades: DataFrame, users: DataFrame, start: dt.date = REPORT_START, end: dt.date = REPORT_END
) -> DataFrame:
    """Per close day, the trades that the daily report shows, and those it lacks by the first reason.

    The reasons, in order: outside_calendar, no_volume, no_contractsize, unregistered,
    disabled and symbol_lost. The last one holds if the account never trades the
    comma-free symbol, by which the report looks volumes up.
    """
    day, volume = F.to_date("close_time"), F.col("volume")
    early = (
        F.when(F.coalesce(~day.between(F.lit(start), F.lit(end)), F.lit(True)), "outside_calendar")
        .when(F.coalesce(volume == 0, F.lit(True)), "no_volume").when(F.col("contractsize").isNull(), "no_contractsize"))
    # Trades meet users and symbols as one row per account, symbol, day and reason.
    sums = trades.groupBy(*SERIES, day.alias(DAY), early.alias("early")).agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("volume").alias("volume"))
    accounts = users.groupBy(*ACCOUNT_KEYS).agg(F.coalesce(F.max(F.col("enable") == 1), F.lit(False)).alias("enabled"))
    plain = trades.select(*ACCOUNT_KEYS, F.col("symbol").alias("plain")).distinct().withColumn("traded", F.lit(True))
    found = sums.withColumn("plain", clean_symbol(F.col("symbol"))).join(accounts, ACCOUNT_KEYS, "left").join(
        plain, [*ACCOUNT_KEYS, "plain"], "left")
    status = (
        F.when(F.col("early").isNotNull(), F.col("early")).when(F.col("enabled").isNull(), "unregistered")
        .when(~F.col("enabled"), "disabled").when(F.col("traded").isNull(), "symbol_lost").otherwise("reported"))
    return found.groupBy(DAY, status.alias("status")).agg(F.sum("n_trades").alias("n_trades"), F.sum("volume").alias("volume"))


def zero_volume_review(trades: DataFrame) -> DataFrame:
    """Trades with a contract size but no positive volume, each beside the proper trade that opened closest to it.

    Proper trades have both. They are peers if account and comma-free symbol agree.
    Peers are searched within the trade's own day first; other days only offer their
    first and last ones, so that a busy series spreads over its days.
    """
    volume, size = (nan_as_null(F.col(c), trades.schema[c].dataType) for c in ("volume", "contractsize"))
    rows = distinct_rows(trades.where((size > 0) & volume.isNotNull())).withColumns(
        {"plain": clean_symbol(F.col("symbol")), "day": F.to_date("open_time"), "proper": volume > 0})
    series = [*ACCOUNT_KEYS, "plain"]
    questioned, proper = rows.where("not proper"), rows.where("proper")
    asked = questioned.select(*[F.col(k).alias(f"asked_{k}") for k in series]).distinct()
    peers = proper.join(asked, _null_safe(series, "asked_"), "left_semi")
    # Of peers that opened together the one of smallest id counts.
    peer = F.min(F.struct("trade_id", "volume")).alias("p")
    times = peers.where("open_time IS NOT NULL").groupBy(*series, "day", "open_time").agg(peer).select(
        *series, "day", "open_time", F.struct("open_time", "p.trade_id", "p.volume").alias("peer"), F.lit(None).cast(questioned.schema).alias("asked"))
    both = times.unionByName(questioned.select(
        *series, "day", "open_time", F.lit(None).cast(times.schema["peer"].dataType).alias("peer"), F.struct(*questioned.columns).alias("asked")))

    in_day = Window.partitionBy(*series, "day").orderBy("open_time", F.col("asked").isNotNull())
    before, after = in_day.rowsBetween(Window.unboundedPreceding, 0), in_day.rowsBetween(0, Window.unboundedFollowing)
    near = both.withColumns(
        {"before": F.last("peer", ignorenulls=True).over(before), "after": F.first("peer", ignorenulls=True).over(after)}
    ).where(F.col("asked").isNotNull())
    days = both.groupBy(*series, "day").agg(F.min("peer").alias("first"), F.max("peer").alias("last"))
    by_day = Window.partitionBy(*series).orderBy("day")
    days = days.select(
        *[F.col(k).alias(f"near_{k}") for k in [*series, "day"]],
        F.last("last", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_day"),
        F.first("first", ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("later_day"))
    opened = F.col("asked.open_time")

    def gap(p: Column) -> Column:
        return F.abs(F.timestamp_diff("MICROSECOND", opened, p["open_time"]))

    offers = F.filter(F.array("before", "after", "earlier_day", "later_day"), lambda p: p.isNotNull() & opened.isNotNull())
    nearest = F.array_min(F.transform(offers, lambda p: F.struct(gap(p).alias("gap"), p["trade_id"].alias("trade_id"), p["volume"].alias("volume"))))
    usual = exact_median(peers, series, F.col("volume"), F.floor(F.least("volume", F.lit(1e15))), "usual_volume").select(
        *[F.col(k).alias(f"usual_{k}") for k in series], "usual_volume")
    found = near.join(days, _null_safe([*series, "day"], "near_"), "left").withColumn("nearest", nearest)
    return found.join(usual, _null_safe(series, "usual_"), "left").select(
        *[F.col(f"asked.{c}").alias(c) for c in trades.columns], F.col("nearest.trade_id").alias("nearest_trade_id"),
        F.col("nearest.volume").alias("nearest_volume"), (F.col("nearest.gap") / 1_000_000).alias("gap_seconds"), "usual_volume")
