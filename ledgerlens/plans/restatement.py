"""Merging new and corrected trades into the stored ones, and the daily volumes that this restates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import clean_symbol
from ledgerlens.operators.daily import DAY, SERIES, valid_trades
from ledgerlens.plans.feed import TRADE_COLUMNS, latest_versions, parse_feed
from ledgerlens.sources.shared import stored
from ledgerlens.sources.tables import StoredTable

# Changes of a day's volume this small, in relation to the volumes that changed, are rounding.
ROUNDING = 1e-12


def trade_versions(trades: DataFrame, feed: DataFrame) -> DataFrame:
    """Each trade as stored and as the feed leaves it, marked ``old`` and ``new``; a trade that stays as it is has both marks.

    Per trade id the latest good feed row replaces the stored trade or adds one, unless
    the stored trade has the very same values. ``trades`` holds each id once.
    """
    kept = trades.select("trade_id", F.struct(*TRADE_COLUMNS).alias("kept"))
    latest = latest_versions(parse_feed(feed).where(F.col("reason").isNull()))
    sent = latest.select("trade_id", F.struct(*TRADE_COLUMNS).alias("sent"))
    same = reduce(lambda a, b: a & b, [F.col(f"kept.{c}").eqNullSafe(F.col(f"sent.{c}")) for c in TRADE_COLUMNS])

    def version(trade: str, old: bool, new: bool) -> Column:
        return F.struct(*[F.col(f"{trade}.{c}").alias(c) for c in TRADE_COLUMNS], F.lit(old).alias("old"), F.lit(new).alias("new"))

    versions = (
        F.when(F.col("kept").isNull(), F.array(version("sent", False, True)))
        .when(F.col("sent").isNull() | same, F.array(version("kept", True, True)))
        .otherwise(F.array(version("kept", True, False), version("sent", False, True))))
    return kept.join(sent, "trade_id", "full").select(F.inline(versions))


def restated_volumes(versions: DataFrame) -> DataFrame:
    """Daily volumes per series whose trade count or volume the changed trades alter, before and after.

    Only the days and series that a changed trade leaves or enters are summed. A
    volume counts as altered by what the changed trades add and take away, so that
    a small correction shows beside huge volumes.
    """
    counted = valid_trades(versions).where(F.col("close_time").isNotNull()).withColumns(
        {DAY: F.to_date("close_time"), "symbol": clean_symbol(F.col("symbol"))})
    group = [DAY, *SERIES]
    touched = counted.where(F.col("old") != F.col("new")).select(*[F.col(c).alias(f"touched_{c}") for c in group]).distinct()
    in_touched = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"touched_{c}")) for c in group])
    old, new, volume = F.col("old"), F.col("new"), F.col("volume")

    def total(condition, value=volume):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0))

    sums = counted.join(touched, in_touched, "left_semi").groupBy(*group).agg(
        F.count_if(old).alias("old_count"), F.count_if(new).alias("new_count"),
        total(old).alias("old_volume"), total(new).alias("new_volume"),
        (total(new & ~old) - total(old & ~new)).alias("difference"), total(old != new, F.abs(volume)).alias("moved"))
    missing = F.isnan("old_volume") | F.isnan("new_volume")
    altered = F.when(missing, ~F.col("old_volume").eqNullSafe(F.col("new_volume"))).otherwise(
        F.abs("difference") > F.col("moved") * ROUNDING)
    return sums.where((F.col("old_count") != F.col("new_count")) | altered).select(
        *group, "old_count", "new_count", "old_volume", "new_volume")


def restate(table: StoredTable, rejected: StoredTable, feed: DataFrame, trades: DataFrame | None = None) -> DataFrame:
    """Merge a feed into a stored table of trades and return the daily volumes that this restates.

    ``trades`` are the trades to begin with, each once, if the table does not exist yet. The feed's bad rows, each with
    its reason, replace those of the last merge in ``rejected``. A feed without news leaves the trades' table as it is.
    """
    begun = table.exists()
    versions = stored(trade_versions(table.read() if begun or trades is None else trades, feed), "trade_versions")
    rejected.replace(parse_feed(feed).where(F.col("reason").isNotNull()))
    if not begun or not versions.where(F.col("old") != F.col("new")).isEmpty():
        table.replace(versions.where("new").select(*TRADE_COLUMNS))
    return restated_volumes(versions)
