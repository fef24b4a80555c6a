"""Repairs that the audit recommends: repeated trades, misspelt symbols and missing contract sizes.

All repairs draw on the table's own clean values. Nothing is guessed: a symbol
is only mended to a spelling that is itself traded, and a missing contract size
only filled with one that the symbol has elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import nan_as_null
from ledgerlens.functions.text import SPECIAL_CHARACTER_CLASS, has_edge_space, has_special_character
from ledgerlens.operators.dedupe import distinct_rows
from ledgerlens.sources.shared import stored


@dataclass
class Repair:
    """The repaired trades and a row (trade_id, column, old_value, new_value) for each changed value, as text."""

    trades: DataFrame
    changes: DataFrame


def without_stray_characters(symbol: Column) -> Column:
    """The symbol without the flagged punctuation, then without spaces at its ends."""
    return F.trim(F.regexp_replace(symbol, SPECIAL_CHARACTER_CLASS, ""))


def mended_symbols(trades: DataFrame) -> DataFrame:
    """Rows (symbol, mended) for symbols with stray characters whose clean spelling is traded too."""
    symbols = trades.select("symbol").distinct()
    stray = has_special_character(F.col("symbol")) | has_edge_space(F.col("symbol"))
    dirty = symbols.where(stray).withColumn("mended", without_stray_characters(F.col("symbol")))
    return dirty.join(symbols.select(F.col("symbol").alias("mended")), "mended", "left_semi").select("symbol", "mended")


def _known_size(trades: DataFrame) -> Column:
    return nan_as_null(F.col("contractsize"), trades.schema["contractsize"].dataType)


def usual_contract_sizes(trades: DataFrame) -> DataFrame:
    """Rows (symbol, usual_size): each symbol's most frequent contract size, the smallest of equally frequent ones."""
    known = trades.where(_known_size(trades).isNotNull() & F.col("symbol").isNotNull())
    counts = known.groupBy("symbol", "contractsize").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("symbol").agg(
        F.max_by("contractsize", F.struct("n", -F.col("contractsize"))).alias("usual_size"))


def repair_trades(trades: DataFrame) -> Repair:
    """Each different trade once, its symbol mended and its missing contract size filled where the table knows how.

    A missing (NULL or NaN) contract size becomes NULL if its symbol has no known
    one. Every other value stays. Repairing the result changes nothing.
    """
    # The symbols, the sizes and the result all start from the different rows, so these are found once.
    rows = stored(distinct_rows(trades), "different_trades")
    mended = rows.join(mended_symbols(rows), "symbol", "left").withColumns(
        {"old_symbol": F.col("symbol"), "symbol": F.coalesce("mended", "symbol")})
    repaired = mended.join(usual_contract_sizes(mended), "symbol", "left").withColumns(
        {"old_contractsize": F.col("contractsize"), "contractsize": F.coalesce(_known_size(trades), "usual_size")})

    def change(column: str) -> Column:
        old, new = F.col(f"old_{column}"), F.col(column)
        return F.when(~old.eqNullSafe(new), F.struct(
            F.lit(column).alias("column"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value")))

    changes = F.array_compact(F.array(change("symbol"), change("contractsize")))
    return Repair(repaired.select(*trades.columns), repaired.select("trade_id", F.explode(changes).alias("c")).select("trade_id", "c.*"))
