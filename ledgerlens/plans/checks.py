"""Single audit rules as row filters, for looking at one kind of defect at a time.

Each check keeps the table's columns unchanged. Per-column checks emit one row
per (row, failing column) with ``column_name``; repeated input rows appear once
per copy. They share their predicates with :mod:`ledgerlens.plans.audit`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import RANGE_HIGH, RANGE_LOW
from ledgerlens.functions.text import has_edge_space, has_special_character, is_long_text
from ledgerlens.operators.dedupe import extra_copies
from ledgerlens.plans.audit import MAX_HOLDING_DAYS, TableRules, warning_rows


def _per_text_column(df: DataFrame, predicate) -> DataFrame:
    rules = TableRules(df)
    names = [n for n in df.columns if rules.kind(n) == "text"]
    failing = F.array_compact(F.array(*[F.when(predicate(F.col(n)), F.lit(n)) for n in names]))
    return df.select(*df.columns, F.explode(failing).alias("column_name"))


def edge_spaces(df: DataFrame) -> DataFrame:
    """Text values whose first or last character is a plain space."""
    return _per_text_column(df, has_edge_space)


def special_characters(df: DataFrame) -> DataFrame:
    """Text values containing any of the sixteen flagged punctuation characters."""
    return _per_text_column(df, has_special_character)


def long_strings(df: DataFrame) -> DataFrame:
    """Text values longer than fifty code points."""
    return _per_text_column(df, is_long_text)


def numeric_range(df: DataFrame, low=RANGE_LOW, high=RANGE_HIGH) -> DataFrame:
    """Numeric values (identifiers excepted) below ``low`` or above ``high``; a warning."""
    return warning_rows(df, low, high)


def volume_contract(df: DataFrame) -> DataFrame:
    """Zero or negative volume with a positive contract size; NaN and NULL pass."""
    rules = TableRules(df)
    return df.where((rules.numeric("volume") <= 0) & (rules.numeric("contractsize") > 0))


def time_order(df: DataFrame) -> DataFrame:
    """Rows opened strictly after they closed."""
    rules = TableRules(df)
    return df.where(rules.values["open_time"] > rules.values["close_time"])


def missing_rows(df: DataFrame) -> DataFrame:
    """Rows with any NULL value, or NaN in a float column."""
    return df.where(TableRules(df).any_missing())


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every copy of a whole row beyond its first."""
    return extra_copies(df)


def holding_days(df: DataFrame) -> DataFrame:
    """trade_id, open and close time, and whole days held (floor of elapsed time)."""
    rules = TableRules(df)
    return df.select("trade_id", "open_time", "close_time", rules.holding_days().alias("holding_days"))


def long_holding(df: DataFrame, max_days: int = MAX_HOLDING_DAYS) -> DataFrame:
    """Rows held more than ``max_days`` whole days, with ``holding_days``."""
    rules = TableRules(df)
    return df.withColumn("holding_days", rules.holding_days()).where(F.col("holding_days") > max_days)
