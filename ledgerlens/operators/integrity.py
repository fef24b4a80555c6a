"""Referential integrity between two tables on a composite key.

Missing keys match each other here (NULL-safe equality), as in a dataframe merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str], prefix: str):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys])


def unmatched_rows(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key, compared NULL-safely, appears nowhere in ``right``.

    The unmatched keys are found first, between the two distinct key sets
    (each built with a map-side partial aggregate, so a key held by a third of
    the rows costs one entry per task). ``left`` is then semi-joined to that
    key set, which is as small as the number of unmatched keys; adaptive
    execution broadcasts it when it is small, and a hot matched key never
    reaches a shuffle.
    """
    left_keys = left.select(*keys).distinct()
    right_keys = right.select(*[right[k].alias(f"__other_{k}") for k in keys]).distinct()
    missing = left_keys.join(right_keys, _null_safe(left_keys, right_keys, keys, "__other_"), "left_anti")
    missing = missing.select(*[missing[k].alias(f"__missing_{k}") for k in keys])
    return left.join(missing, _null_safe(left, missing, keys, "__missing_"), "left_semi")


ACCOUNT_KEYS = ["login_hash", "server_hash"]


def orphan_trades(trades: DataFrame, users: DataFrame) -> DataFrame:
    """Trades whose (login_hash, server_hash) matches no users row, enabled or not."""
    return unmatched_rows(trades, users, ACCOUNT_KEYS)


def users_without_trades(users: DataFrame, trades: DataFrame) -> DataFrame:
    """Users rows whose account has no trade at all; repeated users rows all stay."""
    return unmatched_rows(users, trades, ACCOUNT_KEYS)
