"""Why accounts that trade are missing from the users register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.integrity import ACCOUNT_KEYS, unmatched_rows

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_login(login: Column) -> Column:
    """The login without spaces at its ends and with A-Z as small letters."""
    return F.translate(F.trim(login), _CAPITALS, _SMALL)


def orphan_account_diagnosis(trades: DataFrame, users: DataFrame) -> DataFrame:
    """Each account in trades but in no users row, with its trades and the first reason that explains it.

    * incomplete: the login or the server is missing;
    * misspelt: the server has a login that differs only in spaces at its ends or in the case of A-Z;
    * other_server: the very same login is registered, but on another server or on none;
    * unknown: none of these.

    ``registered_servers`` lists the servers that have the very same login. Every
    step compares distinct keys, so neither busy accounts nor repeated users rows matter.
    """
    accounts = trades.groupBy(*ACCOUNT_KEYS).agg(
        F.count(F.lit(1)).alias("n_trades"), F.min("close_time").alias("first_close"), F.max("close_time").alias("last_close"))
    orphans = unmatched_rows(accounts, users, ACCOUNT_KEYS)
    spelt = users.select(plain_login(F.col("login_hash")).alias("plain"), "server_hash").distinct().withColumn("misspelt", F.lit(True))
    registered = users.where(F.col("login_hash").isNotNull()).groupBy("login_hash").agg(
        F.array_sort(F.collect_set("server_hash")).alias("registered_servers"))
    found = (
        orphans.withColumn("plain", plain_login(F.col("login_hash")))
        .join(spelt, ["plain", "server_hash"], "left").join(registered, "login_hash", "left"))
    reason = (
        F.when(F.col("login_hash").isNull() | F.col("server_hash").isNull(), "incomplete")
        .when(F.col("misspelt"), "misspelt")
        .when(F.col("registered_servers").isNotNull(), "other_server")
        .otherwise("unknown"))
    servers = F.coalesce("registered_servers", F.array().cast("array<string>"))
    return found.select(
        *ACCOUNT_KEYS, reason.alias("reason"), "n_trades", "first_close", "last_close", servers.alias("registered_servers"))
