"""Small hand-made tables for golden and boundary tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

TRADES_SCHEMA = (
    "trade_id bigint, login_hash string, server_hash string, symbol string, volume double, "
    "contractsize double, open_time timestamp_ntz, close_time timestamp_ntz"
)
USERS_SCHEMA = "login_hash string, server_hash string, currency string, enable int"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def trade(trade_id, login, symbol, volume, contractsize, close, held, server="S1"):
    close_time = ts(close)
    return (trade_id, login, server, symbol, volume, contractsize, close_time - held, close_time)


HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)

# Users: A twice (a duplicate row), B disabled, D enabled without trades.
GOLDEN_USERS = [
    ("A", "S1", "USD", 1),
    ("A", "S1", "USD", 1),
    ("B", "S1", "EUR", 0),
    ("D", "S1", "AUD", 1),
]

# Trades on server S1; C has no users row.
GOLDEN_TRADES = [
    trade(1, "A", "EURUSD", 1.0, 100000.0, "2020-05-30 10:00:00", HOUR),
    trade(2, "A", "EURUSD", 2.0, 100000.0, "2020-06-05 10:00:00", HOUR),
    trade(3, "A", "EURUSD", 4.0, 100000.0, "2020-06-12 10:00:00", -HOUR),
    trade(4, "A", "EURUSD", 8.0, 100000.0, "2020-06-12 15:00:00", dt.timedelta(0)),
    trade(5, "A", "EURUSD", 16.0, 100000.0, "2020-08-31 23:00:00", 366 * DAY),
    trade(6, "A", "EURUSD", 32.0, 100000.0, "2020-09-01 01:00:00", 365 * DAY + 23 * HOUR),
    trade(7, "A", "EURUSD", 0.0, 100000.0, "2020-05-01 09:00:00", HOUR),
    trade(8, "A", "USD,CHF", 64.0, 100000.0, "2020-07-01 10:00:00", HOUR),
    trade(9, "B", "EURUSD", 128.0, 100000000.0, "2020-06-05 11:00:00", HOUR),
    trade(10, "C", "EURUSD", 256.0, 100000.0, "2020-06-04 10:00:00", HOUR),
    trade(11, "A", "EURUSD", 512.0, None, "2020-07-15 10:00:00", HOUR),
]


def golden(spark):
    return (
        spark.createDataFrame(GOLDEN_USERS, USERS_SCHEMA),
        spark.createDataFrame(GOLDEN_TRADES, TRADES_SCHEMA),
    )
