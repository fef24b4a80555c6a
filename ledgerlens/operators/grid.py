"""Report calendar and the account-trade grid.

The report pairs every enabled account and currency with every trade of the
account and repeats each pairing on every calendar day. That grid is never
built by joining row-level trades to the calendar: trades are first collapsed
to one row per account, raw symbol and currency with a copy count, these rows
are dealt to tasks in pieces, so a very active account does not land its whole
fan-out in one task, and copies and days are only generated there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The report calendar: June to September 2020.
REPORT_START = dt.date(2020, 6, 1)
REPORT_END = dt.date(2020, 9, 30)

ACCOUNT = ["login_hash", "server_hash"]
DAY = "dt_report"

# Copies of one grid row emitted by one generator call; larger counts are split.
COPY_CHUNK = 4096


def check_range(start: dt.date, end: dt.date) -> None:
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")


def calendar_days(start: dt.date, end: dt.date) -> Column:
    """An array of every day from start to end, both included."""
    check_range(start, end)
    return F.sequence(F.lit(start), F.lit(end))


def date_spine(spark: SparkSession, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """One row per calendar day from start to end inclusive; start after end is an error."""
    return spark.range(1).select(F.explode(calendar_days(start, end)).alias(DAY))


def enabled_accounts(users: DataFrame) -> DataFrame:
    """Distinct (login_hash, server_hash, currency) of users rows with enable = 1."""
    return users.where(F.col("enable") == 1).select(*ACCOUNT, "currency").distinct()


def account_trades(users: DataFrame, trades: DataFrame) -> DataFrame:
    """Each enabled account and currency paired with every trade of that account (plain equality)."""
    return enabled_accounts(users).join(
        trades.select(*ACCOUNT, "trade_id", "symbol", "close_time"), ACCOUNT, "inner"
    ).select(*ACCOUNT, "currency", "trade_id", "symbol", "close_time")


def grid_pairs(users: DataFrame, trades: DataFrame) -> DataFrame:
    """One row per enabled account, currency and raw symbol traded, with the pairing count.

    ``n_trades`` is the number of trade rows of the account and raw symbol (so
    the grid repeats the row that often per day), ``date_first_trade`` their
    earliest close time, and ``row_offset`` the copies of earlier currencies
    (ascending, NULL last) of the same account and symbol.
    """
    series = (
        trades.where(F.col("login_hash").isNotNull() & F.col("server_hash").isNotNull())
        .groupBy(*ACCOUNT, "symbol")
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.min("close_time").alias("date_first_trade"),
        )
    )
    pairs = series.join(enabled_accounts(users), ACCOUNT, "inner")
    before = (
        Window.partitionBy(*ACCOUNT, "symbol")
        .orderBy(F.col("currency").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return pairs.withColumn("row_offset", F.coalesce(F.sum("n_trades").over(before), F.lit(0)))


def dealt_pieces(
    df: DataFrame, count: str, first: Column, chunk: int = COPY_CHUNK, together: list[str] | None = None
) -> DataFrame:
    """Rows that stand for ``count`` numbered copies, cut into pieces of at most ``chunk`` numbers and dealt to all tasks.

    A piece's copies are numbered from ``first_copy`` to ``last_copy``. Dealing them
    before any copy is made moves little and leaves every task about as many copies to make.
    The first pieces of rows that are equal in the columns ``together`` go to the same task, and
    so do the second ones. So a task's copies have few different values there, and files stay small.
    """
    n = F.col(count)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = df.where(n > 0).withColumn("__first", first).withColumn(
        "__piece", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int"))))
    if together:
        pieces = pieces.repartition(tasks, *together, "__piece").sortWithinPartitions(*together)
    else:
        pieces = pieces.repartition(tasks)
    return pieces.withColumns({
        "first_copy": F.col("__first") + F.col("__piece") * chunk,
        "last_copy": F.col("__first") + F.least(n, (F.col("__piece") + 1) * chunk) - 1}).drop("__first", "__piece")


def copies_per_piece(start: dt.date, end: dt.date) -> int:
    """How many copies make about ``COPY_CHUNK`` rows once each is repeated on every day."""
    return max(1, COPY_CHUNK // ((end - start).days + 1))


def each_copy(pieces: DataFrame, out: str) -> DataFrame:
    """One row for each copy of a dealt piece, with its number in ``out``."""
    return pieces.withColumn(out, F.explode(F.sequence("first_copy", "last_copy"))).drop("first_copy", "last_copy")


def expand_copies(
    df: DataFrame, count: str, first: Column, out: str, chunk: int = COPY_CHUNK
) -> DataFrame:
    """Emit ``count`` copies of each row, numbered ``first`` .. ``first + count - 1`` in ``out``.

    Rows with at most ``chunk`` copies expand where they are. Larger counts are
    cut into pieces that are dealt to tasks before their copies are
    generated, so one very active series never generates its whole fan-out in
    one task; only those rows pay for that extra shuffle.
    """
    n = F.col(count)
    # A count of zero (or NULL) emits nothing; sequence() would count down instead.
    small = df.where((n >= 1) & (n <= chunk)).withColumn(out, F.explode(F.sequence(first, first + n - 1)))
    return small.unionByName(each_copy(dealt_pieces(df.where(n > chunk), count, first, chunk), out))


def calendar_grid(
    users: DataFrame, trades: DataFrame, start: dt.date = REPORT_START, end: dt.date = REPORT_END
) -> DataFrame:
    """Every report day crossed with every enabled account-trade pairing, with the series' first close time."""
    pieces = dealt_pieces(grid_pairs(users, trades), "n_trades", F.lit(1), copies_per_piece(start, end), ACCOUNT)
    copies = each_copy(pieces, "__copy")
    return copies.select(
        F.explode(calendar_days(start, end)).alias(DAY), *ACCOUNT, "symbol", "currency", "date_first_trade")


def report_row_number(
    users: DataFrame, trades: DataFrame, start: dt.date = REPORT_START, end: dt.date = REPORT_END
) -> DataFrame:
    """The grid with each (day, account, raw symbol) group's rows numbered 1..n by currency, NULL last."""
    pairs = grid_pairs(users, trades)
    pieces = dealt_pieces(pairs, "n_trades", F.col("row_offset") + 1, copies_per_piece(start, end), ACCOUNT)
    copies = each_copy(pieces, "row_number")
    return copies.select(
        F.explode(calendar_days(start, end)).alias(DAY), *ACCOUNT, "symbol", "currency",
        F.col("row_number").cast("int").alias("row_number"))
