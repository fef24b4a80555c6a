"""Edge values for each rule and operator (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import text
from ledgerlens.operators import daily, dedupe, grid
from ledgerlens.plans import audit, checks
from tests.fixtures import TRADES_SCHEMA, USERS_SCHEMA, trade

HOUR = dt.timedelta(hours=1)


def _flags(spark, values, predicate):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.f for r in df.select(F.coalesce(predicate(F.col("v")), F.lit(False)).alias("f")).collect()]


def test_edge_spaces_plain_space_only(spark):
    assert _flags(spark, [" a", "a ", "a b", "\ta", "", None, "a "], text.has_edge_space) == [
        True, True, False, False, False, False, False]


def test_special_characters(spark):
    values = ["a.b", "a'b", 'a"b', "a,b", "a-b", "a_b", "a:b", "a\\b", "a，b", "a b"]
    assert _flags(spark, values, text.has_special_character) == [True] * 4 + [False] * 6


def test_long_strings_count_code_points(spark):
    assert _flags(spark, ["x" * 51, "é" * 50, "x" * 50], text.is_long_text) == [True, False, False]


def _trades(spark, rows):
    return spark.createDataFrame(rows, TRADES_SCHEMA)


def test_numeric_range_bounds_nan_and_null(spark):
    rows = [trade(i, "A", "EURUSD", v, 1.0, "2020-06-01 10:00:00", HOUR)
            for i, v in enumerate([-0.01, 100_000_000.0, 0.0, 99_999_999.0, float("nan"), None])]
    got = sorted(r.trade_id for r in checks.numeric_range(_trades(spark, rows)).collect())
    assert got == [0, 1]


def test_volume_contract(spark):
    pairs = [(0.0, 1.0), (-1.0, 1.0), (0.0, 0.0), (0.0, None), (0.0, float("nan")), (float("nan"), 1.0)]
    rows = [trade(i, "A", "EURUSD", v, c, "2020-06-01 10:00:00", HOUR) for i, (v, c) in enumerate(pairs)]
    assert sorted(r.trade_id for r in checks.volume_contract(_trades(spark, rows)).collect()) == [0, 1]


def test_missing_after_parsing_and_no_time_order_failure(spark):
    feed = spark.createDataFrame(
        [("f", 2, "junk", "2020-06-01 10:00:00", float("nan")), ("f", 3, "2020-06-01 11:00:00", "2020-06-01 10:00:00", 1.0)],
        "file_name string, line_no int, open_time string, close_time string, volume double",
    )
    rows = audit.problem_rows(feed).collect()
    rules = sorted((r.line_no, r.rule, r.column_name) for r in rows if r.rule != "special_characters")
    assert (2, "missing_value", None) in rules
    assert (3, "open_after_close", None) in rules
    assert (2, "open_after_close", None) not in rules
    counts = {r.column_name: r.n_missing for r in audit.missing_value_counts({"feed": feed}).collect()}
    assert counts == {"open_time": 1, "volume": 1}


def test_duplicates_with_null(spark):
    rows = [trade(1, None, "EURUSD", 1.0, 1.0, "2020-06-01 10:00:00", HOUR)] * 3
    df = _trades(spark, rows)
    assert dedupe.extra_copies(df).count() == 2
    assert dedupe.distinct_rows(df).count() == 1
    assert dedupe.duplicate_count(df).first().n_rows == 2


def test_hot_row_copies_beyond_one_chunk(spark):
    hot = grid.COPY_CHUNK * 2 + 3
    rows = (
        [trade(1, "A", "EURUSD", 1.0, 1.0, "2020-06-01 10:00:00", HOUR)] * hot
        + [trade(2, None, None, float("nan"), None, "2020-06-01 10:00:00", HOUR)] * 2
        + [trade(3, "B", "GBPUSD", 1.0, 1.0, "2020-06-01 10:00:00", HOUR)]
    )
    df = _trades(spark, rows)
    counted = dedupe.extra_copies(df).groupBy("trade_id").agg(F.count("*").alias("n"))
    got = {(r.trade_id, r.n) for r in counted.collect()}
    assert got == {(1, hot - 1), (2, 1)}


def test_one_value_failing_two_rules_is_listed_twice(spark):
    rows = [trade(1, "A", " a,", 1.0, 1.0, "2020-06-01 10:00:00", HOUR)]
    got = sorted((r.rule, r.column_name) for r in audit.problem_rows(_trades(spark, rows)).collect())
    assert got == [("edge_spaces", "symbol"), ("special_characters", "symbol")]


def test_empty_table_and_missing_users(spark):
    empty = _trades(spark, [])
    result = audit.quality_audit({"trades": empty})
    assert result.findings.count() == 0
    assert result.orphan_trades is None and result.users_without_trades is None


def test_holding_days_floor(spark):
    rows = [
        trade(1, "A", "X", 1.0, 1.0, "2020-06-01 10:00:00", -HOUR),
        trade(2, "A", "X", 1.0, 1.0, "2020-06-01 10:00:00", 23 * HOUR),
        trade(3, "A", "X", 1.0, 1.0, "2021-06-01 10:00:00", dt.timedelta(days=365, hours=23)),
        trade(4, "A", "X", 1.0, 1.0, "2021-06-01 10:00:00", dt.timedelta(days=366)),
    ]
    got = {r.trade_id: r.holding_days for r in checks.holding_days(_trades(spark, rows)).collect()}
    assert got == {1: -1, 2: 0, 3: 365, 4: 366}
    assert [r.trade_id for r in checks.long_holding(_trades(spark, rows)).collect()] == [4]


def test_calendar_bounds(spark):
    assert grid.date_spine(spark).count() == 122
    assert grid.date_spine(spark, dt.date(2020, 2, 28), dt.date(2020, 3, 1)).count() == 3
    try:
        grid.date_spine(spark, dt.date(2020, 9, 30), dt.date(2020, 6, 1))
    except ValueError:
        pass
    else:
        raise AssertionError("a reversed calendar must be rejected")


def test_valid_trades_keep_nan_and_negative(spark):
    rows = [trade(i, "A", "X", v, c, "2020-06-01 10:00:00", HOUR)
            for i, (v, c) in enumerate([(float("nan"), 1.0), (-4.0, 1.0), (0.0, 1.0), (None, 1.0), (1.0, None), (1.0, 0.0)])]
    assert sorted(r.trade_id for r in daily.valid_trades(_trades(spark, rows)).collect()) == [0, 1, 5]


def test_enabled_accounts_exact_text(spark):
    users = spark.createDataFrame(
        [("A", "S1", "USD", 1), ("A", "S1", "USD", 1), ("A ", "S1", "USD", 1), ("A", "S1", "usd", 1),
         ("B", "S1", "USD", None), ("C", "S1", None, 1)],
        USERS_SCHEMA,
    )
    got = sorted((r.login_hash, r.currency or "") for r in grid.enabled_accounts(users).collect())
    assert got == [("A", "USD"), ("A", "usd"), ("A ", "USD"), ("C", "")]


def test_expand_copies_small_and_chunked_counts(spark):
    from ledgerlens.operators.grid import expand_copies

    rows = [("a", 0, 10), ("b", 3, 5), ("c", 7, 1), ("d", 0, None), ("e", 2, 0), ("f", 1, 12)]
    df = spark.createDataFrame(rows, "k string, start int, n int")
    out = expand_copies(df, "n", F.col("start"), "i", chunk=4).select("k", "i").collect()
    expected = sorted((k, s + j) for k, s, n in rows for j in range(n or 0))
    assert sorted((r.k, r.i) for r in out) == expected


@pytest.mark.parametrize("job", [grid.calendar_grid, grid.report_row_number])
def test_one_active_series_fills_several_tasks(spark, job):
    """Made-up trades: one series of 2,000 is no single task's work, though its rows start as one."""
    users = spark.createDataFrame([("A", "S1", "USD", 1)], USERS_SCHEMA)
    trades = spark.createDataFrame([trade(i, "A", "EURUSD", 1.0, 1.0, "2020-06-01 10:00:00", HOUR) for i in range(2000)], TRADES_SCHEMA)
    sizes = [r["count"] for r in job(users, trades).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 * 122
    assert max(sizes) < sum(sizes) / 2


@pytest.mark.parametrize("job", [grid.calendar_grid, grid.report_row_number])
def test_an_ordinary_account_stays_in_one_task(spark, job):
    """Made-up trades: 20 symbols of each account are written together, so its hashes are stored once, not in every file."""
    users = spark.createDataFrame([(f"A{i}", "S1", "USD", 1) for i in range(10)], USERS_SCHEMA)
    rows = [trade(20 * i + k, f"A{i}", f"X{k}", 1.0, 1.0, "2020-06-01 10:00:00", HOUR) for i in range(10) for k in range(20)]
    tasks = job(users, spark.createDataFrame(rows, TRADES_SCHEMA)).groupBy("login_hash", F.spark_partition_id()).count().collect()
    assert [r["count"] for r in tasks] == [20 * 122] * 10
