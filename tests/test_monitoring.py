"""Peak exposure, repairs, diagnoses and restatements on made-up trades, against plain Python."""

import datetime as dt
import math
import random
from fractions import Fraction

import pytest

from ledgerlens.operators.dedupe import distinct_rows
from ledgerlens.plans.exposure import account_peak_exposure
from ledgerlens.plans.orphans import orphan_account_diagnosis
from ledgerlens.plans.repair import repair_trades
from ledgerlens.plans.restatement import restate
from ledgerlens.sources.tables import StoredTable
from tests.fixtures import HOUR, TRADES_SCHEMA, USERS_SCHEMA, trade, ts

DAY = dt.timedelta(days=1)


def busy_trades(seed):
    """Accounts with many trades at few instants, some exactly a day apart, huge beside tiny amounts."""
    pick = random.Random(seed)
    start = ts("2020-03-01 00:00:00")
    rows = []
    for i in range(900):
        close = start + pick.choice([6, 12, 24]) * HOUR * pick.randrange(40) + dt.timedelta(microseconds=pick.choice([0, 0, 0, 1, -1]))
        volume = pick.choice([0.01, 0.07, 0.1, 3.0, 1e-9, 150_000_000.0, 0.0, -1.0, math.nan, None])
        size = pick.choice([1.0, 100.0, 100_000.0, 100_000_000.0, None, 0.0])
        login = pick.choice(["A", "A", "A", "B", " B", None])
        rows.append((i, login, pick.choice(["S1", None]), "X", volume, size, None, pick.choice([close, close, close, None])))
    return rows + rows[:50]


def test_peak_of_every_window(spark):
    rows = busy_trades(2)
    amounts = {}
    for r in {repr(r): r for r in rows}.values():
        if r[7] and (r[4] or 0) > 0 and (r[5] or 0) > 0:
            amounts.setdefault((r[1], r[2]), []).append((r[7], Fraction(repr(r[4])) * Fraction(repr(r[5]))))
    expected = {}
    for account, traded in amounts.items():
        windows = []
        for end in {t for t, _ in traded}:
            inside = [a for t, a in traded if end - DAY < t <= end]
            windows.append((-sum(inside), end, len(inside)))
        peak, end, n = min(windows)
        expected[account] = (float(-peak), end, n, -peak > 99_999_999)
    found = account_peak_exposure(spark.createDataFrame(rows, TRADES_SCHEMA).repartition(5))
    found = {(r[0], r[1]): tuple(r)[2:] for r in found.collect()}
    assert found.keys() == expected.keys()
    for account, (peak, *rest) in expected.items():
        assert found[account][0] == pytest.approx(peak, rel=1e-12) and list(found[account][1:]) == rest


def test_a_busy_account_spreads_over_its_days(spark):
    """No step groups or sorts an account's trades by the account alone, except one row for each of its days."""
    plan = account_peak_exposure(spark.createDataFrame(busy_trades(1), TRADES_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    by_account = [line for line in plan.splitlines() if "Exchange hashpartitioning(login_hash" in line and "day#" not in line and "close_time#" not in line]
    assert len(by_account) == 1


def test_repairs_are_logged_and_final(spark):
    rows = [
        trade(1, "A", "USDCHF", 1.0, 100.0, "2020-06-01 10:00:00", HOUR), trade(2, "A", " USD,CHF!", 1.0, None, "2020-06-01 10:00:00", HOUR),
        trade(3, "A", "USD/CHF", 1.0, 50.0, "2020-06-01 10:00:00", HOUR), trade(4, "A", "GBP.USD", 1.0, math.nan, "2020-06-01 10:00:00", HOUR),
        trade(5, "A", "GBPUSD ", 1.0, 7.0, "2020-06-01 10:00:00", HOUR), trade(6, None, None, None, None, "2020-06-01 10:00:00", HOUR),
        trade(7, "A", "usdchf", 1.0, None, "2020-06-01 10:00:00", HOUR), trade(8, "A", ",", 1.0, 1.0, "2020-06-01 10:00:00", HOUR)]
    repaired = repair_trades(spark.createDataFrame(rows + rows[:3] + rows[2:3], TRADES_SCHEMA))
    assert {r.trade_id: (r.symbol, r.contractsize) for r in repaired.trades.collect()} == {
        1: ("USDCHF", 100.0), 2: ("USDCHF", 50.0), 3: ("USDCHF", 50.0), 4: ("GBP.USD", None), 5: ("GBPUSD ", 7.0),
        6: (None, None), 7: ("usdchf", None), 8: (",", 1.0)}
    assert sorted(map(tuple, repaired.changes.collect())) == [
        (2, "contractsize", None, "50.0"), (2, "symbol", " USD,CHF!", "USDCHF"), (3, "symbol", "USD/CHF", "USDCHF"), (4, "contractsize", "NaN", None)]
    again = repair_trades(repaired.trades)
    assert again.changes.isEmpty() and again.trades.exceptAll(repaired.trades).isEmpty() and again.trades.count() == 8


def test_reasons_for_missing_accounts(spark):
    users = [("abc ", "S1", "USD", 1), ("abc ", "S1", "USD", 1), ("def", "S2", "USD", 0), ("def", None, "USD", 1), ("def", "S0", "USD", 1), (None, "S1", "USD", 1), ("ok", "S1", None, None)]
    accounts = [("abc", "S1"), ("ABC", "S1"), ("abc", "S2"), ("def", "S1"), (" DEF", "S2"), ("def", "S2"), (None, "S1"), (None, "S2"), ("def", None), ("ok", None), ("ok", "S1"), ("é", "S1")]
    rows = [(i, *account, "X", 1.0, 1.0, None, None) for i, account in enumerate(accounts)] * 2
    found = orphan_account_diagnosis(spark.createDataFrame(rows, TRADES_SCHEMA), spark.createDataFrame(users, USERS_SCHEMA)).collect()
    assert {(r.login_hash, r.server_hash): (r.reason, r.registered_servers) for r in found} == {
        ("abc", "S1"): ("misspelt", []), ("ABC", "S1"): ("misspelt", []), ("abc", "S2"): ("unknown", []),
        ("def", "S1"): ("other_server", ["S0", "S2"]), (" DEF", "S2"): ("misspelt", []), (None, "S2"): ("incomplete", []),
        ("ok", None): ("incomplete", ["S1"]), ("é", "S1"): ("unknown", [])}
    assert all(r.n_trades == 2 for r in found)


def feed_row(line, trade_id, volume, close="2020-06-02 10:00:00", symbol="EUR,USD"):
    return ("f.csv", line, trade_id, "A", "S1", symbol, volume, "100000", close, close, ts("2020-06-03 00:00:00"))


FEED_SCHEMA = (
    "file_name string, line_no int, trade_id string, login_hash string, server_hash string, symbol string, volume string, "
    "contractsize string, open_time string, close_time string, received_at timestamp_ntz")


def test_merging_a_feed_twice_changes_nothing(spark, tmp_path):
    rows = [
        trade(1, "A", "EURUSD", 150_000_000.0, 100000.0, "2020-06-02 10:00:00", HOUR), trade(2, "A", "EURUSD", 0.01, 100000.0, "2020-06-02 11:00:00", HOUR),
        trade(3, "A", "EURUSD", 5.0, 100000.0, "2020-06-04 11:00:00", HOUR), trade(4, "A", "EURUSD", math.nan, 100000.0, "2020-06-05 11:00:00", HOUR)]
    feed = spark.createDataFrame([
        feed_row(2, "2", "0.01"), feed_row(3, "2", "0.02"), feed_row(4, "3", "5", "2020-06-02 12:00:00"), feed_row(5, "4", "NaN", "2020-06-05 11:00:00"),
        feed_row(6, "9", "1", "2020-06-09 00:00:00", None), feed_row(7, "10", "0"), feed_row(8, "x", "1"), feed_row(9, "1", "1,5")], FEED_SCHEMA)
    table, rejected = StoredTable(spark, str(tmp_path / "trades")), StoredTable(spark, str(tmp_path / "rejected"))
    table.replace(distinct_rows(spark.createDataFrame(rows + rows, TRADES_SCHEMA)))
    first = {(str(r[0]), r.symbol): tuple(r)[4:] for r in restate(table, rejected, feed).collect()}
    assert first == {
        ("2020-06-02", "EURUSD"): (2, 3, 150_000_000.01, 150_000_005.02), ("2020-06-04", "EURUSD"): (1, 0, 5.0, 0.0), ("2020-06-09", None): (0, 1, 0.0, 1.0)}
    assert sorted(r.reason for r in rejected.read().collect()) == ["bad_trade_id", "bad_volume"]
    merged = table.read()
    assert sorted(r.trade_id for r in merged.collect()) == [1, 2, 3, 4, 9, 10]
    assert restate(table, rejected, feed).isEmpty()
    assert table.read().exceptAll(merged).isEmpty() and table.read().inputFiles() == merged.inputFiles()


def test_readers_see_complete_tables_only(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "numbers"))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    first = table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped half-way"):
        table.replace(spark.range(9).selectExpr("if(id = 7, raise_error('stopped half-way'), id) AS id"))
    assert table.read().count() == 3
    table.replace(table.read().where("id > 0"))
    assert (first.count(), table.read().count()) == (3, 2)
