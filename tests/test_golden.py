"""A small case worked out by hand: the report, the audit and the revenue ranking."""

import datetime as dt

from ledgerlens.operators import integrity
from ledgerlens.plans import audit
from tests.fixtures import golden


def test_audit_findings(spark):
    users, trades = golden(spark)
    result = audit.quality_audit({"trades": trades, "users": users})
    assert [r.trade_id for r in result.orphan_trades.collect()] == [10]
    assert [r.login_hash for r in result.users_without_trades.collect()] == ["D"]
    problems = {(r.rule, r.trade_id) for r in result.problem_rows["trades"].collect()}
    assert problems == {
        ("special_characters", 8),
        ("nonpositive_volume", 7),
        ("open_after_close", 3),
        ("missing_value", 11),
        ("long_holding", 5),
    }
    user_problems = [(r.rule, r.login_hash) for r in result.problem_rows["users"].collect()]
    assert user_problems == [("duplicate_row", "A")]
    warnings = [(r.trade_id, r.column_name) for r in result.warning_rows["trades"].collect()]
    assert warnings == [(9, "contractsize")]
    findings = {(r.table_name, r.rule, r.column_name): r.n_rows for r in result.findings.collect()}
    assert findings[("trades", "orphan_trade", None)] == 1
    assert findings[("users", "user_without_trade", None)] == 1
    assert findings[("trades", "out_of_range", "contractsize")] == 1
    assert findings[("users", "duplicate_row", None)] == 1


def test_orphans_and_matches_partition_the_trades(spark):
    users, trades = golden(spark)
    orphans = integrity.orphan_trades(trades, users).count()
    matched = trades.join(users.select("login_hash", "server_hash").distinct(), ["login_hash", "server_hash"]).count()
    assert orphans + matched == trades.count()
