"""Plan shapes: no Python UDFs, no cartesian products, scans pruned and filtered at the source."""

import pytest
from ledgerlens.operators.dedupe import distinct_rows
from ledgerlens.plans.restatement import trade_versions
from ledgerlens.sources.folder import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_merge_moves_the_trades_once(spark, sf0001):
    trades = distinct_rows(read_table(spark, sf0001, "trades"), ["trade_id"])
    plan = _plan(trade_versions(trades, read_table(spark, sf0001, "trade_feed")))
    assert plan.count("Exchange hashpartitioning") == 2, "one for the trades and one for the feed"
