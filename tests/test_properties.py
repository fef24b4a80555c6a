"""Properties that must hold on the real tables, checked against brute-force Spark computations."""

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators import daily, dedupe
from ledgerlens.sources.folder import read_table


def test_last_running_value_is_total(spark, sf001):
    trades = read_table(spark, sf001, "trades").where(~F.isnan("volume"))
    total = daily.valid_trades(trades).where(F.col("close_time").isNotNull()).agg(F.sum("volume")).first()[0]
    last = daily.running_volume_all(daily.daily_volume(trades)).agg(F.max("sum_volume_prev_all")).first()[0]
    assert abs(total - last) < 1e-6


def test_duplicates_are_rows_minus_distinct(spark, sf001):
    trades = read_table(spark, sf001, "trades")
    assert dedupe.extra_copies(trades).count() == trades.count() - trades.distinct().count()


def test_results_survive_repartitioning(spark, sf001):
    trades = read_table(spark, sf001, "trades")
    a = daily.daily_metrics(trades)
    b = daily.daily_metrics(trades.repartition(13, "symbol"))
    cols = ["dt_report", *daily.SERIES, "trade_count", "active_days_7d", "rank_count_prev_7d"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
