"""What the audit writes besides its findings, and exact values of single rules."""

import datetime as dt
import decimal

from pyspark.sql import functions as F
from ledgerlens.functions.times import holding_days
from ledgerlens.plans import checks


def brute_force_findings(name, df):
    """Every rule on every value in plain Python; columns of other types are only checked for NULL."""
    rows, counts = [tuple(r) for r in df.collect()], {}
    punctuation = set("!@#$%^&*(),.?/\"'")

    def add(rule, column, hits, severity="issue"):
        if hits:
            counts[name, rule, column] = (severity, hits)

    for i, column in enumerate(df.columns):
        values = [r[i] for r in rows]
        missing = [v is None or v != v for v in values]
        add("missing_value", column, sum(missing))
        values = [v for v, gone in zip(values, missing) if not gone]
        texts = [v for v in values if isinstance(v, str)]
        add("edge_spaces", column, sum(v.startswith(" ") or v.endswith(" ") for v in texts))
        add("special_characters", column, sum(bool(punctuation & set(v)) for v in texts))
        add("long_string", column, sum(len(v) > 50 for v in texts))
        numbers = [v for v in values if isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool)]
        add("out_of_range", column, sum(not 0 <= v <= 99_999_999 for v in numbers), "warning")
    add("duplicate_row", None, len(rows) - len(set(map(repr, rows))))
    return counts


def test_holding_days_on_long_spans(spark):
    rows = [(dt.datetime(1500, 1, 1), dt.datetime(2020, 1, 1, 23, 59, 59, 999999)), (dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 1, 23))]
    frame = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in frame.select(holding_days(F.col("a"), F.col("b"))).collect()] == [189926, -1]


def test_range_bounds_are_parameters(spark):
    frame = spark.createDataFrame([(1.0,), (5.0,), (9.0,)], "x double")
    assert [r.x for r in checks.numeric_range(frame, 2, 6).collect()] == [1.0, 9.0]
