"""Data-quality audit of a set of tables.

Rules are chosen per column from the declared schema and evaluated as column
expressions, so every table is read once for all of its counts and once for
its whole-row duplicates:

* text columns: ``edge_spaces`` (first or last character is U+0020),
  ``special_characters`` (any of ``!@#$%^&*(),.?/"'``) and ``long_string``
  (over 50 code points), all on the raw text;
* numeric columns other than row identifiers: ``out_of_range`` (below 0 or
  above 99,999,999), a warning;
* ``volume`` and ``contractsize`` both numeric: ``nonpositive_volume``
  (volume <= 0 while contractsize > 0);
* ``open_time`` and ``close_time`` both present: ``open_after_close`` and
  ``long_holding`` (more than 365 whole days), text times parsed leniently;
* every column: ``missing_value`` (NULL, or NaN in a float column; time
  columns after parsing);
* every table: ``duplicate_row`` (k - 1 per group of k identical rows).

NaN fails every comparison and NULL fails no rule except ``missing_value``.
Every rule other than ``out_of_range`` is an issue.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerlens.functions.numbers import RANGE_HIGH, RANGE_LOW, is_missing, nan_as_null, out_of_range
from ledgerlens.functions.text import MAX_TEXT_LENGTH, has_edge_space, has_special_character, is_long_text
from ledgerlens.functions.times import as_timestamp, holding_days
from ledgerlens.operators.dedupe import duplicate_count, extra_copies
from ledgerlens.operators.integrity import orphan_trades, users_without_trades

ISSUE = "issue"
WARNING = "warning"

# Row identifiers are not range-checked.
IDENTIFIER_COLUMNS = ("trade_id", "id")

# Longest holding period, in whole days, before a trade is flagged.
MAX_HOLDING_DAYS = 365

_MESSAGES = {
    "edge_spaces": "%s: %d values start or end with a space",
    "special_characters": "%s: %d values have punctuation",
    "long_string": "%s: %d values are longer than 50 characters",
    "out_of_range": "%s: %d values are out of range",
    "missing_value": "%s: %d values are missing",
    "nonpositive_volume": "%s: %d trades have a contract size but no positive volume",
    "open_after_close": "%s: %d trades close before they open",
    "long_holding": "%s: %d trades were held for over 365 days",
    "duplicate_row": "%s: %d rows repeat another row",
    "orphan_trade": "%s: %d trades belong to no known account",
    "user_without_trade": "%s: %d accounts never traded",
}


def finding_message(rule: str, subject: str, n: int) -> str:
    """A finding in words; the subject is its column, or its table for rules on whole rows."""
    return _MESSAGES[rule] % (subject, n)


FINDINGS_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rule", StringType()),
        StructField("column_name", StringType()),
        StructField("severity", StringType()),
        StructField("n_rows", LongType()),
        StructField("message", StringType()),
    ]
)


def column_kind(data_type) -> str:
    """'text' for strings, 'numeric' for integer, floating and decimal types, else 'other'."""
    if isinstance(data_type, StringType):
        return "text"
    if isinstance(data_type, (IntegralType, FractionalType, DecimalType)):
        return "numeric"
    return "other"


@dataclass(frozen=True)
class Rule:
    name: str
    column: str | None
    severity: str
    failed: Column


class TableRules:
    """The rules that apply to one table, derived from its schema."""

    def __init__(self, df: DataFrame, max_length: int = MAX_TEXT_LENGTH, low=RANGE_LOW, high=RANGE_HIGH,
                 max_holding_days: int = MAX_HOLDING_DAYS, identifiers: tuple[str, ...] = IDENTIFIER_COLUMNS):
        self.df = df
        self.types = {f.name: f.dataType for f in df.schema.fields}
        self.has_times = "open_time" in self.types and "close_time" in self.types
        self.values = {name: F.col(name) for name in self.types}
        if self.has_times:
            for name in ("open_time", "close_time"):
                self.values[name] = as_timestamp(F.col(name), self.types[name])
        self.max_length = max_length
        self.low, self.high = low, high
        self.max_holding_days = max_holding_days
        self.identifiers = identifiers

    def kind(self, name: str) -> str:
        return column_kind(self.types[name])

    def numeric(self, name: str) -> Column:
        return nan_as_null(F.col(name), self.types[name])

    def holding_days(self) -> Column:
        return holding_days(self.values["open_time"], self.values["close_time"])

    def text_rules(self) -> list[Rule]:
        rules = []
        for name in self.types:
            if self.kind(name) != "text":
                continue
            c = F.col(name)
            rules.append(Rule("edge_spaces", name, ISSUE, has_edge_space(c)))
            rules.append(Rule("special_characters", name, ISSUE, has_special_character(c)))
            rules.append(Rule("long_string", name, ISSUE, is_long_text(c, self.max_length)))
        return rules

    def range_rules(self) -> list[Rule]:
        return [
            Rule("out_of_range", name, WARNING, out_of_range(self.numeric(name), self.low, self.high))
            for name in self.types
            if self.kind(name) == "numeric" and name not in self.identifiers
        ]

    def row_rules(self) -> list[Rule]:
        """Multi-column issue rules, in audit order."""
        rules = []
        if self.types.get("volume") is not None and self.types.get("contractsize") is not None:
            if self.kind("volume") == "numeric" and self.kind("contractsize") == "numeric":
                rules.append(Rule(
                    "nonpositive_volume", None, ISSUE,
                    (self.numeric("volume") <= 0) & (self.numeric("contractsize") > 0),
                ))
        if self.has_times:
            rules.append(Rule("open_after_close", None, ISSUE, self.values["open_time"] > self.values["close_time"]))
        return rules

    def missing(self, name: str) -> Column:
        if self.has_times and name in ("open_time", "close_time"):
            return self.values[name].isNull()
        return is_missing(F.col(name), self.types[name])

    def missing_rules(self) -> list[Rule]:
        return [Rule("missing_value", name, ISSUE, self.missing(name)) for name in self.types]

    def any_missing(self) -> Column:
        return reduce(lambda a, b: a | b, [self.missing(n) for n in self.types], F.lit(False))

    def holding_rule(self) -> list[Rule]:
        if not self.has_times:
            return []
        return [Rule("long_holding", None, ISSUE, self.holding_days() > self.max_holding_days)]

    def counted_rules(self) -> list[Rule]:
        """Every rule counted by one aggregate (all but duplicate_row)."""
        return (
            self.text_rules() + self.range_rules() + self.row_rules()
            + self.missing_rules() + self.holding_rule()
        )


def _findings_rows(table_name: str, counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Unpivot a one-row aggregate of rule counts to finding rows with non-zero counts."""
    entries = []
    for i, rule in enumerate(rules):
        subject = rule.column if rule.column is not None else table_name
        entries.append(F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.column).cast("string").alias("column_name"),
            F.lit(rule.severity).alias("severity"),
            F.col(f"n{i}").cast("bigint").alias("n_rows"),
            F.format_string(_MESSAGES[rule.name], F.lit(subject), F.col(f"n{i}")).alias("message"),
        ))
    return (
        counts.select(F.explode(F.array(*entries)).alias("f"))
        .select(F.lit(table_name).alias("table_name"), "f.*")
        .where(F.col("n_rows") > 0)
    )


def table_findings(table_name: str, df: DataFrame) -> DataFrame:
    """Violation counts of one table: one aggregate pass plus one duplicate pass."""
    rules = TableRules(df)
    counted = rules.counted_rules()
    counts = df.agg(*[F.count_if(F.coalesce(r.failed, F.lit(False))).alias(f"n{i}") for i, r in enumerate(counted)])
    findings = _findings_rows(table_name, counts, counted)
    dup = duplicate_count(df).select(
        F.lit(table_name).alias("table_name"),
        F.lit("duplicate_row").alias("rule"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(ISSUE).alias("severity"),
        F.col("n_rows"),
        F.format_string(_MESSAGES["duplicate_row"], F.lit(table_name), F.col("n_rows")).alias("message"),
    ).where(F.col("n_rows") > 0)
    return findings.unionByName(dup)


def quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rule violations per table, rule and column across all tables; zero counts omitted."""
    parts = [table_findings(name, df) for name, df in sorted(tables.items())]
    return reduce(DataFrame.unionByName, parts)


def _count_finding(table_name: str, rule: str, rows: DataFrame) -> DataFrame:
    n = rows.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return n.select(
        F.lit(table_name).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(ISSUE).alias("severity"),
        "n_rows",
        F.format_string(_MESSAGES[rule], F.lit(table_name), F.col("n_rows")).alias("message"),
    ).where(F.col("n_rows") > 0)


def problem_rows(df: DataFrame) -> DataFrame:
    """Rows failing an issue rule, once per (row copy, rule, column), tagged with the reason.

    Output: the table's columns unchanged, ``rule``, ``column_name`` (NULL for
    multi-column rules) and, when the table has open and close times,
    ``holding_days`` (set only on ``long_holding`` rows).
    """
    rules = TableRules(df)
    tagged = rules.text_rules() + rules.row_rules() + [
        Rule("missing_value", None, ISSUE, rules.any_missing())
    ] + rules.holding_rule()
    tags = F.array_compact(F.array(*[
        F.when(r.failed, F.struct(F.lit(r.name).alias("rule"), F.lit(r.column).cast("string").alias("column_name")))
        for r in tagged
    ]))
    cols = df.columns
    days = rules.holding_days() if rules.has_times else F.lit(None)
    out = df.select(*cols, F.explode(tags).alias("__tag"), days.cast("int").alias("__days")).select(
        *cols,
        F.col("__tag.rule").alias("rule"),
        F.col("__tag.column_name").alias("column_name"),
        F.when(F.col("__tag.rule") == "long_holding", F.col("__days")).alias("holding_days"),
    )
    dups = extra_copies(df).select(
        *cols,
        F.lit("duplicate_row").alias("rule"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("int").alias("holding_days"),
    )
    out = out.unionByName(dups)
    return out if rules.has_times else out.drop("holding_days")


def warning_rows(df: DataFrame, low=RANGE_LOW, high=RANGE_HIGH) -> DataFrame:
    """Rows with a numeric value out of range, once per failing column, with ``column_name``."""
    rules = TableRules(df, low=low, high=high).range_rules()
    cols = df.columns
    if not rules:
        return df.where(F.lit(False)).withColumn("column_name", F.lit(None).cast("string"))
    names = F.array_compact(F.array(*[F.when(r.failed, F.lit(r.column)) for r in rules]))
    return df.select(*cols, F.explode(names).alias("column_name"))


def missing_value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column, the rows with a missing value; only columns that have any."""
    parts = []
    for name, df in sorted(tables.items()):
        rules = TableRules(df)
        counts = df.agg(*[F.count_if(rules.missing(c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
        entries = [
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("n_missing"))
            for i, c in enumerate(df.columns)
        ]
        parts.append(
            counts.select(F.explode(F.array(*entries)).alias("m"))
            .select(F.lit(name).alias("table_name"), "m.*")
            .where(F.col("n_missing") > 0)
        )
    return reduce(DataFrame.unionByName, parts)


def audited_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Each table's columns classified as text, numeric or other, from the schema alone."""
    rows = [
        (name, f.name, column_kind(f.dataType))
        for name, df in sorted(tables.items())
        for f in df.schema.fields
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, kind string")


@dataclass
class AuditResult:
    """Everything the audit produces; all parts are lazy DataFrames."""

    findings: DataFrame
    orphan_trades: DataFrame | None
    users_without_trades: DataFrame | None
    problem_rows: dict[str, DataFrame]
    warning_rows: dict[str, DataFrame]


def quality_audit(tables: dict[str, DataFrame]) -> AuditResult:
    """Audit every table: trades against users both ways (when both exist) plus all row rules."""
    findings = quality_summary(tables) if tables else None
    orphans = idle = None
    if "trades" in tables and "users" in tables:
        orphans = orphan_trades(tables["trades"], tables["users"])
        idle = users_without_trades(tables["users"], tables["trades"])
        integrity = _count_finding("trades", "orphan_trade", orphans).unionByName(
            _count_finding("users", "user_without_trade", idle)
        )
        findings = integrity if findings is None else integrity.unionByName(findings)
    if findings is None:
        spark = SparkSession.getActiveSession()
        findings = spark.createDataFrame([], FINDINGS_SCHEMA)
    return AuditResult(
        findings=findings,
        orphan_trades=orphans,
        users_without_trades=idle,
        problem_rows={name: problem_rows(df) for name, df in tables.items()},
        warning_rows={name: warning_rows(df) for name, df in tables.items()},
    )
