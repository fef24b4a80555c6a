"""The audit of whole tables with the rows behind every finding.

Findings are counted while the offending rows are written, so each table is read
once for all of its rules, and again only to search for repeated rows.

Below the audit's folder, ``rows/<table>`` holds each offending row once per
severity: ``row`` with the table's columns, ``failed`` with the rules and columns
that it fails, and ``severity``. ``orphan_trades`` and ``users_without_trades`` hold
the rows whose account has no counterpart.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.dedupe import repeated_rows
from ledgerlens.operators.integrity import orphan_trades, users_without_trades
from ledgerlens.plans.audit import FINDINGS_SCHEMA, IDENTIFIER_COLUMNS, ISSUE, WARNING, Rule, TableRules, finding_message

# Tables audited at the same time.
AT_ONCE = 4

_FAILED = "array<struct<rule string, column_name string>>"


def _failed(rules: list[Rule], severity: str, failed: list[Column]) -> Column:
    """The rules of a severity that a row fails, with the severity; ``failed`` tells it for each rule."""
    found = [
        F.when(f, F.struct(F.lit(r.name), F.lit(r.column).cast("string"))) for r, f in zip(rules, failed) if r.severity == severity]
    return F.struct(F.lit(severity).alias("severity"), F.array_compact(F.array(*found)).cast(_FAILED).alias("failed"))


def _write(rows: DataFrame, folder: str, *parts: str) -> int:
    """Write the rows, in folders by ``parts``, and return how many they were, counted on the way."""
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("append").partitionBy(*parts).parquet(folder)
    return seen.get.get("n", 0)


def record_table(name: str, df: DataFrame, folder: str, unranged: tuple[str, ...] = IDENTIFIER_COLUMNS) -> list[tuple]:
    """Write a table's offending rows below ``folder`` and return its findings, as rows of ``FINDINGS_SCHEMA``.

    Number columns named in ``unranged`` are not checked for their range.
    """
    rules = TableRules(df, identifiers=unranged).counted_rules()
    seen = Observation()
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    # The counts are taken between two steps, so that each rule is evaluated once for both.
    judged = df.select(row, *[r.failed.alias(f"n{i}") for i, r in enumerate(rules)])
    flags = [F.col(f"n{i}") for i in range(len(rules))]
    counted = judged.observe(seen, *[F.count_if(F.coalesce(f, F.lit(False))).alias(f"n{i}") for i, f in enumerate(flags)])
    offending = counted.where(reduce(lambda a, b: a | b, [F.coalesce(f, F.lit(False)) for f in flags])).select(
        "row", F.explode(F.array(_failed(rules, ISSUE, flags), _failed(rules, WARNING, flags))).alias("x"))
    offending.select("row", "x.*").where(F.size("failed") > 0).write.partitionBy("severity").parquet(folder)
    findings = [(r, seen.get.get(f"n{i}", 0)) for i, r in enumerate(rules)]

    repeated = Rule("duplicate_row", None, ISSUE, F.lit(True))
    copies = repeated_rows(df).select(row, _failed([repeated], ISSUE, [repeated.failed]).alias("x")).select("row", "x.*")
    findings.append((repeated, _write(copies, folder, "severity")))
    return [
        (name, r.name, r.column, r.severity, n, finding_message(r.name, r.column or name, n)) for r, n in findings if n]


def _record_unmatched(table: str, rule: str, rows: DataFrame, folder: str) -> list[tuple]:
    """Write the rows that have no counterpart and return their finding, if there are any."""
    n = _write(rows, folder)
    return [(table, rule, None, ISSUE, n, finding_message(rule, table, n))] if n else []


def record_audit(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str, unranged: tuple[str, ...] = IDENTIFIER_COLUMNS
) -> DataFrame:
    """Audit every table, write the offending rows below ``folder`` and return the findings.

    Trades and users are also checked against each other when both are there. Only
    counts reach the driver, one for each rule and column. A few tables are audited
    at a time, so that small ones do not leave the cluster idle.
    """
    parts = [(record_table, name, df, f"{folder}/rows/{name}", unranged) for name, df in sorted(tables.items())]
    if "trades" in tables and "users" in tables:
        trades, users = tables["trades"], tables["users"]
        parts += [
            (_record_unmatched, "trades", "orphan_trade", orphan_trades(trades, users), f"{folder}/orphan_trades"),
            (_record_unmatched, "users", "user_without_trade", users_without_trades(users, trades), f"{folder}/users_without_trades")]
    with ThreadPoolExecutor(AT_ONCE) as pool:
        findings = [finding for found in pool.map(lambda part: part[0](*part[1:]), parts) for finding in found]
    return spark.createDataFrame(findings, FINDINGS_SCHEMA)
