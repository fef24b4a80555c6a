"""Reusable DataFrame operators: deduplication, integrity joins, running totals, daily series."""
