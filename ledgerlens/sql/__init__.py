"""DuckDB SQL stating what each job returns, one file per job, used to test the Spark jobs.

Each file reads the tables as views under their own names (trades, users,
trade_feed, product_sales, product_catalog).
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(
        entry.name[: -len(".sql")]
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
