"""Reference SQL for queries that plain SQL can state, one ``.sql`` file per query.

Each file reads the raw tables registered as views under their own
names and computes what the query of the same name returns. The
statements are written independently of the Spark plans and serve to
check them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("ballotwise.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files("ballotwise.plans").joinpath("sql", f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Every reference statement, keyed by query name."""
    return {name: load(name) for name in available()}
