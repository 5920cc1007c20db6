"""Plain SQL statements of what the named jobs return, for checking them.

Each ``NAME.sql`` computes the result of the job ``NAME`` independently of
Spark, in DuckDB's dialect, over views named after the source tables.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
