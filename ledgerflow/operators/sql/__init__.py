"""SQL statements of what some queries compute, for DuckDB over the stored tables.

Each file is a plain SQL statement over views named after the stored tables
(``statement_facts``, ``filing_list``, ...). The tests run them next to the
Spark queries and compare the results; they are written independently of the
DataFrame code, from each query's definition.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
