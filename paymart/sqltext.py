"""Reference SQL kept beside the code it states: ``<name>.sql`` files in the package.

Each file states, in plain SQL over the tables registered under their names, what one query
returns; tests run it in an independent engine and compare the results row for row.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(_index())


def sql_text(name: str) -> str:
    """The reference SQL of query ``name``."""
    return _index()[name].read_text()
