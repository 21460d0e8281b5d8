"""Reference SQL for the jobs, in DuckDB's dialect, used to test them.

Each ``<query>.sql`` file here states what the job of the same name returns,
written independently of the Spark code. Files refer to ``enriched`` (the
enriched incidents) and ``default_view`` (the dashboard's opening selection),
which :func:`oracle_query` defines from the raw tables in ``common.sql``.
A file may add common table expressions of its own by starting with
``, name AS (...)``.
"""

from __future__ import annotations

from importlib import resources

_COMMON = "common.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def oracle_query(name: str) -> str:
    """Self-contained SQL for query ``name`` over tables registered by name."""
    return _read(_COMMON).rstrip() + "\n" + _read(f"{name}.sql")


def oracle_queries() -> dict[str, str]:
    """SQL for every query that has a reference file."""
    names = sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != _COMMON
    )
    return {n: oracle_query(n) for n in names}
