"""Jobs wired to tables stored as ``<folder>/<table>.parquet``.

Some jobs have a plain-SQL statement of their result beside them
(``<job>.sql``, DuckDB dialect over views named after the tables); tests
compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement of a job's result, from ``<name>.sql`` beside the plans."""
    return (_HERE / f"{name}.sql").read_text()


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
