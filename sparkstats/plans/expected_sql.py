"""Expected-result SQL, one file per job in ``sql/``, stating in plain SQL what the job returns.

The statements are written for DuckDB over the raw tables registered as
views under their own names; the test suite compares every job that has
one with its result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """{job name: SQL text} for every job with an expected-result statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
