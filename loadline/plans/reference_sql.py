"""Reference SQL for the jobs, in DuckDB's dialect, one ``sql/<job>.sql`` file per job.

Each statement reads the tables as views named ``usage_raw``, ``usage_typed``
and ``usage_feed`` and states what the job of the same name returns. The test
suite compares every job with its statement. Jobs whose result is not fixed
(approximate quantiles, an unordered preview, streams) have none.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
