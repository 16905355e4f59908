"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file in this folder, next to the job's code, computes
what the job of the same name returns, in DuckDB's dialect, over the
tables registered as views under their own names.  The test suite runs
both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
