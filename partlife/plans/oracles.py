"""DuckDB reference queries of the deterministic jobs.

Each ``sql/<job>.sql`` file states, over the raw tables registered as views
under their names, what the job of the same name returns.  They are written
in the direct join form, independently of the window-based Spark plans, and
the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

ORACLES: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
