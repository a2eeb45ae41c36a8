"""Reference SQL for the review and catalog jobs.

Each ``<name>.sql`` states, in plain DuckDB SQL over the input tables (registered as
views under their names), what the job of that name returns.  Queries in
``sql/reviews`` follow the common table expressions of ``sql/review_tables.sql``.
The test suite runs both and compares them; the SQL is written straight
from the definitions, with brute-force term matching, and shares no code
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    tables = (SQL_DIR / "review_tables.sql").read_text()
    found = {p.stem: tables + p.read_text() for p in SQL_DIR.glob("reviews/*.sql")}
    found |= {p.stem: p.read_text() for p in SQL_DIR.glob("catalog/*.sql")}
    return dict(sorted(found.items()))
