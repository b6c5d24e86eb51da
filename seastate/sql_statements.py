"""DuckDB statements that state what some jobs return.

Each statement lives in a .sql file beside the module whose job it checks,
named after the job, and reads the card tables registered as views under
their table names.  Tests run both and compare.
"""

from pathlib import Path

HERE = Path(__file__).parent


def load_all() -> dict:
    """{job name: SQL} for every .sql file in the package."""
    return {p.stem: p.read_text() for p in sorted(HERE.rglob("*.sql"))}
