"""Reference SQL statements that define the expected result of each query.

Each package stores them in its ``sql`` folder, one file per query, in DuckDB's dialect over views
named after the input tables. They favor readability over performance, and the tests validate every
query against its statement. A ``{{name}}`` placeholder expands to another statement as a subquery.
"""

import re
from pathlib import Path


def get_statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding its placeholders into subqueries."""
    template = get_statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)}}", lambda match: f"(\n{load_statement(match[1])})", template
    )
