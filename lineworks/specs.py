"""Reference SQL queries that specify each report's output, in DuckDB's dialect.

The specs live in a `sql` folder next to the Spark code, and the tests compare their results. They favour
readability over scalability. A `{{name}}` placeholder includes another spec as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def render_spec_sql(name: str) -> str:
    """Return the SQL for spec `name`, with its includes expanded recursively."""
    template = spec_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_spec_sql(match.group(1))})", template
    )
