"""Reference DuckDB SQL implementations that the tests use to verify query results.

Statements read source tables by name and include other statements through ``${name}`` placeholders.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its placeholders into subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
