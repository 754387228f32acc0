"""Reference DuckDB SQL for the queries, loaded from the ``sql`` directory.

The SQL is written for clarity rather than speed, and the tests compare each query against its
reference. A ``${name}`` placeholder expands to the shared fragment ``sql/shared/name.sql``.
"""

import re
from importlib.resources import files


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = (entry.name for entry in (files(__package__) / "sql").iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_query_sql(name: str) -> str:
    """Load a query's reference SQL and expand its fragment placeholders."""
    template = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: load_sql_fragment(match[1]), template
    ).strip()


def load_sql_fragment(name: str) -> str:
    """Load a shared SQL fragment and expand any nested fragments."""
    return load_query_sql(f"shared/{name}")
