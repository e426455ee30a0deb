"""DuckDB reference queries that compute expected corpus query results independently of Spark."""

from __future__ import annotations

from importlib.resources import files


def corpus_sql(name: str) -> str:
    """Load the query in ``sql/<name>.sql``, which expects a view for each corpus table."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
