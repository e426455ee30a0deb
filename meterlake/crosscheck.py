"""Load the DuckDB reference queries that compute expected results independently of Spark.

Each package stores them in its ``sql`` folder. They favor clear correctness over performance and
run only in tests. They expect one view per table, named after its file, and may use the common
table expressions (CTEs) in ``SHARED_CTE_FILES``.
"""

from __future__ import annotations

from importlib.resources import files

SHARED_CTE_FILES = ("layers/trip_definitions", "landing/listing_definitions")


def expected_sql(name: str) -> str:
    """Return the full reference query for a name such as ``'marts/top_routes'``."""
    return with_shared_ctes(_read_sql_file(name))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query``."""
    ctes = ",\n".join(map(_read_sql_file, SHARED_CTE_FILES))
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"


def _read_sql_file(name: str) -> str:
    package, _, stem = name.partition("/")
    return (
        files("meterlake")
        .joinpath(package, "sql", f"{stem}.sql")
        .read_text("utf-8")
        .strip()
    )
