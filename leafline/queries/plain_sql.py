"""Reference implementations of the queries, in DuckDB SQL over the landing tables.

The files in ``sql/`` define the expected results by brute force and are not designed to scale. They
serve as executable documentation, and the tests compare the Spark jobs against them. A file may
select from another file's result by that file's name.
"""

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"

# Maps each streaming query to the batch statement that defines its final result.
_STREAM_RESULTS = {
    "stream_observation_files": "ingested_files",
    "stream_clean_observations": "clean_observations",
    "stream_validation_counts": "daily_validation_counts",
    "stream_first_sightings": "first_sightings",
    "stream_site_campaigns": "site_campaigns",
    "stream_complete_weather_days": "complete_weather_days",
    "stream_degree_days": "yearly_degree_days",
}


def names() -> set[str]:
    """Return the names of all available SQL statements."""
    return {
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.name.endswith(".sql")
    }


def get_result_statement_name(query: str) -> str | None:
    """Return the name of a query's reference statement, or None if it has no SQL equivalent."""
    name = _STREAM_RESULTS.get(query, query)
    return name if name in names() else None


def text(name: str) -> str:
    """Read the raw SQL of the named statement."""
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def sources(name: str) -> list[str]:
    """List the statements that the named statement directly depends on."""
    return sorted(
        names().intersection(re.findall(r"\b(?:FROM|JOIN) (\w+)", text(name)))
    )


def resolve_statements(name: str) -> dict[str, str]:
    """Return the SQL of a statement and its transitive dependencies, keyed by name in topological order."""
    statements = {}
    for dependency in sources(name):
        statements |= resolve_statements(dependency)
    return statements | {name: text(name)}


def statement(name: str) -> str:
    """Build a self-contained statement for the named result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in resolve_statements(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
