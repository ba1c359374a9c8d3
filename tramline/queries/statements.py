"""Load the reference SQL in `sql/`, which defines query results independently of Spark.

The statements target DuckDB and read views named after the source tables. A statement whose first
line is `-- uses: a, b` can reference statements `a` and `b` as CTEs. `a AS matches_raw` makes
`a` shadow that source table in everything that follows.
"""

from __future__ import annotations

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def statement(name: str) -> str:
    """Load the statement called `name`, including its dependencies."""
    return prepend_dependencies((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def prepend_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    if not sql.startswith(_DEPENDENCY_PREFIX):
        return sql
    header, body = sql.split("\n", 1)
    dependencies = [
        entry.split() for entry in header.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]
    ctes = ",\n".join(
        f"{tokens[-1]} AS (\n{statement(tokens[0])})" for tokens in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
