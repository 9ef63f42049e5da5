"""DuckDB SQL reference implementations of the built-in queries, over the same tables.

`sql/<query>.sql` is written for clarity rather than for scale, and the tests validate each query against it.
Shared views are in `sql/views/`.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def list_sql_queries() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_query_sql(query_name: str) -> str:
    """Build a self-contained SQL statement for the query, with the views it depends on as CTEs."""
    statement = (_SQL_DIR / f"{query_name}.sql").read_text()
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Return the name and SQL of each view that `statement` transitively depends on, in dependency order."""
    views: dict[str, str] = {}
    for path in sorted(_SQL_DIR.glob("views/*.sql")):
        if re.search(rf"\b(?:FROM|JOIN) {path.stem}\b", statement):
            view_sql = path.read_text()
            views |= _resolve_view_dependencies(view_sql) | {path.stem: view_sql}
    return views
