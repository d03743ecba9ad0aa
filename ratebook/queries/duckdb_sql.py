"""Reference DuckDB SQL that the tests use to verify query results.

`sql/<query>.sql` defines one query over the input tables. It may reference the relations in
`sql/shared/`, which are prepended as common table expressions. Within those, `{{name}}` expands
to the contents of another shared file.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__package__) / "sql"

# Queries that return the same rows as another query via a materialized copy or summary.
_QUERY_ALIASES = {
    "bucketed_current_prices": "current_prices",
    "bucketed_snapshot_prices": "snapshot_prices",
    "indexed_price_search": "batch_price_search",
    "merged_service_summary": "service_pricing_summary",
    "merged_summary_stats": "summary_stats",
}


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted([*_list_sql_names(_SQL_DIR), *_QUERY_ALIASES])


def build_query_sql(query: str) -> str:
    """Build the self-contained SQL statement for one query."""
    body = (_SQL_DIR / f"{_QUERY_ALIASES.get(query, query)}.sql").read_text()
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_shared_relations(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_shared_relations(sql: str) -> dict[str, str]:
    """Return the shared relations that `sql` depends on, in dependency order."""
    dependencies = {}
    for name in _list_sql_names(_SQL_DIR / "shared"):
        if re.search(rf"(FROM|JOIN) {name}\b", sql):
            definition = _render_shared_sql(name)
            dependencies |= _resolve_shared_relations(definition) | {name: definition}
    return dependencies


def _render_shared_sql(name: str) -> str:
    template = (_SQL_DIR / "shared" / f"{name}.sql").read_text()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: _render_shared_sql(match[1]), template
    )


def _list_sql_names(folder: Traversable) -> list[str]:
    names = (entry.name for entry in folder.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))
