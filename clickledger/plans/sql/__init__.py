"""Reference implementations of the plans in plain DuckDB SQL over the input tables.

Each file is named after its plan, and the tests compare their results. The queries favour
clarity and correctness over performance. They may select from the views in `shared`.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent

# These plans also return `updated_at`, a write timestamp that the reference SQL cannot reproduce.
PLANS_WITHOUT_WRITE_TIME = frozenset(
    {
        "hourly_fact",
        "batch_hourly_fact",
        "stream_hourly_fact",
        "stream_validated_fact_upsert",
    }
)


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a reference query."""
    return sorted(path.stem for path in SQL_DIR.glob("*.sql"))


def _resolve_view_dependencies(query: str) -> dict[str, str]:
    """Return the shared views that the query transitively depends on, in dependency order."""
    views = {}
    for path in sorted(SQL_DIR.glob("shared/*.sql")):
        if re.search(rf"\b(FROM|JOIN) {path.stem}\b", query):
            views |= _resolve_view_dependencies(path.read_text()) | {
                path.stem: path.read_text()
            }
    return views


def prepend_views(query: str) -> str:
    """Prepend the shared views that the query depends on as CTEs."""
    views = _resolve_view_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{view_sql})" for name, view_sql in views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if ctes else query


def load_plan_sql(plan_name: str) -> str:
    """Load a plan's reference query, including the shared views it depends on."""
    return prepend_views((SQL_DIR / f"{plan_name}.sql").read_text())
