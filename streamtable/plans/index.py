"""Registry of plans and their equivalent SQL queries."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from streamtable.plans import (
    activity,
    estimates,
    health,
    ingest,
    live,
    people,
    publishing,
    quality,
    storage,
)

Plan = Callable[..., DataFrame]

PLAN_MODULES = (
    publishing,
    ingest,
    storage,
    live,
    quality,
    health,
    people,
    activity,
    estimates,
)

# Views shared by several queries, each defined in a SQL file in this package.
_SHARED_VIEWS = ("parsed_messages", "stored_users", "current_writes", "distinct_events")


def get_all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def get_equivalent_sql(plan: Plan) -> str | None:
    """Return the DuckDB query that computes the plan's default result from the inputs, if any."""
    sql_file = files(plan.__module__) / f"{plan.__name__}.sql"
    if not sql_file.is_file():
        return None
    sql = sql_file.read_text(encoding="utf-8")
    ctes = [
        f"{name} AS (\n{(files(__package__) / f'{name}.sql').read_text(encoding='utf-8')})"
        for name in _SHARED_VIEWS
        if re.search(rf"\b{name}\b", sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql
