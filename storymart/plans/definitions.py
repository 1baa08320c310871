"""DuckDB reference queries that define the jobs' expected output. The tests compare every job with its query.

The queries favour clarity over speed: they traverse trees level by level and compare all pairs. In a query's
header, `-- uses:` lists its dependencies and `-- omits:` lists the job's columns that it does not define,
such as load times. `current_<name>` is `<name>` evaluated on the tasks with all changes applied.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
CURRENT_PREFIX = "current_"


def build_definition_sql(name: str) -> str:
    """Build the reference query for `name`, including all its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name.startswith(CURRENT_PREFIX):
            add_cte("task_change_merge")
            subquery = build_definition_sql(cte_name.removeprefix(CURRENT_PREFIX))
            ctes[cte_name] = (
                f"WITH project_task AS (SELECT * FROM task_change_merge)\nSELECT * FROM ({subquery})\n"
            )
        else:
            for dependency in _parse_header_list(cte_name, "uses"):
                add_cte(dependency)
            ctes[cte_name] = SQL_FILES[cte_name].read_text(encoding="utf-8")

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def get_omitted_columns(name: str) -> list[str]:
    """Return the job's columns that its reference query does not define."""
    return _parse_header_list(name, "omits")


def _parse_header_list(name: str, label: str) -> list[str]:
    match = re.search(
        rf"^-- {label}: (.+)$",
        SQL_FILES[name].read_text(encoding="utf-8"),
        flags=re.MULTILINE,
    )
    return match[1].split(", ") if match else []
