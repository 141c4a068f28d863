"""Reference DuckDB SQL for validating the results of the built-in queries.

Each file in ``sql/`` is one SELECT, named for what it computes, and may read other files' results
as tables. The SQL follows the definitions literally and shares no logic with the Spark code.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load(*more_folders: Path) -> dict[str, str]:
    """Return all SQL statements keyed by name, each with its dependencies prepended as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8").strip()
        for folder in (SQL_FOLDER, *more_folders)
        for path in sorted(folder.glob("*.sql"))
    }
    dependencies = {
        name: [
            table for table in _TABLE_NAME_PATTERN.findall(sql) if table in sql_by_name
        ]
        for name, sql in sql_by_name.items()
    }
    ctes_by_name: dict[str, dict[str, str]] = {}
    for name in TopologicalSorter(dependencies).static_order():
        upstream = {
            alias: cte
            for table in dependencies[name]
            for alias, cte in ctes_by_name[table].items()
        }
        ctes_by_name[name] = {
            **upstream,
            name: f"{name} AS MATERIALIZED (\n{sql_by_name[name]}\n)",
        }
    return {
        name: "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
        for name, ctes in ctes_by_name.items()
    }
