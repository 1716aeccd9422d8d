"""Reference DuckDB SQL for the queries, used to cross-check their results on a second engine.

Each ``sql/NAME.sql`` file next to the code contains one SELECT over the archive tables. A ``-- uses: a, b``
directive declares the other SQL files it depends on.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _texts(*roots: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for root in roots
        for path in root.rglob("sql/*.sql")
    }


def names(*extra_roots: Path) -> set[str]:
    """Return the names of the SQL queries in this package or under ``extra_roots``."""
    return set(_texts(_PACKAGE_DIR, *extra_roots))


def statement(name: str, *extra_roots: Path) -> str:
    """Build a self-contained statement for the named query, with its transitive dependencies as CTEs."""
    sql_by_name = _texts(_PACKAGE_DIR, *extra_roots)
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        dependencies[cte_name] = [
            dep
            for line in _USES_DIRECTIVE.findall(sql_by_name[cte_name])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in dependencies[cte_name] if dep not in dependencies]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
