"""Reference SQL definitions that specify each query's result and are not optimised for scale.

A definition reads the input tables as views of the same names. It may depend on other definitions,
which it declares in a line such as ``-- uses: consumption_clean, wanted_reports``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, covering most queries and their shared steps."""
    return set(_files())


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained DuckDB statement, with its dependencies as CTEs."""
    sql = _files()[name].read_text(encoding="utf-8")
    dependencies = [
        dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{load_sql_definition(dep)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
