"""Reference implementations of the jobs in plain DuckDB SQL, not optimised for scale.

Each statement is a file in the ``sql`` directory next to the corresponding Spark code. It reads
the input tables and any statements listed in its ``-- uses:`` line. The tests compare the Spark
jobs' output with the results of these statements.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_statements() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_files())


def build_sql_statement(name: str) -> str:
    """Build the named statement, including its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
