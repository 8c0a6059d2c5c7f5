"""Reference implementations of the jobs in DuckDB SQL, as an independent check on the Spark code.

Each job's statement is in the ``sql`` folder of its package, and shared statements are in this
package. The statements favour obvious correctness over performance, and use the default
reporting date. A first line of ``-- uses: a, b`` declares dependencies on other statements, and
``a as b`` substitutes ``a`` for ``b`` throughout.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named SQL statement, including all its dependencies."""
    return prepend_ctes(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_ctes(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as common table expressions."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(statement: str) -> None:
        for dependencies in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
            for dependency in dependencies.split(", "):
                file_stem = dependency.split()[0]
                cte_name = dependency.split()[-1]
                if cte_name not in ctes:
                    body = _SQL_FILES[file_stem].read_text(encoding="utf-8")
                    resolve_dependencies(body)
                    ctes[cte_name] = body

    resolve_dependencies(sql)
    if not ctes:
        return sql
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"
