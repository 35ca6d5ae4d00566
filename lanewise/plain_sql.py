"""Reference implementations of the jobs in DuckDB SQL, used to verify their results independently.

Each statement is stored in the ``sql`` folder of its job's package. It reads from the
source tables or references other statements by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def inputs(sql: str) -> list[str]:
    """Return the names of the statements that a query transitively depends on, in topological order."""
    direct_deps = [
        name for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql) if name in statements()
    ]
    return list(
        dict.fromkeys(
            dep for name in direct_deps for dep in (*inputs(statements()[name]), name)
        )
    )


def with_dependencies(sql: str) -> str:
    """Prepend a query's dependencies as CTEs so that it requires only the source tables."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{statements()[name]})" for name in inputs(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def build_standalone_sql(name: str) -> str:
    """Return the named statement as a query that requires only the source tables."""
    return with_dependencies(statements()[name])
