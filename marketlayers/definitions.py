"""Reference implementations of the queries in single-node DuckDB SQL.

The library never runs this SQL; the tests compare each query against it. A query's statement is in
`sql/<name>.sql` in its package and may use the relations defined in `shared_relations.sql`.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def build_standalone_sql(statement: str) -> str:
    """Prepend the shared relations to `statement` so it depends only on the input table views."""
    shared_sql = (_PACKAGE / "shared_relations.sql").read_text(encoding="utf-8")
    return f"{shared_sql}\nSELECT * FROM (\n{statement}\n)"


def load_sql_definitions() -> dict[str, str]:
    """Load all reference SQL statements, keyed by query name."""
    files = sorted(_PACKAGE.glob("*/sql/*.sql"))
    return {
        file.stem: build_standalone_sql(file.read_text(encoding="utf-8"))
        for file in files
    }
