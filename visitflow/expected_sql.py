"""Expected results of the reports, as DuckDB SQL over views named after the tables.

Each ``.sql`` file beside a report's code states what that report returns,
independently of the Spark implementation; the tests run it in DuckDB and
compare. A report whose result cannot be stated exactly (samples drawn by a
sketch, streams) has no file. ``{name}`` in a file stands for the table
expressions of ``sql_parts/name.sql``, which several reports start from.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ["visitflow.operators.sql", "visitflow.plans.sql"]
PARTS_PACKAGE = "visitflow.sql_parts"


def _sql_files(package: str) -> dict[str, str]:
    found = [e for e in resources.files(package).iterdir() if e.name.endswith(".sql")]
    return {e.name[: -len(".sql")]: e.read_text(encoding="utf-8").strip() for e in found}


def expected_sql() -> dict[str, str]:
    """Report name to its SQL text, for every ``.sql`` file of the library."""
    parts = _sql_files(PARTS_PACKAGE)

    def complete(sql: str) -> str:
        for name, text in parts.items():
            if f"{{{name}}}" in sql:
                return complete(sql.replace(f"{{{name}}}", text))
        return sql

    return {name: complete(sql) for package in SQL_PACKAGES for name, sql in _sql_files(package).items()}
