"""Reference implementations of the queries in plain DuckDB SQL over the raw tables.

The statements favour readability over performance, which makes them an independent check. Each file in ``sql`` is
one ``SELECT``; a ``-- uses: a, b`` line lists the other files it depends on, which are included as CTEs.
"""

from __future__ import annotations

from importlib import resources

_USES_PREFIX = "-- uses:"
_SQL_DIR = resources.files(__package__) / "sql"


def names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build the named statement as a single query over the raw tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
