"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each statement reads the input tables by name. An optional first line, ``-- uses: a, b``, declares
dependencies on other statements in this directory, whose results can then be read as tables.
"""

from __future__ import annotations

from importlib.resources import files

_USES = "-- uses:"


def names() -> list[str]:
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with all of its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES):
            for dependency in sql.splitlines()[0].removeprefix(_USES).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
