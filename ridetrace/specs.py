"""Reference SQL implementations of the queries, for validating results on small data with DuckDB.

Each package keeps its statements in ``sql/<name>.sql``. They are written for clarity, not speed.
A statement declares its dependencies with a leading line such as ``-- uses: calls, hops``.
``-- uses: estimate_stop_events as stop_events`` substitutes a statement for an input table.
"""

import re
from collections.abc import Collection
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)

# Macros available to the statements. Arguments must not contain commas or parentheses.
_SQL_MACROS = {
    "haversine_m": (
        "(2 * 6371000 * asin(sqrt(pow(sin(radians({2} - {0}) / 2), 2)"
        " + cos(radians({0})) * cos(radians({2})) * pow(sin(radians({3} - {1}) / 2), 2))))"
    ),
    "normal_route": (
        r"lpad(regexp_replace({0}, '\.0$', ''),"
        r" greatest(3, length(regexp_replace({0}, '\.0$', '')))::int, '0')"
    ),
    "seconds_between": "date_diff('second', {0}, {1})",
}


def names() -> list[str]:
    """Return the names of all statements, including shared dependencies."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def build_query(name: str, existing_tables: Collection[str] = ()) -> str:
    """Compile the named statement into one query over the input tables and ``existing_tables``."""
    ctes = dict.fromkeys(existing_tables, "")
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items() if sql
    )
    macro_pattern = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([^()]*)\)")
    return macro_pattern.sub(_expand_macro, f"WITH {cte_sql}\nSELECT * FROM {name}")


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for directive in _USES_PATTERN.findall(sql):
        for dependency, _, alias in (
            item.partition(" as ") for item in directive.split(", ")
        ):
            if dependency not in ctes:
                _collect_dependencies(dependency, ctes)
            if alias:
                ctes[alias] = f"SELECT * FROM {dependency}"
    ctes[name] = _USES_PATTERN.sub("", sql)


def _expand_macro(call: re.Match) -> str:
    return _SQL_MACROS[call[1]].format(
        *(argument.strip() for argument in call[2].split(","))
    )
