"""Reference implementations of the exact (non-approximate) queries, in plain SQL that runs on DuckDB.

The statements live in the `sql` directory next to each query's code. They read input tables by name, favor
clarity over speed, and provide the expected results for the Spark job tests. A statement may select from any other
by its file name, and may call the `read_` macros below on a column. A `-- read <table> from <other>` directive
makes its upstream statements select from `<other>` instead of `<table>`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = "[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)"
_DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"

# Maps each macro to its validation regex and cast expression. `@` is a placeholder for the trimmed text.
_PARSE_MACROS = {
    "read_id": (_INTEGER_PATTERN, "try_cast(@ AS BIGINT)"),
    "read_count": (_INTEGER_PATTERN, "try_cast(@ AS INTEGER)"),
    "read_money": (
        _DECIMAL_PATTERN,
        "try_cast(replace(@, ',', '.') AS DECIMAL(18, 2))",
    ),
    "read_rate": (_DECIMAL_PATTERN, "try_cast(replace(@, ',', '.') AS DECIMAL(10, 4))"),
    "read_date": (
        _DATE_PATTERN,
        "CASE WHEN @ NOT LIKE '%0000' THEN try_strptime(@, '%d/%m/%Y')::DATE END",
    ),
}

_MACRO_PATTERN = re.compile(rf"\b({'|'.join(_PARSE_MACROS)})\(([\w.]+)\)")
_TABLE_REF_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)")
_TABLE_OVERRIDE_PATTERN = re.compile(r"^-- read (\w+) from (\w+)$", re.MULTILINE)


def list_statement_names() -> set[str]:
    """Return the names of all statements, including full queries and shared intermediate steps."""
    return set(_load_statements())


def build_query_sql(
    name: str, extra_statements: Mapping[str, str] | None = None
) -> str:
    """Build a self-contained query for `name`, with dependencies as CTEs. `extra_statements` adds to those on disk."""
    statements = {**_load_statements(), **(extra_statements or {})}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, overrides: Mapping[str, str]) -> None:
        def resolve_table_ref(table_ref: re.Match[str]) -> str:
            table = overrides.get(table_ref[2], table_ref[2])
            if table in statements and table not in ctes:
                add_cte(table, {} if table_ref[2] in overrides else overrides)
            return f"{table_ref[1]} {table}"

        ctes[cte_name] = _TABLE_REF_PATTERN.sub(resolve_table_ref, statements[cte_name])

    add_cte(name, dict(_TABLE_OVERRIDE_PATTERN.findall(statements[name])))
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return _MACRO_PATTERN.sub(_expand_macro, f"WITH {cte_sql}\nSELECT * FROM {name}")


def _expand_macro(call: re.Match[str]) -> str:
    pattern, cast_sql = _PARSE_MACROS[call[1]]
    return f"(CASE WHEN regexp_full_match(@, '{pattern}') THEN {cast_sql} END)".replace(
        "@", f"trim({call[2]}, ' ')"
    )


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
