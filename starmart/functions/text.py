"""Text normalization. Trimming removes only U+0020, so tabs and non-breaking spaces are preserved."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_trimmed(text: str) -> Column:
    """Trim and uppercase text, the normalized form used to compare codes, brands and carriers."""
    return F.expr(f"upper(trim({text}))")


def decimal_point(text: str) -> Column:
    """Trim text and replace every comma with a decimal point."""
    return F.expr(f"replace(trim({text}), ',', '.')")


def sentence_case(text: str) -> Column:
    """Trim text, uppercase the first character and lowercase the rest. Null becomes an empty string."""
    return F.expr(
        f"concat_ws('', upper(left(trim({text}), 1)), lower(substring(trim({text}), 2)))"
    )


def code_or_null(text: str, allowed_codes: Iterable[str]) -> Column:
    """Return the trimmed, uppercased code if it is in `allowed_codes`, otherwise null."""
    code = f"upper(trim({text}))"
    return F.expr(f"CASE WHEN {code} IN ({to_sql_list(allowed_codes)}) THEN {code} END")


def sql_literal(value: str | int | None) -> str:
    """Format a Python value as a Spark SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)


def to_sql_list(values: Iterable[str | int | None]) -> str:
    """Format Python values as a comma-separated list of SQL literals."""
    return ", ".join(map(sql_literal, values))
