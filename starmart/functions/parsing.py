"""Strict parsing of ids, counts, money, rates and dates from feed strings.

Spark's casts are more lenient than the feed formats allow: they ignore tabs and accept `1e2` as a number. Each
value is therefore validated against a regex before it is cast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = "[+-]?(?:[0-9]++[.,]?[0-9]*|[.,][0-9]+)"
_DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"


@dataclass(frozen=True)
class FieldType:
    """A field parser. `part` extracts the substring, the `form` regex validates it, and `conversion` casts it."""

    name: str
    form: str
    conversion: str
    part: str = "{text}"

    def read(self, text: str) -> Column:
        """Parse the text, returning null if it is null or invalid."""
        return F.expr(self.sql(text))

    def sql(self, text: str) -> str:
        """Return the SQL equivalent of `read`, for use inside a larger expression."""
        return f"CASE WHEN {self._well_formed(text)} THEN {self._converted(text)} END"

    def failure_sql(self, text: str) -> str:
        """Return SQL for the parse error: `blank`, `out_of_range` or `malformed`, or null for valid or null text."""
        return f"""CASE WHEN {self._well_formed(text)} THEN if({self._converted(text)} IS NULL, 'out_of_range', NULL)
                        WHEN trim({text}) = '' THEN 'blank'
                        WHEN {text} IS NOT NULL THEN 'malformed' END"""

    def _well_formed(self, text: str) -> str:
        return rf"{self.part.format(text=text)} RLIKE r'^ *{self.form} *\z'"

    def _converted(self, text: str) -> str:
        return self.conversion.format(text=self.part.format(text=text))


ID = FieldType("id", _INTEGER_PATTERN, "try_cast({text} AS bigint)")
COUNT = FieldType("count", _INTEGER_PATTERN, "try_cast({text} AS int)")
MONEY = FieldType(
    "money", _DECIMAL_PATTERN, "try_cast(replace({text}, ',', '.') AS decimal(18,2))"
)
RATE = FieldType(
    "rate", _DECIMAL_PATTERN, "try_cast(replace({text}, ',', '.') AS decimal(10,4))"
)
# Reorder to ISO format so the cast is independent of the session time zone and parser policy. Year 0 is invalid.
DATE = FieldType(
    "date",
    _DATE_PATTERN,
    "if(contains({text}, '0000'), NULL,"
    " try_cast(array_join(reverse(split(trim({text}), '/')), '-') AS date))",
)
# The carrier id, parsed from the first three characters of the carrier name.
CARRIER_NUMBER = FieldType(
    "carrier number",
    _INTEGER_PATTERN,
    "try_cast({text} AS int)",
    part="left({text}, 3)",
)
