"""Age calculation and grouping: seven bands by completed years, and four buckets by calendar years."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = date(2024, 12, 31)


class AgeGroup(NamedTuple):
    """A labeled age range. Both bounds are inclusive, and `None` means unbounded."""

    key: int
    label: str
    youngest: int | None
    oldest: int | None


# Age bands used by the warehouse.
AGE_BANDS = (
    AgeGroup(1, "Até 17 anos", 0, 17),
    AgeGroup(2, "18 a 24 anos", 18, 24),
    AgeGroup(3, "25 a 34 anos", 25, 34),
    AgeGroup(4, "35 a 44 anos", 35, 44),
    AgeGroup(5, "45 a 54 anos", 45, 54),
    AgeGroup(6, "55 a 64 anos", 55, 64),
    AgeGroup(7, "65 anos ou mais", 65, None),
)

# Age buckets used by the presentation star schema.
UNKNOWN_AGE = AgeGroup(0, "não informada", None, None)
AGE_BUCKETS = (
    AgeGroup(1, "até 18 anos", None, 18),
    AgeGroup(2, "de 19 a 30 anos", 19, 30),
    AgeGroup(3, "de 31 a 50 anos", 31, 50),
    AgeGroup(4, "acima de 50 anos", 51, None),
)


def calendar_age(birth_date: str, as_of: date | str) -> Column:
    """Return the year of `as_of`, which is a date or a column, minus the birth year."""
    return F.expr(f"year({_to_date_sql(as_of)}) - year({birth_date})")


def completed_age(birth_date: str, as_of: date | str) -> Column:
    """Return the age in completed years on `as_of`. In non-leap years, a 29 February birthday falls on the 28th."""
    year_diff = f"(year({_to_date_sql(as_of)}) - year({birth_date}))"
    return F.expr(
        f"{year_diff} - cast(add_months({birth_date}, 12 * {year_diff}) > {_to_date_sql(as_of)} AS int)"
    )


def age_band(age: str) -> Column:
    """Return the age band key, or null if the age is null or negative."""
    return _age_group_key(age, AGE_BANDS, otherwise="NULL")


def age_bucket(age: str) -> Column:
    """Return the age bucket key. A null age maps to the `UNKNOWN_AGE` bucket."""
    return _age_group_key(age, AGE_BUCKETS, otherwise=str(UNKNOWN_AGE.key))


def _to_date_sql(as_of: date | str) -> str:
    return f"DATE '{as_of.isoformat()}'" if isinstance(as_of, date) else as_of


def _age_group_key(age: str, groups: Sequence[AgeGroup], otherwise: str) -> Column:
    cases = []
    for group in groups:
        bounds = {">=": group.youngest, "<=": group.oldest}
        condition = " AND ".join(
            f"{age} {op} {bound}" for op, bound in bounds.items() if bound is not None
        )
        cases.append(f"WHEN {condition} THEN {group.key}")
    return F.expr(f"CASE {' '.join(cases)} ELSE {otherwise} END")
