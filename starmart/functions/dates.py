"""Calendar attributes. Weeks start on Sunday, which is weekday 1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import to_sql_list

# Month names start at January and day names at Sunday.
MONTH_NAMES = {
    "pt": "Janeiro Fevereiro Março Abril Maio Junho Julho Agosto Setembro Outubro Novembro Dezembro".split(),
    "en": "January February March April May June July August September October November December".split(),
}
DAY_NAMES = "Domingo Segunda-feira Terça-feira Quarta-feira Quinta-feira Sexta-feira Sábado".split()

_MICROSECONDS_PER_DAY = 86_400_000_000


def semester(date_col: str) -> Column:
    """Return 1 for January through June, otherwise 2."""
    return F.expr(f"cast((month({date_col}) + 5) DIV 6 AS int)")


def month_name(date_col: str, language: str) -> Column:
    """Return the full month name in Portuguese (`pt`) or English (`en`)."""
    return F.expr(f"elt(month({date_col}), {to_sql_list(MONTH_NAMES[language])})")


def day_name(date_col: str) -> Column:
    """Return the weekday name in Portuguese."""
    return F.expr(f"elt(dayofweek({date_col}), {to_sql_list(DAY_NAMES)})")


def week_number(date_col: str) -> Column:
    """Return the non-ISO week of the year (1-54). Week 1 contains 1 January, and weeks start on Sunday."""
    return F.expr(
        f"cast((dayofyear({date_col}) - dayofweek({date_col}) + 13) DIV 7 AS int)"
    )


def is_weekend(date_col: str) -> Column:
    """Return true for Saturday and Sunday."""
    return F.expr(f"weekday({date_col}) >= 5")


def month_index(date_col: str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.expr(f"year({date_col}) * 12 + month({date_col})")


def utc_epoch_day(timestamp_col: str) -> Column:
    """Return a timestamp's UTC date as days since the Unix epoch, regardless of the session time zone."""
    return _micros_to_days(f"unix_micros({timestamp_col})")


def ceil_utc_epoch_day(timestamp_col: str) -> Column:
    """Return the first UTC day that starts at or after a timestamp, as days since the Unix epoch."""
    return _micros_to_days(
        f"(unix_micros({timestamp_col}) + {_MICROSECONDS_PER_DAY - 1})"
    )


def _micros_to_days(microseconds: str) -> Column:
    return F.expr(
        f"int(({microseconds} - pmod({microseconds}, {_MICROSECONDS_PER_DAY})) DIV {_MICROSECONDS_PER_DAY})"
    )
