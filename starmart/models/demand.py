"""Forecast daily units per category.

A forecast is the product of the category's share of chain-wide sales, the chain-wide level and growth, and seasonal
factors for the weekday and the day of the year. The factors are estimated on all categories pooled, where daily
values are far less noisy, so they capture annual promotions and closures without a holiday calendar. Every day of
the history contributes, with a weight that varies smoothly with its supporting data and its age.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.scratch import materialize

_DAYS_PER_YEAR = 365
_SAME_WEEKDAY_LAG_DAYS = 364
# Exponential decay for shares and growth: each year is weighted at this fraction of the following year.
_RECENCY_WEIGHT = "pow(0.25, year)"
# Prior strength, in units, shrinking a factor towards 1. Day factors shrink towards their week's, ten times as hard.
_PRIOR_UNITS = 100
_DAY_PRIOR_UNITS = 1000
# A day gets half weight after this many selling days within a year. This discounts bad dates before the chain opened.
_OPENING_DAYS = 14
# Growth estimated from this many days gets half weight.
_GROWTH_DAYS = 14
# The loads do no range validation. A day at this multiple of its category's median gets an outlier weight of 0.5.
_OUTLIER_MEDIAN_MULTIPLE = 25


def forecast(daily_units: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return daily `forecast_units` for `horizon_days` days from `cutoff`, for each category with earlier history.

    `daily_units` has the columns `category`, `data_pedido` and `units`; a missing day means zero sales.
    """
    history = _dampen_outliers(daily_units, cutoff)
    daily_totals = materialize(
        _add_seasonal_factors(_aggregate_daily_totals(history, cutoff)), "chain"
    )
    forecast_dates = F.explode(
        F.sequence(F.lit(cutoff), F.lit(cutoff + timedelta(horizon_days - 1)))
    ).alias("data")
    category_dates = _add_calendar_features(
        _shares(history, daily_totals).select("*", forecast_dates)
    )
    weekday_factors = daily_totals.groupBy("weekday").agg(
        F.first("weekday_factor").alias("weekday_factor")
    )
    day_factors = daily_totals.groupBy("day").agg(
        F.first("day_factor").alias("day_factor")
    )
    with_factors = category_dates.join(weekday_factors, "weekday", "left").join(
        day_factors, "day", "left"
    )
    return with_factors.withColumn(
        "level", _forecast_level(daily_totals).scalar()
    ).selectExpr(
        "category",
        "data",
        "share * level * coalesce(weekday_factor, 1) * coalesce(day_factor, 1) AS forecast_units",
    )


def backtest(daily_units: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return the `forecast` joined with the `actual_units` for the same days."""
    actuals = daily_units.selectExpr("category", "data_pedido AS data", "units")
    joined = forecast(daily_units, cutoff, horizon_days).join(
        actuals, ["category", "data"], "left"
    )
    return joined.selectExpr(
        "category", "data", "coalesce(units, 0) AS actual_units", "forecast_units"
    )


def _dampen_outliers(daily_units: DataFrame, cutoff: date) -> DataFrame:
    """Return the days before `cutoff`, shrinking each towards its category's median according to how extreme it is."""
    history = daily_units.filter(F.col("data_pedido") < cutoff).withColumns(
        {
            "days_ago": F.datediff(F.lit(cutoff), "data_pedido"),
            "median": F.expr("median(abs(units)) OVER (PARTITION BY category)"),
        }
    )
    outlier_weight = _saturating_weight_sql(
        f"pow(units / (median + 1) / {_OUTLIER_MEDIAN_MULTIPLE}, 2)", 1
    )
    return history.selectExpr(
        "category",
        "days_ago",
        f"(days_ago - 1) DIV {_DAYS_PER_YEAR} AS year",
        f"(1 - {outlier_weight}) * units + {outlier_weight} * median AS units",
    )


def _aggregate_daily_totals(history: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per day of each year with sales: total `units`, `weight` and the year's weighted mean, `usual`."""
    date_spine = (
        history.select("year")
        .distinct()
        .selectExpr(
            "year",
            f"explode(sequence(int(year * {_DAYS_PER_YEAR} + 1), int((year + 1) * {_DAYS_PER_YEAR}))) AS days_ago",
            "0D AS units",
        )
    )
    sales = history.selectExpr("year", "days_ago", "greatest(units, 0)")
    totals = (
        date_spine.union(sales)
        .groupBy("year", "days_ago")
        .agg(F.sum("units").alias("units"))
    )
    selling_days = f"count_if(units > 0) OVER (ORDER BY days_ago RANGE BETWEEN CURRENT ROW AND {_DAYS_PER_YEAR} FOLLOWING)"
    weighted = totals.withColumns(
        {
            "data": F.date_sub(F.lit(cutoff), "days_ago"),
            "weight": F.expr(_saturating_weight_sql(selling_days, _OPENING_DAYS)),
        }
    )
    yearly_mean = "sum(weight * units) OVER (PARTITION BY year) / sum(weight) OVER (PARTITION BY year) AS usual"
    return _add_calendar_features(weighted.filter("weight > 0")).selectExpr(
        "*", yearly_mean
    )


def _add_seasonal_factors(daily_totals: DataFrame) -> DataFrame:
    def factor_sql(
        expected: str,
        window: str,
        prior_factor: str = "1",
        prior_units: int = _PRIOR_UNITS,
    ) -> str:
        actual_sum, expected_sum = (
            f"sum(weight * {value}) OVER ({window})" for value in ("units", expected)
        )
        return f"({actual_sum} + {prior_units} * {prior_factor}) / ({expected_sum} + {prior_units})"

    day_window = "PARTITION BY day"
    week_window = "ORDER BY day RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING"
    # A date with no sales in any year despite high expected volume is a holiday. It must not affect nearby days.
    holiday_weight = _saturating_weight_sql(
        f"sum(weight * usual * weekday_factor) OVER ({day_window})", _PRIOR_UNITS / 2
    )
    expected = "open * usual * weekday_factor"
    return (
        daily_totals.selectExpr(
            "*", f"{factor_sql('usual', 'PARTITION BY weekday')} AS weekday_factor"
        )
        .selectExpr(
            "*",
            f"if(sum(units) OVER ({day_window}) = 0, 1 - {holiday_weight}, 1) AS open",
        )
        .selectExpr("*", f"{factor_sql(expected, week_window)} AS week_factor")
        .selectExpr(
            "*",
            f"open * {factor_sql(expected, day_window, 'week_factor', _DAY_PRIOR_UNITS)} AS day_factor",
        )
    )


def _shares(history: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Compute each category's recency-weighted `share` of chain-wide sales since the category's first sale."""
    first_sale = F.expr("max(if(units > 0, days_ago, NULL)) AS days_ago")
    category_totals = history.groupBy("category").agg(
        F.expr(f"sum({_RECENCY_WEIGHT} * units) AS own"), first_sale
    )
    running_totals = daily_totals.selectExpr(
        "days_ago", f"sum({_RECENCY_WEIGHT} * units) OVER (ORDER BY days_ago) AS whole"
    )
    return category_totals.join(running_totals, "days_ago", "left").selectExpr(
        "category", "greatest(try_divide(own, whole), 0D) AS share"
    )


def _forecast_level(daily_totals: DataFrame) -> DataFrame:
    """Forecast the level as last year's mean daily units times the weekday-aligned year-over-year growth."""
    lag_days = _SAME_WEEKDAY_LAG_DAYS
    prior_year = daily_totals.selectExpr(
        f"days_ago - {lag_days} AS days_ago",
        "units AS units_then",
        "weight AS weight_then",
    )
    pairs = daily_totals.join(prior_year, "days_ago", "left").selectExpr(
        "*", f"weight * weight_then * {_RECENCY_WEIGHT} AS paired"
    )
    ratio = f"(sum(paired * units) + {_PRIOR_UNITS}) / (sum(paired * units_then) + {_PRIOR_UNITS})"
    growth = f"coalesce(pow({ratio}, {_saturating_weight_sql('sum(paired)', _GROWTH_DAYS)}), 1)"
    return pairs.selectExpr(f"coalesce(max(if(year = 0, usual, NULL)), 0) * {growth}")


def _saturating_weight_sql(value_sql: str, midpoint: float) -> str:
    """Return SQL for a weight that rises smoothly from 0 to 1 and is 0.5 where `value_sql` equals `midpoint`."""
    return f"(1 - 1 / (1 + pow({value_sql} / {midpoint}D, 2)))"


def _add_calendar_features(df: DataFrame) -> DataFrame:
    """Add the weekday and the day of year. The latter uses a leap year so that a date has the same value every year."""
    day_of_year = "dayofyear(make_date(2000, month(data), day(data))) AS day"
    return df.selectExpr("*", "dayofweek(data) AS weekday", day_of_year)
