"""Registry of named queries: the public functions of the `queries` modules, taking a session and a table directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.masterdata import queries as masterdata
from starmart.models import queries as models
from starmart.plans import queries as both_stars
from starmart.plans.presentation import queries as presentation
from starmart.plans.staging import queries as staging
from starmart.plans.warehouse import queries as warehouse
from starmart.plans.warehouse import tables
from starmart.plans.warehouse.star import PublishedStar, Star
from starmart.quality import queries as quality
from starmart.reports import logistics, products, sales
from starmart.reports import queries as reports
from starmart.sources.raw import Tables
from starmart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries by name, ordered from staging to models."""
    return {
        name: function
        for module in (
            staging,
            warehouse,
            presentation,
            both_stars,
            quality,
            reports,
            masterdata,
            streaming,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def stored_queries() -> dict[str, Callable[[Tables], DataFrame]]:
    """Return the named queries that can run on a published star schema without the source feeds."""
    warehouse_reports = {
        "sales_calendar_rollup": sales.calendar_rollup,
        "sales_customer_cube": sales.customer_cube,
        "store_monthly_growth": sales.store_growth,
        "seller_ranking": sales.seller_ranking,
        "top_products_by_state": products.top_by_state,
        "product_abc": products.abc_classes,
        "price_realization": products.price_realization,
        "category_daily_trend": products.category_trend,
        "category_returns": products.category_returns,
        "shipping_lanes": logistics.shipping_lanes,
        "booked_vs_delivered": logistics.booked_and_delivered,
    }
    return {
        "manager_sales_by_age": sales.manager_sales_by_age,
        **{
            name: partial(_on_published_star, report)
            for name, report in warehouse_reports.items()
        },
    }


def _on_published_star(
    report: Callable[[Star], DataFrame], stored: Tables
) -> DataFrame:
    return report(PublishedStar(stored))
