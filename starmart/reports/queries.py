"""Entry points that run the reports on a directory of Parquet tables without loading a star schema first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.presentation.star import derive_star
from starmart.plans.warehouse.star import DerivedStar
from starmart.reports import (
    baskets,
    customers,
    estimates,
    logistics,
    mart,
    products,
    sales,
)
from starmart.sources.raw import open_query_input
from starmart.sources.store import TableStore


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics by month, quarter, semester and year, with a grand total."""
    return sales.calendar_rollup(_derive_star(spark, data_dir))


def sales_customer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, orders and buyers by customer region, age band and sex, with all subtotals."""
    return sales.customer_cube(_derive_star(spark, data_dir))


def weekly_store_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the weekly sales mart by store and category."""
    marts = TableStore.temporary(spark, "marts")
    mart.rebuild_weekly_mart(_derive_star(spark, data_dir), marts)
    return marts[mart.WEEKLY_SALES]


def store_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's monthly net sales with prior periods."""
    return sales.store_growth(_derive_star(spark, data_dir))


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers within their store by yearly net sales."""
    return sales.seller_ranking(_derive_star(spark, data_dir))


def manager_sales_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's quarterly sales by customer age bucket, from the presentation star schema."""
    return sales.manager_sales_by_age(derive_star(open_query_input(spark, data_dir)))


def top_products_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per customer state and year."""
    return products.top_by_state(_derive_star(spark, data_dir))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative share of net sales."""
    return products.abc_classes(_derive_star(spark, data_dir))


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales as a fraction of list value per year, category and brand."""
    return products.price_realization(_derive_star(spark, data_dir))


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per category, with rolling totals."""
    return products.category_trend(_derive_star(spark, data_dir))


def category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returned units and refunds by category and quarter."""
    return products.category_returns(_derive_star(spark, data_dir))


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery counts, freight and lead times per carrier and quarter."""
    return logistics.compute_carrier_performance(open_query_input(spark, data_dir))


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, freight and lead time by store state and customer state."""
    return logistics.shipping_lanes(_derive_star(spark, data_dir))


def balanced_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate freight per order and product so that the allocations sum exactly to the amount charged."""
    return logistics.balanced_freight(open_query_input(spark, data_dir))


def booked_vs_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales by order month and by delivery month, with the undelivered balance."""
    return logistics.booked_and_delivered(_derive_star(spark, data_dir))


def orders_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open orders per store and calendar date."""
    feeds = open_query_input(spark, data_dir)
    return logistics.count_orders_in_transit(feeds, DerivedStar(feeds))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each customer with orders."""
    return customers.compute_rfm_scores(open_query_input(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention by first-purchase cohort."""
    return customers.compute_cohort_retention(open_query_input(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same order, with confidence and lift."""
    return baskets.find_product_pairs(open_query_input(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent product itemsets of any size."""
    return baskets.find_frequent_itemsets(open_query_input(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return baskets.compute_product_centrality(open_query_input(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish buyer sketches per store and month, and use them to estimate distinct buyers at every cube level."""
    feeds = open_query_input(spark, data_dir)
    marts = TableStore.temporary(spark, "marts")
    marts.replace(
        {
            estimates.BUYER_SKETCHES: estimates.build_buyer_sketches(
                feeds, DerivedStar(feeds)
            )
        }
    )
    return estimates.estimate_distinct_buyers(marts[estimates.BUYER_SKETCHES])


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per store and year."""
    feeds = open_query_input(spark, data_dir)
    return estimates.estimate_order_value_quantiles(feeds, DerivedStar(feeds))


def _derive_star(spark: SparkSession, data_dir: str) -> DerivedStar:
    return DerivedStar(open_query_input(spark, data_dir))
