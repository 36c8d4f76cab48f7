"""Data quality and reconciliation jobs that run on a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.rows import union_all
from starmart.plans.presentation import tables as presentation
from starmart.plans.presentation.star import derive_star
from starmart.plans.warehouse.star import DerivedStar
from starmart.quality import checks, profile, reconciliation
from starmart.quality.sampling import sample_orders
from starmart.quality.timeliness import compute_arrival_lag
from starmart.sources.feeds import FILE_DROPS, TRANSACTION_FEEDS
from starmart.sources.raw import open_query_input
from starmart.sources.store import TableStore

# The end of February in a non-leap year, and a mid-year date. The two age rules always agree on 31 December.
AGE_COMPARISON_DAYS = (date(2023, 2, 28), date(2024, 6, 30))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate natural keys, whether their rows are identical or conflicting."""
    return checks.find_duplicate_keys(open_query_input(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and unparseable values in the columns that the warehouse requires."""
    return checks.count_missing_values(open_query_input(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values that have no match in the parent feed."""
    return checks.find_orphan_keys(open_query_input(spark, data_dir))


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count text values that exceed their target column's width in either star schema."""
    return checks.count_width_violations(open_query_input(spark, data_dir))


def check_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that fail to parse as an ID, count, monetary amount, rate or date."""
    return checks.find_unparseable_values(open_query_input(spark, data_dir))


def line_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines loaded into the warehouse fact table and, by reason, those that are dropped."""
    feeds = open_query_input(spark, data_dir)
    return reconciliation.count_line_outcomes(feeds, DerivedStar(feeds))


def freight_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose freight in the warehouse fact table differs from the amount charged."""
    feeds = open_query_input(spark, data_dir)
    return reconciliation.find_freight_differences(feeds, DerivedStar(feeds))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header total does not reconcile with their lines."""
    return reconciliation.find_order_total_mismatches(open_query_input(spark, data_dir))


def fanout_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue overcounted by join fan-out on orders with multiple headers or deliveries."""
    return reconciliation.compute_fanout_inflation(open_query_input(spark, data_dir))


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the warehouse and presentation fact tables by month."""
    feeds = open_query_input(spark, data_dir)
    return reconciliation.compare_stars(
        DerivedStar(feeds), derive_star(feeds)[presentation.FACT.name]
    )


def age_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the age rules of the two star schemas classify the same customers."""
    return reconciliation.compare_age_rules(
        DerivedStar(open_query_input(spark, data_dir)), AGE_COMPARISON_DAYS
    )


def file_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag in days between event date and file arrival for order headers and deliveries."""
    return compute_arrival_lag(open_query_input(spark, data_dir)[FILE_DROPS])


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hot keys, which account for roughly 1% or more of a transaction feed's rows."""
    return profile.find_hot_keys(open_query_input(spark, data_dir))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, cardinality and quantiles of every numeric feed column."""
    return profile.profile_numeric_columns(open_query_input(spark, data_dir))


def order_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a 1% sample of orders as three transaction feeds and return the union of their rows."""
    sample_store = TableStore.temporary(spark, "sample")
    sample_store.replace(sample_orders(open_query_input(spark, data_dir)))
    return union_all(
        sample_store[feed.name].selectExpr(
            f"'{feed.name}' AS tabela",
            f"{feed.field('id_pedido').value} AS id_pedido",
            *feed.by_position(),
        )
        for feed in TRANSACTION_FEEDS
    )
