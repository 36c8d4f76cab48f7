"""Jobs that fit and apply the models on a directory of Parquet tables. Fitted models are saved to scratch storage.

Where a job has a cutoff, its result includes the actual outcomes after the cutoff alongside the predictions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.models import (
    anomalies,
    categories,
    demand,
    lead_time,
    recommendations,
    repurchase,
    segments,
)
from starmart.plans.warehouse.star import DerivedStar
from starmart.reports.customers import compute_rfm_metrics, get_customer_orders
from starmart.reports.products import aggregate_daily_category_sales
from starmart.sources.raw import open_query_input
from starmart.sources.scratch import materialize, new_scratch_path

CUTOFF = date(2024, 7, 1)
FORECAST_FROM = date(2024, 10, 1)
FORECAST_DAYS = 92


def lead_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual lead times for the deliveries ordered on or after `cutoff`."""
    feeds = open_query_input(spark, data_dir)
    model_path = new_scratch_path(spark, "lead-time-model")
    examples = materialize(
        lead_time.build_examples(feeds, DerivedStar(feeds)), "deliveries"
    )
    lead_time.fit(examples.filter(F.col("data_pedido") < cutoff), model_path)
    scored = lead_time.predict(
        examples.filter(F.col("data_pedido") >= cutoff), model_path
    )
    return scored.select("id_entrega", "id_pedido", "actual_days", "predicted_days")


def repurchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's probability of ordering in the six months from `cutoff`, and the actual outcome."""
    model_path = new_scratch_path(spark, "repurchase-model")
    orders = materialize(
        get_customer_orders(open_query_input(spark, data_dir)).select(
            "id_cliente", "data_pedido"
        ),
        "orders",
    )
    repurchase.fit(orders, cutoff, model_path)
    scored = repurchase.predict(
        repurchase.build_customer_features(orders, cutoff), model_path
    )
    return scored.select("id_cliente", "earlier_orders", "bought_again", "probability")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency, frequency and monetary (RFM) metrics and the segment of each customer with orders."""
    rfm_metrics = materialize(
        compute_rfm_metrics(open_query_input(spark, data_dir)), "habits"
    )
    if rfm_metrics.isEmpty():
        return rfm_metrics.withColumn("segment", F.lit(0))
    model_path = new_scratch_path(spark, "segments")
    segments.fit(rfm_metrics, model_path)
    return segments.assign(rfm_metrics, model_path)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products each customer has not bought yet, based on the purchases before `cutoff`."""
    return recommendations.recommend(
        recommendations.history(open_query_input(spark, data_dir), cutoff)
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_FROM,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return forecast and actual units per category for `days` days starting at `cutoff`."""
    daily_units = aggregate_daily_category_sales(
        DerivedStar(open_query_input(spark, data_dir))
    ).drop("net")
    return demand.backtest(materialize(daily_units, "demand"), cutoff, days)


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's known category and the category predicted from all other products."""
    return categories.predict_categories(
        DerivedStar(open_query_input(spark, data_dir)).products
    )


def suspicious_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores for each order line's price, quantity and discount, relative to its product."""
    feeds = open_query_input(spark, data_dir)
    return anomalies.score_lines(feeds, DerivedStar(feeds))


def keyed_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score manual entry lines for likely data entry errors, so that the most suspicious are reviewed first."""
    feeds = open_query_input(spark, data_dir)
    return anomalies.score_manual_lines(feeds, DerivedStar(feeds))
