"""Customer RFM (recency, frequency, monetary) and cohort retention reports. These count orders, not fact rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.functions.ages import DEFAULT_AS_OF
from starmart.functions.amounts import TOTAL_TYPE, total, sum_or_zero
from starmart.operators.running import add_running_totals
from starmart.plans.staging import typed
from starmart.sources.raw import Tables
from starmart.sources.scratch import materialize

NUM_SCORE_LEVELS = 5
# Maps each score to the expression it ranks, signed so that higher is better.
_RFM_SCORE_INPUTS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def get_customer_orders(feeds: Tables) -> DataFrame:
    """Return orders with consistent headers, an order date and a customer id, even if the customer is unknown."""
    return typed.get_unique_orders(feeds["pedidos"], "id_cliente", "data_pedido")


def compute_rfm_metrics(feeds: Tables, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Compute days since the last order, order count and total value per customer, for orders up to `as_of`."""
    orders = get_customer_orders(feeds).filter(F.col("data_pedido") <= as_of)
    return orders.groupBy("id_cliente").agg(
        F.datediff(F.lit(as_of), F.max("data_pedido")).alias("recency_days"),
        F.count("*").alias("frequency"),
        sum_or_zero("valor_total").alias("monetary"),
    )


def compute_rfm_scores(feeds: Tables, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Score each metric from `compute_rfm_metrics` from 1 to 5 by the fraction of customers ranked strictly lower.

    To avoid a global sort of customers, only the distinct metric values are ranked. This gives the minimum value
    for each score (at most fifteen thresholds), which each customer is then compared against.
    """
    rfm_metrics = materialize(compute_rfm_metrics(feeds, as_of), "habits")
    thresholds = _compute_score_thresholds(rfm_metrics)

    def build_score_sql(name: str) -> str:
        metric_thresholds = (row for row in thresholds if row.name == name)
        threshold_checks = "".join(
            f", if({_RFM_SCORE_INPUTS[name]} >= {row.lowest}, {row.score}, 1)"
            for row in metric_thresholds
        )
        return f"array_max(array(1{threshold_checks})) AS {name}"

    return rfm_metrics.selectExpr("*", *map(build_score_sql, _RFM_SCORE_INPUTS))


def compute_cohort_retention(feeds: Tables) -> DataFrame:
    """Compute active customers and retention per first-purchase cohort month and months since that month."""
    by_month = get_customer_orders(feeds).groupBy(
        "id_cliente", F.trunc("data_pedido", "month").alias("month")
    )
    # In both windows, each partition has at most one row per calendar month.
    monthly_activity = by_month.agg(total("valor_total").alias("value")).selectExpr(
        "*", "min(month) OVER (PARTITION BY id_cliente) AS cohort_month"
    )
    cohorts = monthly_activity.groupBy(
        "cohort_month",
        F.expr("int(months_between(month, cohort_month)) AS months_since"),
    )
    cohort_size_sql = "max(active_customers) OVER (PARTITION BY cohort_month)"
    return cohorts.agg(
        F.count("*").alias("active_customers"),
        sum_or_zero("value").alias("order_value"),
    ).selectExpr(
        "cohort_month",
        "months_since",
        f"{cohort_size_sql} AS cohort_size",
        "active_customers",
        "order_value",
        f"active_customers / {cohort_size_sql} AS retention",
    )


def _compute_score_thresholds(rfm_metrics: DataFrame) -> list[Row]:
    """Collect the minimum value (`lowest`) per score `name` and `score` level. Many ties can leave a level unused."""
    stack_args = ", ".join(
        f"'{name}', cast({value} AS {TOTAL_TYPE})"
        for name, value in _RFM_SCORE_INPUTS.items()
    )
    by_value = rfm_metrics.selectExpr(
        f"stack({len(_RFM_SCORE_INPUTS)}, {stack_args}) AS (name, value)"
    ).groupBy("name", "value")
    cumulative_counts = add_running_totals(
        by_value.count(), ["name", "value"], {"so_far": "count"}
    )
    # Each metric counts every customer once, so the running total modulo the customer count resets per metric.
    customer_count = max(rfm_metrics.count(), 1)
    score = F.expr(
        f"1 + {NUM_SCORE_LEVELS} * ((so_far - count) % {customer_count}) DIV {customer_count} AS score"
    )
    return (
        cumulative_counts.groupBy("name", score)
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
