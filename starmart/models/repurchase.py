"""Repurchase model: predicts whether a customer orders again within six months.

Labels after the cutoff are unknown at training time, so the model trains on snapshots at earlier dates: six months
before the cutoff (the most recent with complete labels) and twelve months before (the same season).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.models.training import prepare_training_set
from starmart.operators.rows import create_literal_df

HORIZON_MONTHS = 6

_TRAINING_MONTHS_BACK = (HORIZON_MONTHS, 12)
_FEATURE_COLUMNS = (
    "earlier_orders",
    "orders_in_half_year",
    "orders_in_year",
    "days_since_last",
    "days_since_first",
)


def build_customer_features(
    orders_df: DataFrame, cutoff: date, months_back: Sequence[int] = (0,)
) -> DataFrame:
    """Compute order history features and the `bought_again` label for each customer and snapshot date.

    Snapshot dates are `months_back` months before `cutoff`. The label is true if the customer orders within the
    horizon starting on that date. Customers with no order before a snapshot date get no row for it.
    """
    dates_sql = ", ".join(
        f"add_months(DATE '{cutoff.isoformat()}', -{months})" for months in months_back
    )
    snapshots_df = orders_df.selectExpr(
        "*", f"explode(array({dates_sql})) AS asked_on"
    ).selectExpr(
        "*",
        "if(data_pedido < asked_on, datediff(asked_on, data_pedido), NULL) AS days_before",
    )
    features_df = snapshots_df.groupBy("id_cliente", "asked_on").agg(
        F.expr("count(days_before) AS earlier_orders"),
        F.expr("count_if(days_before <= 183) AS orders_in_half_year"),
        F.expr("count_if(days_before <= 365) AS orders_in_year"),
        F.expr("min(days_before) AS days_since_last"),
        F.expr("max(days_before) AS days_since_first"),
        F.expr(
            f"any(days_before IS NULL AND data_pedido < add_months(asked_on, {HORIZON_MONTHS})) AS bought_again"
        ),
    )
    return features_df.filter("earlier_orders > 0")


def fit(orders_df: DataFrame, cutoff: date, path: str) -> None:
    """Fit the model on orders before `cutoff` and save it to `path`, which must not exist yet."""
    history_df = build_customer_features(
        orders_df.filter(F.col("data_pedido") < cutoff), cutoff, _TRAINING_MONTHS_BACK
    )
    # Add one featureless example per class, so a model can be fitted before both classes have been observed.
    prior_df = create_literal_df(
        orders_df.sparkSession, {"label": "double"}, [[0], [1]]
    )
    observed_df = history_df.selectExpr(
        *_FEATURE_COLUMNS, "double(bought_again) AS label"
    )
    labeled_df = observed_df.unionByName(prior_df, allowMissingColumns=True)
    training_df = prepare_training_set(
        labeled_df.groupBy(*labeled_df.columns).count(), *labeled_df.columns
    )
    LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        _assemble_features(training_df)
    ).save(path)


def predict(features_df: DataFrame, path: str) -> DataFrame:
    """Add the repurchase `probability` to the output of `build_customer_features`, using the model at `path`."""
    scored_df = LogisticRegressionModel.load(path).transform(
        _assemble_features(features_df)
    )
    return scored_df.select(
        *features_df.columns,
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    features_sql = ", ".join(f"log1p(coalesce({name}, 0))" for name in _FEATURE_COLUMNS)
    return df.withColumn("features", array_to_vector(F.expr(f"array({features_sql})")))
