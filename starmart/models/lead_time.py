"""Predict the lead time in days from order to delivery.

The model is additive in carrier, distance, region and season. Carrier cardinality is unbounded, so carrier effects
are a lookup table of medians; the other effects are a linear model. A mistyped year produces a lead time of thousands
of days, so the two parts are backfitted to the median of each feature combination, and the linear model uses Huber
loss.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.carriers import core_name, leading_number
from starmart.models.training import prepare_training_set
from starmart.operators.joins import lookup
from starmart.operators.rows import create_literal_df
from starmart.plans.warehouse.star import Star
from starmart.reports.logistics import get_seller_locations, timed_deliveries
from starmart.sources.raw import Tables
from starmart.sources.scratch import materialize

ROUTE_FEATURES = ["reach", "origin", "destination", "month", "weekday"]
FEATURES = ["carrier", *ROUTE_FEATURES]

_UNKNOWN = "unknown"
# A residual's influence on the fit is capped at this many days.
_HUBER_DELTA_DAYS = 3
_PASSES = 3
# With this many deliveries, a carrier's own median and the overall median are weighted equally.
_SHRINKAGE_PRIOR_DELIVERIES = 3


def build_examples(feeds: Tables, star: Star) -> DataFrame:
    """Return each distinct delivery with its `FEATURES` and `actual_days`, excluding those dated before their order."""
    customer_locations = lookup(star.customers, star.cities, "id_cidade").select(
        "id_cliente", "id_cidade", "uf", "regiao"
    )
    deliveries = timed_deliveries(feeds).filter("lead_days >= 0")
    enriched = lookup(
        lookup(deliveries, get_seller_locations(star), "id_vendedor", "left"),
        customer_locations,
        "id_cliente",
        "left",
    )
    carrier_columns = {
        "number": leading_number("transportadora"),
        "name": core_name("transportadora"),
    }
    return (
        enriched.withColumns(carrier_columns)
        .selectExpr(
            "id_entrega",
            "id_pedido",
            "data_pedido",
            "lead_days AS actual_days",
            "coalesce('#' || number, name) AS carrier",
            """CASE WHEN id_cidade = id_cidade_loja THEN 'city' WHEN uf = uf_loja THEN 'state'
                WHEN regiao = regiao_loja THEN 'region' WHEN regiao != regiao_loja THEN 'country' END AS reach""",
            "regiao_loja AS origin",
            "regiao AS destination",
            "string(month(data_pedido)) AS month",
            "string(dayofweek(data_pedido)) AS weekday",
        )
        .fillna(_UNKNOWN, FEATURES)
    )


def fit(examples: DataFrame, path: str) -> None:
    """Fit the model to rows from `build_examples` and save it at `path`, which must not exist yet."""
    group_medians = examples.groupBy(*FEATURES).agg(
        F.expr("percentile_approx(actual_days, 0.5, 100) AS days"),
        F.count("*").alias("deliveries"),
    )
    group_medians = materialize(group_medians, "cases")
    route_predictions = group_medians.withColumn("prediction", F.lit(0.0))
    for _ in range(_PASSES):
        carrier_effects = materialize(
            _estimate_carrier_effects(route_predictions), "carriers"
        )
        route_model = _fit_route_model(
            lookup(route_predictions, carrier_effects, "carrier")
        )
        route_predictions = route_model.transform(group_medians).select(
            *route_predictions.columns
        )
    route_model.save(f"{path}/routes")
    carrier_effects.write.parquet(f"{path}/carriers")


def predict(deliveries: DataFrame, path: str) -> DataFrame:
    """Add `predicted_days` using the model saved at `path`. Feature values unseen in training have no effect."""
    carrier_effects = deliveries.sparkSession.read.parquet(f"{path}/carriers")
    default_effect = (
        carrier_effects.filter("carrier IS NULL").select("carrier_days").scalar()
    )
    scored = lookup(
        PipelineModel.load(f"{path}/routes").transform(deliveries),
        carrier_effects,
        "carrier",
        "left",
    )
    predicted_days = F.coalesce("carrier_days", default_effect) + F.col("prediction")
    return scored.select(
        *deliveries.columns,
        F.greatest(predicted_days, F.lit(0.0)).alias("predicted_days"),
    )


def _estimate_carrier_effects(route_predictions: DataFrame) -> DataFrame:
    """Estimate each carrier's residual days over the route `prediction`. The null carrier is the overall rollup."""
    medians = route_predictions.rollup("carrier").agg(
        F.expr("percentile(round(days - prediction, 1), 0.5, deliveries) AS own"),
        F.expr(
            f"1 / (1 + pow(sum(deliveries) / {_SHRINKAGE_PRIOR_DELIVERIES}, 2)) AS doubt"
        ),
    )
    overall_median = medians.filter("carrier IS NULL").select("own").scalar()
    return medians.select(
        "carrier",
        (F.col("own") + F.col("doubt") * (overall_median - F.col("own"))).alias(
            "carrier_days"
        ),
    )


def _fit_route_model(df: DataFrame) -> PipelineModel:
    """Run one step of iteratively reweighted least squares on the residuals after carrier effects."""
    weight = f"deliveries / greatest(abs(days - carrier_days - prediction) / {_HUBER_DELTA_DAYS}, 1)"
    routes = df.groupBy(*ROUTE_FEATURES).agg(
        F.expr(f"sum({weight} * (days - carrier_days)) / sum({weight}) AS label"),
        F.expr(f"sum({weight}) AS weight"),
    )
    # Add two dummy routes with near-zero weight so that a model can be fitted even with no history.
    dummy_rows = [(*[_UNKNOWN] * len(ROUTE_FEATURES), days, 1e-3) for days in (-1, 1)]
    routes = prepare_training_set(
        routes.union(
            create_literal_df(df.sparkSession, dict(routes.dtypes), dummy_rows)
        ),
        *routes.columns,
    )
    indexed_cols, encoded_cols = (
        [f"{name}_{suffix}" for name in ROUTE_FEATURES] for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=ROUTE_FEATURES, outputCols=indexed_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=indexed_cols, outputCols=encoded_cols),
        VectorAssembler(inputCols=encoded_cols, outputCol="features"),
        LinearRegression(
            weightCol="weight", solver="normal", regParam=1e-4, standardization=False
        ),
    ]
    return Pipeline(stages=stages).fit(routes)
