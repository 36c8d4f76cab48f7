"""Anomaly scoring for order lines, since the loads do no range validation."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.amounts import AMOUNT_TYPE
from starmart.operators.joins import lookup
from starmart.plans.staging import typed
from starmart.plans.warehouse.star import Star
from starmart.sources.feeds import MANUAL_ENTRY_LINES
from starmart.sources.raw import Tables
from starmart.sources.scratch import materialize

# With this many other lines in a year, a product's baseline weights its own statistics and the defaults equally.
_SHRINKAGE_PRIOR_LINES = 3
# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
_STANDARD_NORMAL_MAD = 0.6745
# Number of evenly spaced quantiles that summarize a product's lines. They give the median and MAD in a single pass.
_NUM_QUANTILES = 21
_GROUP_KEYS = ["id_produto", "ano"]


class _Signal(NamedTuple):
    """A scored feature of a line: its SQL expression, its default for rarely sold products and its minimum spread."""

    value: str
    default: str
    least_spread: float


# Price and quantity errors are multiplicative, so they are compared on a log scale. Most products sell at a single
# price and have a spread of 0; the minimum spread defines what still counts as a small deviation.
_SIGNALS = {
    "price": _Signal(
        "sign(preco_unitario) * log1p(abs(preco_unitario))",
        "if(preco_lista > 0, log1p(preco_lista), NULL)",
        0.05,
    ),
    "quantity": _Signal(
        "sign(quantidade) * log1p(abs(double(quantidade)))", "log1p(1)", 0.4
    ),
    "discount": _Signal("double(coalesce(desconto, 0))", "0D", 0.1),
}


def score_lines(feeds: Tables, star: Star) -> DataFrame:
    """Return every typed order line with anomaly scores for its price, quantity and discount.

    Each score is a robust z-score: the distance from the median of the product's lines in the same year, in standard
    deviations estimated from the MAD. Outliers therefore cannot mask each other as long as they are a minority. The
    fewer lines a product has, the more its baseline shrinks towards its list price, one unit, no discount and the
    typical spread across all products. `score` is the highest of the three and `signal` names it; lines above about 5
    should be reviewed. An unparseable price or quantity gets a null score.
    """
    lines = materialize(_compute_signals(feeds["itens_pedidos"], feeds), "lines")
    return _add_anomaly_scores(
        lines, _compute_baselines(_compute_group_stats(lines), star.products)
    )


def score_manual_lines(feeds: Tables, star: Star) -> DataFrame:
    """Score the deduplicated manual entry lines like `score_lines`, with baselines from the booked lines only.

    This keeps unreviewed lines from affecting each other's scores. A line whose order or product id cannot be parsed
    gets a null score and its `signal` is set to `id`.
    """
    manual_lines = feeds[MANUAL_ENTRY_LINES].distinct()
    lines = materialize(_compute_signals(manual_lines, feeds), "lines")
    booked_stats = _compute_group_stats(_compute_signals(feeds["itens_pedidos"], feeds))
    scored = _add_anomaly_scores(
        lines,
        _compute_baselines(
            booked_stats, star.products, wanted=lines.select(*_GROUP_KEYS).distinct()
        ),
    )
    all_lines = manual_lines.select("id_digitacao").join(scored, "id_digitacao", "left")
    return all_lines.withColumn(
        "signal", F.expr("if(id_produto IS NULL, 'id', signal)")
    )


def _compute_signals(raw_lines: DataFrame, feeds: Tables) -> DataFrame:
    order_years = typed.get_unique_orders(feeds["pedidos"]).selectExpr(
        "id_pedido", "year(data_pedido) AS ano"
    )
    parsed = typed.parse_order_lines(raw_lines).drop("valor_liquido")
    signal_exprs = (f"{signal.value} AS {name}" for name, signal in _SIGNALS.items())
    return lookup(parsed, order_years, "id_pedido", "left").selectExpr(
        *parsed.columns, "nvl(ano, 0) AS ano", *signal_exprs
    )


def _add_anomaly_scores(lines: DataFrame, baselines: DataFrame) -> DataFrame:
    scored = lookup(lines, baselines, _GROUP_KEYS).selectExpr(
        *lines.drop("ano", *_SIGNALS).columns,
        f"try_cast(sign(usual_price) * expm1(abs(usual_price)) AS {AMOUNT_TYPE}) AS expected_price",
        *(
            f"abs({name} - usual_{name}) / {name}_spread AS {name}_score"
            for name in _SIGNALS
        ),
    )
    max_score = f"greatest({', '.join(f'{name}_score' for name in _SIGNALS)})"
    when_clauses = " ".join(f"WHEN {name}_score THEN '{name}'" for name in _SIGNALS)
    return scored.selectExpr(
        "*",
        f"{max_score} AS score",
        f"CASE {max_score} WHEN 0 THEN NULL {when_clauses} END AS signal",
    )


def _compute_group_stats(lines: DataFrame) -> DataFrame:
    """Compute each signal's median and robust spread per product and year, and the `weight` given to them."""
    percentages = ", ".join(
        f"{(i + 0.5) / _NUM_QUANTILES}D" for i in range(_NUM_QUANTILES)
    )
    median_index = _NUM_QUANTILES // 2
    quantiles = (
        F.expr(f"percentile_approx({name}, array({percentages}), 200) AS {name}")
        for name in _SIGNALS
    )
    weight = F.expr(
        f"1 - 1 / (1 + pow((count(*) - 1) / {_SHRINKAGE_PRIOR_LINES}, 2)) AS weight"
    )
    columns = []
    for name in _SIGNALS:
        mad = f"sort_array(transform({name}, value -> abs(value - {name}[{median_index}])))[{median_index}]"
        columns += [
            f"{name}[{median_index}] AS {name}",
            f"{mad} / {_STANDARD_NORMAL_MAD}D AS {name}_spread",
        ]
    group_stats = (
        lines.groupBy(*_GROUP_KEYS)
        .agg(weight, *quantiles)
        .selectExpr(*_GROUP_KEYS, "weight", *columns)
    )
    return materialize(group_stats, "summaries")


def _compute_baselines(
    group_stats: DataFrame, products: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Compute each signal's expected value and spread per product and year in `wanted` (default: `group_stats`)."""
    median_exprs = (
        f"coalesce(percentile_approx({name}_spread, 0.5), 0)" for name in _SIGNALS
    )
    pooled_spreads = (
        group_stats.filter("weight > 0.5").selectExpr(*median_exprs).first()
    )
    columns = []
    for (name, signal), pooled_spread in zip(_SIGNALS.items(), pooled_spreads):
        spread = f"coalesce(weight * {name}_spread + (1 - weight) * {pooled_spread}D, {pooled_spread}D)"
        columns += [
            f"coalesce(weight * {name} + (1 - weight) * {signal.default}, {name}, {signal.default}) AS usual_{name}",
            f"greatest({spread}, {signal.least_spread}D) AS {name}_spread",
        ]
    groups = (
        group_stats if wanted is None else wanted.join(group_stats, _GROUP_KEYS, "left")
    )
    return groups.join(products, "id_produto", "left").selectExpr(
        *_GROUP_KEYS, *columns
    )
