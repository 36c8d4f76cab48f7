"""Data profiling for the raw feeds. Each profile scans a feed once and shuffles only bounded-size aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import sketches
from starmart.functions.parsing import COUNT, MONEY, RATE
from starmart.operators.rows import build_summary_rows, union_all
from starmart.sources.feeds import DELIVERIES, ORDER_LINES, ORDERS, WAREHOUSE_FEEDS
from starmart.sources.raw import Tables

_DECIMAL_SCALES = {COUNT: 0, MONEY: 2, RATE: 4}
_PROFILE_TYPE = "decimal(20,4)"

# Join keys that the loads use for each transaction feed.
JOIN_KEYS = {
    ORDERS: ("id_cliente", "id_vendedor"),
    ORDER_LINES: ("id_pedido", "id_produto"),
    DELIVERIES: ("id_pedido",),
}
# Tracking this many items keeps the estimation error below 0.05% of a column's row count.
_MAX_TRACKED_IDS = 10_000


def profile_numeric_columns(feeds: Tables) -> DataFrame:
    """Profile each count, money and rate column: exact range and negative count, approximate cardinality and quantiles."""
    summaries = []
    for feed in WAREHOUSE_FEEDS:
        fields = [field for field in feed.fields if field.kind in _DECIMAL_SCALES]
        if fields:
            scaled_cols = (
                sketches.to_scaled_integer(f.value, _DECIMAL_SCALES[f.kind]).alias(
                    f.name
                )
                for f in fields
            )
            profiles = (
                _build_column_profile(field.name, _DECIMAL_SCALES[field.kind])
                for field in fields
            )
            summaries.append(
                build_summary_rows(
                    feeds[feed.name].select(*scaled_cols), feed.name, profiles
                )
            )
    return union_all(summaries)


def find_hot_keys(feeds: Tables, min_share: float = 0.01) -> DataFrame:
    """Return join key values found in at least `min_share` of a column's parseable rows, such as a placeholder customer.

    Counts are approximate, so the reporting threshold is lowered to 75% of `min_share` to avoid false negatives.
    """
    threshold = 0.75 * min_share
    summaries = []
    for feed, columns in JOIN_KEYS.items():
        ids = feeds[feed.name].selectExpr(
            *(f"{feed.field(name).value} AS {name}" for name in columns)
        )
        top_k_exprs = (
            F.expr(
                f"""struct('{name}' AS coluna, count({name}) AS total_rows,
                           approx_top_k({name}, {int(1 / threshold) + 2}, {_MAX_TRACKED_IDS}) AS leaders)"""
            )
            for name in columns
        )
        summaries.append(build_summary_rows(ids, feed.name, top_k_exprs))
    top_keys = union_all(summaries).selectExpr(
        "*", "inline(leaders) AS (id, estimated_rows)"
    )
    hot_keys = top_keys.filter(
        f"id IS NOT NULL AND estimated_rows >= {threshold} * total_rows"
    )
    return hot_keys.select("tabela", "coluna", "id", "total_rows", "estimated_rows")


def _build_column_profile(column: str, scale: int) -> Column:
    quantile_sketch = sketches.quantile_sketch(column)
    return F.struct(
        F.lit(column).alias("coluna"),
        F.count(column).alias("readable"),
        F.expr(f"count_if({column} < 0) AS negatives"),
        sketches.from_scaled_integer(F.min(column), scale, _PROFILE_TYPE).alias(
            "minimum"
        ),
        sketches.from_scaled_integer(F.max(column), scale, _PROFILE_TYPE).alias(
            "maximum"
        ),
        F.theta_sketch_estimate(sketches.distinct_sketch(column)).alias(
            "distinct_values"
        ),
        sketches.sketch_quantile(quantile_sketch, 0.5, scale, _PROFILE_TYPE).alias(
            "median"
        ),
        sketches.sketch_quantile(quantile_sketch, 0.99, scale, _PROFILE_TYPE).alias(
            "p99"
        ),
    )
