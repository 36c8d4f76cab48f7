"""Preview how received files would affect the orders they reference, before loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.rows import union_all
from starmart.plans.staging import by_order, intake
from starmart.plans.staging.typed import parse_feed
from starmart.sources.feeds import DELIVERIES, ORDER_LINES, ORDERS
from starmart.sources.raw import Tables
from starmart.sources.scratch import materialize

_FEEDS_BY_LABEL = {"headers": ORDERS, "lines": ORDER_LINES, "deliveries": DELIVERIES}


def preview_increment(staged_feeds: Tables, new_feeds: Tables) -> DataFrame:
    """Return one row per parseable order id in `new_feeds`, with its staged and new row counts per feed.

    `first_ordered` is the earliest staged order date, which shows how far back a closed period would be reopened.
    `effect` is `waiting` if the order would still lack a header or a line, `new` if it has no staged rows, `restated`
    if it already had both, and `completed` otherwise. For feeds staged by order, only the relevant blocks are read.
    """
    sources = {
        "staged": by_order.filter_by_orders(
            staged_feeds,
            materialize(intake.get_distinct_order_ids(new_feeds), "orders"),
        ),
        "new": new_feeds,
    }
    inputs = {
        f"{source}_{label}": (feeds, feed)
        for source, feeds in sources.items()
        for label, feed in _FEEDS_BY_LABEL.items()
    }

    def tag_rows(name: str) -> DataFrame:
        feeds, feed = inputs[name]
        date_expr = "data_pedido" if name == "staged_headers" else "date(NULL)"
        return parse_feed(feeds[feed.name], feed, "id_pedido").selectExpr(
            "id_pedido", f"'{name}' AS part", f"{date_expr} AS day"
        )

    count_exprs = (F.count_if(F.col("part") == name).alias(name) for name in inputs)
    orders_df = (
        union_all(map(tag_rows, inputs))
        .groupBy("id_pedido")
        .agg(*count_exprs, F.min("day").alias("first_ordered"))
    )
    return orders_df.selectExpr(
        "*",
        """CASE WHEN least(staged_headers + new_headers, staged_lines + new_lines) = 0 THEN 'waiting'
                WHEN staged_headers + staged_lines + staged_deliveries = 0 THEN 'new'
                WHEN least(staged_headers, staged_lines) > 0 THEN 'restated' ELSE 'completed' END AS effect""",
    )
