"""Market basket analysis. A basket is the set of products with a positive-quantity line in one order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from starmart.operators.graphs import page_rank
from starmart.operators.itemsets import Baskets
from starmart.operators.joins import lookup
from starmart.plans.staging import typed
from starmart.sources.raw import Tables

MIN_BASKETS = 5
MIN_SUPPORT = Fraction(1, 1000)


def get_purchase_lines(feeds: Tables) -> DataFrame:
    """Return order lines with a positive quantity, excluding returns and zero-quantity lines."""
    return typed.parse_order_lines(feeds["itens_pedidos"], "quantidade").filter(
        "quantidade > 0"
    )


def find_product_pairs(feeds: Tables, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Return frequent product pairs with their `confidence`, P(b | a), and `lift` over independent purchases."""
    baskets = _build_baskets(feeds)
    pairs = baskets.frequent_pairs(min_baskets).toDF(
        "product_a", "product_b", "pair_baskets"
    )
    item_counts = baskets.frequent_items(min_baskets)
    pairs_with_counts = lookup(
        pairs, item_counts.toDF("product_a", "baskets_a"), "product_a"
    )
    return lookup(
        pairs_with_counts, item_counts.toDF("product_b", "baskets_b"), "product_b"
    ).selectExpr(
        *pairs.columns,
        "baskets_a",
        "baskets_b",
        "pair_baskets / baskets_a AS confidence",
        f"double(pair_baskets) * {baskets.count} / (double(baskets_a) * baskets_b) AS lift",
    )


def find_frequent_itemsets(
    feeds: Tables, min_support: Fraction = MIN_SUPPORT, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return itemsets of any size that meet both `min_support` (a fraction of all baskets) and `min_baskets`."""
    baskets = _build_baskets(feeds)
    return baskets.frequent_sets(
        max(min_baskets, math.ceil(min_support * baskets.count))
    ).selectExpr(
        "array_join(cast(items AS array<string>), ',') AS products",
        "size(items) AS set_size",
        "baskets",
        f"baskets / {max(baskets.count, 1)} AS support",
    )


def compute_product_centrality(
    feeds: Tables, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Run PageRank on frequent pairs, weighted by basket count. High scores mark products central to co-purchases."""
    ranks = page_rank(
        _build_baskets(feeds).frequent_pairs(MIN_BASKETS),
        "baskets",
        damping,
        iterations,
    )
    return ranks.withColumnRenamed("node", "id_produto")


def _build_baskets(feeds: Tables) -> Baskets:
    return Baskets(
        get_purchase_lines(feeds).selectExpr(
            "id_pedido AS basket", "id_produto AS item"
        )
    )
