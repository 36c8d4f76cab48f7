"""Recommend products using cluster-based collaborative filtering.

Customers are clustered by purchase history. The whole catalog is ranked per cluster, and each customer gets their
cluster's top-ranked products that they have not bought. There is no customer-product or product-product cross join,
so the cost is linear in the number of purchases, even for a customer who has bought nearly every product.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.operators.running import add_running_totals
from starmart.reports.baskets import get_purchase_lines
from starmart.reports.customers import get_customer_orders
from starmart.sources.raw import Tables
from starmart.sources.scratch import materialize

NUM_TASTE_CLUSTERS = 16

_CLUSTERING_ITERATIONS = 5
# Cluster id for customers who share no informative product with any other customer.
_NO_CLUSTER = -1
# Pseudo-count of members that smooths a cluster's scores towards overall product popularity.
_PRIOR_MEMBERS = 30
_RANKS_PER_ROW = 4096
_PRODUCTS_PER_ROW = 4096


def history(feeds: Tables, cutoff: date) -> DataFrame:
    """Return the distinct products that each customer bought before `cutoff`."""
    orders = get_customer_orders(feeds).filter(F.col("data_pedido") < cutoff)
    return (
        lookup(get_purchase_lines(feeds), orders, "id_pedido")
        .select("id_cliente", "id_produto")
        .distinct()
    )


def recommend(purchases: DataFrame, top_k: int = 10) -> DataFrame:
    """Return, for each customer, the `top_k` best products that others have bought and they have not.

    `purchases` is the output of `history`. `score` estimates the share of the customer's cluster that buys the product.
    """
    purchases = materialize(purchases, "purchases")
    if purchases.isEmpty():
        return purchases.selectExpr(
            "id_cliente", "0 AS place", "id_produto", "0D AS score"
        )
    customers = _cluster_customers(purchases)
    clustered_purchases = lookup(purchases, customers, "id_cliente")
    rankings = _rank_products_by_cluster(clustered_purchases, customers)
    purchased_ranks = lookup(
        clustered_purchases, rankings, ["taste", "id_produto"]
    ).select("id_cliente", "rank")
    candidates = _generate_candidate_ranks(customers, top_k).join(
        purchased_ranks, ["id_cliente", "rank"], "left_anti"
    )
    ranked = candidates.selectExpr(
        "*", "row_number() OVER (PARTITION BY id_cliente ORDER BY rank) AS place"
    )
    top_products = lookup(
        ranked.filter(F.col("place") <= top_k), rankings, ["taste", "rank"]
    )
    return top_products.select("id_cliente", "place", "id_produto", "score")


def _cluster_customers(purchases: DataFrame) -> DataFrame:
    """Return each customer's cluster (`taste`) and number of `products`. Each cluster is seeded by one best seller."""
    best_sellers = (
        purchases.groupBy("id_produto")
        .count()
        .orderBy(F.desc("count"), "id_produto")
        .take(NUM_TASTE_CLUSTERS)
    )
    seeds = F.lit([row.id_produto for row in best_sellers]).cast("array<bigint>")
    rarest_seed = (
        (F.max(F.array_position(seeds, F.col("id_produto"))) - 1)
        .cast("int")
        .alias("taste")
    )
    customers = materialize(
        purchases.groupBy("id_cliente").agg(
            F.count("*").alias("products"), rarest_seed
        ),
        "tastes",
    )
    salt = F.expr(
        f"pmod(hash(id_produto), products div {_PRODUCTS_PER_ROW} + 1) AS part"
    )
    salted_groups = lookup(purchases, customers, "id_cliente").groupBy(
        "id_cliente", salt
    )
    baskets = materialize(
        salted_groups.agg(F.sort_array(F.collect_list("id_produto")).alias("basket")),
        "baskets",
    )
    for _ in range(_CLUSTERING_ITERATIONS):
        customers = materialize(_reassign_clusters(baskets, customers), "tastes")
    return customers


def _reassign_clusters(baskets: DataFrame, customers: DataFrame) -> DataFrame:
    """Reassign each customer to the cluster that is most over-represented among the other buyers of their products.

    The centroids are a table with one row per product, so they keep full resolution for any catalog size.
    They are shuffled with each purchase as buyer counts, mostly one byte each. The lifts derived from them would
    take eight bytes each and would not compress.
    """
    cluster_volumes = dict(
        customers.filter(f"taste != {_NO_CLUSTER}")
        .groupBy("taste")
        .sum("products")
        .collect()
    )
    if not cluster_volumes:
        return customers
    clusters = range(NUM_TASTE_CLUSTERS)
    purchases = lookup(baskets, customers, "id_cliente").withColumn(
        "id_produto", F.explode("basket")
    )
    buyer_counts = F.expr(
        f"array({', '.join(f'count_if(taste = {cluster})' for cluster in clusters)}) AS buyers"
    )
    centroids = (
        purchases.groupBy("id_produto")
        .agg(buyer_counts)
        .selectExpr(
            "id_produto",
            "if(array_max(buyers) < 128, cast(buyers AS array<tinyint>), NULL) AS few",
            "if(array_max(buyers) < 128, NULL, buyers) AS many",
        )
    )
    count_columns = {
        f"buyers_{cluster}": F.expr(f"coalesce(few[{cluster}], many[{cluster}])")
        for cluster in clusters
    }
    other_buyers = f"(grouped - int(taste != {_NO_CLUSTER}))"
    shares = (
        cluster_volumes.get(cluster, 0) / sum(cluster_volumes.values())
        for cluster in clusters
    )
    # Round so that ties do not depend on floating-point summation order.
    log_lifts = ", ".join(
        f"round(sum(ln((buyers_{cluster} - int(taste = {cluster}) + 1) / ({other_buyers} * {share}D + 1))), 9)"
        for cluster, share in enumerate(shares)
    )

    def assign_best_cluster(df: DataFrame) -> DataFrame:
        by_customer = (
            df.withColumns(count_columns)
            .withColumn("grouped", F.expr(" + ".join(count_columns)))
            .groupBy("id_cliente")
        )
        return by_customer.agg(
            F.count("*").alias("products"), F.expr(f"array(0D, {log_lifts}) AS lifts")
        ).selectExpr(
            "id_cliente",
            "products",
            f"int(array_position(lifts, array_max(lifts))) - 1 + {_NO_CLUSTER} AS taste",
        )

    # Customers with very many purchases skip the repartition and are pre-aggregated map-side to avoid skew.
    joined = lookup(purchases, centroids, "id_produto")
    is_skewed = F.col("products") >= _PRODUCTS_PER_ROW
    return assign_best_cluster(
        joined.filter(~is_skewed).repartition("id_cliente")
    ).union(assign_best_cluster(joined.filter(is_skewed)))


def _rank_products_by_cluster(
    clustered_purchases: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return every product's `score` and 1-based `rank` within each cluster."""
    cluster_sizes = dict(customers.groupBy("taste").count().collect())
    counts_sql = ", ".join(f"count_if(taste = {cluster})" for cluster in cluster_sizes)
    products = clustered_purchases.groupBy("id_produto").agg(
        F.expr(f"array({counts_sql}) AS buyers"), F.count("*").alias("everyone")
    )
    products = materialize(products, "buyers")
    prior = f"{_PRIOR_MEMBERS} * everyone / {sum(cluster_sizes.values())}"
    score_exprs = (
        f"{cluster}, (buyers[{i}] + {prior}) / {size + _PRIOR_MEMBERS}"
        for i, (cluster, size) in enumerate(cluster_sizes.items())
    )
    scored = products.selectExpr(
        "id_produto",
        f"stack({len(cluster_sizes)}, {', '.join(score_exprs)}) AS (taste, score)",
    )
    ranked = add_running_totals(
        scored, ["taste", F.desc("score"), "id_produto"], {"rank": "1"}
    )
    # Every cluster ranks every product, so the global row number modulo the product count gives the per-cluster rank.
    return materialize(
        ranked.withColumn("rank", F.expr(f"(rank - 1) % {products.count()} + 1")),
        "rankings",
    )


def _generate_candidate_ranks(customers: DataFrame, top_k: int) -> DataFrame:
    """Generate ranks 1 to `products` + `top_k` per customer, so at least `top_k` remain after excluding purchases."""
    max_rank = f"products + {top_k}"
    chunks = customers.selectExpr(
        "*", f"explode(sequence(1L, {max_rank}, {_RANKS_PER_ROW}L)) AS first"
    )
    ranks_sql = f"explode(sequence(first, least({max_rank}, first + {_RANKS_PER_ROW - 1}))) AS rank"
    return chunks.repartition("id_cliente", "first").selectExpr(
        "id_cliente", "taste", ranks_sql
    )
