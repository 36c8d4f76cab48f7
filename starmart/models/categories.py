"""Predict a product's category from its name tokens and brand.

The model is naive Bayes, so it consists only of counts. Subtracting a product's own row from those counts gives
the exact leave-one-out model. Missing categories can therefore be imputed and existing ones checked in the same
pass, without a product's label leaking into its own prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.sources.scratch import materialize

# Pseudo-count that smooths each token's counts towards the class prior, so rare tokens have little effect.
_SMOOTHING = 4
# The product's own contribution to a candidate category's counts, subtracted for leave-one-out scoring.
_OWN_LABEL_INDICATOR = "int(category <=> known_category)"


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's `known_category`, its `predicted_category` and the prediction's `confidence`."""
    catalog = materialize(_tokenize_products(products), "catalog")
    labeled = catalog.filter("known_category IS NOT NULL").withColumnRenamed(
        "known_category", "category"
    )
    category_sizes = labeled.groupBy("category").agg(F.count("*").alias("size"))
    candidates = _evidence(catalog, labeled, category_sizes).unionByName(
        _get_fallback_categories(catalog, category_sizes)
    )
    prior = f"((size - {_OWN_LABEL_INDICATOR}) / ({labeled.count()} - int(known_category IS NOT NULL)))"
    score_sql = (
        f"ln(first({prior})) + sum(log1p(others / ({_SMOOTHING} * {prior}))) AS score"
    )
    scores = candidates.groupBy("id_produto", "category").agg(F.expr(score_sql))
    # Round so that ties do not depend on floating-point summation order.
    odds = scores.selectExpr(
        "*", "round(exp(score - max(score) OVER (PARTITION BY id_produto)), 9) AS odds"
    )
    predictions = odds.groupBy("id_produto").agg(
        F.expr("min(if(odds = 1, category, NULL)) AS predicted_category"),
        F.expr("1 / sum(odds) AS confidence"),
    )
    return catalog.drop("words").join(predictions, "id_produto", "left")


def _tokenize_products(products: DataFrame) -> DataFrame:
    name_tokens = (
        r"array_remove(split(upper(nome_produto), r'[^\p{L}\p{M}\p{N}]+'), '')"
    )
    return products.selectExpr(
        "id_produto",
        "nullif(upper(categoria), '') AS known_category",
        f"array_compact(array_union({name_tokens}, array('brand:' || nullif(marca, '')))) AS words",
    )


def _evidence(
    catalog: DataFrame, labeled: DataFrame, category_sizes: DataFrame
) -> DataFrame:
    """For each token of each product, count the other products with that token per category, as `others`."""
    token_counts = (
        labeled.selectExpr("category", "explode(words) AS word")
        .groupBy("word", "category")
        .count()
    )
    product_tokens = catalog.selectExpr(
        "id_produto", "known_category", "explode(words) AS word"
    )
    matches = lookup(
        product_tokens, lookup(token_counts, category_sizes, "category"), "word"
    ).selectExpr(
        "id_produto",
        "known_category",
        "category",
        "size",
        f"count - {_OWN_LABEL_INDICATOR} AS others",
    )
    return matches.filter("others > 0")


def _get_fallback_categories(
    catalog: DataFrame, category_sizes: DataFrame
) -> DataFrame:
    """Return each product's leave-one-out majority category, which is always one of the two largest overall."""
    top_two = (
        category_sizes.orderBy(F.desc("size"), "category")
        .limit(2)
        .agg(F.collect_list(F.struct("category", "size")))
    )
    largest_sql = "array_min(transform(leaders, c -> struct(int(c.category <=> known_category) - c.size, c))).c"
    fallbacks = catalog.withColumn("leaders", top_two.scalar()).selectExpr(
        "id_produto", "known_category", f"inline(array({largest_sql}))", "0L AS others"
    )
    return fallbacks.filter(f"size > {_OWN_LABEL_INDICATOR}")
