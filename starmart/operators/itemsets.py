"""Exact frequent itemset mining. Input rows have `basket` and `item` columns and may contain duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.operators.pairs import (
    TILE_SIZE,
    generate_pairs_in_groups,
    generate_pairs_from_arrays,
)
from starmart.operators.rows import union_all
from starmart.sources.scratch import materialize


class Baskets:
    """Deduplicated basket-item rows, materialized once for reuse across counting passes."""

    def __init__(self, df: DataFrame) -> None:
        self._members = materialize(df.select("basket", "item").distinct(), "baskets")
        self._sizes = self._members.groupBy("basket").agg(F.count("*").alias("size"))
        self.count, self._largest = self._sizes.selectExpr(
            "count(*)", "coalesce(max(size), 0)"
        ).first()

    def frequent_items(self, min_baskets: int) -> DataFrame:
        """Return each `item` that appears in at least `min_baskets` baskets, with its support count `baskets`."""
        return (
            self._members.groupBy("item")
            .agg(F.count("*").alias("baskets"))
            .filter(f"baskets >= {min_baskets}")
        )

    def frequent_pairs(self, min_baskets: int, tile_size: int = TILE_SIZE) -> DataFrame:
        """Return the item pairs (`low`, `high`) in at least `min_baskets` baskets, with their support count `baskets`.

        Baskets of up to `tile_size` items generate all pairs of their frequent items. Very large baskets would generate
        too many, so each item skips its `min_baskets - 1` largest oversized baskets. A frequent pair shares at least
        one other basket, so it still becomes a candidate. Its skipped baskets are then joined in to complete the count.
        """
        oversized_df = self._sizes.filter(f"size > {tile_size}")
        small_df = (
            self._members
            if self._largest <= tile_size
            else lookup(self._members, oversized_df, "basket", "left_anti")
        )
        frequent_df = self.frequent_items(min_baskets)
        pairs_df = generate_pairs_from_arrays(
            _collect_basket_items(lookup(small_df, frequent_df, "item", "left_semi"))
        )
        if self._largest <= tile_size:
            return _count_pairs(pairs_df).filter(f"baskets >= {min_baskets}")
        large_df = lookup(self._members, oversized_df, "basket")
        large_df = materialize(
            lookup(large_df, frequent_df, "item", "left_semi"), "large-baskets"
        )
        rank_sql = (
            "row_number() OVER (PARTITION BY item ORDER BY size DESC, basket) AS place"
        )
        skipped_df = large_df.selectExpr("basket", "item", rank_sql).filter(
            f"place < {min_baskets}"
        )
        large_pairs_df = generate_pairs_in_groups(
            large_df.join(skipped_df, ["basket", "item"], "left_anti"),
            "basket",
            "item",
            tile_size,
        )
        candidates_df = materialize(
            _count_pairs(pairs_df.union(large_pairs_df)), "pairs"
        )
        by_pair = candidates_df.union(
            _count_shared_skipped_baskets(candidates_df, skipped_df, large_df)
        ).groupBy("low", "high")
        return by_pair.agg(F.sum("baskets").alias("baskets")).filter(
            f"baskets >= {min_baskets}"
        )

    def frequent_sets(self, min_baskets: int) -> DataFrame:
        """Return each sorted array of two or more `items` in at least `min_baskets` baskets, with its support count.

        Itemsets grow by one item per pass. Each row represents the baskets that contain a frequent `prefix` and share
        the same suffix of candidate extensions. Rows hold only frequent items, so their length is bounded by the
        number of basket-item rows divided by `min_baskets`, regardless of basket size.
        """
        baskets_df = _collect_basket_items(
            lookup(self._members, self.frequent_items(min_baskets), "item", "left_semi")
        )
        prefixes_df = baskets_df.selectExpr(
            "slice(items, 1, 0) AS prefix", "items", "1L AS baskets"
        )
        level_dfs = []
        while True:
            prefixes_df = materialize(_extend_prefixes(prefixes_df), "prefixes")
            by_itemset = prefixes_df.selectExpr(
                "prefix", "explode(items) AS item", "baskets"
            ).groupBy("prefix", "item")
            frequent_df = by_itemset.agg(F.sum("baskets").alias("baskets")).filter(
                f"baskets >= {min_baskets}"
            )
            level_dfs.append(materialize(frequent_df, "frequent-sets"))
            extensions_df = (
                level_dfs[-1]
                .groupBy("prefix")
                .agg(F.collect_list("item").alias("frequent"))
            )
            extendable_df = extensions_df.filter("size(frequent) > 1")
            if extendable_df.isEmpty():
                return union_all(level_dfs).selectExpr(
                    "array_append(prefix, item) AS items", "baskets"
                )
            prefixes_df = lookup(prefixes_df, extendable_df, "prefix").withColumn(
                "items", F.array_intersect("items", "frequent")
            )


def _collect_basket_items(basket_items_df: DataFrame) -> DataFrame:
    return basket_items_df.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("low", "high").agg(F.count("*").alias("baskets"))


def _count_shared_skipped_baskets(
    pairs_df: DataFrame, skipped_df: DataFrame, large_df: DataFrame
) -> DataFrame:
    """For each pair, count the baskets that contain both items and were skipped for either."""
    directed_pairs_df = pairs_df.selectExpr(
        "low", "high", "stack(2, low, high, high, low) AS (item, other)"
    )
    other_items_df = large_df.selectExpr("basket", "item AS other")
    shared_df = lookup(
        lookup(directed_pairs_df, skipped_df, "item"),
        other_items_df,
        ["basket", "other"],
        "left_semi",
    )
    return shared_df.groupBy("low", "high").agg(
        F.count_distinct("basket").alias("baskets")
    )


def _extend_prefixes(prefixes_df: DataFrame) -> DataFrame:
    """Extend the prefix with each item but the last, keep the items after it, and sum the counts of identical rows."""
    exploded_df = prefixes_df.selectExpr(
        "*", "posexplode(items) AS (place, item)"
    ).filter("place + 1 < size(items)")
    grouped = exploded_df.groupBy(
        F.expr("array_append(prefix, item) AS prefix"),
        F.expr("slice(items, place + 2, size(items)) AS items"),
    )
    return grouped.agg(F.sum("baskets").alias("baskets"))
