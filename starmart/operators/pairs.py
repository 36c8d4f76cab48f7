"""Pair generation for results that need every pair. Groups are split into tiles to bound the array size per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup

TILE_SIZE = 512


def generate_pairs_from_arrays(arrays_df: DataFrame) -> DataFrame:
    """Return every (`low`, `high`) pair in each row's `items`, which must be a short, sorted, deduplicated array."""
    exploded_df = arrays_df.selectExpr("items", "posexplode(items) AS (place, low)")
    return exploded_df.selectExpr(
        "low", "explode(slice(items, place + 2, size(items))) AS high"
    )


def generate_pairs_in_groups(
    df: DataFrame, group_col: str, item_col: str, tile: int = TILE_SIZE
) -> DataFrame:
    """Return each (`low`, `high`) item pair once per group that contains both. `df` must have no duplicate rows.

    Large groups are hashed into tiles, and each pair of tiles is an independent unit of work that any task can process.
    """
    sizes_df = df.groupBy(group_col).count().filter("count > 1")
    sized_df = lookup(
        df,
        sizes_df.selectExpr(group_col, f"int(ceil(count / {tile})) AS tiles"),
        group_col,
    )
    by_tile = sized_df.groupBy(
        group_col, "tiles", F.expr(f"int(pmod(xxhash64({item_col}), tiles)) AS tile")
    )
    tiles_df = by_tile.agg(F.sort_array(F.collect_list(item_col)).alias("items"))
    left_df = tiles_df.filter("tile < tiles - 1").selectExpr(
        group_col,
        "tile AS first",
        "explode(sequence(tile + 1, tiles - 1)) AS second",
        "items",
    )
    right_df = tiles_df.filter("tile > 0").selectExpr(
        group_col,
        "explode(sequence(0, tile - 1)) AS first",
        "tile AS second",
        "items AS others",
    )
    join_keys = [group_col, "first", "second"]
    # Tile pairs are small but expensive to expand, so fix the partition count to stop AQE from coalescing by size.
    tile_pairs_df = left_df.join(right_df, join_keys).repartition(
        df.sparkSession.sparkContext.defaultParallelism, *join_keys
    )
    cross_tile_df = tile_pairs_df.selectExpr(
        "explode(items) AS one", "others"
    ).selectExpr("one", "explode(others) AS other")
    return generate_pairs_from_arrays(tiles_df).union(
        cross_tile_df.selectExpr("least(one, other)", "greatest(one, other)")
    )
