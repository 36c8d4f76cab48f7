"""Deterministic order-level sampling for audits and trial loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.rows import drop_null_rows
from starmart.sources.feeds import TRANSACTION_FEEDS, Feed
from starmart.sources.raw import Tables

DEFAULT_SEED = 2024
_HASH_BITS = 53


def sample_orders(
    feeds: Tables, fraction: float = 0.01, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Sample about `fraction` of the orders and return all their raw headers, lines and deliveries, by feed name.

    Orders are selected by a hash of the order id and the seed. This keeps the three feeds consistent without a
    join, and a sampled order stays in the sample as the feeds grow or the fraction increases.
    """
    sample_predicate = f"shiftrightunsigned(xxhash64({seed}L, _order), {64 - _HASH_BITS}) < {int(fraction * 2**_HASH_BITS)}"

    def sample_feed(feed: Feed) -> DataFrame:
        keyed_df = feeds[feed.name].selectExpr(
            f"{feed.field('id_pedido').value} AS _order", "*"
        )
        return (
            drop_null_rows(keyed_df, "_order").filter(sample_predicate).drop("_order")
        )

    return {feed.name: sample_feed(feed) for feed in TRANSACTION_FEEDS}
