"""Stage the three transaction feeds for shuffle-free joins and order lookups without a full scan.

Each row carries a numeric copy of its order id, `order_key`. The tables are bucketed identically and sorted by that
key, and partitioned into blocks of consecutive ids. Each load has a fixed number of blocks and ids wrap around them, so
an outlier id does not create its own partition. Later loads append blocks until `restage` rewrites the whole layout.
The `order_index` table stores the row count of each range of 1,024 ids (`stretch`) in each block.
"""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parsing import ID
from starmart.operators.bloom import KeyFilter
from starmart.operators.gathering import rebalance_by
from starmart.operators.joins import left_join_many, lookup
from starmart.operators.rows import among, block_filter_pushdown, union_all
from starmart.parallel import run_concurrently
from starmart.plans.staging.cleansing import cleanse
from starmart.sources.feeds import (
    ORDER_BLOCK,
    ORDER_KEY,
    ORDER_LINES,
    TRANSACTION_FEEDS,
    Feed,
)
from starmart.sources.layouts import PartitionSpec
from starmart.sources.raw import Tables
from starmart.sources.scratch import materialize_all
from starmart.sources.store import RELEASE, DraftRelease, TableStore

ORDER_INDEX = "order_index"

_ID_RANGE_BITS = 10
_LINES_PER_ORDER = 4
# A single task sorts and joins an entire bucket, using about 150 bytes of memory per order line.
_FEWEST_BUCKET_LINES = 50_000
_MOST_BUCKET_LINES = 1_500_000
_MOST_BUCKETS = 65_536
_LINES_PER_FILE = 1_500_000
# Up to this many order ids are pushed down as an IN list. Spark then prunes buckets, and Parquet Bloom filters and
# statistics skip data within the rest. A long list slows down every file, so it only pays off across many blocks.
_LISTED_ORDERS, _LISTED_PER_BLOCK = 10_000, 500
# An id range with this many rows in one block contains a skewed order that would make its bucket's task a straggler.
# Only the largest ranges, up to the limit, are joined separately; any others each hold a small share of all rows.
_CROWDED_ROWS = 16 << _ID_RANGE_BITS
_MOST_CROWDED = 128
# Below this many order lines, skew detection costs more than the shuffles it saves.
_FEWEST_INDEXED_LINES = 1_000_000


@dataclass(frozen=True)
class OrderLayout:
    """Physical layout of the staged feeds: `blocks` partitions with `buckets` buckets each (0 disables bucketing).

    Ids are assigned to blocks in ranges of `block_orders`. `lines` is the expected number of order lines, if known.
    """

    buckets: int
    blocks: int
    block_orders: int
    lines: int = 0

    @classmethod
    def for_lines(
        cls, spark: SparkSession, lines: int, buckets: int | None = None
    ) -> OrderLayout:
        """Size the buckets so all cores can join `lines` order lines in memory, and the blocks to fill each file."""
        if buckets is None:
            target_buckets = max(
                spark.sparkContext.defaultParallelism, lines // _MOST_BUCKET_LINES
            )
            buckets = min(
                lines // _FEWEST_BUCKET_LINES + 1, target_buckets, _MOST_BUCKETS
            )
        blocks = lines // (max(buckets, 1) * _LINES_PER_FILE) + 1
        return cls(
            buckets, blocks, math.ceil((lines + 1) / (blocks * _LINES_PER_ORDER)), lines
        )

    @property
    def arrangement(self) -> PartitionSpec:
        return PartitionSpec((ORDER_BLOCK,), ORDER_KEY, self.buckets)

    def arranged(self, df: DataFrame, first_block: int = 0) -> DataFrame:
        """Add the order key and block, and rebalance by output file. AQE splits the files of a skewed order."""
        block_expr = f"int({first_block} + pmod(coalesce({ORDER_KEY}, 0) div {self.block_orders}, {self.blocks}))"
        bucket_expr = f"pmod(hash({ORDER_KEY}), {max(self.buckets, 1)}) AS _bucket"
        keyed_df = _add_order_key(df).selectExpr(
            "*", f"{block_expr} AS {ORDER_BLOCK}", bucket_expr
        )
        rebalanced_df = rebalance_by(
            keyed_df, [ORDER_BLOCK, "_bucket"], self.lines
        ).drop("_bucket")
        return (
            rebalanced_df
            if self.buckets
            else rebalanced_df.sortWithinPartitions(ORDER_BLOCK, ORDER_KEY)
        )


def is_staged(feeds: Tables) -> bool:
    """Return whether the transaction feeds have an order index and are partitioned by block."""
    return ORDER_INDEX in feeds and all(
        ORDER_BLOCK in feeds[feed.name].columns for feed in TRANSACTION_FEEDS
    )


def stage(
    draft: DraftRelease,
    feeds: Tables,
    layout: OrderLayout | None = None,
    cleansed: bool = True,
) -> None:
    """Overwrite the draft's transaction feeds with `feeds`, using `layout` or one derived from their size.

    If `cleansed` is false, text values are copied unchanged.
    """
    layout = layout or OrderLayout.for_lines(
        draft.spark, feeds[ORDER_LINES.name].count()
    )
    _write(
        draft,
        draft.replace,
        _cleanse_transaction_feeds(feeds) if cleansed else feeds,
        layout,
        first_block=0,
    )


def restage(store: TableStore, layout: OrderLayout | None = None) -> None:
    """Compact a store's staged feeds, using `layout` or one derived from their current size. The data is unchanged.

    Each incremental load and micro-batch adds small files and spreads an order's rows over more blocks. Compaction puts
    each order back in a single block and buckets feeds that were created by a stream. No stream may be running.
    """
    store.require(ORDER_INDEX)
    draft = store.draft()
    stage(draft, store, layout, cleansed=False)
    draft.publish()


def add(draft: DraftRelease, new: Tables) -> None:
    """Cleanse the `new` rows and append them to the staged feeds as new blocks, without rewriting existing files.

    Feeds created this way are not bucketed, since their eventual size is unknown.
    """
    staged_layouts = [
        draft.layouts[feed.name] for feed in TRANSACTION_FEEDS if feed.name in draft
    ]
    used_blocks = (
        int(partition.removeprefix(f"{ORDER_BLOCK}="))
        for layout in staged_layouts
        for partition in layout.folders
    )
    buckets = staged_layouts[0].arrangement.buckets if staged_layouts else 0
    layout = OrderLayout.for_lines(draft.spark, new[ORDER_LINES.name].count(), buckets)
    _write(
        draft,
        draft.exchange,
        _cleanse_transaction_feeds(new),
        layout,
        first_block=max(used_blocks, default=-1) + 1,
    )


def index_blocks(
    draft: DraftRelease, write_fn: Callable[[str, DataFrame], None]
) -> None:
    """Index the blocks written by the draft. `write_fn` is the draft method used to store the index entries."""
    index_df = _index({feed.name: draft.added(feed.name) for feed in TRANSACTION_FEEDS})
    write_fn(ORDER_INDEX, index_df.withColumn(RELEASE, F.lit(draft.release)))


def indexed(feeds: Tables) -> Tables:
    """Expose large raw feeds as a single indexed block; return other feeds unchanged. Nothing is persisted.

    The index lets `joined` isolate skewed orders and join all other rows with a single shuffle on the order key.
    """
    if is_staged(feeds) or feeds[ORDER_LINES.name].count() < _FEWEST_INDEXED_LINES:
        return feeds
    block_feeds = {
        f.name: _add_order_key(feeds[f.name]).withColumn(ORDER_BLOCK, F.lit(0))
        for f in TRANSACTION_FEEDS
    }
    return ChainMap(block_feeds | {ORDER_INDEX: _index(block_feeds)}, feeds)


def prefilter_by_orders(feeds: Tables, order_ids_df: DataFrame) -> dict[str, DataFrame]:
    """Filter the transaction feeds to the materialized `order_ids_df`, allowing a few false positives.

    Feed rows are not shuffled. For staged feeds, only blocks containing those orders' id ranges are read.
    """
    block_filter, limit = "true", _LISTED_PER_BLOCK
    if is_staged(feeds):
        id_ranges_df = order_ids_df.select(
            F.shiftright(order_ids_df.columns[0], _ID_RANGE_BITS).alias("stretch")
        ).distinct()
        blocks_df = (
            feeds[ORDER_INDEX]
            .join(id_ranges_df, "stretch")
            .select(ORDER_BLOCK)
            .distinct()
        )
        # A static partition filter avoids listing the other blocks; dynamic pruning would list their files first.
        blocks = [block for block, in blocks_df.collect()]
        block_filter, limit = among(ORDER_BLOCK, blocks), min(
            limit * len(blocks), _LISTED_ORDERS
        )
    order_ids = [key for key, in order_ids_df.take(limit + 1)]

    def filter_feed(feed: Feed) -> DataFrame:
        candidates_df = _add_order_key(feeds[feed.name]).filter(block_filter)
        if len(order_ids) <= limit:
            return candidates_df.filter(among(ORDER_KEY, order_ids))
        return KeyFilter(order_ids_df).possible(candidates_df, ORDER_KEY)

    return {
        feed.name: filter_feed(feed).select(*feed.columns, ORDER_KEY)
        for feed in TRANSACTION_FEEDS
    }


def filter_by_orders(feeds: Tables, order_ids_df: DataFrame) -> dict[str, DataFrame]:
    """Return exactly the unparsed rows matching the materialized `order_ids_df`. The feeds are read once, eagerly."""
    candidates = materialize_all(prefilter_by_orders(feeds, order_ids_df))
    return {
        name: lookup(df, order_ids_df.toDF(ORDER_KEY), ORDER_KEY, "left_semi")
        for name, df in candidates.items()
    }


def joined(feeds: Tables, join_fn: Callable[[Tables, bool], DataFrame]) -> DataFrame:
    """Apply `join_fn` to each part of the feeds and union the results. Its flag says whether a bucketed join applies.

    The flag is true for staged feeds, except for their skewed orders, which must be shuffled so they can be split.
    """
    parts = _split_skewed_ranges(feeds) if is_staged(feeds) else (None, feeds)
    return union_all(
        join_fn(part, is_bucketed)
        for part, is_bucketed in zip(parts, (True, False))
        if part is not None
    )


def join_deliveries(
    headers: DataFrame, deliveries: DataFrame, is_bucketed: bool
) -> DataFrame:
    """Left join order headers to deliveries, giving one row per delivery, or one with nulls if there are none."""
    if is_bucketed:
        return headers.join(deliveries.hint("merge"), "id_pedido", "left")
    return left_join_many(headers, deliveries, "id_pedido")


def _index(feeds: Tables) -> DataFrame:
    id_range_expr = f"shiftright({ORDER_KEY}, {_ID_RANGE_BITS}) AS stretch"
    tagged_dfs = (
        df.selectExpr(f"'{name}' AS tabela", id_range_expr, ORDER_BLOCK)
        for name, df in feeds.items()
    )
    return (
        union_all(tagged_dfs)
        .groupBy("tabela", "stretch", ORDER_BLOCK)
        .agg(F.count("*").alias("row_count"))
    )


def _split_skewed_ranges(staged: Tables) -> tuple[Tables, Tables | None]:
    """Split the staged feeds into (non-skewed, skewed or None) id ranges. The former skip the skewed row groups."""
    skewed_ranges_df = staged[ORDER_INDEX].filter(
        f"row_count > {_CROWDED_ROWS} AND stretch IS NOT NULL"
    )
    range_starts = {
        row.stretch << _ID_RANGE_BITS
        for row in skewed_ranges_df.orderBy(F.desc("row_count")).take(_MOST_CROWDED)
    }
    if not range_starts:
        return staged, None
    max_offset = (1 << _ID_RANGE_BITS) - 1
    is_skewed = F.expr(
        " OR ".join(
            f"{ORDER_KEY} >= {start}L AND {ORDER_KEY} <= {start + max_offset}L"
            for start in range_starts
        )
    )
    feeds = {feed.name: staged[feed.name] for feed in TRANSACTION_FEEDS}
    # Materialize the skewed rows so they are scanned file by file. Inside a join, one task would read the whole bucket.
    skewed_feeds = materialize_all(
        {name: df.filter(is_skewed) for name, df in feeds.items()}
    )
    return {name: df.filter(~is_skewed) for name, df in feeds.items()}, skewed_feeds


def _cleanse_transaction_feeds(feeds: Tables) -> Tables:
    return {
        feed.name: cleanse(feeds[feed.name].select(*feed.columns), feed)
        for feed in TRANSACTION_FEEDS
    }


def _write(
    draft: DraftRelease,
    write_fn: Callable[..., None],
    feeds: Tables,
    layout: OrderLayout,
    first_block: int,
) -> None:
    def write_feed(feed: Feed) -> None:
        write_fn(
            feed.name,
            layout.arranged(feeds[feed.name].select(*feed.columns), first_block),
            layout.arrangement,
        )

    run_concurrently(
        draft.spark, [partial(write_feed, feed) for feed in TRANSACTION_FEEDS]
    )
    index_blocks(draft, write_fn)


def _add_order_key(df: DataFrame) -> DataFrame:
    if ORDER_KEY in df.columns:
        return df
    return block_filter_pushdown(
        df.withColumn(ORDER_KEY, ID.read("id_pedido")), ORDER_KEY
    )
