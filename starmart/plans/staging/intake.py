"""Exactly-once ingestion of received transaction files."""

from __future__ import annotations

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.rows import union_all
from starmart.parallel import run_concurrently
from starmart.plans.staging.typed import parse_feed
from starmart.sources import drops
from starmart.sources.feeds import FILE_DROPS, TRANSACTION_FEEDS, Feed
from starmart.sources.raw import LazyTables, Tables
from starmart.sources.store import DraftRelease, quarantine_table_name

LOAD_LOG = "load_log"
RECEIVED = "received"
BAD_LINES = quarantine_table_name(RECEIVED)


def received(feed: Feed) -> str:
    """Return the name of the staging table for a feed's received lines."""
    return f"{RECEIVED}_{feed.name}"


def take_in(draft: DraftRelease, file_drops: DataFrame) -> dict[str, DataFrame]:
    """Ingest the files not yet in the load log, and return their valid lines by feed name.

    The lines, quarantine and log are committed atomically in one draft, so a file is either both staged and
    logged or neither, wherever a run is interrupted.
    """
    files_df = drops.deduplicate_transaction_files(file_drops)
    if LOAD_LOG in draft:
        files_df = files_df.join(
            draft[LOAD_LOG].select("id_remessa"), "id_remessa", "left_anti"
        )
    lines_df = drops.parse_lines(files_df)
    outputs = {
        received(feed): drops.select_valid_lines(lines_df, feed)
        for feed in TRANSACTION_FEEDS
    }
    outputs[BAD_LINES] = drops.select_rejected_lines(lines_df)
    run_concurrently(
        draft.spark, [partial(draft.append, name, df) for name, df in outputs.items()]
    )
    draft.append(LOAD_LOG, _build_log_entries(draft, files_df))
    return {
        feed.name: draft.added(received(feed)).select(*feed.columns)
        for feed in TRANSACTION_FEEDS
    }


def forget_received(draft: DraftRelease) -> None:
    """Truncate the load log and all ingested data. Use when a fresh extract of the feeds already includes that data."""
    for name in (LOAD_LOG, BAD_LINES, *map(received, TRANSACTION_FEEDS)):
        if name in draft:
            draft.empty(name)


def read_file_drops(raw_tables: Tables) -> Tables:
    """Return the valid lines of the received files in `raw_tables` by feed name, without persisting anything."""
    feeds = {feed.name: feed for feed in TRANSACTION_FEEDS}

    def read_valid_lines(name: str) -> DataFrame:
        lines_df = drops.parse_lines(
            drops.deduplicate_transaction_files(raw_tables[FILE_DROPS])
        )
        return drops.select_valid_lines(lines_df, feeds[name]).drop(
            *drops.LINEAGE_COLUMNS
        )

    return LazyTables(feeds, read_valid_lines)


def read_all_received(stored_tables: Tables) -> dict[str, DataFrame]:
    """Return all valid lines ingested so far, by feed name."""
    ingested_feeds = (
        feed for feed in TRANSACTION_FEEDS if received(feed) in stored_tables
    )
    return {
        feed.name: stored_tables[received(feed)].drop(*drops.LINEAGE_COLUMNS)
        for feed in ingested_feeds
    }


def append_received_rows(feeds: Tables, stored_tables: Tables) -> Tables:
    """Return `feeds` with all lines ingested so far appended to the three transaction feeds."""
    combined = {
        name: feeds[name].select(*df.columns).union(df)
        for name, df in read_all_received(stored_tables).items()
    }
    return ChainMap(combined, feeds)


def get_distinct_order_ids(feeds: Tables) -> DataFrame:
    """Return the distinct parseable order ids in the three transaction feeds."""
    id_dfs = (
        parse_feed(feeds[feed.name].select("id_pedido"), feed, "id_pedido")
        for feed in TRANSACTION_FEEDS
    )
    return union_all(id_dfs).distinct()


def _build_log_entries(draft: DraftRelease, files_df: DataFrame) -> DataFrame:
    valid_dfs = [
        draft.added(received(feed)).selectExpr("id_remessa", "true AS good")
        for feed in TRANSACTION_FEEDS
    ]
    lines_df = union_all(
        [*valid_dfs, draft.added(BAD_LINES).selectExpr("id_remessa", "false AS good")]
    )
    counts_df = lines_df.groupBy("id_remessa").agg(
        F.expr("count_if(good) AS good"), F.expr("count(*) AS lines")
    )
    return files_df.join(counts_df, "id_remessa", "left").selectExpr(
        "id_remessa",
        "arquivo",
        "recebido_em",
        "coalesce(good, 0) AS staged_lines",
        "coalesce(lines - good, 0) AS rejected_lines",
    )
