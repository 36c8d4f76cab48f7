"""Streaming versions of the batch loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.parallel import run_concurrently
from starmart.plans.presentation import masters, tables
from starmart.plans.staging import by_order, intake
from starmart.plans.warehouse import sales
from starmart.sources.feeds import EXTRACT_ORDER_COLUMNS
from starmart.sources.raw import Tables
from starmart.sources.scratch import materialize
from starmart.sources.store import DraftRelease, TableStore, quarantine_table_name
from starmart.streaming.live import LiveTable
from starmart.streaming.sink import publish_each_batch, materialize_batch

SALES_LINES = LiveTable("sales_lines", ("id_pedido",))
CUSTOMERS = LiveTable(tables.CUSTOMER.name, (tables.CUSTOMER.key,))
QUARANTINED_EXTRACTS = LiveTable(
    quarantine_table_name(f"{CUSTOMERS.name}_later"), ("id_recarga",)
)


def build_file_intake_writer(
    file_drops: DataFrame, staging: TableStore
) -> DataStreamWriter:
    """Build a writer that stages transaction files as they arrive, using the load log to skip redelivered files."""
    return publish_each_batch(file_drops, staging, intake.LOAD_LOG, intake.take_in)


def build_sales_lines_writer(
    file_drops: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Build a writer that maintains priced sales lines when an order's records arrive in separate files.

    Every received line stays staged, so it can be joined when its header arrives. After each batch, the affected
    orders are recomputed from all their rows, reading only the blocks that contain them.
    """

    def recompute_affected_orders(draft: DraftRelease, batch_df: DataFrame) -> None:
        ingested = intake.take_in(draft, batch_df)
        tasks = [
            partial(materialize, intake.get_distinct_order_ids(ingested), "orders"),
            partial(by_order.add, draft, ingested),
        ]
        affected_order_ids, _ = run_concurrently(store.spark, tasks)
        # The feeds are append-only, so an order that had sales lines still has some.
        SALES_LINES.record(
            draft,
            sales.build_sales_lines(
                by_order.filter_by_orders(draft, affected_order_ids)
            ),
        )

    return publish_each_batch(
        file_drops, store, SALES_LINES.name, recompute_affected_orders
    )


def seed_customers(raw: Tables, store: TableStore) -> None:
    """Publish the initial load of the customer dimension, ordered before any extract."""
    snapshot = masters.CUSTOMERS.snapshot(raw)
    null_extract_columns = (
        "cast(NULL AS timestamp) AS extraido_em",
        "cast(NULL AS bigint) AS id_recarga",
    )
    members = masters.CUSTOMERS.members(snapshot.accepted).selectExpr(
        *tables.CUSTOMER.columns, *null_extract_columns
    )
    store.replace(
        {
            CUSTOMERS.name: members,
            quarantine_table_name(CUSTOMERS.name): snapshot.quarantined(),
        }
    )


def build_customer_upsert_writer(
    extracts: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Build a writer that upserts extracts into a seeded customer dimension.

    The latest extract of each customer is kept in Spark's state store, so a late-arriving older extract has no
    effect, and each batch writes only its own customers without reading the dimension.
    """
    store.require(CUSTOMERS.name)
    key = tables.CUSTOMER.key
    validated = masters.CUSTOMERS.valid(extracts)
    member = F.struct(*store[CUSTOMERS.name].columns).alias("member")
    valid_df = masters.CUSTOMERS.members(validated.accepted).select(key, member)
    # Rejected extracts go through the same aggregation, keyed by serial number, which also deduplicates them.
    rejected_df = validated.quarantined().select(
        "id_recarga", F.struct("*").alias("refused")
    )
    latest = F.max_by(
        "member", F.struct(*(f"member.{name}" for name in EXTRACT_ORDER_COLUMNS))
    ).alias("member")
    combined = valid_df.unionByName(rejected_df, allowMissingColumns=True)
    current = combined.groupBy(key, "id_recarga").agg(
        latest, F.first("refused").alias("refused")
    )

    def upsert(draft: DraftRelease, batch_df: DataFrame) -> None:
        updates = materialize_batch(batch_df, store)
        members, rejects = (
            updates.dropna(subset=name).select(f"{name}.*")
            for name in ("member", "refused")
        )
        writes = [
            partial(CUSTOMERS.record, draft, members),
            partial(QUARANTINED_EXTRACTS.record, draft, rejects),
        ]
        run_concurrently(store.spark, writes)

    return publish_each_batch(current, store, CUSTOMERS.name, upsert)
