"""Reassign the age bands of a published warehouse without reloading its source feeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.amounts import sum_or_zero
from starmart.operators.declared import Table
from starmart.operators.joins import lookup
from starmart.parallel import run_concurrently
from starmart.plans.warehouse import members, tables
from starmart.plans.warehouse.audit import require_sound
from starmart.sources.raw import Tables
from starmart.sources.scratch import materialize
from starmart.sources.store import DraftRelease, TableStore, quarantine_table_name

_BAND_KEY = tables.AGE_BAND.key
_FACT_BAND_TABLE = Table(
    tables.FACT.name,
    tuple(x for x in tables.FACT.attributes if x.name in (_BAND_KEY, "numero_pedido")),
)
# Surrogate keys are contiguous, so the bands of a block of customers can be packed into one row, at one byte per
# customer. The packed lookup table is broadcast if it is at most 32 MB.
_BLOCK_BITS = 7
_MOST_BLOCKS = 1 << 18
_MOST_BANDS = 127


def reassign_age_bands(bands: DataFrame, warehouse: TableStore) -> None:
    """Replace the age band dimension with `bands` and update the band key of every customer and sale.

    Customers are assigned a band by their stored age, and sales inherit their customer's band. All other values,
    including keys and load timestamps, are preserved. Gaps between bands are allowed. Bands that overlap or violate
    the table's constraints raise `ConstraintError`. Passing the bands that are already stored is a no-op. Subsequent
    loads and updates use the stored bands.
    """
    warehouse.require(tables.FACT.name)
    draft = warehouse.draft()
    current_bands = warehouse[tables.AGE_BAND.name]
    draft.replace(tables.AGE_BAND.name, members.validate_bands(bands))
    bands = draft[tables.AGE_BAND.name]
    require_sound(draft, {tables.AGE_BAND: bands})
    if set(bands.collect()) == set(current_bands.collect()):
        return
    customer_dim = tables.CUSTOMER
    draft.replace(
        customer_dim.name,
        customer_dim.conform(members.add_age_band(draft[customer_dim.name], bands)),
    )
    fact_names = (tables.FACT.name, quarantine_table_name(tables.FACT.name))
    assign_bands = _make_band_lookup(draft)
    run_concurrently(
        draft.spark,
        [partial(draft.exchange, name, assign_bands(name)) for name in fact_names],
    )
    sales = draft[tables.FACT.name].select(*_FACT_BAND_TABLE.columns)
    require_sound(
        draft, {customer_dim: draft[customer_dim.name], _FACT_BAND_TABLE: sales}
    )
    draft.publish()


def summarize_band_transitions(before: Tables, after: Tables) -> DataFrame:
    """Return the customer count, fact row count and net amount for each (old band, new band) pair.

    Each table is joined on its own surrogate key, so a sale that was not updated along with its customer shows up.
    """

    def get_transitions(table: Table, *measures: str) -> DataFrame:
        before_df = before[table.name].selectExpr(table.key, f"{_BAND_KEY} AS before")
        return before_df.join(after[table.name], table.key).selectExpr(
            "before", f"{_BAND_KEY} AS after", *measures
        )

    sales = get_transitions(tables.FACT, "true AS is_sale", "valor_liquido")
    transitions = get_transitions(tables.CUSTOMER, "false AS is_sale").unionByName(
        sales, allowMissingColumns=True
    )
    for side, snapshot in (("before", before), ("after", after)):
        labels = snapshot[tables.AGE_BAND.name].selectExpr(
            f"{_BAND_KEY} AS {side}", f"descricao AS faixa_{side}"
        )
        transitions = lookup(transitions, labels, side, "left")
    return transitions.groupBy("faixa_before", "faixa_after").agg(
        F.expr("count_if(NOT is_sale) AS customers"),
        F.expr("count_if(is_sale) AS fact_rows"),
        sum_or_zero("valor_liquido").alias("valor_liquido"),
    )


def _make_band_lookup(draft: DraftRelease) -> Callable[[str], DataFrame]:
    """Return a function that sets each sale's band to its customer's band, given a sales table name.

    If the packed lookup table is small enough, it is broadcast to avoid shuffling the sales.
    """
    band_keys = [
        key for key, in draft[tables.AGE_BAND.name].select(_BAND_KEY).collect()
    ]
    if len(band_keys) > _MOST_BANDS:
        return partial(_join_customer_bands, draft)
    bands = F.lit(band_keys).cast("array<int>")
    customer_key = F.col(tables.CUSTOMER.key)
    max_offset = (1 << _BLOCK_BITS) - 1
    block_id = F.shiftright(customer_key, _BLOCK_BITS)
    offset = customer_key.bitwiseAND(max_offset)
    entries = F.collect_list(
        F.struct(
            offset, (F.array_position(bands, F.col(_BAND_KEY)) - 1).cast("tinyint")
        )
    )
    band_maps = (
        draft[tables.CUSTOMER.name]
        .groupBy(block_id.alias("_block"))
        .agg(F.map_from_entries(entries).alias("own"))
    )
    pack_sql = f"transform(sequence(0, {max_offset}), place -> try_element_at(own, place)) AS _bands"
    blocks = materialize(band_maps.selectExpr("_block", pack_sql), "bands")
    if blocks.count() > _MOST_BLOCKS:
        return partial(_join_customer_bands, draft)

    def broadcast_join_bands(name: str) -> DataFrame:
        sales = draft.table(name)
        joined_df = sales.join(F.broadcast(blocks), block_id == F.col("_block"), "left")
        return joined_df.withColumn(
            _BAND_KEY, F.get(bands, F.get("_bands", offset))
        ).select(*sales.columns)

    return broadcast_join_bands


def _join_customer_bands(draft: DraftRelease, name: str) -> DataFrame:
    sales = draft.table(name)
    customers = draft[tables.CUSTOMER.name].select(tables.CUSTOMER.key, _BAND_KEY)
    updated_sales = lookup(
        sales.drop(_BAND_KEY), customers, tables.CUSTOMER.key, "left"
    ).select(*sales.columns)
    return updated_sales.hint(
        "rebalance", *draft.layouts[name].arrangement.partition_by
    )
