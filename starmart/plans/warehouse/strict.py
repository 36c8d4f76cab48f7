"""Strict warehouse load that publishes only if no rows were quarantined."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.ages import DEFAULT_AS_OF
from starmart.operators.joins import lookup
from starmart.operators.rows import create_literal_df, count_table_rows, union_all
from starmart.operators.screening import REASON_COLUMN
from starmart.operators.versions import CONFLICT_REASON
from starmart.plans.warehouse import members, tables
from starmart.plans.warehouse.audit import VIOLATIONS, as_violations, audit_of
from starmart.plans.warehouse.load import build_star
from starmart.sources.layouts import PartitionSpec
from starmart.sources.raw import Tables
from starmart.sources.store import DraftRelease, quarantine_table_name

DUPLICATE_CUSTOMER_REASON = "repeated customer row"

_VALIDATED_TABLES = (
    tables.CITY,
    tables.CARRIER,
    tables.PRODUCT,
    tables.STORE,
    tables.SELLER,
    tables.CUSTOMER,
    tables.FACT,
)


def run_strict_load(
    feeds: Tables,
    draft: DraftRelease,
    as_of: date = DEFAULT_AS_OF,
    loaded_at: datetime | None = None,
    arrangement: PartitionSpec | None = None,
) -> DataFrame:
    """Build the star schema in `draft` and publish it only if the feeds have no constraint violations.

    Returns one row per table with counts of `accepted` rows, rows with `bad_values` and `repeated_ids`, plus a
    `published` flag. Violating rows are always written to the warehouse's audit area. If validation fails, the
    previously published release is left unchanged.
    """
    build_star(feeds, draft, as_of, loaded_at, arrangement)
    audit = audit_of(draft)
    audit.replace({VIOLATIONS: _collect_violating_rows(feeds, draft)})
    summary = _summarize_violations(draft, audit[VIOLATIONS])
    counts_by_table = {row.tabela: row for row in summary.collect()}
    is_valid = not any(
        row.bad_values or row.repeated_ids for row in counts_by_table.values()
    )
    if is_valid:
        draft.publish()
    schema = dict(summary.dtypes, published="boolean")
    return create_literal_df(
        draft.spark,
        schema,
        [(*counts_by_table[table.name], is_valid) for table in _VALIDATED_TABLES],
    )


def _collect_violating_rows(feeds: Tables, draft: DraftRelease) -> DataFrame:
    quarantined_dfs = [
        as_violations(table, draft[quarantine_table_name(table.name)])
        for table in _VALIDATED_TABLES
    ]
    return union_all(
        [
            *quarantined_dfs,
            as_violations(tables.CUSTOMER, _find_duplicate_customers(feeds, draft)),
        ]
    )


def _find_duplicate_customers(feeds: Tables, draft: DraftRelease) -> DataFrame:
    """Return identical rows of the same customer. A regular load deduplicates them, but a strict load rejects them."""
    valid_df = members.validate_customer_rows(feeds["clientes"]).accepted
    duplicate_ids = valid_df.groupBy("id_cliente").count().filter("count > 1")
    loaded_ids = duplicate_ids.join(
        draft[tables.CUSTOMER.name], "id_cliente", "left_semi"
    )
    return lookup(valid_df, loaded_ids, "id_cliente", "left_semi").withColumn(
        REASON_COLUMN, F.lit(DUPLICATE_CUSTOMER_REASON)
    )


def _summarize_violations(draft: DraftRelease, violations: DataFrame) -> DataFrame:
    is_duplicate = (
        f"{REASON_COLUMN} IN ('{CONFLICT_REASON}', '{DUPLICATE_CUSTOMER_REASON}')"
    )
    violation_counts = violations.groupBy("tabela").agg(
        F.expr(f"count_if(NOT {is_duplicate}) AS bad_values"),
        F.expr(f"count(DISTINCT if({is_duplicate}, chave, NULL)) AS repeated_ids"),
    )
    accepted_counts = count_table_rows(
        {table.name: draft[table.name] for table in _VALIDATED_TABLES}
    ).toDF("tabela", "accepted")
    return accepted_counts.join(violation_counts, "tabela", "left").fillna(0)
