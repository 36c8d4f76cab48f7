"""Current master records for customers, cities, managers, stores, sellers and products.

A record is a raw row with its id parsed and all other columns left as strings; city ids and manager codes
also remain unmodified strings. Dimensions are projections of these records. The fact load also reads the records
for attributes that no dimension stores, such as a birth date or a seller's store.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from starmart.functions.parsing import ID
from starmart.operators.declared import Table
from starmart.operators.rows import block_filter_pushdown
from starmart.operators.screening import (
    ValidationResult,
    not_null_rules,
    validate_rows,
    too_long,
)
from starmart.operators.upsert import count_upsert_changes
from starmart.operators.versions import (
    Deduplicator,
    agreed_versions,
    get_latest_versions,
)
from starmart.plans.presentation import tables
from starmart.sources import feeds
from starmart.sources.feeds import EXTRACT_ORDER_COLUMNS, Feed
from starmart.sources.raw import Tables, select_feed_extracts


@dataclass(frozen=True)
class MasterMapping:
    """Source-to-target mapping from a raw master table to a dimension.

    `renamed` maps raw column names to dimension column names. `optional_ids` are nullable but must parse if present.
    """

    feed: Feed
    dimension: Table
    renamed: Mapping[str, str] = field(default_factory=dict)
    optional_ids: tuple[str, ...] = ()

    @property
    def records(self) -> str:
        """The name of the table of current records."""
        return f"current_{self.feed.name}"

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length of each raw string column stored in the dimension."""
        target_columns = {
            name: self.renamed.get(name, name) for name in self.feed.columns
        }
        max_lengths = self.dimension.widths
        return {
            name: max_lengths[target]
            for name, target in target_columns.items()
            if target in max_lengths
        }

    def snapshot(
        self, raw: Tables, deduplicate: Deduplicator = agreed_versions
    ) -> ValidationResult:
        """Validate and deduplicate the raw table. Its rows are unordered, so ids with conflicting rows are rejected."""
        return self.valid(raw[self.feed.name]).then(
            lambda df: deduplicate(df, self.dimension.key)
        )

    def extracted(self, raw: Tables) -> ValidationResult:
        """Return the latest valid record for each id in the incremental extracts."""
        extracts = self.valid(select_feed_extracts(raw, self.feed))
        return extracts.map(
            lambda df: get_latest_versions(
                df, self.dimension.key, EXTRACT_ORDER_COLUMNS
            ).drop(*EXTRACT_ORDER_COLUMNS)
        )

    def valid(self, df: DataFrame) -> ValidationResult:
        """Validate that ids parse and strings fit the dimension's columns. Rejected rows keep their raw strings."""
        key = self.dimension.key
        key_expr = key if self.dimension.types[key] == "string" else ID.sql(key)
        rules = not_null_rules(key) | {
            f"unreadable {key}": f"{key} IS NOT NULL AND _id IS NULL"
        }
        for name in self.optional_ids:
            rules[f"unreadable {name}"] = (
                f"{name} IS NOT NULL AND {ID.sql(name)} IS NULL"
            )
        rules |= too_long(self.widths)
        validated = validate_rows(
            block_filter_pushdown(df.selectExpr(f"{key_expr} AS _id", "*"), "_id"),
            rules,
        )
        columns = (f"_id AS {name}" if name == key else name for name in df.columns)
        return ValidationResult(
            validated.accepted.selectExpr(*columns),
            lambda: validated.quarantined().drop("_id"),
        )

    def members(self, records_df: DataFrame) -> DataFrame:
        """Rename the record columns to match the dimension."""
        return records_df.withColumnsRenamed(dict(self.renamed))

    def preview(self, raw: Tables) -> DataFrame:
        """Count the changes, per column, that the incremental extracts would make to existing snapshot records."""
        snapshot_df = self.snapshot(raw).accepted
        changes_df = self.extracted(raw).accepted
        return count_upsert_changes(
            snapshot_df, changes_df, self.dimension.key, self.feed.name
        )


CUSTOMERS = MasterMapping(
    feeds.CUSTOMERS, tables.CUSTOMER, {"id_cidade": "id_cidade_cli"}
)
CITIES = MasterMapping(feeds.CITIES, tables.CITY)
MANAGERS = MasterMapping(feeds.MANAGERS, tables.MANAGER)
STORES = MasterMapping(feeds.STORES, tables.STORE, {"nome": "nome_loja"})
SELLERS = MasterMapping(
    feeds.SELLERS, tables.SELLER, {"nome": "nome_vendedor"}, optional_ids=("id_loja",)
)
PRODUCTS = MasterMapping(feeds.PRODUCTS, tables.PRODUCT, {"nome": "nome_produto"})

MASTER_MAPPINGS = (CUSTOMERS, CITIES, MANAGERS, STORES, SELLERS, PRODUCTS)
# The fact load reads these master records, so they are published alongside their dimensions.
MASTERS_WITH_RECORDS = (CUSTOMERS, STORES, SELLERS)
