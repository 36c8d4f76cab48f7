"""Write warehouse tables to a draft release."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.functions.ages import DEFAULT_AS_OF
from starmart.operators.constraints import enforce_constraints, plainly_sound
from starmart.operators.declared import Table
from starmart.operators.joins import lookup
from starmart.operators.keys import assign_surrogate_keys
from starmart.operators.screening import REASON_COLUMN, ValidationResult
from starmart.operators.versions import (
    Deduplicator,
    agreed_versions,
    choose_deduplicator,
)
from starmart.parallel import run_concurrently
from starmart.plans.warehouse import members, tables
from starmart.plans.warehouse.fact import choose_partitioning, fact_rows
from starmart.sources.layouts import PartitionSpec
from starmart.sources.raw import Tables
from starmart.sources.store import DraftRelease, quarantine_table_name


class WarehouseBuilder:
    """Builds warehouse tables and their quarantine tables from staged `feeds`.

    Tables that the draft recovered from an interrupted run are not rewritten.
    """

    def __init__(
        self, feeds: Tables, draft: DraftRelease, as_of: date = DEFAULT_AS_OF
    ) -> None:
        self._feeds = feeds
        self._draft = draft
        self._as_of = as_of

    def dimensions(self) -> None:
        """Write all eight dimensions. Independent dimensions are written concurrently."""
        run_concurrently(
            self._draft.spark, [self.masters, self.carriers, self.calendar]
        )

    def masters(self) -> None:
        """Write the six dimensions that do not depend on transaction data."""

        def write_stores_and_sellers() -> None:
            self.stores()
            self.sellers()

        def write_city_hierarchy() -> None:
            self.customer_parents()
            run_concurrently(
                self._draft.spark, [write_stores_and_sellers, self.customers]
            )

        run_concurrently(self._draft.spark, [write_city_hierarchy, self.products])

    def customer_parents(self) -> None:
        """Write the city and age band dimensions."""
        run_concurrently(self._draft.spark, [self.cities, self.age_bands])

    def age_bands(self) -> None:
        """Write the age band dimension, using the published bands if present and the seven defaults otherwise."""
        published_df = self._draft.published.get(tables.AGE_BAND.name)
        bands_df = (
            members.age_bands(self._draft.spark)
            if published_df is None
            else members.validate_bands(published_df)
        )
        self._draft.replace(tables.AGE_BAND.name, bands_df)

    def cities(self) -> None:
        """Write the city dimension."""
        self._write_members(tables.CITY, members.cities(self._feeds["cidades"]))

    def products(self) -> None:
        """Write the product dimension."""
        df = self._feeds["produtos"]
        self._write_members(
            tables.PRODUCT, members.products(df, self._agreement(tables.PRODUCT, df))
        )

    def stores(self) -> None:
        """Write the store dimension. Cities must be written first."""
        stores = members.stores(self._feeds["lojas"], self._draft[tables.CITY.name])
        self._write_members(tables.STORE, stores, parent=tables.CITY)

    def sellers(self) -> None:
        """Write the seller dimension. Stores must be written first."""
        sellers = members.sellers(
            self._feeds["vendedores"], self._draft[tables.STORE.name]
        )
        self._write_members(tables.SELLER, sellers, parent=tables.STORE)

    def customers(self) -> None:
        """Write the customer dimension, creating the age bands if missing. Cities must be written first."""
        if tables.AGE_BAND.name not in self._draft:
            self.age_bands()
        df = self._feeds["clientes"]
        bands_df = self._draft[tables.AGE_BAND.name]
        customers = members.customers(
            df, self._as_of, bands_df, self._agreement(tables.CUSTOMER, df)
        )
        self._write_members(tables.CUSTOMER, customers, parent=tables.CITY)

    def carriers(self) -> None:
        """Write the carrier dimension, with the unknown member first."""

        def add_keys(names_df: DataFrame) -> DataFrame:
            surrogate_key, name_column = tables.CARRIER.columns
            keyed_df = assign_surrogate_keys(
                names_df, name_column, surrogate_key, after=members.UNKNOWN_CARRIER_KEY
            )
            return members.build_unknown_carrier(self._draft.spark).union(keyed_df)

        self._write(
            tables.CARRIER,
            members.extract_carriers(self._feeds["entregas"]).map(add_keys),
        )

    def calendar(self) -> None:
        """Write the calendar dimension."""
        dates_df = members.extract_distinct_dates(
            self._feeds["pedidos"], self._feeds["entregas"]
        )
        self._draft.replace(
            tables.CALENDAR.name, tables.CALENDAR.conform(members.calendar(dates_df))
        )

    def fact(
        self,
        loaded_at: datetime | None = None,
        partition_spec: PartitionSpec | None = None,
    ) -> None:
        """Write and validate the fact table, partitioned by `partition_spec` or by size. Requires all dimensions.

        Rows are checked on write. The table is re-read only if a check fails or it was recovered from an earlier run.
        """
        draft, fact = self._draft, tables.FACT
        is_recovered = fact.name in draft.finished
        observation = Observation()
        if not (is_recovered and quarantine_table_name(fact.name) in draft.finished):
            partition_spec = partition_spec or choose_partitioning(self._feeds)
            build_fact_rows = partial(
                fact_rows, self._feeds, draft, partition_spec, loaded_at=loaded_at
            )
            fact_df, passes_checks = run_concurrently(
                draft.spark, [build_fact_rows, partial(plainly_sound, draft, fact)]
            )
            flagged_df = fact_df.withColumn(
                "doubtful", F.isnull(REASON_COLUMN) & ~passes_checks
            )
            observed_df = flagged_df.observe(
                observation, F.count_if("doubtful").alias("rows")
            ).drop("doubtful")
            draft.replace_screened(
                fact.name, observed_df, fact.columns, partition_spec, serial=fact.key
            )
        if is_recovered or observation.get["rows"]:
            enforce_constraints(draft, tables.STAR_TABLES)

    def _agreement(self, dimension: Table, df: DataFrame) -> Deduplicator:
        """Choose a deduplicator, without re-reading the feed of a dimension recovered from an earlier run."""
        return (
            agreed_versions
            if dimension.name in self._draft.finished
            else choose_deduplicator(df)
        )

    def _write_members(
        self, dimension: Table, result: ValidationResult, parent: Table | None = None
    ) -> None:
        def add_keys(accepted_df: DataFrame) -> DataFrame:
            keyed_df = assign_surrogate_keys(
                accepted_df, tables.get_natural_key(dimension), dimension.key
            )
            return add_parent_key(keyed_df, parent, self._draft) if parent else keyed_df

        self._write(dimension, result.map(add_keys))

    def _write(self, table: Table, result: ValidationResult) -> None:
        outputs = {
            table.name: table.conform(result.accepted),
            quarantine_table_name(table.name): result.quarantined(),
        }
        self._draft.replace_all(outputs)


def add_parent_key(df: DataFrame, parent: Table, stored_tables: Tables) -> DataFrame:
    """Look up the `parent` dimension's surrogate key by natural key. Unmatched rows get null."""
    natural_key = tables.get_natural_key(parent)
    return lookup(
        df,
        stored_tables[parent.name].select(natural_key, parent.key),
        natural_key,
        "left",
    )
