"""Write presentation tables to a draft release."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starmart.operators.declared import Table
from starmart.operators.screening import ValidationResult
from starmart.operators.upsert import upsert
from starmart.operators.versions import choose_deduplicator
from starmart.parallel import run_concurrently
from starmart.plans.presentation import fact, masters, members, tables
from starmart.plans.presentation.masters import MasterMapping
from starmart.plans.staging import by_order, intake
from starmart.sources.raw import Tables
from starmart.sources.store import DraftRelease, quarantine_table_name

_LATER = "_later"


class DimensionUpserter:
    """Upserts one input into a draft release's dimensions, creating any that do not exist yet.

    The single-dimension methods return the upserted rows. Rejected rows overwrite the quarantine table for the same
    input type, so the initial load and incremental extracts have separate quarantines. A received file is processed
    only once, so its rejected carriers and dates are appended to their quarantine tables instead.
    """

    def __init__(
        self,
        draft: DraftRelease,
        load_records: Callable[[MasterMapping], ValidationResult],
        transactions: Tables,
        suffix: str,
    ) -> None:
        self._draft = draft
        self._records = load_records
        self._transactions = transactions
        self._suffix = suffix

    @classmethod
    def of_snapshot(cls, draft: DraftRelease, raw: Tables) -> DimensionUpserter:
        """Create an upserter for a snapshot of the nine raw tables."""

        def load_records(mapping: MasterMapping) -> ValidationResult:
            if mapping.dimension.large and mapping.dimension.name not in draft.finished:
                return mapping.snapshot(
                    raw, choose_deduplicator(raw[mapping.feed.name])
                )
            return mapping.snapshot(raw)

        return cls(draft, load_records, raw, suffix="")

    @classmethod
    def of_later_input(
        cls, draft: DraftRelease, raw: Tables, transactions: Tables
    ) -> DimensionUpserter:
        """Create an upserter for the incremental master data extracts in `raw` and newly received `transactions`."""
        return cls(
            draft, lambda mapping: mapping.extracted(raw), transactions, suffix=_LATER
        )

    def all(self, language: str) -> None:
        """Upsert all eight dimensions, with month names in `language`."""
        independent_mappings = (
            masters.CUSTOMERS,
            masters.CITIES,
            masters.MANAGERS,
            masters.PRODUCTS,
        )
        jobs = [
            self.stores_and_sellers,
            self.carriers,
            partial(self.calendar, language),
        ]
        run_concurrently(
            self._draft.spark,
            [
                *jobs,
                *(partial(self.master, mapping) for mapping in independent_mappings),
            ],
        )

    def master(self, mapping: MasterMapping) -> DataFrame:
        """Upsert a dimension that is a projection of its master records."""
        records = self._records(mapping)
        if mapping not in masters.MASTERS_WITH_RECORDS:
            return self._upsert(mapping.dimension, records.map(mapping.members))

        def write_records_and_dimension() -> None:
            self._draft.replace_all(self._merged_records(mapping, records))
            dimension_df = mapping.dimension.conform(
                mapping.members(self._draft[mapping.records])
            )
            self._draft.replace(mapping.dimension.name, dimension_df)

        write_quarantine = partial(
            self._draft.replace,
            self._quarantine(mapping.dimension.name),
            records.quarantined(),
        )
        run_concurrently(
            self._draft.spark, [write_records_and_dimension, write_quarantine]
        )
        return mapping.dimension.conform(mapping.members(records.accepted))

    def stores_and_sellers(self) -> DataFrame:
        """Upsert stores, then all current sellers, since sellers inherit their store's manager."""

        def write_seller_records() -> None:
            records = self._records(masters.SELLERS)
            quarantine_tables = {
                self._quarantine(masters.SELLERS.records): records.quarantined()
            }
            self._draft.replace_all(
                self._merged_records(masters.SELLERS, records) | quarantine_tables
            )

        run_concurrently(
            self._draft.spark,
            [partial(self.master, masters.STORES), write_seller_records],
        )
        return self._upsert(tables.SELLER, members.sellers(self._draft))

    def carriers(self) -> DataFrame:
        """Upsert the carriers found in the deliveries feed."""
        return self._upsert(
            tables.CARRIER,
            members.carriers(self._transactions),
            from_files=bool(self._suffix),
        )

    def calendar(self, language: str = "en") -> DataFrame:
        """Upsert order and delivery dates into the date dimension."""
        dates = members.calendar(self._transactions, language)
        return self._upsert(tables.CALENDAR, dates, from_files=bool(self._suffix))

    def _upsert(
        self, dimension: Table, validated: ValidationResult, from_files: bool = False
    ) -> DataFrame:
        changes_df = dimension.conform(validated.accepted)
        merged_df = self._merged(dimension.name, changes_df, dimension.key)
        write = self._draft.append if from_files else self._draft.replace
        write_quarantine = partial(
            write, self._quarantine(dimension.name), validated.quarantined()
        )
        run_concurrently(
            self._draft.spark,
            [partial(self._draft.replace, dimension.name, merged_df), write_quarantine],
        )
        return changes_df

    def _merged_records(
        self, mapping: MasterMapping, records: ValidationResult
    ) -> dict[str, DataFrame]:
        return {
            mapping.records: self._merged(
                mapping.records, records.accepted, mapping.dimension.key
            )
        }

    def _merged(self, table_name: str, changes_df: DataFrame, key: str) -> DataFrame:
        return (
            upsert(self._draft[table_name], changes_df, key)
            if table_name in self._draft
            else changes_df
        )

    def _quarantine(self, table_name: str) -> str:
        return quarantine_table_name(table_name) + self._suffix


def clear_received_data(draft: DraftRelease) -> None:
    """Clear data ingested from received files. Use when the feeds have been re-extracted and now include it."""
    intake.forget_received(draft)
    for dimension in (tables.CARRIER, tables.CALENDAR):
        if (
            quarantine_table := quarantine_table_name(dimension.name) + _LATER
        ) in draft:
            draft.empty(quarantine_table)


def write_age_buckets(draft: DraftRelease) -> None:
    """Write the static age bucket dimension."""
    draft.replace(tables.AGE_BUCKET.name, members.build_age_buckets(draft.spark))


def write_fact(draft: DraftRelease, feeds: Tables, as_of: date) -> None:
    """Overwrite the fact table and its quarantine, validating foreign keys against the draft's dimensions."""
    validated_sales = fact.judged_sales(
        fact.joined_sales(by_order.indexed(feeds), draft, as_of)
    )
    draft.replace_screened(tables.FACT.name, validated_sales, tables.FACT.columns)
