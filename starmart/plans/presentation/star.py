"""The presentation star schema as lazy DataFrames over the raw tables, for reports that do not need it persisted."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starmart.functions.ages import DEFAULT_AS_OF
from starmart.plans.presentation import fact, masters, members, tables
from starmart.sources.raw import LazyTables, Tables


def derive_star(raw: Tables, as_of: date = DEFAULT_AS_OF) -> Tables:
    """Derive the fact, master and carrier tables that an initial load of `raw` would publish, under the same names."""

    def build_records(mapping: masters.MasterMapping) -> DataFrame:
        return mapping.snapshot(raw).accepted

    def build_dimension(mapping: masters.MasterMapping) -> DataFrame:
        return mapping.members(star[mapping.records])

    builders = {
        **{
            mapping.records: partial(build_records, mapping)
            for mapping in masters.MASTER_MAPPINGS
        },
        **{
            mapping.dimension.name: partial(build_dimension, mapping)
            for mapping in masters.MASTER_MAPPINGS
        },
        tables.SELLER.name: lambda: members.sellers(star).accepted,
        tables.CARRIER.name: lambda: members.carriers(raw).accepted,
        tables.FACT.name: lambda: fact.accepted_sales(
            fact.joined_sales(raw, star, as_of)
        ),
    }
    star = LazyTables(builders, lambda name: builders[name]())
    return star
