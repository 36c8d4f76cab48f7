"""Tests for lookups against a dimension too large for a regular broadcast join."""

from __future__ import annotations

import pytest

from starmart.operators import joins
from starmart.operators.joins import lookup, lookup_member
from tests.support import rows, settings, get_shuffle_metric


@pytest.fixture
def sales(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield spark.range(5000).selectExpr(
            "id % 2500 AS line", "if(id % 9 = 0, NULL, xxhash64(id % 500)) AS k"
        )


@pytest.fixture
def members(spark):
    return spark.range(300).selectExpr(
        "if(id = 5, NULL, xxhash64(id)) AS k", "int(nullif(id, 7)) AS number"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_compacted_lookup_matches_join_without_shuffling_fact_rows(
    sales, members, monkeypatch, how
):
    monkeypatch.setattr(joins, "_COMPACTED_KEYS", range(1000))
    lookup_df = lookup_member(sales, members, "k", how)
    joined_df = lookup(sales, members, "k", how)
    assert lookup_df.dtypes == joined_df.dtypes and rows(lookup_df) == rows(joined_df)
    assert get_shuffle_metric(lookup_df) <= 300 < 4000 < get_shuffle_metric(joined_df)


def test_dimension_over_the_size_limit_is_not_broadcast(sales, members, monkeypatch):
    monkeypatch.setattr(joins, "_COMPACTED_KEYS", range(300))
    assert get_shuffle_metric(lookup_member(sales, members, "k")) == get_shuffle_metric(
        lookup(sales, members, "k")
    )
