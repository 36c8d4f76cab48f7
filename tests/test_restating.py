"""Tests for replacing rows by key in a partitioned table."""

from __future__ import annotations

from functools import partial

from starmart.operators import upsert
from starmart.operators.bloom import KeyFilter
from tests.support import lines, rows, get_shuffle_metric


def test_partition_rebuild_does_not_shuffle_replaced_or_new_rows(spark):
    target = spark.range(3000).selectExpr(
        "id div 3 AS k", "0 AS version", "2024 AS year"
    )
    changes = spark.range(600).selectExpr("id AS k", "1 AS version", "2024 AS year")
    result = upsert.rebuild_affected_partitions(target, changes, "k", ["year"])
    assert (
        rows(result, "count(*)", "sum(version)") == [(1800, 600)]
        and get_shuffle_metric(result) < 30
    )


def test_partition_rebuild_keeps_bloom_filter_false_positives(
    spark, table, monkeypatch
):
    monkeypatch.setattr(upsert, "KeyFilter", partial(KeyFilter, word_bits=1))
    target = table(
        "k long, version int, year int",
        [(key, 0, 2024) for key in (1, 700, 700, None, None)],
    )
    changes = spark.range(600).selectExpr("id AS k", "1 AS version", "2024 AS year")
    result = upsert.rebuild_affected_partitions(target, changes, "k", ["year"])
    assert lines(result.filter("version = 0"), "k") == ["", "", "700", "700"]
