"""Tests for shuffling rows in packed batches and for compressed feed files."""

from __future__ import annotations

import pytest

from starmart.operators import gathering
from starmart.plans.staging.by_order import OrderLayout
from starmart.sources.feeds import ORDER_LINES, TRANSACTION_FEEDS
from tests.support import rows, get_shuffle_metric
from tests.test_by_order import make_order_lines


def test_packing_a_large_feed_more_than_halves_shuffle_bytes(spark):
    input_df = make_order_lines(spark, 40_000, "id div 4")
    baseline_df, packed_df = (
        OrderLayout.for_lines(spark, line_count, buckets=4).arranged(input_df)
        for line_count in (900_000, 1_100_000)
    )
    assert rows(packed_df) == rows(baseline_df)
    assert (
        get_shuffle_metric(packed_df, "shuffleBytesWritten")
        < get_shuffle_metric(baseline_df, "shuffleBytesWritten") / 2
    )


@pytest.mark.parametrize("count", [0, 25_000])
def test_packed_shuffle_preserves_values_and_keeps_each_group_in_one_partition(
    spark, monkeypatch, count
):
    monkeypatch.setattr(gathering, "_HELD_BYTES", 1)
    input_df = spark.range(0, count, numPartitions=2).selectExpr(
        "CASE WHEN id % 7 = 0 THEN id % 500 WHEN id % 5 > 0 THEN id % 3 END AS day",
        "if(id % 2 = 0, 2024, NULL) AS year",
        # The invalid UTF-8 is synthetic test data.
        "array('', NULL, ' São;\\n', string(X'FF00'))[id % 4] AS text",
        "cast(nullif(id % 11, 0) / -4 AS decimal(18,2)) AS amount",
        "date_add(DATE'0001-01-01', int(id % 13)) AS date",
    )
    packed_df = gathering.rebalance_by(input_df, ["year", "day"], expected_rows=10**9)
    compared_columns = ("day", "year", "hex(text)", "amount", "date")
    assert packed_df.dtypes == input_df.dtypes and rows(
        packed_df, *compared_columns
    ) == rows(input_df, *compared_columns)
    assert len(set(rows(packed_df, "year", "day", "spark_partition_id()"))) == len(
        set(rows(input_df, "year", "day"))
    )


@pytest.mark.parametrize("rows_per_day", [80, 100])
def test_shuffle_overhead_per_additional_day_is_small(spark, rows_per_day):
    def measure_shuffle_bytes(day_count):
        key_exprs = (
            f"pmod(hash(id, {n}), 1000) AS dimension_key_{n}" for n in range(16)
        )
        input_df = spark.range(0, 16_000, numPartitions=1).selectExpr(
            f"id % {day_count} AS day", *key_exprs
        )
        return get_shuffle_metric(
            gathering.rebalance_by(input_df, ["day"], expected_rows=10**9),
            "shuffleBytesWritten",
        )

    day_count = 16_000 // rows_per_day
    assert (
        measure_shuffle_bytes(day_count) - measure_shuffle_bytes(1)
    ) / day_count < 1_500


@pytest.mark.parametrize("count, sent", [(300, 3), (301, 4), (350, 4)])
def test_large_group_is_split_into_batches_without_losing_rows(
    spark, monkeypatch, count, sent
):
    monkeypatch.setattr(gathering, "_MOST_PARCEL_ROWS", 100)
    input_df = spark.range(0, count, numPartitions=1).selectExpr("1 AS day", "id")
    packed_df = gathering.rebalance_by(input_df, ["day"], expected_rows=10**9)
    assert rows(packed_df) == rows(input_df) and get_shuffle_metric(packed_df) == sent
