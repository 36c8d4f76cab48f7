"""Tests for how many times a large dimension build scans its source feed."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators import versions
from starmart.plans.warehouse.build import WarehouseBuilder
from tests.support import lines


def test_large_feed_is_scanned_once_for_comparison_and_not_rescanned_on_restart(
    spark, store, feeds, monkeypatch
):
    monkeypatch.setattr(versions, "_FEWEST_STORED_ROWS", 0, raising=False)
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(value):
        rows_read.add(1)
        return value

    products_df = feeds(
        produtos=["1;Sacola;;;2", "1;Sacola;;;2", "2;Pá;;;3", "2;Pá;;;4", "3;Balde;;;"]
    )["produtos"]
    input_feeds = {
        "produtos": products_df.withColumn(
            "preco_unitario", count_reads("preco_unitario")
        )
    }
    for max_rows_read in (10, 0):
        rows_read.value, draft = 0, store.draft(run_id="nightly")
        WarehouseBuilder(input_feeds, draft).products()
        assert lines(draft["dim_produto"], "id_produto") == ["1", "3"]
        assert lines(draft["quarantine_dim_produto"], "id_produto") == ["2", "2"]
        assert rows_read.value <= max_rows_read
