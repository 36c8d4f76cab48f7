"""Tests for the physical plan properties that let jobs scale to large, skewed inputs."""

from __future__ import annotations

import re

import pytest

from starmart.operators.joins import left_join_many, lookup
from starmart.plans.presentation.star import derive_star
from starmart.plans.warehouse.build import WarehouseBuilder
from starmart.plans.warehouse.fact import build_keyed_sales
from starmart.plans.warehouse.sales import build_sales_lines
from starmart.reports import queries as reports
from starmart.sources.raw import open_folder
from tests.support import get_final_plan, rows, settings

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
SKEWED_KEY_SQL = "if(id % 3 = 0, 0, id)"


@pytest.fixture
def numbers(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield spark.range(0, 60_000, numPartitions=6)


def get_skew_join_flags(df) -> list[bool]:
    """Return, for each sort-merge join in the executed plan, whether AQE split a skewed partition."""
    return [
        bool(skew)
        for skew in re.findall(r"SortMergeJoin(\(skew=true\))?", get_final_plan(df))
    ]


def test_lookup_against_aggregate_splits_skewed_key_unlike_plain_join(numbers):
    skewed = numbers.selectExpr(f"{SKEWED_KEY_SQL} AS k", "xxhash64(id) AS payload")
    counts = skewed.groupBy("k").count()
    assert get_skew_join_flags(
        skewed.join(counts, "k").selectExpr("max(payload + count)")
    ) == [False]
    assert get_skew_join_flags(
        lookup(skewed, counts, "k").selectExpr("max(payload + count)")
    ) == [True]


def test_left_join_many_splits_skewed_key_on_right_side(numbers):
    right = numbers.selectExpr(f"{SKEWED_KEY_SQL} AS k", "xxhash64(id) AS payload")
    assert any(
        get_skew_join_flags(
            left_join_many(numbers.selectExpr("id AS k"), right, "k").selectExpr(
                "max(payload)"
            )
        )
    )


def test_order_headers_are_read_and_shuffled_once(spark, test_data):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            build_sales_lines(open_folder(spark, str(test_data / "sf0.001")))
        )
    assert len(re.findall(r"FileScan parquet \[[^]]*data_pedido", plan)) == 1


@pytest.fixture
def order_lines(numbers):
    return numbers.selectExpr(
        f"string({SKEWED_KEY_SQL}) AS id_pedido",
        "string(xxhash64(id)) AS id_produto",
        "'1' AS quantidade",
        "string(id) AS preco_unitario",
        "'0' AS desconto",
    )


def test_skewed_order_is_split_in_both_order_line_joins(order_lines, feeds):
    inputs = feeds(pedidos=["0;1;1;1/1/2024;"], entregas=["1;0;2/1/2024;X;200"])
    result = build_sales_lines({**inputs, "itens_pedidos": order_lines})
    assert sum(get_skew_join_flags(result)) == 2
    assert rows(result, "count(*)", "sum(valor_frete)") == [(20_000, 200)]


def test_both_fact_tables_split_skewed_product_and_order_keys(
    order_lines, feeds, store
):
    base_inputs = feeds(
        clientes=["1;Ana;;;"], produtos=["0;Sacola;;;"], pedidos=["0;1;;1/1/2024;"]
    )
    inputs = {
        **base_inputs,
        "itens_pedidos": order_lines.withColumn("id_produto", order_lines.id_pedido),
    }
    dimensions = store.draft()
    WarehouseBuilder(inputs, dimensions).dimensions()
    for fact, expected_skew_joins in (
        (build_keyed_sales(inputs, dimensions), 3),
        (derive_star(inputs)["FATO_VENDA"], 2),
    ):
        assert (
            sum(get_skew_join_flags(fact)) == expected_skew_joins
            and fact.count() == 20_000
        )


@pytest.fixture(scope="module")
def report_plan(spark, test_data) -> str:
    with settings(
        spark,
        {
            "spark.sql.debug.maxToStringFields": "500",
            "spark.sql.maxMetadataStringLength": "5000",
        },
    ):
        return get_final_plan(
            reports.category_daily_trend(spark, str(test_data / "sf0.001"))
        )


def test_report_prunes_unused_columns(report_plan):
    read_schemas = re.findall(r"ReadSchema: (\S+)", report_plan)
    assert sum("quantidade" in schema for schema in read_schemas) == 1
    assert not any(
        re.search("custo_frete|transportadora|valor_total|id_vendedor", schema)
        for schema in read_schemas
    )


def test_report_parses_values_once_and_avoids_python_udfs_and_cross_joins(report_plan):
    assert (
        report_plan.count("RLIKE(quantidade")
        == report_plan.count("RLIKE(desconto")
        == 1
    )
    assert not re.search("Python|Cartesian|NestedLoop", report_plan)
