"""Tests for the queries on the smallest sample dataset with edge-case rows added.

An exact query must match its reference SQL. For the others, only the part expressible in SQL is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from starmart.catalog import all_queries
from starmart.definitions import list_statement_names
from tests.awkward import write_edge_case_copy

QUERIES = all_queries()
EXACT_MATCH_QUERIES = [name for name in QUERIES if name in list_statement_names()]
SURROGATE_KEYS = {
    "dim_city": "sk_cidade",
    "dim_carrier": "sk_transporte",
    "dim_product": "sk_produto",
    "dim_store": "sk_loja",
    "dim_seller": "sk_vendedor",
    "dim_customer": "sk_cliente",
}
# Maps each query to its reference statement and the SQL that makes the expected and actual results comparable.
PARTIAL_MATCH_QUERIES = {
    "balanced_freight": (
        "charged_freight",
        "SELECT id_pedido, charged FROM stated",
        "SELECT id_pedido, sum(freight) FROM result GROUP BY 1",
    ),
    "approx_dominant_keys": (
        "typed_orders",
        "SELECT mode(id_vendedor) FROM stated",
        "SELECT max_by(id, estimated_rows) FROM result WHERE coluna = 'id_vendedor'",
    ),
    "carrier_name_grouping": (
        "enlarged_deliveries",
        "SELECT transportadora, count(*) FROM stated WHERE transportadora IS NOT NULL GROUP BY 1",
        "SELECT transportadora, deliveries FROM result WHERE nome_transportadora <> ''",
    ),
    "suspicious_line_scores": (
        "typed_order_lines",
        "SELECT id_pedido, id_produto, quantidade FROM stated",
        "SELECT id_pedido, id_produto, quantidade FROM result WHERE isfinite(score)",
    ),
    "keyed_line_scores": (
        "typed_order_lines",
        "SELECT DISTINCT id_digitacao FROM itens_digitados",
        "SELECT id_digitacao FROM result WHERE isfinite(score) OR signal = 'id'",
    ),
    "lead_time_model": (
        "timed_deliveries",
        "SELECT id_entrega, id_pedido, days FROM stated WHERE days >= 0 AND data_pedido >= '2024-07-01'",
        "SELECT id_entrega, id_pedido, actual_days FROM result WHERE isfinite(predicted_days) AND predicted_days >= 0",
    ),
    "customer_segments": (
        "customer_rfm",
        "SELECT id_cliente, recency_days, frequency, monetary FROM stated",
        "SELECT * EXCLUDE (segment) FROM result WHERE segment BETWEEN 0 AND 4",
    ),
    "category_demand_forecast": (
        "category_daily_trend",
        "SELECT DISTINCT category, 92 FROM stated WHERE data_pedido < '2024-10-01'",
        "SELECT category, count(*) FROM result WHERE isfinite(forecast_units) AND forecast_units >= 0 GROUP BY 1",
    ),
    "product_category_fill": (
        "dim_product",
        "SELECT id_produto, nullif(upper(categoria), '') FROM stated",
        "SELECT id_produto, known_category FROM result WHERE predicted_category <> '' AND confidence BETWEEN 0 AND 1",
    ),
}


@pytest.fixture(scope="module")
def folder(test_data: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    target_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_copy(test_data / "sf0.001", target_dir)
    return target_dir


@pytest.fixture(scope="module")
def results(
    spark, folder: Path, request: pytest.FixtureRequest
) -> Iterator[dict[str, Future]]:
    """Yield a future per selected query. Planning dominates runtime at this scale, so queries run concurrently."""
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(
            lambda query: query(spark, str(folder)).toArrow(), QUERIES[name]
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SURROGATE_KEYS)
def test_surrogate_keys_are_contiguous_from_one(name, results):
    keys = results[name].result()[SURROGATE_KEYS[name]].to_pylist()
    assert sorted(keys) == list(range(1, len(keys) + 1))


@pytest.mark.parametrize("name", ["dim_carrier"])
def test_unknown_carrier_has_first_surrogate_key(name, results):
    assert {"sk_transporte": 1, "nome_transportadora": "NÃO INFORMADO"} in results[
        name
    ].result().to_pylist()
