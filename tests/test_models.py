"""Tests for model accuracy on held-out sample data and for behavior on sparse or degenerate synthetic data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from starmart.models import demand, lead_time, queries, repurchase, segments
from starmart.models.anomalies import score_manual_lines, score_lines
from starmart.models.categories import predict_categories
from starmart.models.recommendations import recommend
from starmart.plans.warehouse.star import DerivedStar
from tests.support import lines, rows, create_duckdb_database

PRODUCT_SCHEMA = (
    "id_produto bigint, nome_produto string, categoria string, marca string"
)


@pytest.fixture(scope="module")
def folder(test_data):
    return test_data / "sf0.01"


@pytest.fixture(scope="module")
def exact(folder):
    return create_duckdb_database(
        folder, "dedupe_orders", "timed_deliveries", "basket_members"
    )


def test_lead_time_model_beats_median_baseline(spark, folder, exact):
    cursor = exact.execute(
        "SELECT id_pedido, days, data_pedido < '2024-07-01' FROM timed_deliveries WHERE days >= 0"
    )
    examples = cursor.fetchall()
    result = queries.lead_time_model(spark, str(folder)).toPandas()
    assert sorted(zip(result.id_pedido, result.actual_days)) == sorted(
        row[:2] for row in examples if not row[2]
    )
    baseline_error = (
        (
            result.actual_days
            - np.median([days for _, days, is_train in examples if is_train])
        )
        .abs()
        .median()
    )
    assert (
        result.actual_days - result.predicted_days
    ).abs().median() <= 0.6 * baseline_error


def test_lead_time_model_handles_empty_training_set(feeds, tmp_path):
    inputs = feeds(pedidos=["1;;;1/8/2024;"], entregas=[";1;3/8/2024;;"])
    deliveries = lead_time.build_examples(inputs, DerivedStar(inputs))
    lead_time.fit(deliveries.where("false"), str(tmp_path / "model"))
    assert (
        0
        <= lead_time.predict(deliveries, str(tmp_path / "model")).first().predicted_days
        <= 14
    )


def test_lead_time_model_learns_slow_carrier_and_ignores_date_outlier(feeds, tmp_path):
    lead_days = {"101 Veloz": 3, "Barco Lento": 120, "Outro": 10}
    orders = [
        (n, date(2024, 1, 1) + timedelta(n), list(lead_days)[n % 3]) for n in range(150)
    ]
    inputs = feeds(
        pedidos=[f"{n};;;{day:%d/%m/%Y};" for n, day, _ in orders],
        entregas=[
            f";{n};{day + timedelta(lead_days[carrier] if n else 36_500):%d/%m/%Y};{carrier};"
            for n, day, carrier in orders
        ],
    )
    deliveries = lead_time.build_examples(inputs, DerivedStar(inputs))
    lead_time.fit(deliveries, str(tmp_path / "model"))
    predicted = dict(
        rows(
            lead_time.predict(deliveries, str(tmp_path / "model")),
            "id_pedido",
            "predicted_days",
        )
    )
    assert predicted == pytest.approx(
        {n: lead_days[carrier] for n, _, carrier in orders}, abs=1
    )


def test_repurchase_model_meets_auc_and_calibration_thresholds(spark, folder, exact):
    expected = exact.execute(
        """SELECT id_cliente, count(*) FILTER (data_pedido < '2024-07-01') AS earlier,
                  bool_or(data_pedido BETWEEN '2024-07-01' AND '2024-12-31')
           FROM dedupe_orders WHERE id_cliente IS NOT NULL GROUP BY 1 HAVING earlier > 0 ORDER BY 1"""
    ).fetchall()
    result = queries.repurchase_model(spark, str(folder)).toPandas()
    assert (
        sorted(zip(result.id_cliente, result.earlier_orders, result.bought_again))
        == expected
    )
    num_positives = result.bought_again.sum()
    u_statistic = (
        result.probability.rank()[result.bought_again].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert u_statistic / (num_positives * (len(result) - num_positives)) >= 0.78
    assert abs(result.probability.mean() - result.bought_again.mean()) <= 0.1


def test_repurchase_model_does_not_leak_future_orders(table, tmp_path):
    past_orders = [(n % 7, date(2023, 1, 1) + timedelta(n * 11)) for n in range(40)]
    probabilities = []
    for name, future_orders in (
        ("without", []),
        ("with", [(1, queries.CUTOFF), (9, date(2024, 8, 1))]),
    ):
        orders = table(
            "id_cliente bigint, data_pedido date", past_orders + future_orders
        )
        repurchase.fit(orders, queries.CUTOFF, str(tmp_path / name))
        scored = repurchase.predict(
            repurchase.build_customer_features(orders, queries.CUTOFF),
            str(tmp_path / name),
        )
        probabilities.append(dict(rows(scored, "id_cliente", "probability")))
    assert probabilities[0] == pytest.approx(probabilities[1])


def test_segments_are_compact_and_non_empty(spark, folder):
    result = queries.customer_segments(spark, str(folder)).toPandas()
    features = np.log1p(
        result[["recency_days", "frequency", "monetary"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.97
    assert (
        distances[np.arange(len(result)), result.segment].sum()
        <= 0.33 * (features.to_numpy() ** 2).sum()
    )


def test_identical_customers_share_a_segment(table, tmp_path):
    rfm_df = table(
        "id_cliente int, recency_days int, frequency int, monetary int",
        [(1, 3, 1, -5), (2, 3, 1, 0)],
    )
    segments.fit(rfm_df, str(tmp_path / "model"))
    assert lines(segments.assign(rfm_df, str(tmp_path / "model")), "segment") == [
        "0",
        "0",
    ]


def test_recommendations_beat_popularity_baseline(spark, folder, exact):
    products_by_split = {True: defaultdict(set), False: defaultdict(set)}
    purchases = exact.execute(
        """SELECT data_pedido < '2024-07-01', id_cliente, id_produto FROM basket_members JOIN dedupe_orders
           USING (id_pedido) WHERE data_pedido IS NOT NULL AND id_cliente IS NOT NULL"""
    )
    for is_train, customer, product in purchases.fetchall():
        products_by_split[is_train][customer].add(product)
    train = products_by_split[True]
    holdout = products_by_split[False]
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = defaultdict(list)
    for customer, *recommendation in rows(
        queries.product_recommendations(spark, str(folder))
    ):
        recommendations[customer].append(recommendation)
    assert recommendations.keys() == train.keys()
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        ranks, products, scores = zip(*recommendations[customer])
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products) - purchased) == 10 and all(
            product in buyer_counts for product in products
        )
        hits += len(holdout[customer].intersection(products))
        baseline_hits += len(
            holdout[customer].intersection(
                islice((p for p in popular if p not in purchased), 10)
            )
        )
    assert hits >= 1.2 * baseline_hits


def test_recommender_learns_preferences_in_large_catalog(table):
    """Each synthetic customer buys mostly from one of eight groups of 15,000 products."""
    rng = np.random.default_rng(1)
    customers = np.repeat(np.arange(30_000), 12)

    def sample_purchases():
        groups = np.where(
            rng.random(len(customers)) < 0.8,
            customers % 8,
            rng.integers(0, 8, len(customers)),
        )
        return set(
            zip(
                customers.tolist(),
                (
                    groups + 8 * (15_000 ** rng.random(len(customers))).astype(int)
                ).tolist(),
            )
        )

    train = sample_purchases() | {
        (product % 30_000, product) for product in range(120_000)
    }
    holdout = sample_purchases()
    popular = [
        product
        for product, _ in Counter(product for _, product in train).most_common(30)
    ]
    candidates = (
        ((customer, p) for p in popular if (customer, p) not in train)
        for customer in range(30_000)
    )
    baseline_hits = sum(
        pair in holdout for pairs in candidates for pair in islice(pairs, 10)
    )
    recommendations = recommend(
        table("id_cliente bigint, id_produto bigint", train)
    ).toArrow()
    hits = holdout.intersection(
        zip(
            recommendations["id_cliente"].to_pylist(),
            recommendations["id_produto"].to_pylist(),
        )
    )
    assert len(hits) >= 1.5 * baseline_hits


def test_recommends_remaining_products_when_most_are_already_purchased(table):
    purchases = [(1, product) for product in range(5000)] + [
        (2, product) for product in range(4998)
    ]
    recommendations = recommend(
        table("id_cliente bigint, id_produto bigint", purchases)
    )
    assert lines(recommendations, "id_cliente", "place", "id_produto") == [
        "2;1;4998",
        "2;2;4999",
    ]


def test_forecast_learns_annual_holiday_and_ignores_future_data(table):
    days = [date(2022, 12, 20) + timedelta(n) for n in range(740)]
    sales = [
        ("A", day, 1000 if day < date(2024, 12, 24) else 9999)
        for day in days
        if (day.month, day.day) != (12, 25)
    ]
    daily_sales = table(
        "category string, data_pedido date, units bigint",
        [*sales, ("B", date(2024, 5, 5), -4)],
    )
    forecast = rows(
        demand.forecast(daily_sales, date(2024, 12, 24), 2),
        "category",
        "data",
        "forecast_units",
    )
    assert [units for *_, units in forecast] == pytest.approx([1000, 0, 0, 0], abs=60)


def forecast_next_week(table, days_of_history, units_for_day):
    """Return the forecast units for the seven days starting on a fixed Monday."""
    monday = date(2024, 9, 30)
    days = (monday - timedelta(n + 1) for n in range(days_of_history))
    sales = [("A", day, units_for_day(day)) for day in days if units_for_day(day)]
    daily_sales = table("category string, data_pedido date, units bigint", sales)
    return [
        units
        for _, units in rows(
            demand.forecast(daily_sales, monday, 7), "data", "forecast_units"
        )
    ]


def test_forecast_learns_weekend_closures(table):
    assert forecast_next_week(
        table, 999, lambda day: 1000 * (day.weekday() < 5)
    ) == pytest.approx([1000] * 5 + [0] * 2, abs=15)


@pytest.mark.parametrize("days_of_history", [10, 299, 301, 400])
def test_days_before_first_sale_are_not_treated_as_holidays(table, days_of_history):
    assert forecast_next_week(table, days_of_history, lambda day: 359) == pytest.approx(
        [359] * 7, rel=0.01
    )


def test_forecast_is_robust_to_quantity_outlier(table):
    sales = [
        ("A", date(2022, 10, 1) + timedelta(n), 2**31 - 1 if n == 100 else 50)
        for n in range(731)
    ]
    daily_sales = table("category string, data_pedido date, units bigint", sales)
    forecast = rows(
        demand.forecast(daily_sales, date(2024, 10, 1), 7), "forecast_units"
    )
    assert [units for (units,) in forecast] == pytest.approx([50] * 7, rel=0.2)


def test_categories_are_predicted_from_other_products(spark, folder):
    result = queries.product_category_fill(spark, str(folder)).toPandas()
    labeled = result.dropna(subset="known_category")
    assert (
        result.predicted_category.isin(labeled.known_category).all()
        and result.confidence.between(0, 1).all()
    )
    assert (labeled.predicted_category == labeled.known_category).mean() >= 0.85


@pytest.mark.parametrize(
    ("products", "expected"),
    [
        ([(1, "Panela", "cozinha", None), (2, "", "", None)], ["1;", "2;COZINHA"]),
        ([(1, "Vaso", "A", "M"), (2, "vaso", "B", "M")], ["1;B", "2;A"]),
    ],
)
def test_category_prediction_excludes_own_label(table, products, expected):
    assert (
        lines(
            predict_categories(table(PRODUCT_SCHEMA, products)),
            "id_produto",
            "predicted_category",
        )
        == expected
    )


def test_injected_anomalies_get_highest_scores(feeds):
    normal_lines = [f"{n};1;{1 + n % 3};{20 + n % 2};0,0{n % 6}" for n in range(10, 50)]
    injected_lines = [
        "1;1;1;2000;0",
        "2;1;500;20;0",
        "3;1;1;20;5",
        "4;2;1;0,99;0",
        "5;3;;x;",
    ]
    inputs = feeds(
        itens_pedidos=normal_lines + injected_lines, produtos=["2;Raro;;;99,00"]
    )
    scored = score_lines(inputs, DerivedStar(inputs))
    assert scored.where("score >= 0").count() == len(normal_lines + injected_lines)
    assert lines(
        scored.where("score > 3"), "id_pedido", "signal", "expected_price"
    ) == [
        "1;price;20.00",
        "2;quantity;20.00",
        "3;discount;20.00",
        "4;price;99.00",
    ]


def test_anomaly_score_decreases_gradually_as_product_history_grows(feeds):
    inputs = feeds(
        itens_pedidos=[
            f"1;{count};100;5;" for count in range(1, 11) for _ in range(count)
        ]
    )
    scores = dict(rows(score_lines(inputs, DerivedStar(inputs)), "id_produto", "score"))
    assert list(scores.values()) == sorted(scores.values(), reverse=True)
    assert scores[1] > 9 and scores[7] < 3 and scores[7] - scores[8] < 1


def test_manual_lines_are_scored_against_existing_order_lines(feeds):
    manual_lines = [
        "1;2;20;0,05",
        "1;2;200;0,05",
        "1;222;20;",
        "1;2;20;0,95",
        "x;2;20;",
    ]
    manual_rows = [
        (n, "7", *(field or None for field in line.split(";")))
        for n, line in enumerate(manual_lines)
    ]
    inputs = feeds(
        itens_pedidos=["1;1;2;20;0,05"] * 30, itens_digitados=manual_rows * 2
    )
    flagged = lines(
        score_manual_lines(inputs, DerivedStar(inputs)),
        "id_digitacao",
        "if(score < 5, NULL, signal)",
    )
    assert flagged == ["0;", "1;price", "2;quantity", "3;discount", "4;id"]


def test_two_outliers_in_six_lines_do_not_mask_each_other(feeds):
    inputs = feeds(
        itens_pedidos=["1;1;1;10;"] * 4 + ["2;1;1;1000;"] * 2, produtos=["1;Copo;;;10"]
    )
    assert lines(
        score_lines(inputs, DerivedStar(inputs)).where("score > 5"), "id_pedido"
    ) == ["2", "2"]


def test_manual_line_score_is_independent_of_other_manual_lines(feeds):
    scores = set()
    for count in (1, 2, 5):
        manual_rows = [(n, "7", "1", "1", "1000", None) for n in range(count)] + [
            (9, "7", "2", "1", "1000", None)
        ]
        inputs = feeds(
            itens_pedidos=["1;1;1;10;"] * 4,
            itens_digitados=manual_rows,
            produtos=["1;Copo;;;10", "2;Novo;;;10"],
        )
        scores |= {
            round(score, 6)
            for score, in rows(score_manual_lines(inputs, DerivedStar(inputs)), "score")
        }
    assert len(scores) == 1 and min(scores) > 5
