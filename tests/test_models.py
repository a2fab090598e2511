"""Tests that evaluate the models on held-out data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartlake.models import recommendations
from cartlake.models.delivery import predict_delivery_days, predict_late_delivery
from cartlake.models.demand import forecast_state_demand
from cartlake.models.recommendations import SHRINKAGE, recommend_products
from cartlake.models.segments import buyer_segments
from cartlake.sources.zones import read_table
from tests.support.compare import assert_same_rows, sql_rows
from tests.support.tables import SOURCE_TABLES, write_tables
from tests.support.work import measured

DELIVERIES_SQL = """
SELECT DISTINCT order_id, order_purchase_timestamp < '2022-07-01' AS is_past,
       order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS lead_days,
       order_delivered_customer_date::DATE > coalesce(
           order_estimated_delivery_date::DATE, order_purchase_timestamp::DATE + 30) AS is_late
FROM shop_orders
WHERE order_delivered_customer_date >= order_purchase_timestamp
"""

PURCHASES_SQL = """
SELECT DISTINCT customer_unique_id AS buyer, product_id,
       order_purchase_timestamp < '2022-07-01' AS is_past
FROM order_items JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
WHERE buyer NOT NULL AND product_id NOT NULL AND is_past NOT NULL
"""

PURCHASE_HISTORIES_SQL = """
SELECT list(product_id ORDER BY first_bought, product_id)
FROM (
    SELECT customer_unique_id AS buyer, product_id,
           min((order_purchase_timestamp, order_item_id)) AS first_bought
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
    WHERE buyer NOT NULL AND product_id NOT NULL AND order_purchase_timestamp < '2022-07-01'
    GROUP BY ALL
)
GROUP BY buyer
"""


def area_under_curve(rows):
    """Return the ROC AUC for rows whose last two fields are the label and the score."""
    positive_scores = np.array([row[-1] for row in rows if row[-2]])
    negative_scores = np.array([row[-1] for row in rows if not row[-2]])
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def read_tables(data_dir):
    return {
        t: pq.read_table(Path(data_dir, f"{t}.parquet")).to_pylist()
        for t in SOURCE_TABLES
    }


def load_purchase_split(data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for buyer, product, is_past in sql_rows(PURCHASES_SQL, data_dir):
        (train if is_past else holdout)[buyer].add(product)
    return train, holdout


def test_predicted_days_beat_median_baseline(spark, sample_dir):
    rows = predict_delivery_days(spark, sample_dir).collect()
    median = np.median(
        [
            days
            for _, is_past, days, _ in sql_rows(DELIVERIES_SQL, sample_dir)
            if is_past
        ]
    )
    error = sum(abs(row.lead_days - row.predicted_days) for row in rows)
    assert error <= 0.8 * sum(abs(row.lead_days - median) for row in rows)


@pytest.mark.parametrize(
    ("job", "truth", "highest"),
    [(predict_late_delivery, "is_late", 1), (predict_delivery_days, "lead_days", 3650)],
)
def test_all_holdout_orders_are_scored_without_target_leakage(
    spark, awkward_dir, tmp_path, job, truth, highest
):
    rows = job(spark, awkward_dir).collect()
    holdout_sql = f"SELECT order_id, {truth} FROM ({DELIVERIES_SQL}) WHERE NOT is_past"
    expected = sql_rows(holdout_sql, awkward_dir)
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= row[2] <= highest for row in rows)

    tables = read_tables(awkward_dir)
    outcome_columns = (
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    )
    for order in tables["shop_orders"]:
        if order["order_id"] in dict(expected):
            order.update(
                dict.fromkeys((*outcome_columns, "updated_at"), "2024-01-01"),
                order_status="x",
            )
    rescored_rows = job(spark, write_tables(tmp_path, **tables)).collect()
    assert_same_rows([row[::2] for row in rescored_rows], [row[::2] for row in rows])


def test_prediction_is_constant_without_training_data(spark, awkward_dir):
    rows = predict_late_delivery(spark, awkward_dir, train_until="1900-01-01").collect()
    assert {row.late_probability for row in rows} == {0.5}


def test_forecast_beats_seasonal_naive_baseline(spark, samples):
    data_dir = str(samples / "sf0.1")
    daily_orders = sql_rows(
        """
        SELECT (customer_state, order_purchase_timestamp::DATE), count(DISTINCT order_id)
        FROM shop_orders JOIN shop_customers USING (customer_id) GROUP BY 1
        """,
        data_dir,
    )
    counts = Counter(dict(daily_orders))
    error = naive_error = 0
    for state, day, actual, forecast in forecast_state_demand(
        spark, data_dir
    ).collect():
        assert actual == counts[state, day]
        same_weekday = date(2022, 9, 24) + timedelta((day - date(2022, 9, 24)).days % 7)
        error += abs(actual - forecast)
        naive_error += abs(actual - counts[state, same_weekday])
    assert error < 0.9 * naive_error


def run_forecast(spark, base_dir, orders):
    data_dir = write_tables(
        base_dir,
        shop_orders=[
            {
                "order_id": str(n),
                "customer_id": state,
                "order_purchase_timestamp": purchased_at,
            }
            for n, (state, purchased_at) in enumerate(orders)
        ],
        shop_customers=[
            {"customer_id": s, "customer_state": s} for s in ("SP", "RJ", "AM")
        ],
    )
    return forecast_state_demand(spark, data_dir).collect()


def test_forecast_captures_trend_and_weekly_seasonality_without_leakage(
    spark, tmp_path
):
    origin = datetime(2022, 10, 1)
    saturdays = [
        ("SP", origin - timedelta(weeks=n)) for n in range(1, 27) for _ in range(30 - n)
    ]
    rows = run_forecast(spark, tmp_path, [*saturdays, ("SP", origin), ("AM", origin)])
    assert Counter(row.customer_state for row in rows) == {"SP": 28}
    assert_same_rows(
        [row for row in rows if row.forecast_orders],
        [
            ("SP", date(2022, 10, 1 + 7 * week), int(week == 0), 30.0 + week)
            for week in range(4)
        ],
    )


def test_order_weight_decays_to_one_sixteenth_after_one_year(spark, tmp_path):
    recent = datetime(2022, 9, 30)
    rows = run_forecast(
        spark, tmp_path, [("SP", recent), ("RJ", recent - timedelta(weeks=52))]
    )
    forecast_totals = Counter()
    for row in rows:
        forecast_totals[row.customer_state] += row.forecast_orders
    assert 0 < forecast_totals["RJ"] == pytest.approx(forecast_totals["SP"] / 16)


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample_dir):
    train, holdout = load_purchase_split(sample_dir)
    n_buyers = Counter(product for purchased in train.values() for product in purchased)
    best_sellers = sorted(n_buyers, key=lambda product: (-n_buyers[product], product))
    baseline_hits = sum(
        not holdout[buyer].isdisjoint(
            [p for p in best_sellers if p not in purchased][:5]
        )
        for buyer, purchased in train.items()
    )
    recommended = recommend_products(spark, sample_dir).collect()
    assert len(recommended) == 5 * len(train)
    hits = {buyer for buyer, _, product in recommended if product in holdout[buyer]}
    assert len(hits) > 1.3 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, awkward_dir):
    train, _ = load_purchase_split(awkward_dir)
    buyers = {
        p: {b for b in train if p in train[b]} for p in set().union(*train.values())
    }

    histories = sql_rows(PURCHASE_HISTORIES_SQL, awkward_dir)
    pair_counts = Counter(
        frozenset(pair) for (history,) in histories for pair in pairwise(history)
    )

    def rank_key(product, purchased):
        scores = [
            pair_counts[frozenset((p, product))] / (len(buyers[p]) + SHRINKAGE)
            for p in purchased
        ]
        return -max(scores), -len(buyers[product]), product

    expected = [
        (buyer, rank, product)
        for buyer, purchased in train.items()
        for rank, (*_, product) in zip(
            range(1, 6),
            sorted(
                rank_key(product, purchased) for product in buyers.keys() - purchased
            ),
        )
    ]
    assert_same_rows(recommend_products(spark, awkward_dir), expected)


def test_recommendation_parallelism_scales_with_buyer_count(spark, monkeypatch):
    columns = [
        "id DIV 4 AS buyer",
        "pmod(hash(id), 12) * 4 + id % 4 AS product",
        "id first_bought",
    ]
    purchases_df = spark.range(8000).selectExpr(*columns)
    expected = recommendations.recommend(purchases_df, 5).collect()

    monkeypatch.setattr(recommendations, "PAGES_PER_TASK", 500)
    monkeypatch.setattr(recommendations, "READERS_PER_LANE", 100)
    monkeypatch.setattr(recommendations, "OWNED_PER_SHARE", 2)
    with measured(spark) as metrics:
        assert_same_rows(recommendations.recommend(purchases_df, 5), expected)
    assert metrics.most_in_a_task <= 2 * len(expected) == 20_000


def test_segments_are_compact_and_deterministic(spark, sample_dir, lake, configure):
    rows = buyer_segments(spark, sample_dir, lake.root).collect()
    log_features = np.log1p([row[1:4] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = np.array([row.segment for row in rows]) - 1
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert read_table(spark, lake.delivery("buyer_segment_centres")).count() == 5

    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(buyer_segments(spark, sample_dir), rows)


def test_identical_buyers_share_one_segment(spark, tmp_path):
    keys = [str(n) for n in range(7)]
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            {"order_id": k, "customer_id": k, "order_purchase_timestamp": "2022-01-01"}
            for k in keys
        ],
        shop_customers=[{"customer_id": k, "customer_unique_id": k} for k in keys],
        order_items=[
            {"order_id": k, "order_item_id": n, "price": price}
            for k in keys
            for n, price in enumerate(["0.10", "-5", None])
        ],
    )
    assert_same_rows(buyer_segments(spark, data_dir), [(k, 0, 1, 0.1, 1) for k in keys])
