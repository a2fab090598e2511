"""Test jobs on small inputs, with expected results calculated by hand from their requirements."""

import math
from datetime import date, datetime, timedelta

import pytest

from cartlake.functions.delivery import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    PURCHASED_AT,
)
from cartlake.jobs import JOBS
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def items(columns: str, *values: tuple) -> list[dict]:
    return [
        row | {"order_item_id": n}
        for n, row in enumerate(rows(columns, *values), start=1)
    ]


def at(day: int, hour: int = 0) -> datetime:
    """Return the timestamp for the given day and hour, where day 1 is 2022-01-01."""
    return datetime(2022, 1, 1, hour) + timedelta(day - 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, *args, **tables):
        return JOBS[job_name](spark, write_tables(tmp_path, **tables), *args)

    return run_job


def test_order_status_history(run):
    history_df = run(
        "order_status_history",
        shop_orders=rows("order_id order_status updated_at", ("o", "created", at(1))),
        order_updates=rows(
            "update_id change_type order_id order_status updated_at",
            (1, "upsert", "o", "created", at(2)),
            (3, "upsert", "o", "shipped", at(3)),
            (2, "upsert", "o", "approved", at(3)),
            (4, "delete", "o", None, at(4)),
        ),
    )
    assert_same_rows(
        history_df,
        [
            ("o", 1, "created", at(1), at(3), False),
            ("o", 2, "shipped", at(3), at(4), False),
            ("o", 3, "deleted", at(4), None, True),
        ],
    )


def test_daily_status_counts_include_history_before_change_feed(run):
    orders = rows(
        f"order_id order_status {PURCHASED_AT} {APPROVED_AT} {SHIPPED_AT} {DELIVERED_AT} updated_at",
        ("done", "delivered", at(1), at(1, 5), at(2), at(4), at(4)),
        ("under way", "shipped", at(1), None, at(3), None, at(3)),
    )
    expected = [
        ("created", 1, 2, 1, 1),
        ("created", 3, 0, 1, 0),
        ("approved", 1, 1, 0, 1),
        ("approved", 2, 0, 1, 0),
        ("shipped", 2, 1, 0, 1),
        ("shipped", 3, 1, 0, 2),
        ("shipped", 4, 0, 1, 1),
        ("delivered", 4, 1, 0, 1),
    ]
    counts = run("daily_status_counts", shop_orders=orders).collect()
    assert_same_rows(
        [(status, day.day, *rest) for status, day, *rest in counts], expected
    )


def test_late_arrival_report(run):
    updates = rows(
        "update_id order_id updated_at landed_at",
        (1, "o", at(1, 1), at(1, 13)),
        (2, "o", at(1, 2), at(1, 3)),
        (3, "other", at(1, 5), at(1, 7)),
    )
    assert_same_rows(
        run("late_arrival_report", order_updates=updates * 2),
        [(at(1).date(), 3, 2, 1, 1, 12, 5)],
    )


def test_landing_freshness_reports_outage_of_all_sources(run):
    landing_files = rows(
        "file_id dataset landed_at content", (1, "orders", at(1, 7), "é,b")
    )
    report_df = run("landing_freshness", at(2, 1), landing_files=landing_files)
    assert_same_rows(
        report_df.filter("dataset = 'orders'").drop("dataset"),
        [(at(1, 6), 1, 4, 0), (at(1, 12), 0, 0, 1), (at(1, 18), 0, 0, 2)],
    )
    assert_same_rows(
        report_df.filter("dataset = 'customers'").select("silent_slices"),
        [[1], [2], [3]],
    )


def test_zip_dimension(run):
    points = rows(
        " ".join(
            f"geolocation_{name}"
            for name in ("zip_code_prefix", "lat", "lng", "city", "state")
        ),
        ("01001", -20.0, -40.0, "São  Paulo", "SP"),
        ("01001", -22.0, -44.0, "osasco", "RJ"),
        ("01001", -44.0, -22.0, "SAO PAULO", None),
        ("02002", 0.0, 0.0, " ", None),
        (None, -20.0, -40.0, "x", "SP"),
    )
    assert_same_rows(
        run("zip_dimension", geo_points=points),
        [
            ("01001", 3, 2, -21, -42, "sao paulo", "RJ"),
            ("02002", 1, 0, None, None, None, None),
        ],
    )


def test_product_dimension(run):
    products = rows(
        "product_id product_category_name product_weight_g product_length_cm",
        ("a", "casa", 100, 2),
        ("b", "casa", 201, 0),
        ("c", "casa", 0, None),
        ("d", "mesa", 900, 1),
        ("e", None, None, 1),
    )
    dimension_df = run(
        "product_dimension",
        products=[
            row | {"product_height_cm": 3, "product_width_cm": 5} for row in products
        ],
        category_names=rows(
            "product_category_name product_category_name_english", ("casa", "home")
        ),
    )
    assert_same_rows(
        dimension_df,
        [
            ("a", "home", 100, "own", 30),
            ("b", "home", 201, "own", None),
            ("c", "home", 150.5, "category", None),
            ("d", "mesa", 900, "own", 15),
            ("e", "unknown", 201, "overall", 15),
        ],
    )


def test_order_facts(run):
    facts_df = run(
        "order_facts",
        shop_orders=rows(
            "order_id customer_id", ("o", "c"), ("o", "c"), ("bare", None)
        ),
        shop_customers=rows(
            "customer_id customer_unique_id customer_state", ("c", "b", "SP")
        ),
        order_items=items(
            "order_id price freight_value", ("o", 10, 1), ("o", 20, None)
        ),
        order_payments=rows(
            "order_id payment_sequential payment_type payment_value",
            ("o", 1, "voucher", 1),
            ("o", 2, "bank_slip", 15),
            ("o", 3, "credit_card", 15),
        ),
        order_reviews=rows(
            "review_id order_id review_score", *zip("xyz", "ooo", (2, 5, 9))
        ),
    )
    assert_same_rows(
        facts_df,
        [
            ("o", "b", "SP", 2, 31, 3, 31, "bank_slip", 2, 3.5),
            ("bare", None, None, 0, 0, 0, 0, None, 0, None),
        ],
    )


def test_buyer_rfm(run):
    scores_df = run(
        "buyer_rfm",
        shop_orders=rows(
            f"order_id customer_id {PURCHASED_AT}",
            *zip("1234", "aabc", map(at, (1, 10, 7, 7))),
        ),
        shop_customers=rows("customer_id customer_unique_id", *zip("abc", "abc")),
        order_items=items("order_id price", ("1", 5), ("2", 5), ("3", 30)),
    )
    assert_same_rows(
        scores_df,
        [("a", 0, 2, 10, 4, 4, 2), ("b", 3, 1, 30, 1, 1, 4), ("c", 3, 1, 0, 1, 1, 1)],
    )


def test_order_funnel(run):
    orders = rows(
        f"order_id {PURCHASED_AT} {APPROVED_AT} {SHIPPED_AT} {DELIVERED_AT}",
        ("through", at(1), at(1, 2), at(2, 2), at(4, 2)),
        ("handed over too early", at(1), at(1, 5), at(1, 4), at(3)),
        ("never approved", at(1), None, at(2), at(3)),
    )
    assert_same_rows(
        run("order_funnel", shop_orders=orders).drop("purchase_month"),
        [
            ("approval", 3, 2, 2 / 3, 3.5),
            ("handover", 2, 1, 0.5, 24),
            ("delivery", 1, 1, 1, 48),
        ],
    )


def test_freight_by_distance(run):
    bands_df = run(
        "freight_by_distance",
        geo_points=rows(
            "geolocation_zip_code_prefix geolocation_lat geolocation_lng",
            ("south", -20.0, -40.0),
            ("south", -22.0, -40.0),
            ("north", -18.0, -40.0),
        ),
        sellers=rows("seller_id seller_zip_code_prefix", ("s", "south")),
        shop_customers=rows("customer_id customer_zip_code_prefix", ("c", "north")),
        shop_orders=rows(
            f"order_id customer_id {PURCHASED_AT} {DELIVERED_AT}",
            ("o", "c", at(1, 23), at(5)),
        ),
        order_items=items(
            "order_id seller_id freight_value",
            ("o", "s", 8),
            ("o", "s", None),
            ("?", "s", 3),
        ),
    )
    three_degrees_km = 6371 * math.radians(3)
    assert_same_rows(
        bands_df, [(250, 2, three_degrees_km, 8, 4), (None, 1, None, 3, None)]
    )


def test_freight_outliers(run):
    # Q1 and Q3 are the 6th and 16th of these 21 charges, so the upper IQR fence is 16 + 3 * 10.
    charges = [*range(1, 20), 46, 46.01]
    outliers_df = run(
        "freight_outliers",
        order_items=items(
            "order_id product_id freight_value", *(("o", "p", c) for c in charges)
        ),
        shop_orders=rows("order_id customer_id", ("o", "c")),
        shop_customers=rows("customer_id customer_state", ("c", "SP")),
        products=rows("product_id product_weight_g", ("p", 1001)),
    )
    assert_same_rows(outliers_df, [("o", 21, "SP", 2, 46.01, 46, 21)])


def test_daily_order_anomalies(run):
    # Two orders every other day give a mean and standard deviation of 1. Day 29 spikes to five.
    days = [*range(1, 29, 2), *range(1, 29, 2), *[29] * 5]
    scores_df = run(
        "daily_order_anomalies",
        shop_orders=rows(
            f"order_id customer_id {PURCHASED_AT}",
            *((str(n), "c", at(d)) for n, d in enumerate(days)),
        ),
        shop_customers=rows("customer_id customer_state", ("c", "SP")),
    )
    stats_by_date = {row.order_date: row[2:] for row in scores_df.collect()}
    assert len(stats_by_date) == 702
    assert stats_by_date[date(2022, 1, 1)] == (2, 0, 0, None)
    assert stats_by_date[date(2022, 1, 29)] == (5, 1, 1, 4)


def test_stream_seller_sales(run):
    item_rows = items(
        "order_id seller_id product_id price landed_at",
        ("o", "a", "p", 10, at(3)),
        ("o", "a", "p", None, at(9, 23)),
        ("o", "a", "unknown", 5, at(10)),
        ("o", None, "p", 1, at(10)),
    )
    weekly_sales_df = run(
        "stream_seller_sales",
        order_items=item_rows * 2,
        sellers=rows("seller_id seller_state", ("a", "SP")),
        products=rows("product_id product_weight_g", ("p", 300)),
    )
    assert_same_rows(
        [
            (seller_id, week.day, *rest)
            for seller_id, week, *rest in weekly_sales_df.collect()
        ],
        [
            ("a", 3, "SP", 2, 10, 600),
            ("a", 10, "SP", 1, 5, 0),
            (None, 10, None, 1, 1, 300),
        ],
    )
