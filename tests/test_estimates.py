"""Test that sketches and samples match exact results within their stated error bounds."""

import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import add_months, col, lit

from cartlake.functions.delivery import PURCHASED_AT
from cartlake.functions.times import timestamp_literal
from cartlake.reports import estimates
from cartlake.sources.zones import read_table
from tests.support.compare import sql_rows
from tests.support.tables import write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_buyer_estimates_are_within_five_percent(spark, data_dir):
    exact = sql_rows(
        """
        SELECT customer_state, year(order_purchase_timestamp) AS y,
               count(DISTINCT order_id), count(DISTINCT customer_unique_id)
        FROM shop_orders JOIN shop_customers USING (customer_id)
        WHERE y NOT NULL AND customer_state NOT NULL AND customer_unique_id NOT NULL
        GROUP BY ROLLUP (customer_state, y)
        """,
        data_dir,
    )
    rows = estimates.approx_distinct_buyers(spark, data_dir).collect()
    rows_by_key = {(row.customer_state, row.purchase_year): row for row in rows}
    assert len(rows) == len(exact)
    for state, year, n_orders, n_buyers in exact:
        row = rows_by_key[state, year]
        assert row.level == (
            "all" if state is None else "state" if year is None else "state_year"
        )
        assert row.n_orders == n_orders
        assert row.approx_buyers == pytest.approx(n_buyers, rel=0.05, abs=2)


def test_sketches_have_bounded_size_and_count_repeat_buyers_once(spark):
    orders = spark.range(600_000).select(
        lit("SP").alias("customer_state"),
        (col("id") % 200_003).cast("string").alias("customer_unique_id"),
        add_months(timestamp_literal("2022-01-01"), (col("id") % 3).cast("int")).alias(
            PURCHASED_AT
        ),
    )
    sketches = estimates.monthly_buyer_sketches(orders)
    assert all(len(row.buyers) < 40_000 for row in sketches.collect())
    overall = estimates.combine_buyer_sketches(sketches).filter("level = 'all'").first()
    assert overall.approx_buyers == pytest.approx(200_003, rel=0.02)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    lead_times = sql_rows(
        """
        SELECT carrier, list_sort(list(
            (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 3.6e9))
        FROM (SELECT DISTINCT * FROM shop_orders)
        WHERE order_delivered_customer_date >= order_purchase_timestamp
        GROUP BY carrier
        """,
        data_dir,
    )
    rows = estimates.approx_lead_percentiles(spark, data_dir).collect()
    assert len(rows) == 4 * len(lead_times)
    for carrier, percentile, n_valid, lead_hours in rows:
        hours = dict(lead_times)[carrier]
        min_rank = max(1, math.floor((percentile - 0.5) * len(hours) / 100))
        max_rank = min(len(hours), math.ceil((percentile + 0.5) * len(hours) / 100))
        assert n_valid == len(hours)
        assert hours[min_rank - 1] - 1e-9 <= lead_hours <= hours[max_rank - 1] + 1e-9


def assert_best_sellers_correct(spark, data_dir):
    rows = estimates.approx_best_sellers(spark, data_dir).collect()
    for kind in ("seller", "product"):
        sql = f"SELECT {kind}_id AS id, count(*) FROM order_items WHERE id NOT NULL GROUP BY id"
        counts = Counter(dict(sql_rows(sql, data_dir)))
        n_total = counts.total()
        rows_by_key = {row.entity_id: row for row in rows if row.kind == kind}
        assert {
            key for key, n in counts.items() if n >= 0.005 * n_total
        } <= rows_by_key.keys()
        for key, row in rows_by_key.items():
            assert counts[key] >= 0.004 * n_total
            assert abs(row.approx_rows - counts[key]) <= math.ceil(0.001 * n_total)
            assert row.n_total == n_total


def test_best_seller_counts_are_within_error_bounds(spark, data_dir):
    assert_best_sellers_correct(spark, data_dir)


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    def make_seller_id(n):
        return "just in" if n % 200 == 0 else "just out" if n % 260 == 1 else f"s{n}"

    items = [
        {"seller_id": make_seller_id(n), "product_id": f"p{n % 7}"}
        for n in range(100_000)
    ]
    assert_best_sellers_correct(spark, write_tables(tmp_path, order_items=items))


def test_stratified_sample_has_five_percent_per_carrier_with_all_items(
    spark, data_dir, lake
):
    sample = estimates.audit_sample(spark, data_dir, lake.root).collect()
    carrier_sql = "SELECT carrier, count(DISTINCT order_id) FROM shop_orders GROUP BY 1"
    order_sql = (
        "SELECT order_id, count(DISTINCT order_item_id) FROM order_items GROUP BY 1"
    )
    sizes = dict(sql_rows(carrier_sql, data_dir))
    n_items = dict(sql_rows(order_sql, data_dir))
    sample_counts = Counter(row.carrier for row in sample)
    assert sample_counts == {
        carrier: math.ceil(size / 20) for carrier, size in sizes.items()
    }
    for row in sample:
        assert row.stratum_size == sizes[row.carrier]
        assert row.weight == pytest.approx(
            row.stratum_size / sample_counts[row.carrier]
        )
        assert row.n_items == n_items.get(row.order_id, 0)
    assert read_table(spark, lake.delivery("sample_orders")).count() == len(sample)


def test_sample_depends_on_seed_but_not_row_order(spark, sample_dir, tmp_path):
    def sample_ids(data_dir, seed):
        sample = estimates.audit_sample(spark, data_dir, seed=seed)
        return {row.order_id for row in sample.collect()}

    orders = pq.read_table(Path(sample_dir, "shop_orders.parquet")).to_pylist()
    reversed_dir = write_tables(tmp_path, shop_orders=orders[::-1])
    assert (
        sample_ids(sample_dir, 0)
        == sample_ids(reversed_dir, 0)
        != sample_ids(sample_dir, 1)
    )
