"""Tests that incremental CDC refreshes touch only the affected data and recover from failures."""

from datetime import date

import pytest

from cartlake.functions.delivery import PURCHASED_AT
from cartlake.plans.refreshing import refresh_wide_items, refresh_seller_metrics
from cartlake.sources.tables import Tables
from cartlake.sources.versioned import NULL_PARTITION, VersionedTable
from tests.support.compare import assert_same_rows
from tests.support.disk import get_parquet_mtimes
from tests.support.tables import write_tables
from tests.support.work import inject_create_failure, measured


def make_order(order_id, month, **overrides):
    defaults = {
        "customer_id": f"c{order_id}",
        "carrier": "alfa",
        "updated_at": "2022-12-31",
    }
    return {
        "order_id": order_id,
        PURCHASED_AT: f"2022-{month:02d}-15",
        **defaults,
        **overrides,
    }


def make_item(order_id, item_id=1, **overrides):
    return {
        "order_id": order_id,
        "order_item_id": item_id,
        "seller_id": "s",
        "price": 10,
        **overrides,
    }


def make_change(update_id, month_day, row, change_type="upsert"):
    timestamps = {"updated_at": f"2023-{month_day}", "landed_at": f"2023-{month_day}"}
    return {**row, **timestamps, "update_id": update_id, "change_type": change_type}


@pytest.fixture
def data_dir(tmp_path):
    """Write source tables with two months of CDC events.

    In January, order "a" changes carrier and its purchase date moves to March.
    The remaining changes arrive in February.
    """
    return write_tables(
        tmp_path / "data",
        shop_orders=[
            make_order("a", 1),
            make_order("b", 2),
            make_order("c", 4),
            make_order("d", 5),
        ],
        order_items=[
            make_item("a"),
            make_item("a", 2),
            make_item("b"),
            make_item("c"),
            make_item("d"),
            make_item("early"),
        ],
        shop_customers=[{"customer_id": "cc", "customer_state": "SP"}],
        order_updates=[
            make_change(1, "01-05", make_order("a", 3, carrier="beta")),
            make_change(2, "01-05", make_order("b", 2)),
            make_change(3, "02-05", make_order("early", 3)),
        ],
        item_updates=[make_change(1, "02-05", make_item("d"), "delete")],
        customer_updates=[
            make_change(1, "02-05", {"customer_id": "cc", "customer_state": "RJ"})
        ],
    )


def test_refresh_rewrites_only_partitions_with_changed_rows(spark, data_dir, lake):
    items_df = refresh_wide_items(spark, data_dir, lake.root, cuts=["2023-02-01"])
    assert_same_rows(
        items_df.select("order_id", "purchase_month", "customer_state", "changed_in"),
        [
            *[("a", date(2022, 3, 1), None, 1)] * 2,
            ("b", date(2022, 2, 1), None, 0),
            ("c", date(2022, 4, 1), "RJ", 2),
            ("early", date(2022, 3, 1), None, 2),
        ],
    )
    table = VersionedTable(spark, lake.delivery("current_wide_items"))
    assert table.as_of(2).partitions_changed_since(table.as_of(1)) == {
        "2022-01-01",
        "2022-03-01",
    }
    second_batch_partitions = table.partitions_changed_since(table.as_of(2))
    assert second_batch_partitions == {
        "2022-03-01",
        "2022-04-01",
        "2022-05-01",
        NULL_PARTITION,
    }
    assert table.partitions == {"2022-02-01", "2022-03-01", "2022-04-01"}

    mtimes_before = get_parquet_mtimes(lake.root)
    refresh_wide_items(spark, data_dir, lake.root, cuts=[])
    assert get_parquet_mtimes(lake.root) == mtimes_before


def test_refresh_applies_exactly_once_after_any_stage_fails(
    spark, data_dir, lake, monkeypatch
):
    tables = Tables(spark, data_dir)
    january = ("2023-01-01", "2023-02-01")
    refresh_seller_metrics(tables, lake, 0, None)
    for table_name in (
        "current_sales_orders",
        "current_sales",
        "carrier_seller_figures",
    ):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            inject_create_failure(patch, f"/{table_name}/_commits/")
            refresh_seller_metrics(tables, lake, 1, january)
        published_df = VersionedTable(
            spark, lake.delivery("carrier_seller_figures")
        ).read()
        assert published_df.drop("bucket").filter("carrier = 'alfa'").collect() == [
            ("alfa", "s", 4, 5, 50, 0, 0)
        ]

    refresh_seller_metrics(tables, lake, 1, january)
    mtimes_before = get_parquet_mtimes(lake.root)
    changed_df = (
        refresh_seller_metrics(tables, lake, 1, january)
        .changed_groups()
        .filter("run = 1")
    )
    assert get_parquet_mtimes(lake.root) == mtimes_before
    assert_same_rows(
        changed_df, [(1, "alfa", "s", 3, 3, 30, 0, 0), (1, "beta", "s", 1, 2, 20, 0, 0)]
    )


@pytest.fixture
def busy_dir(tmp_path):
    """Write 5000 orders in one month, each with a distinct seller, and one carrier update."""
    return write_tables(
        tmp_path / "busy",
        shop_orders=[make_order(str(n), 1) for n in range(5000)],
        order_items=[make_item(str(n), seller_id=f"s{n}") for n in range(5000)],
        order_updates=[make_change(1, "01-05", make_order("7", 1, carrier="beta"))],
    )


def test_small_batch_does_not_shuffle_rewritten_partitions(spark, busy_dir, lake):
    with measured(spark) as metrics:
        items_df = refresh_wide_items(spark, busy_dir, lake.root, cuts=[])
    # Duplicate detection shuffles one hash per order and per item.
    assert metrics.n_shuffled < 2 * 5000 + 500
    counts_df = items_df.groupBy("carrier", "changed_in").count()
    assert_same_rows(counts_df, [("alfa", 0, 4999), ("beta", 1, 1)])


def test_small_batch_does_not_shuffle_existing_rows_or_unchanged_aggregates(
    spark, busy_dir, lake
):
    tables = Tables(spark, busy_dir)
    refresh_seller_metrics(tables, lake, 0, None)
    with measured(spark) as metrics:
        aggregates = refresh_seller_metrics(tables, lake, 1, (None, None))
    assert metrics.n_shuffled < 300
    assert aggregates.table.read().count() == 5000
    expected = [(1, "alfa", "s7", 0, 0, 0, 0, 0), (1, "beta", "s7", 1, 1, 10, 0, 0)]
    assert_same_rows(aggregates.changed_groups(since=1), expected)
