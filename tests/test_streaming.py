"""Test streaming queries across restarts, with late-arriving and duplicate rows."""

import gzip
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod

from cartlake.functions.delivery import PURCHASED_AT
from cartlake.functions.money import cast_decimals_to_double
from cartlake.session import CLUSTER_SETTINGS
from cartlake.sources import landing
from cartlake.sources.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Tables,
)
from cartlake.sources.versioned import NULL_PARTITION, VersionedTable
from cartlake.streaming import aggregates, alerts, bundles, ingest, matching
from cartlake.streaming.feeds import Feed, drain
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.disk import get_parquet_mtimes, write_landing_csv
from tests.support.tables import make_dataframe
from tests.support.work import measured, track_partition_reads


def make_feed(spark, lake, table):
    return Feed(spark, lake.staged(table.name), table)


def inject_failure_after(patch, module, function_name):
    """Patch a sink so the micro-batch fails after the write but before the checkpoint commit."""
    original = getattr(module, function_name)

    def write_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise OSError("lost by the test")

    patch.setattr(module, function_name, write_then_fail)


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_SETTINGS], ids=["heap state", "RocksDB state"]
)
@pytest.mark.parametrize(
    ("start", "table", "job"),
    [
        (
            aggregates.start_slice_counts,
            aggregates.SLICE_COUNTS,
            aggregates.stream_slice_counts,
        ),
        (
            aggregates.start_order_state,
            aggregates.ORDER_STATE,
            aggregates.stream_order_state,
        ),
    ],
)
def test_aggregates_handle_out_of_order_and_duplicate_rows_across_batches(
    spark, awkward_dir, lake, configure, start, table, job, settings
):
    configure(settings)
    updates_df = Tables(spark, awkward_dir).raw(ORDER_UPDATES)
    feed = make_feed(spark, lake, ORDER_UPDATES)
    for batch_id in range(2):
        feed.deliver(batch_id, updates_df.filter(pmod("update_id", lit(3)) != batch_id))
        drain(start(feed.stream(), lake))
    assert_matches_sql(table.read(spark, lake), job, awkward_dir)


def test_running_query_processes_new_batches_and_cleans_up_scratch_tables(spark, lake):
    feed = make_feed(spark, lake, ORDER_UPDATES)
    scratch_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_parquet_mtimes(scratch_dir)
    query = aggregates.start_order_state(
        feed.stream(2**20), lake, every="200 milliseconds"
    )
    try:
        for batch_id, status in enumerate(["created", "approved"]):
            update = {
                "order_id": "o",
                "order_status": status,
                "updated_at": "2023-01-01",
            }
            feed.deliver(
                batch_id,
                make_dataframe(
                    spark, ORDER_UPDATES, [{"update_id": batch_id, **update}]
                ),
            )
            query.processAllAvailable()
            assert (
                aggregates.ORDER_STATE.read(spark, lake).first().order_status == status
            )
    finally:
        query.stop()
    assert get_parquet_mtimes(scratch_dir) == mtimes_before


def test_alerts_use_event_time_and_can_be_retracted(spark, lake):
    feed = make_feed(spark, lake, ORDER_UPDATES)

    def run_alerts_batch(batch_id, *updates):
        rows = [
            dict(zip(("order_id", "order_status", "updated_at"), update))
            for update in updates
        ]
        feed.deliver(batch_id, make_dataframe(spark, ORDER_UPDATES, rows))
        drain(alerts.start_dispatch_alerts(feed.stream(), lake))
        return {
            row.order_id for row in alerts.read_active_alerts(spark, lake).collect()
        }

    approvals = [(order_id, "approved", "2023-01-01") for order_id in ("a", "b")]
    assert run_alerts_batch(0, *approvals, ("other", "created", "2023-01-06")) == set()
    assert run_alerts_batch(1, ("other", "created", "2023-01-06 00:00:01")) == {
        "a",
        "b",
    }
    assert run_alerts_batch(
        2, ("a", "shipped", "2023-01-06"), ("b", "shipped", "2023-01-07")
    ) == {"b"}


def test_late_order_merges_two_bundles_exactly_once_on_retry(spark, lake, monkeypatch):
    address = {"customer_unique_id": "b", "customer_zip_code_prefix": "01001"}
    customers_df = make_dataframe(spark, CUSTOMERS, [{"customer_id": "c", **address}])
    feed = make_feed(spark, lake, ORDERS)

    def run_bundles_batch(batch_id, *hours):
        rows = [
            {
                "order_id": str(hour),
                "customer_id": "c",
                PURCHASED_AT: datetime(2022, 1, 1, hour),
            }
            for hour in hours
        ]
        feed.deliver(batch_id, make_dataframe(spark, ORDERS, rows))
        drain(bundles.start_order_bundles(feed.stream(), customers_df, lake))
        bundle_rows = bundles.order_bundles(spark, lake).collect()
        return sorted(
            (b.first_purchase.hour, b.last_purchase.hour, b.n_orders)
            for b in bundle_rows
        )

    assert run_bundles_batch(0, 0, 1, 13, 14, 21) == [(0, 1, 2), (13, 14, 2)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after(patch, bundles, "upsert")
        run_bundles_batch(1, 7, 13)
    assert run_bundles_batch(1, 7, 13) == [(0, 14, 5)]


class TestOrderItemMatch:
    def deliver(self, spark, lake, batch_id, orders_df, items_df):
        streams = []
        for table, df in ((ORDERS, orders_df), (ORDER_ITEMS, items_df)):
            feed = make_feed(spark, lake, table)
            feed.deliver(batch_id, df)
            streams.append(feed.stream())
        drain(matching.start_order_item_match(*streams, lake))
        return matching.order_item_matches(spark, lake)

    def outcomes(self, spark, lake, batch_id, orders, items):
        input_dfs = [
            make_dataframe(
                spark, table, [dict(zip((*table.key, time_col), row)) for row in rows]
            )
            for table, time_col, rows in (
                (ORDERS, PURCHASED_AT, orders),
                (ORDER_ITEMS, "landed_at", items),
            )
        ]
        return self.deliver(spark, lake, batch_id, *input_dfs).select(
            *ORDER_ITEMS.key, "outcome"
        )

    def test_updates_outcomes_when_matching_row_arrives(self, spark, lake, monkeypatch):
        evening = "2022-01-31 18:00"
        midnight = "2022-02-01 00:00"
        orders = [("a", evening), ("june", "2022-06-15")]
        assert_same_rows(
            self.outcomes(spark, lake, 0, orders, [("b", 1, midnight)]),
            [
                ("a", None, "order_only"),
                ("june", None, "order_only"),
                ("b", 1, "item_only"),
            ],
        )
        orders = [("a", evening), ("b", evening), ("c", evening)]
        items = [("a", 1, evening), ("c", 1, f"{midnight}:00.000001")]
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            partitions_read = track_partition_reads(patch)
            inject_failure_after(patch, matching, "upsert")
            self.outcomes(spark, lake, 1, orders, items)
        assert partitions_read == {"2022-01-01", "2022-02-01"}
        assert_same_rows(
            self.outcomes(spark, lake, 1, orders, items),
            [
                ("a", 1, "matched"),
                ("b", 1, "matched"),
                ("c", 1, "item_only"),
                ("c", None, "order_only"),
                ("june", None, "order_only"),
            ],
        )

    @pytest.mark.parametrize(
        "is_first", ["{time} >= '2022-06-01'", "hash(order_id, {time}) > 0"]
    )
    def test_out_of_order_batches_cause_no_data_loss(
        self, spark, sample_dir, lake, is_first
    ):
        tables = Tables(spark, sample_dir)
        for batch_id, condition in enumerate([is_first, f"({is_first}) IS NOT TRUE"]):
            orders_df = tables.raw(ORDERS).filter(condition.format(time=PURCHASED_AT))
            items_df = tables.raw(ORDER_ITEMS).filter(
                condition.format(time="landed_at")
            )
            outcomes_df = cast_decimals_to_double(
                self.deliver(spark, lake, batch_id, orders_df, items_df)
            )
        assert_matches_sql(outcomes_df, matching.stream_order_item_match, sample_dir)


def test_hot_key_and_duplicate_rows_do_not_cause_task_skew(
    spark, lake, configure, many_partitions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    item_rows = [
        {
            "order_id": str(n),
            "product_id": str(n % 2 * n),
            "price": 1,
            "landed_at": "2022-01-03",
        }
        for n in [*range(4000), *[0] * 2000]
    ]
    products_df = make_dataframe(
        spark,
        PRODUCTS,
        [{"product_id": str(n), "product_weight_g": 2} for n in range(4000)],
    )
    feed = make_feed(spark, lake, ORDER_ITEMS)
    feed.deliver(0, make_dataframe(spark, ORDER_ITEMS, item_rows))
    with measured(spark) as metrics:
        drain(
            aggregates.start_seller_sales(
                feed.stream(), make_dataframe(spark, SELLERS, []), products_df, lake
            )
        )
    assert aggregates.WEEKLY_SELLER_SALES.read(spark, lake).first()[-3:] == (
        4000,
        4000,
        8000,
    )
    assert 0 < metrics.most_in_a_task < 1000


@pytest.mark.parametrize(
    "start", [aggregates.start_order_state, alerts.start_dispatch_alerts]
)
def test_batch_prunes_partitions_that_cannot_contain_its_orders(
    spark, lake, monkeypatch, start
):
    feed = make_feed(spark, lake, ORDER_UPDATES)

    def run_batch(batch_id, *updates):
        rows = [
            {
                "update_id": month,
                "order_id": order_id,
                "updated_at": datetime(2022, month, 9),
            }
            for order_id, month in updates
        ]
        feed.deliver(
            batch_id,
            make_dataframe(spark, ORDER_UPDATES, rows).withColumn(
                "order_status", lit("approved")
            ),
        )
        drain(start(feed.stream(), lake))

    run_batch(0, ("a", 1), ("b", 4), ("c", 7), ("d", 9))
    with monkeypatch.context() as patch:
        partitions_read = track_partition_reads(patch)
        run_batch(1, ("b", 2))
    assert partitions_read - {NULL_PARTITION} == {"2022-04-01"}
    [table_dir] = Path(lake.delivery()).iterdir()
    assert {"2022-02-01", "2022-04-01"} & VersionedTable(
        spark, str(table_dir)
    ).partitions == {"2022-02-01"}


def test_files_are_ingested_exactly_once_after_crash(spark, lake, monkeypatch):
    # Synthetic files, each with one valid, one rejected and one malformed record.
    for file_id in range(3):
        lines = ["order_id,order_item_id,price", f"o,1,{file_id}.50", "o,x,1", "o"]
        write_landing_csv(lake.landing, "order_items", "2023010100", file_id, *lines)

    def run_ingest():
        drain(
            ingest.start_item_ingest(spark, lake.landing, lake, max_files_per_batch=2)
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after(patch, ingest, "append_batch")
        run_ingest()
    run_ingest()
    run_ingest()
    assert_same_rows(
        ingest.ingest_report(spark, lake), [(n, 1, 1, 1, n + 0.5) for n in range(3)]
    )


def test_collects_paths_only_for_large_or_compressed_files(spark, lake, monkeypatch):
    # Synthetic files: one regular, one large and one compressed.
    header = "order_id,order_item_id,price"
    record = "o,1,2.50"
    for file_id, n_records in ((0, 1), (1, 50)):
        path = write_landing_csv(
            lake.landing, "order_items", "", file_id, header, *[record] * n_records
        )
    path.with_name("2.csv.gz").write_bytes(
        gzip.compress(f"{header}\n{record}".encode())
    )
    collected_names = []
    read_records = landing.read_records

    def spy_read_records(session, paths):
        collected_names.extend(Path(path).name for path in paths)
        return read_records(session, paths, 100)

    monkeypatch.setattr(landing, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(landing, "read_records", spy_read_records)
    drain(ingest.start_item_ingest(spark, lake.landing, lake))
    assert sorted(collected_names) == ["2.csv.gz", "order_items_000001.csv"]
    expected = [(0, 1, 0, 0, 2.5), (1, 50, 0, 0, 125), (2, 1, 0, 0, 2.5)]
    assert_same_rows(ingest.ingest_report(spark, lake), expected)
