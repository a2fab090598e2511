"""Tests that incremental loads are idempotent and only touch the affected partitions."""

import math
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, pmod, trunc

from cartlake.equivalent_sql import get_equivalent_sql
from cartlake.errors import AuditError
from cartlake.functions.times import month_start
from cartlake.operators import compaction, joins
from cartlake.operators.merge import load_time_slice, upsert_newer, upsert
from cartlake.plans.changes import OrderSummary, refresh_order_summary, upsert_orders
from cartlake.plans.late_items import add_monthly_items
from cartlake.plans.scheduled import create_item_loader
from cartlake.plans.stores import CDC_ORDERS, CdcStore
from cartlake.sources import versioned
from cartlake.sources.tables import ORDER_ITEMS, ORDER_UPDATES, ORDERS, Tables
from cartlake.sources.versioned import VersionedTable
from cartlake.sources.zones import read_table
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.disk import get_parquet_mtimes, write_landing_csv
from tests.support.tables import make_dataframe
from tests.support.work import inject_create_failure, measured, track_partition_reads


@pytest.mark.parametrize("max_keys", [0, 100])
def test_semi_join_matches_keys_for_any_batch_size_and_numeric_type(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_keys)
    target_df = spark.range(5).selectExpr("nullif(id, 0) AS key")
    batch_df = spark.range(6).selectExpr("nullif(int(id % 3), 0) AS key")
    assert_same_rows(
        joins.semi_join_on_keys(target_df, batch_df, ["key"]), [(None,), (1,), (2,)]
    )


class TestMerging:
    def load(self, spark, *rows):
        return spark.createDataFrame(rows, "key string, edition int, part int")

    @pytest.fixture
    def table(self, spark, lake):
        table = VersionedTable(spark, lake.clean("table"), "part")
        table.replace(
            self.load(spark, ("a", 5, 1), ("b", 5, 2), ("c", 5, 3), (None, 5, 4))
        )
        return table

    def test_upsert_moves_updates_and_deletes_rows(self, spark, table):
        changes_df = self.load(
            spark, ("a", 1, 4), ("b", 0, 2), (None, 1, 4), ("unknown", 0, 4)
        )
        upsert(table, changes_df, ["key"], delete_where=col("edition") == 0)
        assert_same_rows(table.read(), [("a", 1, 4), ("c", 5, 3), (None, 1, 4)])
        assert table.partitions_changed_since(table.as_of(1)) == {"1", "2", "4"}

    def test_upsert_newer_skips_stale_rows(self, spark, table):
        df = self.load(
            spark, ("a", 6, 4), ("b", 5, 9), ("c", 4, 3), (None, 6, 4), ("d", 1, 5)
        )
        result = upsert_newer(table, df, ["key"], ["edition"])
        assert (result.n_inserted, result.n_replaced, result.n_stale) == (1, 2, 2)
        unchanged_rows = [("b", 5, 2), ("c", 5, 3)]
        assert_same_rows(
            table.read(), [("a", 6, 4), *unchanged_rows, (None, 6, 4), ("d", 1, 5)]
        )
        assert table.partitions_changed_since(table.as_of(1)) == {"1", "4", "5"}

    def test_upsert_shuffle_does_not_grow_with_table_size(self, spark, lake, configure):
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

        def count_shuffled_rows(n_rows):
            table = VersionedTable(spark, lake.clean(f"table_{n_rows}"), "part")
            columns = ["string(id) AS key", "5 AS edition", "int(id / 100) AS part"]
            table.replace(spark.range(n_rows).selectExpr(*columns))
            with measured(spark) as metrics:
                assert upsert_newer(
                    table, self.load(spark, ("7", 6, 0)), ["key"], ["edition"]
                ).n_replaced
                upsert(table, self.load(spark, ("8", 6, 0)), ["key"])
            return metrics.n_shuffled

        assert 0 < count_shuffled_rows(5000) <= count_shuffled_rows(500)

    def test_bloom_filter_false_positives_are_unchanged(self, spark, lake, monkeypatch):
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
        table = VersionedTable(spark, lake.clean("table"), "part")
        table.replace(self.load(spark, *((str(n), 5, n // 100) for n in range(200))))
        batch_df = self.load(spark, *((str(n), 6, 0) for n in range(30)))
        assert (
            30
            < joins.split_by_bloom_filter(table.read(), batch_df, ["key"])[0].count()
            < 200
        )
        assert upsert_newer(table, batch_df, ["key"], ["edition"]).partitions == {"0"}
        assert_same_rows(
            table.read(), [(str(n), 5 + (n < 30), n // 100) for n in range(200)]
        )

    def test_upsert_newer_compacts_partition_with_many_small_files(self, spark, lake):
        table = VersionedTable(spark, lake.clean("table"), "part")
        df = spark.range(0, 100, 1, versioned.MAX_EXCESS_FILES + 1)
        table.replace(
            df.selectExpr("string(id) key", "5 edition", "0 part"), rebalance=False
        )
        upsert_newer(table, self.load(spark, ("7", 6, 0)), ["key"], ["edition"])
        assert len(table.read().inputFiles()) == 1
        assert_same_rows(table.read(), [(str(n), 5 + (n == 7), 0) for n in range(100)])


class TestTimeSlices:
    def load(self, spark, lake, times, start, end, **options):
        df = make_dataframe(
            spark,
            ORDER_UPDATES,
            [{"updated_at": f"2023-01-01 {time}"} for time in times],
        )
        bounds = f"2023-01-01 {start}", f"2023-01-01 {end}"
        return load_time_slice(
            df, lake.staged("slices"), "updated_at", *bounds, **options
        )

    def test_load_overwrites_only_its_time_range(self, spark, lake):
        times = ["00:00", "05:59:59.999999", "06:00", "12:00", "18:00"]
        table = self.load(spark, lake, times, "00:00", "18:00")
        counts = [("2023010100", 2), ("2023010106", 1), ("2023010112", 1)]
        assert_same_rows(table.read().groupBy("slice").count(), counts)

        out_of_range_dirs = table.folders(["2023010112"])
        table = self.load(spark, lake, ["01:00", "13:00", "14:00"], "00:00", "12:00")
        assert_same_rows(
            table.read().groupBy("slice").count(), [("2023010100", 1), counts[2]]
        )
        assert table.folders(["2023010112"]) == out_of_range_dirs

    @pytest.mark.parametrize(
        "bounds", [("01:00", "06:00"), ("00:00", "06:30"), ("06:00", "06:00")]
    )
    def test_rejects_unaligned_or_empty_range(self, spark, lake, bounds):
        with pytest.raises(ValueError):
            self.load(spark, lake, [], *bounds)

    def test_rejects_slice_width_change(self, spark, lake):
        self.load(spark, lake, ["01:00"], "00:00", "06:00")
        with pytest.raises(ValueError, match="6 hours"):
            self.load(spark, lake, ["01:00"], "00:00", "03:00", width_hours=3)


def test_late_items_read_and_rewrite_only_their_month_partition(
    spark, lake, monkeypatch
):
    purchase_times = {"january": "2022-01-31 23:59", "february": "2022-02-01"}
    orders_df = make_dataframe(
        spark,
        ORDERS,
        [
            {"order_id": k, "order_purchase_timestamp": v}
            for k, v in purchase_times.items()
        ],
    )
    table = VersionedTable(spark, lake.delivery("items"), "purchase_month")

    def add_items(*keys):
        items_df = make_dataframe(
            spark, ORDER_ITEMS, [dict(zip(ORDER_ITEMS.key, key)) for key in keys]
        )
        add_monthly_items(table, items_df, orders_df)

    add_items(("january", 1), ("february", 1))
    february_dirs = table.folders(["2022-02-01"])
    add_items(("january", 2), ("february", 1))
    assert table.partitions_changed_since(table.as_of(1)) == {"2022-01-01"}
    assert table.folders(["2022-02-01"]) == february_dirs

    mtimes_before = get_parquet_mtimes(table.path)
    add_items(("january", 2), ("february", 1))
    assert (get_parquet_mtimes(table.path), table.read().count()) == (mtimes_before, 3)
    partitions_read = track_partition_reads(monkeypatch)
    add_items(("february", 2))
    assert partitions_read == {"2022-02-01"}


class TestScheduledRuns:
    @pytest.fixture(autouse=True)
    def landed_files(self, lake):
        # Synthetic exports that arrive out of order: 5, then the older 4, then the newer 6.
        header = "order_id,order_item_id,price"
        write_landing_csv(
            lake.landing,
            "order_items",
            "2023010100",
            5,
            header,
            "a,1,10",
            "b,1,20",
            ",1,99",
        )
        write_landing_csv(
            lake.landing, "order_items", "2023010106", 4, header, "a,1,1", "c,1,x"
        )
        write_landing_csv(
            lake.landing, "order_items", "2023010112", 6, header, "b,1,25"
        )

    def run(self, spark, lake, hour):
        loader = create_item_loader(spark, lake.landing, lake)
        loader.run(datetime(2023, 1, 1, hour))
        return [row[1:] for row in sorted(loader.reports().collect())]

    def test_rerun_is_noop_and_missed_run_is_backfilled(self, spark, lake):
        first_reports = self.run(spark, lake, 6)
        assert first_reports == [(1, 2, 2, 0, 0, 2, 30)]
        mtimes_before = get_parquet_mtimes(lake.root)
        assert self.run(spark, lake, 6) == first_reports
        assert get_parquet_mtimes(lake.root) == mtimes_before
        assert self.run(spark, lake, 18) == [*first_reports, (2, 3, 1, 1, 1, 3, 35)]
        quarantined_df = read_table(spark, lake.quarantine("all_items/2023010106"))
        assert quarantined_df.collect() == [(5, ",1,99", ["missing_order_id"])]

    def test_late_file_is_loaded_without_reprocessing_its_slice(self, spark, lake):
        self.run(spark, lake, 12)
        write_landing_csv(
            lake.landing,
            "order_items",
            "2023010100",
            9,
            "order_id,order_item_id",
            "z,1",
        )
        assert self.run(spark, lake, 18)[-1] == (2, 2, 1, 1, 0, 4, 35)

    def test_file_outside_slice_dirs_uses_mtime_as_arrival_time(self, spark, lake):
        write_landing_csv(
            lake.landing, "order_items", "", 9, "order_id,order_item_id", "z,1"
        )
        mtime = datetime(2023, 1, 1, 6, tzinfo=UTC).timestamp()
        os.utime(f"{lake.landing}/order_items/order_items_000009.csv", (mtime, mtime))
        self.run(spark, lake, 6)
        assert self.run(spark, lake, 12) == [
            (1, 2, 2, 0, 0, 2, 30),
            (2, 3, 2, 0, 1, 4, 30),
        ]

    def test_unnumbered_correction_file_is_applied(self, spark, lake):
        self.run(spark, lake, 6)
        correction_path = Path(lake.landing, "order_items", "2023010106", "items.csv")
        correction_path.write_text("order_id,order_item_id,price\na,1,12")
        assert self.run(spark, lake, 12)[-1] == (2, 3, 1, 1, 0, 3, 32)

    def test_failed_run_commits_nothing(self, spark, lake, monkeypatch):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            inject_create_failure(patch)
            self.run(spark, lake, 6)
        assert self.run(spark, lake, 18) == [(3, 5, 3, 0, 0, 3, 35)]


class TestOrderStore:
    @pytest.fixture
    def store(self, spark, awkward_dir, lake):
        store = CdcStore(spark, lake.clean("orders"), CDC_ORDERS)
        store.start_from(Tables(spark, awkward_dir).orders())
        return store

    @pytest.fixture
    def loads(self, spark, awkward_dir):
        updates_df = Tables(spark, awkward_dir).raw(ORDER_UPDATES)
        return [
            updates_df.filter(pmod("update_id", lit(3)) == bucket)
            for bucket in range(3)
        ]

    def test_result_is_independent_of_cdc_batching(self, store, loads, awkward_dir):
        for batch_df in loads:
            store.apply(batch_df)
        columns, expected = run_sql(get_equivalent_sql(upsert_orders), awkward_dir)
        assert_same_rows(store.rows().select(columns), expected)
        mtimes_before = get_parquet_mtimes(store.table.path)
        store.apply(loads[0])
        assert get_parquet_mtimes(store.table.path) == mtimes_before

    def test_summary_recovers_after_failed_refresh(
        self, store, loads, lake, monkeypatch
    ):
        summary = OrderSummary(store, lake.delivery("summary"))
        summary.refresh()
        store.apply(loads[0])
        with monkeypatch.context() as patch, pytest.raises(OSError):
            inject_create_failure(patch)
            summary.refresh()
        store.apply(loads[1])
        summary.refresh()
        expected_df = store.rows().groupBy("purchase_month", "order_status").count()
        assert_same_rows(summary.table.read(), expected_df.collect())

        mtimes_before = get_parquet_mtimes(summary.table.path)
        assert summary.refresh().isEmpty()
        assert get_parquet_mtimes(summary.table.path) == mtimes_before

    def test_refresh_reads_only_changed_orders(self, spark, sample_dir, lake):
        tables = Tables(spark, sample_dir)
        store = CdcStore(spark, lake.clean("all"), CDC_ORDERS)
        store.start_from(tables.orders())
        summary = OrderSummary(store, lake.delivery("summary"))
        summary.start()
        delete_event = {"change_type": "delete", "updated_at": "2030-01-01"}
        store.apply(
            make_dataframe(
                spark,
                ORDER_UPDATES,
                [{"order_id": store.rows().first().order_id, **delete_event}],
            )
        )
        with measured(spark) as metrics:
            summary.refresh()
        assert 0 < metrics.n_read < 30

    def test_summary_is_independent_of_job_order(self, spark, awkward_dir, lake):
        upsert_orders(spark, awkward_dir, lake.root)
        report_df = refresh_order_summary(spark, awkward_dir, lake.root)
        assert_matches_sql(report_df, refresh_order_summary, awkward_dir)


class TestCompaction:
    @pytest.fixture
    def table(self, spark, awkward_dir, lake):
        items_df = Tables(spark, awkward_dir).raw(ORDER_ITEMS)
        table = VersionedTable(spark, lake.staged("items"), "year")
        yearly_df = items_df.withColumn(
            "year", trunc(month_start("shipping_limit_date"), "year")
        )
        table.replace(yearly_df.repartition(12), rebalance=False)
        return table

    @pytest.mark.parametrize("target_bytes", [compaction.TARGET_FILE_BYTES, 12_000])
    def test_reduces_file_count_to_target_and_preserves_duplicates(
        self, table, target_bytes
    ):
        rows = table.read().collect()
        stats_before = compaction.file_statistics(table).collect()
        max_files = {
            row.partition: math.ceil(row.n_bytes / target_bytes) for row in stats_before
        }
        fragmented = {
            row.partition
            for row in stats_before
            if row.n_files > max_files[row.partition]
        }
        assert set() < fragmented < table.partitions
        assert compaction.compact(table, target_bytes) == fragmented
        stats_after = compaction.file_statistics(table).collect()
        assert all(row.n_files <= max_files[row.partition] for row in stats_after)
        assert_same_rows(table.read(), rows)

    def test_compaction_is_idempotent(self, table):
        compaction.compact(table)
        mtimes_before = get_parquet_mtimes(table.path)
        assert compaction.compact(table) == set()
        assert get_parquet_mtimes(table.path) == mtimes_before

    def test_compaction_aborts_on_row_loss(self, table, monkeypatch):
        rows = table.read().collect()
        original_replace = table.replace

        def lossy_replace(df, *args, **options):
            original_replace(df.dropna(), *args, **options)

        monkeypatch.setattr(table, "replace", lossy_replace)
        with pytest.raises(AuditError):
            compaction.compact(table)
        assert_same_rows(VersionedTable(table.spark, table.path, "year").read(), rows)
