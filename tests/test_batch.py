"""End-to-end batch tests, from synthetic landing files to delivered metrics."""

import os
import time
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, raise_error, when

from cartlake.errors import IncompleteOutputError
from cartlake.operators.cleaning import REASONS
from cartlake.plans import batch as landed
from cartlake.plans import export_batch as exported
from cartlake.plans.lake_build import LakeBuild
from cartlake.plans.scheduled import IncrementalBatch
from cartlake.plans.stages import STAGES, RunRecord
from cartlake.sources.exports import write_export
from cartlake.sources.landing import LANDED_CUSTOMERS
from cartlake.sources.tables import ORDER_ITEMS, ORDERS, Tables
from cartlake.sources.versioned import VersionedTable
from cartlake.sources.zones import Lake, read_table
from tests.support.compare import assert_same_rows, sql_rows
from tests.support.disk import get_parquet_mtimes, write_landing_csv
from tests.support.tables import write_tables

ITEM_HEADER = "order_id,order_item_id,seller_id,price,freight_value"
ORDER_HEADER = "carrier,order_id,order_purchase_timestamp,order_delivered_customer_date"


@pytest.fixture
def batch(spark, tmp_path, lake):
    write_landing_csv(
        lake.landing,
        "order_items",
        "2023010106",
        1,
        ITEM_HEADER,
        "o1,1,s1,10,1",
        "o1,2,s1,5,1",
    )
    write_landing_csv(
        lake.landing,
        "order_items",
        "2023010100",
        2,
        ITEM_HEADER,
        "o1,1,s1,12,?",
        "o1,2,s1,?,1",
    )
    write_landing_csv(
        lake.landing, "order_items", "2023010100", 3, ITEM_HEADER, "o9,1,,4,1", "o9,2"
    )
    order = "alfa,o1,2022-01-01 00:00:00,2022-02-15 00:00:00"
    write_landing_csv(
        lake.landing, "orders", "2023010100", 4, ORDER_HEADER, order, order
    )
    data_dir = write_tables(
        tmp_path, sellers=[{"seller_id": "s1", "seller_state": "SP"}]
    )
    return landed.LandingBatch(spark, lake.landing, lake, data_dir)


def test_batch_is_idempotent_and_delivers_latest_valid_records(spark, batch, lake):
    batch.run()
    batch.run()
    sellers = batch.delivered(landed.SELLER_TABLE)
    assert_same_rows(
        sellers.select("seller_id", "seller_state", "revenue", "n_late"),
        [("s1", "SP", Decimal(17), 2), (None, None, Decimal(4), 0)],
    )
    assert batch.delivered(landed.CARRIER_TABLE).collect() == [
        ("alfa", "s1", 1, 17, 1, 1, 1, 45)
    ]
    assert spark.table(f"{lake.database}.{landed.JOINED_TABLE}").count() == 3
    rejected = read_table(spark, lake.quarantine("order_items_rejected"))
    assert rejected.select("file_id", "price", REASONS).collect() == [
        (2, "?", ["bad_price"])
    ]
    assert (
        read_table(spark, lake.quarantine("order_items_malformed")).first().record
        == "o9,2"
    )


def test_incremental_runs_match_full_batch(spark, batch, lake):
    batch.run()
    tables = (landed.JOINED_TABLE, landed.SELLER_TABLE, landed.CARRIER_TABLE)
    other_lake = Lake.at(spark, None)
    for run_at in ("2023-01-01 06:00", "2023-01-01 12:00"):
        incremental = IncrementalBatch(
            spark, lake.landing, other_lake, batch.data_dir, run_at
        )
        incremental.run()
    for table in tables:
        assert_same_rows(incremental.delivered(table), batch.delivered(table).collect())
    joined = VersionedTable(spark, other_lake.delivery(f"merged_{landed.JOINED_TABLE}"))
    assert (
        joined.partitions_changed_since(joined.as_of(1))
        == {"2022-01-01"}
        < joined.partitions
    )


def test_ingests_sellers_and_unknown_datasets_from_landing_files(spark, batch, lake):
    write_landing_csv(
        lake.landing, "sellers", "2023010100", 5, "seller_id,seller_state", "s1,RJ"
    )
    write_landing_csv(lake.landing, "coupons", "2023010100", 6, "code", "WELCOME")
    checkpoint_mtimes = get_parquet_mtimes(spark.conf.get("spark.checkpoint.dir"))
    replace(batch, data_dir=None).run()
    states = batch.delivered(landed.SELLER_TABLE).select("seller_id", "seller_state")
    assert_same_rows(states, [("s1", "RJ"), (None, None)])
    assert read_table(spark, lake.staged("coupons")).collect() == [(6, "WELCOME")]
    assert (
        get_parquet_mtimes(spark.conf.get("spark.checkpoint.dir")) == checkpoint_mtimes
    )


def test_lake_build_orders_files_by_mtime_and_keeps_undeclared_data(spark, lake):
    for age_seconds, file_id, price in ((100, 2023, "10"), (0, 1, "12")):
        lines = ["order_id,order_item_id,price,my.note", f"o,1,{price},007", "o,2,?,"]
        file = write_landing_csv(lake.landing, "order_items", "", file_id, *lines)
        os.utime(file, (time.time() - age_seconds,) * 2)
    write_landing_csv(
        lake.landing, "coupons", "", 1, "code,value", "A,05", "A,05", "A,10"
    )
    write_landing_csv(lake.landing, "Stray notes", "", 1, "Not A Header", "x")
    build = LakeBuild(spark, lake.landing, lake)
    build.run_stage("convert")
    build.run_stage("clean")
    items = read_table(spark, lake.clean("order_items"))
    assert items.select("order_item_id", "price", "`my.note`").collect() == [
        (1, 12, "007")
    ]
    assert read_table(spark, lake.quarantine("order_items_rejected")).count() == 2
    assert read_table(spark, lake.clean("Stray notes")).isEmpty()
    assert_same_rows(
        read_table(spark, lake.clean("coupons")), [("A", "05", 2), ("A", "10", 1)]
    )


def test_source_columns_can_share_names_with_internal_columns(batch, lake):
    header = "customer_id,file_id,_reasons,_copies,_raw"
    write_landing_csv(
        lake.landing, "customers", "2023010100", 5, header, "c1,a,b,c,d", ",a,b,c,d"
    )
    batch.run_stage("convert")
    batch.run_stage("clean")
    assert batch.clean_rows(LANDED_CUSTOMERS).select("customer_id").collect() == [
        ("c1",)
    ]
    assert batch.refusals(LANDED_CUSTOMERS).first()[:3] == (
        "clean",
        5,
        "missing_customer_id",
    )


def test_missing_landing_directory_raises_instead_of_emptying_lake(batch):
    with pytest.raises(FileNotFoundError):
        replace(batch, landing=f"{batch.landing}-typo").run()


@pytest.mark.parametrize("stage", STAGES[1:])
def test_stage_raises_when_input_is_missing(batch, stage):
    with pytest.raises(IncompleteOutputError):
        batch.run_stage(stage)


def test_batch_resumes_from_failed_stage_after_write_error(
    spark, awkward_dir, lake, monkeypatch
):
    for table in (ORDER_ITEMS, ORDERS):
        write_export(
            Tables(spark, awkward_dir).raw(table), f"{lake.landing}/{table.name}"
        )
    batch = exported.ExportBatch(spark, lake.landing, lake)

    def failing_join(items, orders):
        error_expr = when(col("order_item_id") > 400, raise_error("lost by the test"))
        return items.join(orders, "order_id", "left").withColumn(
            "crash", error_expr.cast("int")
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost by the test"
    ):
        patch.setattr(exported, "join_order_items", failing_join)
        batch.run("night")
    assert RunRecord(spark, lake, "night").finished() == {"convert": 1, "clean": 1}
    with pytest.raises(IncompleteOutputError):
        batch.run_stage("catalog")

    mtimes_before = get_parquet_mtimes(lake.staged()) | get_parquet_mtimes(lake.clean())
    batch.run("night")
    assert (
        get_parquet_mtimes(lake.staged()) | get_parquet_mtimes(lake.clean())
        == mtimes_before
    )
    report = {row.stage: row for row in batch.report("night").collect()}
    assert [report[stage].finished_in_attempt for stage in STAGES] == [1, 1, 2, 2, 2]
    totals_sql = "SELECT count(*), sum(price) FROM (SELECT DISTINCT * FROM order_items WHERE price >= 0)"
    [(n_items, revenue)] = sql_rows(totals_sql, awkward_dir)
    assert (report["catalog"].n_rows, report["sellers"].revenue) == (n_items, revenue)
