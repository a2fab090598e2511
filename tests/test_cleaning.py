"""Tests for cleaning and auditing, using synthetic invalid values."""

from contextlib import nullcontext
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cartlake.errors import AuditError, IncompleteOutputError
from cartlake.operators import cleaning
from cartlake.operators.audit import audit_stage, assert_balanced
from cartlake.plans import cleaning as jobs
from cartlake.plans import publishing
from cartlake.plans.joining import publish_wide_items
from cartlake.sources.tables import ORDER_ITEMS, Tables
from cartlake.sources.zones import read_table
from tests.support.compare import assert_same_rows
from tests.support.tables import make_dataframe, write_tables


def test_every_record_is_valid_rejected_or_deduplicated(spark):
    raw = spark.createDataFrame(
        [
            ("1", "01001", "  São  Paulo ", "10.50"),
            ("1", "01001", "  São  Paulo ", "10.50"),
            ("2", "20010", None, " 5.25"),
            ("3", "01001", "x", "abc"),
            ("x", "01001", "x", "-1"),
            (" ", "01001", "x", "1"),
        ],
        "id string, zip string, city string, price string",
    )
    types = {
        "order_id": "bigint",
        "zip": "string",
        "city": "string",
        "price": "decimal(18,2)",
    }
    valid, rejects = cleaning.split_rejects(
        cleaning.deduplicate(raw)
        .transform(cleaning.cast_columns, types, renames={"id": "order_id"})
        .transform(cleaning.normalize_text, ["city"])
        .transform(cleaning.handle_nulls, ["order_id"], {"city": "unknown"}),
        {"positive": col("price") > 0},
    )
    assert_same_rows(
        valid, [(1, "01001", "sao paulo", 10.5), (2, "20010", "unknown", 5.25)]
    )
    assert_same_rows(
        rejects.select(cleaning.reasons_text()),
        [("bad_price,positive",), ("bad_order_id,positive",), ("missing_order_id",)],
    )


def test_cast_columns_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="flag"):
        cleaning.cast_columns(
            spark.createDataFrame([], "flag string"), {"flag": "boolean"}
        )


def test_deduplicate_keeps_latest_row_intact_regardless_of_input_order(spark):
    rows = [
        ("k", 1, "z"),
        ("k", 2, None),
        ("k", None, "y"),
        (None, 1, "a"),
        (None, 1, "b"),
    ]
    for input_rows in (rows, rows[::-1]):
        df = spark.createDataFrame(input_rows, "key string, version int, note string")
        deduplicated = cleaning.deduplicate(df, ["key"], ["version"], count_as="n")
        assert_same_rows(deduplicated, [("k", 2, None, 3), (None, 1, "b", 2)])


def test_rejected_lines_are_quarantined_with_raw_values(spark, tmp_path, lake):
    lines = [
        {"order_id": "o1", "price": price} for price in (" 1.5", " 12,50 ", " 12,50 ")
    ]
    data_dir = write_tables(
        tmp_path, staged_lines=[{"record_id": n, **x} for n, x in enumerate(lines)]
    )
    for _ in range(2):
        jobs.clean_staged_lines(spark, data_dir, lake.root)
    clean = read_table(spark, lake.clean("shipped_lines"))
    quarantined = read_table(spark, lake.quarantine("shipped_lines"))
    assert clean.select("record_id", "price").collect() == [(0, Decimal("1.50"))]
    assert quarantined.select("price", cleaning.REASONS).collect() == [
        (" 12,50 ", ["bad_price"])
    ]


def test_order_rejection_cascades_to_order_items(spark, tmp_path, lake):
    valid_fields = {"customer_id": "c", "order_purchase_timestamp": "2022-01-01"}
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            {"order_id": "good", **valid_fields},
            {"order_id": "bad", "customer_id": "c"},
        ],
        order_items=[
            {"order_id": order_id, "order_item_id": n, "price": price}
            for n, (order_id, price) in enumerate(
                [("good", 0), ("bad", 1), ("unknown", -1)]
            )
        ],
    )
    jobs.clean_zone_tables(spark, data_dir, lake.root)
    assert read_table(spark, lake.clean("order_items")).select(
        "order_id"
    ).collect() == [("good",)]
    assert_same_rows(
        read_table(spark, lake.quarantine("order_items")).select(
            "order_id", cleaning.REASONS
        ),
        [("bad", ["no_clean_order"]), ("unknown", ["price_not_negative"])],
    )


def test_audit_detects_one_cent_difference(spark):
    before = make_dataframe(
        spark, ORDER_ITEMS, [{"price": "9999999999999999.99"}, {"price": None}]
    )
    after = make_dataframe(
        spark, ORDER_ITEMS, [{"price": "9999999999999999.98"}, {"price": None}]
    )
    assert_balanced(audit_stage(before, before, measures=["price"]), "copying")
    with pytest.raises(AuditError, match="price by 0.01$"):
        assert_balanced(audit_stage(before, after, measures=["price"]), "copying")


@pytest.mark.parametrize("loses_rows", [False, True])
def test_publishes_only_when_reconciliation_passes(
    spark, awkward_dir, lake, loses_rows
):
    items = Tables(spark, awkward_dir).raw(ORDER_ITEMS)
    outputs = publishing.split_priced_items(items)
    if loses_rows:
        outputs["kept"] = outputs["kept"].dropna()
    publishing.publish_if_reconciled(items, outputs, ["price"], lake, "priced")
    audit = read_table(spark, lake.control("audits/priced"))
    assert {row.published for row in audit.collect()} == {not loses_rows}
    with pytest.raises(IncompleteOutputError) if loses_rows else nullcontext():
        read_table(spark, lake.delivery("priced"))


def test_join_fan_out_blocks_publishing(spark, awkward_dir, lake):
    tables = Tables(spark, awkward_dir)
    duplicated_orders = tables.orders().union(tables.orders())
    wide_items = tables.items().join(duplicated_orders, "order_id", "left")
    with pytest.raises(AuditError):
        publish_wide_items(tables.items(), wide_items, lake.delivery("wide"))
    with pytest.raises(IncompleteOutputError):
        read_table(spark, lake.delivery("wide"))


def test_load_is_quarantined_only_above_error_threshold(spark, tmp_path, lake):
    keys = {"order_id": "o", "seller_id": "s", "product_id": "p"}
    items = [
        {
            **keys,
            "order_item_id": first_id + n,
            "price": n - n_negative,
            "landed_at": day,
        }
        for day, first_id, n_negative in (("2022-01-31", 0, 3), ("2022-02-01", 100, 4))
        for n in range(100)
    ]
    data_dir = write_tables(
        tmp_path,
        order_items=items,
        shop_orders=[{"order_id": "o"}],
        sellers=[{"seller_id": "s"}],
        products=[{"product_id": "p"}],
    )
    audit = publishing.publish_after_audit(spark, data_dir, lake.root).drop(
        "load_month"
    )
    assert_same_rows(audit, [(100, 3, "published", 100), (100, 4, "held", 0)])
    assert read_table(spark, lake.quarantine("item_loads")).count() == 100
