"""Publish tables for downstream consumers, withholding data that fails its audit."""

from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    year,
)

from cartlake.errors import AuditError
from cartlake.functions.delivery import DELIVERED_AT, PURCHASED_AT
from cartlake.functions.times import (
    TimestampLike,
    timestamp_literal,
    month_start,
    in_time_range,
)
from cartlake.operators.audit import (
    COPY_COUNT,
    audit_stage,
    assert_balanced,
    get_duplicate_rows,
)
from cartlake.operators.cleaning import deduplicate, split_rejects
from cartlake.operators.joins import join_null_safe, zero_filled
from cartlake.session import run_concurrently
from cartlake.sources import zones
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import Tables
from cartlake.sources.zones import Lake, write_table

UNKNOWN_STATE = "unknown"


def scan_zone(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    start: TimestampLike = "2022-03-15",
    end: TimestampLike = "2022-09-15",
) -> DataFrame:
    """Write orders partitioned by month, then read delivered orders purchased in ``[start, end)``.

    The read uses partition and column pruning to scan only overlapping months and required columns.
    """
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    orders = tables.orders().withColumn("purchase_month", month_start(PURCHASED_AT))
    write_table(orders, lake.clean("orders_by_month"), ["purchase_month"])
    month = col("purchase_month")
    month_filter = (month >= month_start(timestamp_literal(start))) & (
        month < timestamp_literal(end)
    )
    return zones.scan_zone(
        spark,
        lake.clean(),
        "orders_by_month",
        columns=["order_id", "customer_id", "carrier", PURCHASED_AT, DELIVERED_AT],
        where=month_filter
        & in_time_range(PURCHASED_AT, start, end)
        & (col("order_status") == "delivered"),
    )


def build_regional_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join orders to customers and add the ``state`` and ``purchase_year`` partition columns.

    Any state that is not two uppercase letters maps to ``unknown``, to bound the partition count.
    """
    state = col("customer_state")
    return orders.join(customers, "customer_id", "left").withColumns(
        {
            "state": when(state.rlike(r"\A[A-Z]{2}\z"), state).otherwise(UNKNOWN_STATE),
            "purchase_year": year(PURCHASED_AT),
        }
    )


def publish_regional_orders(regional_orders: DataFrame, lake: Lake) -> DataFrame:
    """Publish :func:`build_regional_orders` output by state and year and return partition stats."""
    partition_by = ["state", "purchase_year"]
    published = zones.publish_delivery(
        regional_orders, lake.delivery("regional_orders"), partition_by
    )
    return published.groupBy(*partition_by).agg(
        count("*").alias("n_orders"),
        count_distinct("customer_unique_id").alias("n_buyers"),
        F.min(PURCHASED_AT).alias("first_purchase"),
        F.max(PURCHASED_AT).alias("last_purchase"),
    )


def split_priced_items(items: DataFrame) -> dict[str, DataFrame]:
    """Split items into ``kept`` (positive price), ``rejected`` and ``duplicates``."""
    deduped = deduplicate(items, count_as=COPY_COUNT)
    valid, rejected = split_rejects(
        deduped.drop(COPY_COUNT), {"positive_price": col("price") > 0}
    )
    return {
        "kept": valid,
        "rejected": rejected,
        "duplicates": get_duplicate_rows(deduped),
    }


def publish_if_reconciled(
    source: DataFrame,
    outputs: dict[str, DataFrame],
    measures: Sequence[str],
    lake: Lake,
    name: str,
) -> DataFrame:
    """Write a stage's outputs, audit the written data and publish the valid rows if it reconciles.

    ``outputs`` holds the ``kept``, ``rejected`` and ``duplicates`` rows. The ``kept`` rows are
    written once, as a table version that becomes visible only if the audit passes. The audit record
    is written and returned either way, with the outcome in its ``published`` column.
    """
    spark = source.sparkSession
    audit_path = lake.control(f"audits/{name}")
    write_tasks = [
        partial(write_table, outputs[output_name], lake.staged(f"{name}_{output_name}"))
        for output_name in ("rejected", "duplicates")
    ]
    rejected, duplicates = run_concurrently(spark, write_tasks)

    def reconcile(written: DataFrame) -> None:
        audit = materialize(
            audit_stage(source, written, rejected, measures, duplicates)
        )
        is_balanced = audit.agg(bool_and(col("difference") == 0)).scalar()
        assert_balanced(
            write_table(audit.withColumn("published", is_balanced), audit_path), name
        )

    with suppress(AuditError):
        write_table(outputs["kept"], lake.delivery(name), check=reconcile)
    return zones.read_table(spark, audit_path)


def publish_after_audit(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    max_faulty_percent: int = 3,
) -> DataFrame:
    """Publish each monthly item load unless more than ``max_faulty_percent`` of it is invalid.

    An item is invalid if its price is missing or negative, or its order, seller or product is
    unknown. Each load is published or quarantined in full. Returns the audit with the number of
    rows visible to consumers for each load.
    """
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    items = materialize(
        _flag_invalid_items(tables).withColumn("load_month", month_start("landed_at"))
    )
    load_stats = items.groupBy("load_month").agg(
        count("*").alias("n_items"), count_if("is_faulty").alias("n_faulty")
    )
    exceeds_threshold = col("n_faulty") * 100 > col("n_items") * max_faulty_percent
    audit = write_table(
        load_stats.withColumn(
            "verdict", when(exceeds_threshold, "held").otherwise("published")
        ),
        lake.control("audits/item_loads"),
    )

    def write_loads(verdict: str, path: str) -> DataFrame:
        months = audit.filter(col("verdict") == verdict)
        return write_table(
            items.join(months, "load_month", "left_semi"), path, ["load_month"]
        )

    write_loads("held", lake.quarantine("item_loads"))
    published = write_loads("published", lake.delivery("item_loads"))
    published_counts = published.groupBy("load_month").agg(
        count("*").alias("n_visible")
    )
    return zero_filled(audit.join(published_counts, "load_month", "left"), "n_visible")


def _flag_invalid_items(tables: Tables) -> DataFrame:
    items = joined = tables.items()
    lookups = {
        "seller_id": tables.sellers("seller_id"),
        "product_id": tables.products("product_id"),
        "order_id": tables.orders("order_id"),
    }
    is_valid = col("price") >= 0
    for key, lookup in lookups.items():
        joined = join_null_safe(
            joined, lookup.withColumn(f"has_{key}", lit(True)), [key], "left"
        )
        is_valid &= col(f"has_{key}")
    return joined.select(
        *items.columns, (~is_valid.eqNullSafe(True)).alias("is_faulty")
    )
