"""Incrementally load new and late-arriving items into the published monthly table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from cartlake.functions.delivery import PURCHASED_AT
from cartlake.functions.money import cast_decimals_to_double, total
from cartlake.functions.times import TimestampLike, timestamp_literal, month_start
from cartlake.operators.joins import join_null_safe, semi_join_on_keys, zero_filled
from cartlake.operators.merge import insert_missing
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import ORDER_ITEMS, ORDERS, Tables
from cartlake.sources.versioned import NULL_PARTITION, VersionedTable
from cartlake.sources.zones import Lake


def add_monthly_items(
    table: VersionedTable, items: DataFrame, orders: DataFrame
) -> None:
    """Insert items that are not yet in the table into their purchase month partition.

    An existing item can only be in that partition, or in the null partition if it arrived before
    its order.
    """
    if table.exists:
        items = materialize(items)
        orders = semi_join_on_keys(orders, items, ["order_id"])
    order_months = orders.select(
        "order_id", month_start(PURCHASED_AT).alias("purchase_month")
    ).distinct()
    incoming = items.join(order_months, "order_id", "left")
    if table.exists:
        incoming = materialize(incoming)
        insert_missing(
            table,
            incoming,
            ORDER_ITEMS.key,
            table.partitions_of(incoming) | {NULL_PARTITION},
        )
    else:
        table.replace(incoming)


def merge_late_items(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    loaded_until: TimestampLike = "2022-12-01",
    reload_from: TimestampLike = "2022-11-24",
) -> DataFrame:
    """Merge new and late-arriving items into the monthly table, rewriting only affected partitions.

    The initial load covers items landed before ``loaded_until``. The incremental load looks back
    to ``reload_from`` so that no items are missed at the boundary. Returns the changes per month.
    """
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    items, orders = tables.items(), tables.raw(ORDERS)
    table = VersionedTable(spark, lake.delivery("monthly_items"), "purchase_month")
    add_monthly_items(
        table, items.filter(col("landed_at") < timestamp_literal(loaded_until)), orders
    )
    stats_before = (
        table.read().groupBy("purchase_month").agg(count("*").alias("n_before"))
    )
    add_monthly_items(
        table, items.filter(col("landed_at") >= timestamp_literal(reload_from)), orders
    )
    stats_after = (
        table.read()
        .groupBy("purchase_month")
        .agg(count("*").alias("n_after"), total("price").alias("revenue"))
    )

    stats = zero_filled(
        join_null_safe(stats_after, stats_before, ["purchase_month"], "left"),
        "n_before",
    )
    n_added = col("n_after") - col("n_before")
    action = (
        when(col("n_before") == 0, "created")
        .when(n_added > 0, "updated")
        .otherwise("untouched")
    )
    report = stats.withColumns({"n_added": n_added, "action": action})
    return cast_decimals_to_double(
        report.select("purchase_month", "n_before", "n_added", "revenue", "action")
    )
