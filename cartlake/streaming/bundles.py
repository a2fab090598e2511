"""Sessionize orders by customer and address into bundles that can ship together."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.columns import all_not_null
from cartlake.functions.delivery import PURCHASED_AT
from cartlake.functions.times import (
    day_of,
    days_between,
    hours_interval,
    month_start,
    slice_start,
)
from cartlake.operators.frames import union_all
from cartlake.operators.joins import semi_join_on_keys
from cartlake.operators.merge import find_partitions_in_ranges, upsert
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import ORDERS, Tables
from cartlake.sources.versioned import VersionedTable
from cartlake.sources.zones import Lake
from cartlake.streaming.feeds import (
    N_DELIVERIES,
    Feed,
    replay,
    start_query,
    without_repeats,
)

TABLE = "order_bundles"
ADDRESS_KEYS = ["customer_unique_id", "customer_zip_code_prefix"]

# Maximum gap between consecutive purchases in the same bundle.
SESSION_GAP_HOURS = 6


def start_order_bundles(
    orders: DataFrame, customers: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain order bundles from a stream of orders and a static ``customers`` table.

    Each batch is merged with the stored bundles for its addresses. A streaming session window
    would emit a bundle only after it closes and would drop late orders. Merging makes open
    bundles visible immediately and lets an arbitrarily late order combine two bundles.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _open(batch_df.sparkSession, lake)
        # Counts are additive, so skip batches that were already committed to avoid double counting.
        if batch_id <= table.commit.notes.get("batch", -1):
            return
        addresses = semi_join_on_keys(
            customers.select("customer_id", *ADDRESS_KEYS), batch_df, ["customer_id"]
        )
        purchases = materialize(
            batch_df.join(addresses, "customer_id").filter(all_not_null(*ADDRESS_KEYS))
        )
        longest_days = table.commit.notes.get("longest_days", 0)
        changes = _compute_bundle_changes(table, purchases, longest_days)
        changes = materialize(
            changes.withColumn("month", month_start("first_purchase"))
        )
        [batch_longest_days] = changes.agg(
            F.max(days_between("first_purchase", "last_purchase"))
        ).first()
        notes = {
            "batch": batch_id,
            "longest_days": max(longest_days, batch_longest_days or 0),
        }
        upsert(
            table,
            changes,
            [*ADDRESS_KEYS, "first_purchase", "month"],
            col("n_orders") == 0,
            notes,
        )

    valid_orders = orders.filter(all_not_null(PURCHASED_AT)).select(
        "order_id", "customer_id", PURCHASED_AT
    )
    return start_query(
        without_repeats(valid_orders, ORDERS.key),
        lake.checkpoint(TABLE),
        write_batch,
        every=every,
    )


def order_bundles(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return bundles of at least two orders. Single orders are also stored, as more may join them."""
    return _open(spark, lake).read().filter(col("n_orders") >= 2).drop("month")


def stream_order_bundles(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    n_deliveries: int = N_DELIVERIES,
) -> DataFrame:
    """Stream orders and return bundles per customer and address, using a six-hour session gap."""
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)

    def start_stream(orders: DataFrame) -> StreamingQuery:
        return start_order_bundles(orders, tables.customers(), lake)

    replay(
        tables,
        Feed.of_job(spark, lake, TABLE, ORDERS),
        "updated_at",
        start_stream,
        n_deliveries,
    )
    return order_bundles(spark, lake)


def _open(spark: SparkSession, lake: Lake) -> VersionedTable:
    return VersionedTable(spark, lake.delivery(TABLE), "month")


def _compute_bundle_changes(
    table: VersionedTable, purchases: DataFrame, longest_days: int
) -> DataFrame:
    """Return new and updated bundles, plus zero-order tombstones for those merged into another.

    No stored bundle spans more than ``longest_days``, which limits the month partitions to read.
    """
    # Orders in the same time window are always within the session gap. Pre-aggregating them
    # reduces even the busiest customer to at most four rows per address per day.
    partial_bundles = purchases.groupBy(
        *ADDRESS_KEYS, slice_start(PURCHASED_AT, SESSION_GAP_HOURS).alias("slice")
    ).agg(
        F.min(PURCHASED_AT).alias("first_purchase"),
        F.max(PURCHASED_AT).alias("last_purchase"),
        count("*").alias("n_orders"),
        lit(True).alias("is_new"),
    )
    if table.exists:
        purchase_date = day_of(PURCHASED_AT)
        month_range = month_start(
            date_sub(purchase_date, longest_days + 1)
        ), month_start(date_add(purchase_date, 1))
        stored_bundles = table.read(
            find_partitions_in_ranges(table, purchases, *month_range)
        )
        partial_bundles = union_all(
            [
                partial_bundles,
                semi_join_on_keys(stored_bundles, purchases, ADDRESS_KEYS),
            ]
        )

    address_window = Window.partitionBy(*ADDRESS_KEYS).orderBy(
        "first_purchase", "is_new"
    )
    previous_end = F.max("last_purchase").over(
        address_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_bundle_start = previous_end.isNull() | (
        col("first_purchase") > previous_end + hours_interval(SESSION_GAP_HOURS)
    )
    bundle_window = Window.partitionBy(*ADDRESS_KEYS, "bundle_no")
    return (
        partial_bundles.withColumn("starts", is_bundle_start)
        .withColumn("bundle_no", count_if("starts").over(address_window))
        .select(
            *ADDRESS_KEYS,
            "first_purchase",
            F.max("last_purchase").over(bundle_window).alias("last_purchase"),
            when(col("starts"), F.sum("n_orders").over(bundle_window))
            .otherwise(0)
            .alias("n_orders"),
            bool_or("is_new").over(bundle_window).alias("changed"),
        )
        .filter("changed")
        .groupBy(*ADDRESS_KEYS, "first_purchase", "last_purchase")
        .agg(F.sum("n_orders").alias("n_orders"))
    )
