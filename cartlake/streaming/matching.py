"""Stream-stream join of orders and order items.

Spark's built-in stream-stream join requires a watermark and drops late data. This module uses the
output table as its state instead: each row is stored on arrival and updated when a matching row
arrives. Late rows are never dropped, and unmatched rows appear without either stream having to end.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.columns import all_not_null
from cartlake.functions.delivery import PURCHASED_AT
from cartlake.functions.money import cast_decimals_to_double
from cartlake.functions.times import hours_interval, month_start
from cartlake.operators.frames import union_all
from cartlake.operators.joins import join_null_safe, semi_join_on_keys
from cartlake.operators.merge import find_partitions_in_ranges, upsert
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import ORDER_ITEMS, ORDERS, Tables
from cartlake.sources.versioned import VersionedTable
from cartlake.sources.zones import Lake
from cartlake.streaming import feeds
from cartlake.streaming.feeds import N_DELIVERIES, Feed

TABLE = "order_item_matches"

# Columns stored for both streams. "time" is an order's purchase time or an item's landing time.
ROW_COLUMNS = ("order_id", "is_item", "order_item_id", "time", "price")

# An item matches its order if it lands within this many hours after the purchase.
MATCH_WINDOW_HOURS = 6


def start_order_item_match(
    orders: DataFrame, items: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts order and item match outcomes. See :func:`order_item_matches`."""
    orders = orders.filter(all_not_null(PURCHASED_AT))
    orders = orders.withColumns({"time": PURCHASED_AT, "is_item": lit(False)})
    items = items.withColumns({"time": "landed_at", "is_item": lit(True)})

    def upsert_batch(batch: DataFrame, _: int) -> None:
        table = _open(batch.sparkSession, lake)
        updates_df = materialize(
            _compute_match_updates(table, batch).withColumn(
                "month", month_start("time")
            )
        )
        upsert(table, updates_df, ["order_id", "is_item", "order_item_id", "month"])

    stream_df = union_all([orders, items]).select(*ROW_COLUMNS)
    return feeds.start_query(
        stream_df, lake.checkpoint(TABLE), upsert_batch, every=every
    )


def order_item_matches(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return items as ``matched`` or ``item_only``, and unmatched orders as ``order_only``."""
    is_item = col("is_item")
    is_matched = col("matched_at").isNotNull()
    outcome = (
        when(~is_item, "order_only").when(is_matched, "matched").otherwise("item_only")
    )
    return (
        _open(spark, lake)
        .read()
        .filter(is_item | ~is_matched)
        .select(
            *ORDER_ITEMS.key,
            outcome.alias("outcome"),
            when(is_item, col("matched_at")).otherwise(col("time")).alias(PURCHASED_AT),
            when(is_item, col("time")).alias("landed_at"),
            "price",
        )
    )


def stream_order_item_match(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    n_deliveries: int = N_DELIVERIES,
) -> DataFrame:
    """Replay and join the order and item streams, flagging rows with no match in the window."""
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    orders_feed, items_feed = (
        Feed.of_job(spark, lake, TABLE, table) for table in (ORDERS, ORDER_ITEMS)
    )
    boundaries = feeds.compute_delivery_boundaries(
        tables.raw(ORDER_ITEMS), "landed_at", n_deliveries
    )
    for delivery_id in range(n_deliveries):
        for feed, arrival_col in (
            (orders_feed, "updated_at"),
            (items_feed, "landed_at"),
        ):
            delivery_df = tables.raw(feed.table).filter(
                feeds.delivery_number(arrival_col, boundaries) == delivery_id
            )
            feed.deliver(delivery_id, delivery_df)
        feeds.drain(
            start_order_item_match(orders_feed.stream(), items_feed.stream(), lake)
        )
    return cast_decimals_to_double(order_item_matches(spark, lake))


def _open(spark: SparkSession, lake: Lake) -> VersionedTable:
    return VersionedTable(spark, lake.delivery(TABLE), "month")


def _compute_match_updates(table: VersionedTable, batch: DataFrame) -> DataFrame:
    """Return new and newly matched rows, with ``matched_at`` set to the purchase time on a match.

    Matching rows and duplicates are close in time, so only the month partitions around the batch's
    timestamps are read.
    """
    combined_df = batch.withColumns(
        {"is_stored": lit(False), "was_matched": lit(False)}
    )
    if table.exists:
        month_bounds = (
            month_start(col("time") + hours_interval(n))
            for n in (-MATCH_WINDOW_HOURS, MATCH_WINDOW_HOURS)
        )
        existing_df = semi_join_on_keys(
            table.read(find_partitions_in_ranges(table, batch, *month_bounds)),
            batch,
            ["order_id"],
        )
        combined_df = combined_df.union(
            existing_df.select(*ROW_COLUMNS, lit(True), all_not_null("matched_at"))
        )
    flag_aggs = [bool_or(name).alias(name) for name in ("is_stored", "was_matched")]
    combined_df = materialize(combined_df.groupBy(*ROW_COLUMNS).agg(*flag_aggs))

    orders = combined_df.filter(~col("is_item"))
    purchases_df = orders.select("order_id", col("time").alias(PURCHASED_AT))
    in_match_window = col("time").between(
        col(PURCHASED_AT), col(PURCHASED_AT) + hours_interval(MATCH_WINDOW_HOURS)
    )
    items = combined_df.filter("is_item").join(purchases_df, "order_id", "left")
    items = items.withColumn("matched_at", when(in_match_window, col(PURCHASED_AT)))
    matches_df = items.groupBy("order_id").agg(F.max("matched_at").alias("matched_at"))
    outcomes_df = union_all(
        [items, join_null_safe(orders, matches_df, ["order_id"], "left")]
    )
    needs_upsert = ~col("is_stored") | (
        all_not_null("matched_at") & ~col("was_matched")
    )
    return outcomes_df.filter(needs_upsert).select(*ROW_COLUMNS, "matched_at")
