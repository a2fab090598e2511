"""Incrementally maintained streaming aggregate tables.

Each query deduplicates by key, aggregates, and rewrites only the month partitions whose groups
changed in a micro-batch. No query uses a watermark, because rows must be counted however late
they arrive. The trade-off is that state grows with the number of distinct keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.delivery import ESTIMATED_DELIVERY_AT
from cartlake.functions.money import cast_decimals_to_double, total
from cartlake.functions.times import (
    SLICE_HOURS,
    hours_interval,
    month_start,
    slice_start,
    week_start,
)
from cartlake.operators.joins import semi_join_on_keys, with_seller_state
from cartlake.operators.merge import (
    union_with_stored,
    find_partitions_in_ranges,
    upsert,
)
from cartlake.plans.changes import status_after_change
from cartlake.plans.stores import VERSION_COLUMNS, is_delete
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import ORDER_ITEMS, ORDER_UPDATES, Tables
from cartlake.sources.versioned import VersionedTable
from cartlake.sources.zones import Lake
from cartlake.streaming.feeds import (
    N_DELIVERIES,
    Feed,
    replay,
    start_query,
    without_repeats,
)


@dataclass(frozen=True)
class LiveTable:
    """A delivery table maintained by a streaming aggregation.

    It is partitioned by the month of ``time``, so a batch rewrites only the affected months.
    Rows with the ``deleted`` column set are tombstones that delete their key. If a group can move
    to an earlier month, ``latest_time`` is the upper bound when searching for its old partition.
    """

    name: str
    keys: Sequence[str]
    time: str
    deleted: str | None = None
    latest_time: str | None = None

    def start(
        self, aggregated_df: DataFrame, lake: Lake, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts the groups changed by each micro-batch."""
        # If the month is derived from the key, only the batch's own partitions need to be searched.
        keys = [*self.keys, "month"] if self.time in self.keys else self.keys

        def write_batch(batch_df: DataFrame, _: int) -> None:
            table = self._open(batch_df.sparkSession, lake)
            search_partitions = None
            if self.latest_time:
                search_partitions = find_partitions_in_ranges(
                    table,
                    batch_df,
                    month_start(self.time),
                    month_start(self.latest_time),
                )
            delete_where = col(self.deleted) if self.deleted else None
            changes = batch_df.withColumn("month", month_start(self.time))
            upsert(table, changes, keys, delete_where, search=search_partitions)

        return start_query(
            aggregated_df, lake.checkpoint(self.name), write_batch, "update", every
        )

    def add(self, batch_totals: DataFrame, lake: Lake, batch_id: int) -> None:
        """Add a batch's totals to the stored totals, committing the batch ID for idempotency."""
        table = self._open(batch_totals.sparkSession, lake)
        keys = [*self.keys, "month"]
        if batch_id > table.commit.notes.get("batch", -1):
            batch_totals = materialize(
                batch_totals.withColumn("month", month_start(self.time))
            )
            months = table.partitions_of(batch_totals)
            sum_exprs = [
                F.sum(name).cast(data_type).alias(name)
                for name, data_type in batch_totals.drop(*keys).dtypes
            ]
            merged_df = (
                union_with_stored(batch_totals, table, months, without=None)
                .groupBy(*keys)
                .agg(*sum_exprs)
            )
            table.replace(merged_df, months, notes={"batch": batch_id})

    def read(self, spark: SparkSession, lake: Lake) -> DataFrame:
        """Read the table's current rows."""
        return (
            self._open(spark, lake).read().drop("month", *filter(None, [self.deleted]))
        )

    def _open(self, spark: SparkSession, lake: Lake) -> VersionedTable:
        return VersionedTable(spark, lake.delivery(self.name), "month")


SLICE_COUNTS = LiveTable(
    "slice_counts", ("window_start", "status"), time="window_start"
)
ORDER_STATE = LiveTable(
    "order_state",
    ("order_id",),
    "first_updated_at",
    deleted="is_deleted",
    latest_time="updated_at",
)
WEEKLY_SELLER_SALES = LiveTable(
    "weekly_seller_sales",
    ("seller_id", "week_start", "seller_state"),
    time="week_start",
)


def start_slice_counts(
    updates: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Count changes per six-hour window and status, and how many arrived after the window ended."""
    window_start = slice_start("updated_at")
    changes = updates.select(
        *VERSION_COLUMNS, "change_type", "order_status", "landed_at"
    )
    counts = (
        without_repeats(changes, ORDER_UPDATES.key)
        .groupBy(
            window_start.alias("window_start"), status_after_change().alias("status")
        )
        .agg(
            count("*").alias("n_updates"),
            count_if(
                col("landed_at") >= window_start + hours_interval(SLICE_HOURS)
            ).alias("n_late"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return SLICE_COUNTS.start(counts, lake, every)


def start_order_state(
    updates: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest version of each order. Deleted orders remain only in the state store."""
    value_columns = ["order_status", "carrier", ESTIMATED_DELIVERY_AT]
    versions = updates.select(
        "order_id", *VERSION_COLUMNS, *value_columns, is_delete().alias("is_deleted")
    )
    orders = (
        without_repeats(versions, ORDER_UPDATES.key)
        .groupBy("order_id")
        .agg(
            F.max(struct(*VERSION_COLUMNS, *value_columns, "is_deleted")).alias(
                "latest"
            ),
            count("*").alias("n_updates"),
            F.min("updated_at").alias("first_updated_at"),
        )
    )
    latest_columns = [
        f"latest.{name}" for name in (*value_columns, "updated_at", "is_deleted")
    ]
    return ORDER_STATE.start(
        orders.select("order_id", *latest_columns, "n_updates", "first_updated_at"),
        lake,
        every,
    )


def start_seller_sales(
    items: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    lake: Lake,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain item count, revenue and weight per seller and arrival week, using static lookups."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        WEEKLY_SELLER_SALES.add(
            weekly_seller_sales(batch_df, sellers, products), lake, batch_id
        )

    sold_items = items.select(
        *ORDER_ITEMS.key, "seller_id", "product_id", "price", "landed_at"
    )
    checkpoint = lake.checkpoint(WEEKLY_SELLER_SALES.name)
    return start_query(
        without_repeats(sold_items, ORDER_ITEMS.key),
        checkpoint,
        write_batch,
        every=every,
    )


def weekly_seller_sales(
    items: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute weekly sales per seller for one batch.

    Aggregating before the lookup joins keeps best sellers from becoming hot keys.
    """
    per_product = items.groupBy(
        "seller_id", week_start("landed_at").alias("week_start"), "product_id"
    )
    weights = semi_join_on_keys(
        products.select("product_id", "product_weight_g"), items, ["product_id"]
    )
    sales = (
        per_product.agg(count("*").alias("n_items"), total("price").alias("revenue"))
        .join(weights, "product_id", "left")
        .groupBy("seller_id", "week_start")
        .agg(
            F.sum("n_items").alias("n_items"),
            F.sum("revenue").alias("revenue"),
            total(col("n_items") * col("product_weight_g")).alias("weight_g"),
        )
    )
    return with_seller_state(sales, semi_join_on_keys(sellers, items, ["seller_id"]))


def stream_slice_counts(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    n_deliveries: int = N_DELIVERIES,
) -> DataFrame:
    """Stream the change feed into counts per six-hour window and status, including late data."""
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    feed = Feed.of_job(spark, lake, SLICE_COUNTS.name, ORDER_UPDATES)
    replay(
        tables, feed, "landed_at", lambda df: start_slice_counts(df, lake), n_deliveries
    )
    return SLICE_COUNTS.read(spark, lake)


def stream_order_state(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    n_deliveries: int = N_DELIVERIES,
) -> DataFrame:
    """Stream the change feed into a live table with the current state of every order."""
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    feed = Feed.of_job(spark, lake, ORDER_STATE.name, ORDER_UPDATES)
    replay(
        tables, feed, "landed_at", lambda df: start_order_state(df, lake), n_deliveries
    )
    return ORDER_STATE.read(spark, lake)


def stream_seller_sales(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    n_deliveries: int = N_DELIVERIES,
) -> DataFrame:
    """Stream order items, enriched with seller and product data, into weekly sales per seller."""
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    feed = Feed.of_job(spark, lake, WEEKLY_SELLER_SALES.name, ORDER_ITEMS)

    def start_stream(items: DataFrame) -> StreamingQuery:
        return start_seller_sales(items, tables.sellers(), tables.products(), lake)

    replay(tables, feed, "landed_at", start_stream, n_deliveries)
    weekly_sales = WEEKLY_SELLER_SALES.read(spark, lake)
    return cast_decimals_to_double(
        weekly_sales.select(*WEEKLY_SELLER_SALES.keys, "n_items", "revenue", "weight_g")
    )
