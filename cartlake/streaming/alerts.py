"""Alerts for approved orders that are not shipped or closed by their dispatch deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.times import hours_interval, month_start
from cartlake.operators.merge import find_partitions_in_ranges, upsert
from cartlake.plans.stores import is_delete
from cartlake.sources.tables import ORDER_UPDATES, TIME, Tables
from cartlake.sources.versioned import NULL_PARTITION, VersionedTable
from cartlake.sources.zones import Lake
from cartlake.streaming.feeds import N_DELIVERIES, Feed, replay, start_query

TABLE = "dispatch_alerts"
DISPATCH_DEADLINE_HOURS = 120
CLOSING_STATUSES = ("shipped", "delivered", "canceled", "unavailable")
COLUMNS = ("order_id", "approved_at", "deadline", "closed_at")


def start_dispatch_alerts(
    updates: DataFrame,
    lake: Lake,
    dispatch_hours: int = DISPATCH_DEADLINE_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Raise an alert for each order still open ``dispatch_hours`` after its first approval.

    Deadlines are compared with the maximum event time across all orders, so an order can trigger
    an alert without receiving another update. A late-arriving event that shows the order closed
    on time retracts the alert.
    """
    status = col("order_status")
    updated_at = col("updated_at")
    order_times = updates.groupBy("order_id").agg(
        F.min(when(status == "approved", updated_at)).alias("approved_at"),
        F.min(when(is_delete() | status.isin(*CLOSING_STATUSES), updated_at)).alias(
            "closed_at"
        ),
        F.max(updated_at).alias("last_change"),
    )
    # A late-arriving approval can move a deadline earlier; ``latest_deadline`` bounds its old values.
    base_columns = {"deadline": "approved_at", "latest_deadline": "last_change"}
    return start_query(
        order_times.withColumns(
            {
                name: col(base) + hours_interval(dispatch_hours)
                for name, base in base_columns.items()
            }
        ),
        lake.checkpoint(TABLE),
        lambda batch_df, _: _update_alerts(
            _open(batch_df.sparkSession, lake), batch_df
        ),
        "update",
        every,
    )


def read_active_alerts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the currently active alerts."""
    return (
        _open(spark, lake)
        .read()
        .filter(col("raised_month").isNotNull())
        .select(*COLUMNS)
    )


def stream_dispatch_alerts(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    n_deliveries: int = N_DELIVERIES,
) -> DataFrame:
    """Stream the change feed and return the orders not dispatched within five days of approval."""
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    feed = Feed.of_job(spark, lake, TABLE, ORDER_UPDATES)
    replay(
        tables,
        feed,
        "landed_at",
        lambda df: start_dispatch_alerts(df, lake),
        n_deliveries,
    )
    return read_active_alerts(spark, lake)


def _open(spark: SparkSession, lake: Lake) -> VersionedTable:
    """Open the alerts table, partitioned by month raised. Pending orders use the null partition."""
    return VersionedTable(spark, lake.delivery(TABLE), "raised_month")


def _update_alerts(table: VersionedTable, batch_df: DataFrame) -> None:
    """Advance the maximum event time and check changed and pending orders' deadlines against it."""
    previous_event_time = lit(table.commit.notes.get("clock")).cast(TIME)
    max_event_time = batch_df.agg(
        greatest(F.max("last_change"), previous_event_time).cast("string")
    ).first()[0]
    months = find_partitions_in_ranges(
        table, batch_df, month_start("deadline"), month_start("latest_deadline")
    )
    approved_df = batch_df.filter(col("approved_at").isNotNull()).select(*COLUMNS)
    if table.exists:
        pending_df = table.read([NULL_PARTITION]).select(*COLUMNS)
        approved_df = approved_df.unionByName(
            pending_df.join(approved_df, "order_id", "left_anti")
        )
    is_overdue = col("deadline") < lit(max_event_time).cast(TIME)
    upsert(
        table,
        approved_df.withColumn(
            "raised_month", when(is_overdue, month_start("deadline"))
        ),
        ["order_id"],
        delete_where=col("closed_at").isNotNull()
        & (col("closed_at") <= col("deadline")),
        notes={"clock": max_event_time},
        search=months | {NULL_PARTITION},
    )
