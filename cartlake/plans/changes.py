"""Jobs for the orders CDC feed. See :mod:`cartlake.plans.stores` for version precedence."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from cartlake.functions.delivery import (
    APPROVED_AT,
    DELIVERED_AT,
    DELIVERY_TIME_COLUMNS,
    SHIPPED_AT,
    PURCHASED_AT,
)
from cartlake.functions.money import total
from cartlake.functions.times import (
    TimestampLike,
    day_of,
    hours_between,
    timestamp_literal,
    slice_start,
)
from cartlake.operators import ordered
from cartlake.operators.cleaning import deduplicate
from cartlake.operators.frames import union_all
from cartlake.operators.intervals import daily_occupancy
from cartlake.operators.row_changes import STEP, read_changes_since
from cartlake.plans.stores import (
    CDC_ORDERS,
    VERSION_COLUMNS,
    CdcStore,
    is_delete,
    drop_tombstones,
)
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import ORDER_UPDATES, ORDERS, Tables
from cartlake.sources.versioned import VersionedTable
from cartlake.sources.zones import Lake, publish_delivery

SUMMARY_KEYS = ("purchase_month", "order_status")

# Maps each milestone timestamp column to the status it starts, in expected chronological order.
MILESTONES = {
    PURCHASED_AT: "created",
    APPROVED_AT: "approved",
    SHIPPED_AT: "shipped",
    DELIVERED_AT: "delivered",
}


def status_after_change() -> Column:
    """Return the order status after a CDC record is applied, or ``deleted`` for a delete."""
    return when(is_delete(), "deleted").otherwise(col("order_status"))


class OrderSummary:
    """Order counts by month and status, maintained incrementally from the order store.

    The summary tracks the last processed commit of the orders table. A refresh reads only the
    orders changed since then and is idempotent, so retries and reruns never double-count.
    """

    def __init__(self, store: CdcStore, path: str):
        self.orders = store.table
        self.table = VersionedTable(self.orders.spark, path, "purchase_month")

    def start(self) -> None:
        """Initialize the summary from the first orders commit if it does not exist yet."""
        if not self.table.exists:
            grouped = drop_tombstones(self.orders.as_of(1).read()).groupBy(
                *SUMMARY_KEYS
            )
            counts = grouped.agg(count("*").alias("n_orders"))
            self.table.replace(counts, notes={"orders_commit": 1})

    def refresh(self) -> DataFrame:
        """Apply pending order changes and return how many orders left and entered each group."""
        self.start()
        processed_commit = self.table.commit.notes["orders_commit"]
        latest_commit = self.orders.commit.number
        # Deltas sum to zero for an order that stayed in, or returned to, its original group.
        order_deltas = drop_tombstones(
            read_changes_since(self.orders, processed_commit)
        ).groupBy("order_id", *SUMMARY_KEYS)
        transitions = materialize(
            order_deltas.agg(F.sum(STEP).alias("net"))
            .filter("net != 0")
            .groupBy(*SUMMARY_KEYS)
            .agg(
                count_if(col("net") < 0).alias("n_left"),
                count_if(col("net") > 0).alias("n_entered"),
            )
        )
        if processed_commit < latest_commit:
            affected_partitions = self.table.partitions_of(transitions)
            net_change = (col("n_entered") - col("n_left")).alias("n_orders")
            counts = transitions.select(*SUMMARY_KEYS, net_change).unionByName(
                self.table.read(affected_partitions)
            )
            updated_counts = counts.groupBy(*SUMMARY_KEYS).agg(
                F.sum("n_orders").alias("n_orders")
            )
            self.table.replace(
                updated_counts.filter("n_orders > 0"),
                affected_partitions,
                notes={"orders_commit": latest_commit},
            )
        return transitions


def upsert_orders(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cuts: Sequence[TimestampLike] = ("2023-02-01",),
) -> DataFrame:
    """Merge the CDC feed into the order store and return the current orders.

    The feed is merged in batches, split at the landing timestamps in ``cuts``.
    """
    tables = Tables.for_job(spark, data_dir)
    store = CdcStore(
        spark, Lake.at(spark, lake_root).clean("current_orders"), CDC_ORDERS
    )
    for start, end in pairwise([None, *cuts, None]):
        store.load(tables, start, end)
    return store.rows().select(
        "order_id",
        "customer_id",
        "order_status",
        *DELIVERY_TIME_COLUMNS,
        "carrier",
        *VERSION_COLUMNS
    )


def refresh_order_summary(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Count orders by month and status, then refresh the counts incrementally from the CDC feed.

    Returns each group's count before and after, and how many orders left and entered it.
    """
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    store = CdcStore(spark, lake.clean("current_orders"), CDC_ORDERS)
    store.start(tables)
    summary = OrderSummary(store, lake.delivery("order_summary"))
    summary.start()
    counts_before = summary.table.read().withColumnRenamed("n_orders", "n_before")
    store.apply(tables.raw(ORDER_UPDATES))
    transitions = summary.refresh()
    counts_after = summary.table.read().withColumnRenamed("n_orders", "n_after")
    metrics = [
        total(name).alias(name)
        for name in ("n_before", "n_left", "n_entered", "n_after")
    ]
    return (
        union_all([counts_before, transitions, counts_after])
        .groupBy(*SUMMARY_KEYS)
        .agg(*metrics)
    )


def build_status_history(tables: Tables, from_purchase: bool = False) -> DataFrame:
    """Build an SCD Type 2 history of each order's status.

    A period is valid from its first version until the next period begins, so an order's periods
    have no gaps or overlaps. Versions with the same timestamp are deduplicated, with ``update_id``
    as the tiebreaker. With ``from_purchase``, periods before the snapshot are inferred from the
    order's milestone timestamps.
    """
    snapshot = tables.raw(ORDERS).select(
        "order_id", "updated_at", lit(None), "order_status"
    )
    if from_purchase:
        snapshot = snapshot.union(_infer_milestone_versions(tables.raw(ORDERS)))
    updates = tables.raw(ORDER_UPDATES).select(
        "order_id", *VERSION_COLUMNS, status_after_change().alias("status")
    )
    partition_cols = ["order_id"]
    sort_cols = ["updated_at"]
    versions = deduplicate(
        updates.union(snapshot), [*partition_cols, *sort_cols], ["update_id"]
    )

    blocks = ordered.split_into_blocks(versions, partition_cols, sort_cols)
    last_version = ordered.max_of(struct("updated_at", "status"))
    with_previous = ordered.with_preceding(
        blocks, partition_cols, sort_cols, previous=last_version
    )
    status_changed = col("previous").isNull() | ~col("status").eqNullSafe(
        col("previous.status")
    )
    period_starts = materialize(with_previous.filter(status_changed).drop("previous"))
    periods = ordered.with_neighbours(
        period_starts,
        partition_cols,
        sort_cols,
        preceding={"n_earlier": ordered.row_count()},
        following={"valid_to": ordered.min_of("updated_at")},
    )
    return periods.select(
        "order_id",
        (col("n_earlier") + 1).cast("int").alias("period_no"),
        "status",
        col("updated_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def order_status_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the order status history for point-in-time queries."""
    path = Lake.at(spark, lake_root).delivery("order_status_history")
    return publish_delivery(build_status_history(Tables.for_job(spark, data_dir)), path)


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day order counts per status, for days with changes.

    Derives the historical backlog from the status history, so no daily snapshots are needed.
    History that predates the CDC feed is inferred from each order's purchase, approval,
    shipment and delivery timestamps.
    """
    periods = build_status_history(Tables.for_job(spark, data_dir), from_purchase=True)
    daily_counts = daily_occupancy(periods, "status", "valid_from", "valid_to")
    return daily_counts.withColumnRenamed("n_open", "n_orders")


def order_snapshot_diff(
    spark: SparkSession, data_dir: str, landed_before: TimestampLike = "2023-02-01"
) -> DataFrame:
    """List orders added, removed or changed by CDC records that landed before ``landed_before``.

    Orders that differ only in ``updated_at`` are excluded.
    """
    tables = Tables.for_job(spark, data_dir)
    updates = tables.raw(ORDER_UPDATES).filter(
        col("landed_at") < timestamp_literal(landed_before)
    )
    compare_cols = sorted(ORDERS.columns.keys() - {"order_id", "updated_at"})
    latest_updates = CDC_ORDERS.latest_changes(updates).select(
        "order_id",
        "updated_at",
        when(~col("is_deleted"), struct(*compare_cols)).alias("new"),
    )
    snapshot = tables.orders().select(
        "order_id",
        col("updated_at").alias("stored_at"),
        struct(*compare_cols).alias("old"),
    )
    is_new = col("old").isNull()
    is_deleted = col("new").isNull()
    should_apply = is_new | (col("updated_at") >= col("stored_at"))
    change_type = when(is_new, "added").when(is_deleted, "removed").otherwise("changed")
    changed_cols = [
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in compare_cols
    ]
    return (
        latest_updates.join(snapshot, "order_id", "left")
        .filter(should_apply & ~col("old").eqNullSafe(col("new")))
        .select(
            "order_id",
            change_type.alias("change"),
            when(change_type == "changed", concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            col("old.order_status").alias("old_status"),
            col("new.order_status").alias("new_status"),
        )
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order updates per landing date, to size each run's lookback window.

    ``n_missed`` counts updates that landed in a later six-hour slice than their event time.
    ``n_overtaken`` counts updates that landed after a newer update to the same order.
    """
    updates = Tables.for_job(spark, data_dir).updates(
        "order_id", "updated_at", "landed_at"
    )
    # Break ties by landing time so updates with equal event times are not mutually out of order.
    partition_cols = ["order_id"]
    sort_cols = ["updated_at", "landed_at"]
    updates = ordered.with_neighbours(
        ordered.split_into_blocks(updates.drop("update_id"), partition_cols, sort_cols),
        partition_cols,
        sort_cols,
        following={"successor_landed_at": ordered.min_of("landed_at")},
    )
    is_late = slice_start("landed_at") > slice_start("updated_at")
    delay_hours = hours_between("updated_at", "landed_at")
    return updates.groupBy(day_of("landed_at").alias("landing_date")).agg(
        count("*").alias("n_updates"),
        count_if(is_late).alias("n_missed"),
        count_distinct(when(is_late, slice_start("updated_at"))).alias(
            "n_slices_to_reload"
        ),
        count_if(col("successor_landed_at") < col("landed_at")).alias("n_overtaken"),
        F.max(delay_hours).alias("max_delay_hours"),
        avg(delay_hours).alias("mean_delay_hours"),
    )


def _infer_milestone_versions(orders: DataFrame) -> DataFrame:
    """Infer each order's pre-snapshot versions from its milestone timestamps.

    A milestone is skipped as invalid unless it precedes all later milestones and ``updated_at``.
    """
    timestamp_cols = [*MILESTONES, "updated_at"]
    versions = []
    for position, (timestamp_col, status) in enumerate(MILESTONES.items(), start=1):
        is_chronological = col(timestamp_col) < array_min(
            array(*timestamp_cols[position:])
        )
        versions.append(
            when(
                is_chronological,
                struct(col(timestamp_col).alias("at"), lit(status).alias("status")),
            )
        )
    milestones = orders.select("order_id", inline(array_compact(array(*versions))))
    return milestones.select("order_id", "at", lit(None), "status")
