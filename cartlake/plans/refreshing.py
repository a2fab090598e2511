"""Incremental refresh of the joined items table and the seller metrics.

Each commit records the input commits it has processed, and a refresh reads the input changelogs
from that point. Refreshes are idempotent: a failed one can be retried, and a repeat is a no-op.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    pmod,
    struct,
    when,
)

from cartlake.functions import delivery
from cartlake.functions.delivery import DELIVERY_TIME_COLUMNS, PURCHASED_AT
from cartlake.functions.money import cast_decimals_to_double, total
from cartlake.functions.times import TimestampLike, month_start
from cartlake.operators.frames import union_all
from cartlake.operators.joins import (
    join_null_safe,
    split_by_bloom_filter,
    with_category,
    semi_join_on_keys,
)
from cartlake.operators.merge import coalesce_for_write
from cartlake.operators.row_changes import (
    COMMIT,
    STEP,
    build_changelog,
    read_changes_since,
    store_changes,
)
from cartlake.plans.joining import join_items_with_month, reconcile_join
from cartlake.plans.stores import (
    CDC_CUSTOMERS,
    CDC_ITEMS,
    CDC_ORDERS,
    CdcTable,
    CdcStore,
)
from cartlake.session import run_concurrently
from cartlake.sources.scratch import materialize, short_lived_tables
from cartlake.sources.tables import CATEGORIES, ORDER_ITEMS, Tables
from cartlake.sources.versioned import CODEC, NULL_PARTITION, VersionedTable
from cartlake.sources.zones import Lake

# Maps each lookup table to the input that references it and the join key.
LOOKUPS = {
    "customers": ("orders", "customer_id"),
    "sellers": ("items", "seller_id"),
    "products": ("items", "product_id"),
}

# The initial join broadcasts lookups up to this many rows to avoid shuffling all items.
MAX_BROADCAST_ROWS = 1_000_000

METRIC_KEYS = ("carrier", "seller_id")
METRIC_COLUMNS = ("n_orders", "n_items", "revenue", "n_valid_deliveries", "n_late")
METRIC_BUCKETS = 8


class JoinedItems:
    """A materialized join of items, orders and lookup tables, partitioned by purchase month.

    A refresh rejoins only the affected orders and rewrites only partitions with changed rows.
    ``changed_in`` identifies the last refresh that inserted or updated a row. The table's changelog
    always includes the before and after images of every item in a changed order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, "purchase_month")

    def refresh(
        self,
        inputs: Mapping[str, DataFrame],
        source_tables: Mapping[str, VersionedTable],
        refresh_id: int,
    ) -> None:
        """Update the table to match the join of ``inputs``, tagging changes with ``refresh_id``.

        ``inputs`` holds the current rows, keyed by the parameter names of
        :func:`join_order_items`. ``source_tables`` holds the versioned tables for orders and any
        other inputs that can change.
        """
        processed_commits = self.table.commit.notes.get("inputs")
        notes = {
            "inputs": {
                name: table.commit.number for name, table in source_tables.items()
            }
        }
        if not self.table.exists:
            joined = join_items_with_month(_with_broadcast_hints(inputs)).withColumn(
                "changed_in", lit(refresh_id)
            )
            check = partial(reconcile_join, inputs["items"])
            self.table.replace(joined, notes=notes, check=check, rebalance=False)
        elif processed_commits != notes["inputs"]:
            changes = {
                name: read_changes_since(table, processed_commits.get(name, 0))
                for name, table in source_tables.items()
            }
            with short_lived_tables(self.table.spark):
                self._rejoin(inputs, changes, refresh_id, notes)

    def _rejoin(
        self,
        inputs: Mapping[str, DataFrame],
        changes: Mapping[str, DataFrame],
        refresh_id: int,
        notes: dict,
    ) -> None:
        order_key = ["order_id"]
        checkpoint = partial(materialize, compression=CODEC)
        affected_ids = checkpoint(_get_affected_order_ids(inputs, changes))
        candidates = {
            n: checkpoint(split_by_bloom_filter(inputs[n], affected_ids, order_key)[0])
            for n in ("items", "orders")
        }

        # Bloom filter false positives are rare, so excluding them is cheaper than matching all ids.
        candidate_ids = union_all(df.select(order_key) for df in candidates.values())
        false_positives = checkpoint(
            join_null_safe(
                candidate_ids, affected_ids, order_key, "left_anti"
            ).distinct()
        )
        filtered_inputs = {
            n: join_null_safe(df, false_positives, order_key, "left_anti")
            for n, df in candidates.items()
        }
        for name in inputs.keys() & LOOKUPS:
            fact_name, join_key = LOOKUPS[name]
            filtered_inputs[name], _ = split_by_bloom_filter(
                inputs[name], candidates[fact_name], [join_key]
            )
        rejoined = join_items_with_month(
            {name: filtered_inputs[name] for name in inputs}
        )

        # Items are in the month of some version of their order, or the null partition if orphaned.
        order_versions = union_all([filtered_inputs["orders"], changes["orders"]])
        order_versions = order_versions.withColumn(
            "purchase_month", month_start(PURCHASED_AT)
        )
        months = self.table.partitions_of(order_versions) | {NULL_PARTITION}
        existing, _ = split_by_bloom_filter(
            self.table.read(months), affected_ids, order_key
        )
        diff = checkpoint(
            _diff_rows(
                join_null_safe(existing, false_positives, order_key, "left_anti"),
                rejoined,
            )
        )
        was_stored = col("changed_in").isNotNull()
        is_current = col("_current").isNotNull()
        before = diff.filter(was_stored).drop("_current")
        after = (
            diff.filter(is_current).drop("_current").fillna({"changed_in": refresh_id})
        )
        reconcile_join(filtered_inputs["items"], after)

        changed = diff.filter(was_stored != is_current)
        changelog_notes = store_changes(
            self.table,
            split_by_bloom_filter(build_changelog(before, after), changed, order_key)[
                0
            ],
        )
        months = self.table.partitions_of(changed)
        existing, unaffected = split_by_bloom_filter(
            self.table.read(months), affected_ids, order_key
        )
        refreshed = after.filter(self.table.partition_name().isin(months))
        output_dfs = [
            unaffected,
            join_null_safe(existing, false_positives, order_key, "left_semi").hint(
                "rebalance", "purchase_month"
            ),
            coalesce_for_write(refreshed, diff.count()),
        ]
        self.table.rewrite(union_all(output_dfs), months, notes=notes | changelog_notes)


class CarrierSellerMetrics:
    """Order, item, revenue and delivery metrics per carrier and seller, maintained from the join.

    Every metric is additive over orders, so a refresh subtracts the changed orders' old
    contributions and adds their new ones without reading any other joined rows.
    """

    def __init__(self, joined: JoinedItems, path: str):
        self.joined = joined.table
        self.table = VersionedTable(self.joined.spark, path, "bucket")

    def refresh(self, run_id: int) -> None:
        """Apply new changes from the join and record the changed groups under ``run_id``."""
        processed_commit = self.table.commit.notes.get("joined_commit", 0)
        if processed_commit == self.joined.commit.number:
            return
        with short_lived_tables(self.table.spark):
            deltas = _compute_metric_deltas(
                read_changes_since(self.joined, processed_commit)
            )
            bucket = pmod(F.hash("seller_id"), lit(METRIC_BUCKETS))
            deltas = materialize(deltas.withColumn("bucket", bucket), compression=CODEC)
            buckets = self.table.partitions_of(deltas)
            existing = (
                self.table.read(buckets) if self.table.exists else deltas.limit(0)
            )
            candidates, unaffected = split_by_bloom_filter(
                existing, deltas, METRIC_KEYS
            )
            groups = materialize(
                _apply_metric_deltas(candidates, deltas), compression=CODEC
            )
            after = groups.filter("n_items > 0")
            changes = build_changelog(
                groups.filter("_moved AND _before IS NOT NULL").select(
                    *METRIC_KEYS, "_before.*"
                ),
                after.filter("_moved").drop("_moved", "_before"),
            )
            notes = {"joined_commit": self.joined.commit.number, "run": run_id}
            refreshed = coalesce_for_write(
                after.drop("_moved", "_before"), groups.count()
            )
            self.table.rewrite(
                refreshed.unionByName(unaffected),
                buckets,
                notes=notes | store_changes(self.table, changes),
            )

    def changed_groups(self, since: int = 0) -> DataFrame:
        """Return the new metrics of the groups changed by each ``run`` after commit ``since``.

        A group with no remaining items is reported with zeros.
        """
        commits = range(since + 1, self.table.commit.number + 1)
        run_ids = lit(
            [self.table.as_of(number).commit.notes["run"] for number in commits]
        )
        new_columns = {name: when(col(STEP) > 0, col(name)) for name in METRIC_COLUMNS}
        new_columns["run"] = get(
            run_ids.cast("array<int>"), col(COMMIT) - commits.start
        )
        return _sum_metrics(
            read_changes_since(self.table, since).withColumns(new_columns),
            "run",
            *METRIC_KEYS,
        )


@dataclass(frozen=True)
class IncrementalRefresh:
    """A set of CDC stores and their downstream join, stored under one ``name`` in the lake.

    ``select`` maps the stores' current rows to the join inputs.
    """

    tables: Tables
    lake: Lake
    name: str
    sources: Mapping[str, CdcTable]
    select: Callable[..., Mapping[str, DataFrame]]

    def start(self) -> None:
        """Initialize each store from its snapshot if it does not exist yet."""
        self._for_each_store(lambda store: store.start(self.tables))

    def merge(self, start: TimestampLike | None, end: TimestampLike | None) -> None:
        """Merge the changes landed in ``[start, end)`` into the stores."""
        self._for_each_store(lambda store: store.load(self.tables, start, end))

    def join(self, refresh_id: int) -> JoinedItems:
        """Refresh the joined table from the current state of the stores."""
        stores = self._stores()
        joined = JoinedItems(self.tables.spark, self.lake.delivery(self.name))
        inputs = self.select(**{name: store.rows() for name, store in stores.items()})
        joined.refresh(
            inputs, {name: store.table for name, store in stores.items()}, refresh_id
        )
        return joined

    def _stores(self) -> dict[str, CdcStore]:
        return {
            name: CdcStore(
                self.tables.spark, self.lake.clean(f"{self.name}_{name}"), source
            )
            for name, source in self.sources.items()
        }

    def _for_each_store(self, action: Callable[[CdcStore], None]) -> None:
        run_concurrently(
            self.tables.spark,
            [partial(action, store) for store in self._stores().values()],
        )


def refresh_wide_items(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cuts: Sequence[TimestampLike] = ("2023-02-01", "2023-03-01"),
) -> DataFrame:
    """Incrementally refresh the wide items table from the order, item and customer CDC feeds.

    The feeds are merged in loads split at the landing times in ``cuts``. Returns the stored
    table, where ``changed_in`` is the last load that changed a row, or 0 for the initial snapshot.
    """
    tables = Tables.for_job(spark, data_dir)
    products = with_category(
        tables.products("product_category_name"), tables.raw(CATEGORIES)
    )

    def select_inputs(
        items: DataFrame, orders: DataFrame, customers: DataFrame
    ) -> dict[str, DataFrame]:
        return {
            "items": items.select(
                *ORDER_ITEMS.key, "product_id", "seller_id", "price", "freight_value"
            ),
            "orders": orders.select(
                "order_id",
                "customer_id",
                "order_status",
                *DELIVERY_TIME_COLUMNS,
                "carrier",
            ),
            "customers": customers.select(
                "customer_id", "customer_unique_id", "customer_state"
            ),
            "sellers": tables.sellers("seller_state"),
            "products": products.select("product_id", "category"),
        }

    sources = {"items": CDC_ITEMS, "orders": CDC_ORDERS, "customers": CDC_CUSTOMERS}
    refresh = IncrementalRefresh(
        tables, Lake.at(spark, lake_root), "current_wide_items", sources, select_inputs
    )
    refresh.start()
    joined = refresh.join(0)
    for load_id, landing_range in enumerate(pairwise([None, *cuts, None]), start=1):
        refresh.merge(*landing_range)
        joined = refresh.join(load_id)
    return cast_decimals_to_double(joined.table.read())


def refresh_seller_metrics(
    tables: Tables,
    lake: Lake,
    run_id: int,
    landing_range: tuple[TimestampLike | None, TimestampLike | None] | None,
) -> CarrierSellerMetrics:
    """Merge the changes in ``landing_range``, then refresh the join and the seller metrics.

    If ``landing_range`` is None, the metrics are built from the snapshots alone.
    """

    def select_inputs(items: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
        return {
            "items": items.select(*ORDER_ITEMS.key, "seller_id", "price"),
            "orders": orders.select("order_id", *DELIVERY_TIME_COLUMNS, "carrier"),
        }

    sources = {"items": CDC_ITEMS, "orders": CDC_ORDERS}
    refresh = IncrementalRefresh(tables, lake, "current_sales", sources, select_inputs)
    refresh.start()
    if landing_range is not None:
        refresh.merge(*landing_range)
    metrics = CarrierSellerMetrics(
        refresh.join(run_id), lake.delivery("carrier_seller_figures")
    )
    metrics.refresh(run_id)
    return metrics


def refresh_seller_figures(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cuts: Sequence[TimestampLike] = ("2023-02-01", "2023-02-01 06:00"),
) -> DataFrame:
    """Incrementally refresh the metrics per carrier and seller, one landing time range per run.

    Run 0 loads the snapshots, and later runs are split at the landing times in ``cuts``.
    Returns the groups changed by each run, with their new metrics.
    """
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    for run_id, landing_range in enumerate([None, *pairwise([None, *cuts, None])]):
        metrics = refresh_seller_metrics(tables, lake, run_id, landing_range)
    return cast_decimals_to_double(metrics.changed_groups())


def _with_broadcast_hints(inputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add broadcast hints to item lookups with at most ``MAX_BROADCAST_ROWS`` rows."""

    def broadcast_if_small(name: str, df: DataFrame) -> DataFrame:
        is_item_lookup = name in LOOKUPS and LOOKUPS[name][0] == "items"
        return (
            broadcast(df) if is_item_lookup and df.count() <= MAX_BROADCAST_ROWS else df
        )

    return {name: broadcast_if_small(name, df) for name, df in inputs.items()}


def _get_affected_order_ids(
    inputs: Mapping[str, DataFrame], changes: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ids of orders affected by a change to the order, an item or a lookup row."""

    def get_affected_rows(name: str) -> DataFrame:
        if name not in LOOKUPS:
            return changes[name]
        fact_name, join_key = LOOKUPS[name]
        return semi_join_on_keys(inputs[fact_name], changes[name], [join_key])

    return union_all(
        get_affected_rows(name).select("order_id") for name in changes
    ).distinct()


def _diff_rows(existing: DataFrame, current: DataFrame) -> DataFrame:
    """Full outer join on whole rows: ``changed_in`` marks existing rows, ``_current`` current."""
    row_struct = struct(*current.columns).alias("_row")
    flagged = current.select(row_struct, lit(True).alias("_current"))
    joined = existing.select(row_struct, "changed_in").join(flagged, "_row", "full")
    return joined.select("_row.*", "changed_in", "_current")


def _compute_metric_deltas(changes: DataFrame) -> DataFrame:
    """Compute net metric deltas per group from the join's changelog, omitting unchanged groups."""
    per_order = changes.groupBy(COMMIT, STEP, "order_id", *METRIC_KEYS).agg(
        lit(1).alias("n_orders"),
        count("*").alias("n_items"),
        total("price").alias("revenue"),
        count_if(delivery.is_valid()).alias("n_valid_deliveries"),
        count_if(delivery.is_late()).alias("n_late"),
    )
    signed = per_order.withColumns(
        {name: col(name) * col(STEP) for name in METRIC_COLUMNS}
    )
    return _sum_metrics(signed, *METRIC_KEYS).filter(
        greatest(*map(F.abs, METRIC_COLUMNS)) > 0
    )


def _apply_metric_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add the deltas per group. ``_moved`` flags changed groups; ``_before`` holds old values."""
    before = existing.withColumn("_before", struct("bucket", *METRIC_COLUMNS))
    return (
        union_all([before, deltas])
        .groupBy(*METRIC_KEYS, "bucket")
        .agg(
            *(total(name).alias(name) for name in METRIC_COLUMNS),
            bool_or(col("_before").isNull()).alias("_moved"),
            F.max("_before").alias("_before"),
        )
    )


def _sum_metrics(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(total(name).alias(name) for name in METRIC_COLUMNS))
