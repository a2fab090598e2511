"""Current-state tables for orders, items and customers, maintained from their CDC feeds.

A key's *versions* are its snapshot row and its change records. The most recently updated version
is current. Ties go to change records over the snapshot, then to the highest ``update_id``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cartlake.functions.delivery import PURCHASED_AT
from cartlake.functions.times import TimestampLike, timestamp_literal, month_start
from cartlake.operators.cleaning import deduplicate
from cartlake.operators.joins import split_by_bloom_filter
from cartlake.operators.merge import upsert_newer
from cartlake.sources.scratch import materialize, short_lived_tables
from cartlake.sources.tables import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    ITEM_UPDATES,
    ORDER_ITEMS,
    ORDER_UPDATES,
    ORDERS,
    Table,
    Tables,
)
from cartlake.sources.versioned import CODEC, VersionedTable

# Columns that order a key's versions. Snapshots lack one or both, and nulls sort lowest.
VERSION_COLUMNS = ("updated_at", "update_id")

# Customers have no timestamp to partition by, so they are hashed into buckets.
CUSTOMER_BUCKETS = 16


def is_delete() -> Column:
    """Return whether a change record is a delete."""
    return col("change_type").eqNullSafe("delete")


def customer_bucket() -> Column:
    """Return a customer's hash partition, which depends only on ``customer_id``."""
    return pmod(F.hash("customer_id"), lit(CUSTOMER_BUCKETS))


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Remove tombstones and the ``is_deleted`` column from a store's rows or changelog."""
    return df.filter(~col("is_deleted")).drop("is_deleted")


@dataclass(frozen=True)
class CdcTable:
    """A source snapshot, its CDC feed, and the partitioning of its store."""

    snapshot: Table
    feed: Table
    partition_by: str
    partition: Callable[[], Column]

    def latest_changes(self, updates: DataFrame) -> DataFrame:
        """Return the latest change record per key, with an ``is_deleted`` flag."""
        columns = dict.fromkeys((*self.snapshot.columns, *VERSION_COLUMNS))
        versions = updates.select(*columns, is_delete().alias("is_deleted"))
        return deduplicate(versions, self.snapshot.key, VERSION_COLUMNS)


# Most changes affect recent orders and items, so a load rewrites few month partitions.
CDC_ORDERS = CdcTable(
    ORDERS, ORDER_UPDATES, "purchase_month", lambda: month_start(PURCHASED_AT)
)
CDC_ITEMS = CdcTable(
    ORDER_ITEMS, ITEM_UPDATES, "landed_month", lambda: month_start("landed_at")
)
CDC_CUSTOMERS = CdcTable(CUSTOMERS, CUSTOMER_UPDATES, "bucket", customer_bucket)


class CdcStore:
    """The persisted current state of a CDC table.

    Deleted keys are kept as tombstones so that a late-arriving older change cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str, source: CdcTable):
        self.source = source
        self.table = VersionedTable(spark, path, source.partition_by)

    def start(self, tables: Tables) -> None:
        """Initialize the table from the deduplicated source snapshot, unless it already exists.

        Duplicates are detected by key hash, so only potential duplicates are shuffled.
        """
        if self.table.exists:
            return
        snapshot = self.source.snapshot
        partition_by = self.source.partition_by
        df = tables.raw(snapshot)
        with short_lived_tables(self.table.spark):
            if snapshot.repeats:
                hashed = self._partitioned(df).withColumn(
                    "_hash", xxhash64(*snapshot.key)
                )
                duplicate_hashes = materialize(
                    hashed.groupBy("_hash").count().filter("count > 1")
                )
                candidates, unique = split_by_bloom_filter(
                    hashed, duplicate_hashes, ["_hash"]
                )
                deduplicated = candidates.distinct().hint("rebalance", partition_by)
                df = unique.union(deduplicated).select(df.columns)
            self.start_from(df, rebalance=False)

    def start_from(self, snapshot: DataFrame, rebalance: bool = True) -> None:
        """Initialize the table from a snapshot with one row per key, unless it already exists."""
        if not self.table.exists:
            missing_cols = [
                name for name in VERSION_COLUMNS if name not in snapshot.columns
            ]
            null_cols = {
                name: lit(None).cast(self.source.feed.columns[name])
                for name in missing_cols
            }
            df = snapshot.withColumns(null_cols | {"is_deleted": lit(False)})
            self.table.replace(self._partitioned(df), rebalance=rebalance)

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of changes. The result does not depend on how the feed is batched."""
        with short_lived_tables(self.table.spark):
            latest = self._partitioned(self.source.latest_changes(updates))
            incoming = materialize(latest, compression=CODEC)
            upsert_newer(
                self.table, incoming, self.source.snapshot.key, VERSION_COLUMNS
            )

    def load(
        self, tables: Tables, start: TimestampLike | None, end: TimestampLike | None
    ) -> None:
        """Initialize the table if needed, then merge the changes landed in ``[start, end)``.

        Pass None for either bound to leave that side unbounded.
        """
        self.start(tables)
        updates = tables.raw(self.source.feed)
        if start is not None:
            updates = updates.filter(col("landed_at") >= timestamp_literal(start))
        if end is not None:
            updates = updates.filter(col("landed_at") < timestamp_literal(end))
        self.apply(updates)

    def rows(self) -> DataFrame:
        """Return the current version of every non-deleted row."""
        return drop_tombstones(self.table.read())

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.source.partition_by, self.source.partition())
