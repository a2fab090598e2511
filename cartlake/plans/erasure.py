"""Erase buyers' PII on request while preserving sales history."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, count, count_if, lit, xxhash64

from cartlake.errors import AuditError
from cartlake.functions.delivery import PURCHASED_AT
from cartlake.functions.money import total
from cartlake.functions.reviews import MESSAGE, TITLE
from cartlake.functions.times import month_start
from cartlake.operators.frames import union_all
from cartlake.operators.joins import semi_join_on_keys
from cartlake.operators.merge import union_with_stored
from cartlake.plans.stores import customer_bucket, is_delete
from cartlake.session import run_concurrently
from cartlake.sources import editions, files
from cartlake.sources.scratch import materialize, short_lived_tables
from cartlake.sources.tables import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    ORDERS,
    REVIEWS,
    Table,
    Tables,
)
from cartlake.sources.versioned import VersionedTable
from cartlake.sources.zones import Lake, read_table, write_table


@dataclass(frozen=True)
class PiiTable:
    """A table whose PII columns are listed in ``personal``.

    If ``time`` is set, the table is partitioned by month and erasure sets those columns to null.
    Otherwise the entire row is treated as PII and erasure deletes it.
    """

    source: Table
    personal: Sequence[str]
    time: str | None = None

    def month(self) -> Column:
        """Return the row's reporting month, or null if the table has no time column."""
        return (month_start(self.time) if self.time else lit(None).cast("date")).alias(
            "month"
        )

    def is_personal(self) -> Column:
        """Return a predicate matching rows with at least one non-null PII column."""
        return coalesce(*self.personal).isNotNull()

    def erased(self, df: DataFrame) -> DataFrame:
        """Set the PII columns to null, or drop all rows if the entire row is PII."""
        null_columns = dict.fromkeys(self.personal, lit(None).cast("string"))
        return df.withColumns(null_columns) if self.time else df.limit(0)


# Listed in erasure order. Each table is erased before the table used to look up its keys, so a
# restarted job can still find all remaining rows.
PII_TABLES = (
    PiiTable(REVIEWS, (TITLE, MESSAGE), time="review_creation_date"),
    PiiTable(ORDERS, ("customer_id",), time=PURCHASED_AT),
    PiiTable(CUSTOMERS, ("customer_id",)),
)


class BuyerData:
    """Versioned customer, order and review tables that support erasing a buyer's PII."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake
        self.stored = {}
        for table in PII_TABLES:
            name = table.source.name
            partition_by = "month" if table.time else "bucket"
            self.stored[name] = VersionedTable(
                spark, lake.clean(f"erasable_{name}"), partition_by
            )

    def start_from(self, read_source: Callable[[Table], DataFrame]) -> None:
        """Initialize each table from its source, skipping tables that already exist."""

        def initialize_table(table: PiiTable) -> None:
            target = self.stored[table.source.name]
            if not target.exists:
                partition = table.month() if table.time else customer_bucket()
                target.replace(
                    read_source(table.source).withColumn(target.partition_by, partition)
                )

        run_concurrently(
            self.spark, [partial(initialize_table, table) for table in PII_TABLES]
        )

    def erase(self, requests: DataFrame) -> DataFrame:
        """Erase each requested ``customer_id`` and all other customer IDs of the same buyer.

        Only affected partitions are rewritten. The audit record stores row counts per
        ``table_name`` and ``month`` and lists superseded folders for removal. Returns the recorded
        counts alongside the current ones. The operation is idempotent.
        """
        with short_lived_tables(self.spark):
            requested_ids = materialize(
                requests.select("customer_id").dropna().distinct()
            )
            request_hash = requested_ids.agg(
                F.hex(bit_xor(xxhash64("customer_id")))
            ).first()[0]
            audit_path = self.lake.control(f"erasures/{request_hash or 0}")
            keys_by_table = self._affected_keys(requested_ids)
            for table in PII_TABLES:
                self._erase_from(table, keys_by_table[table.source.name], audit_path)
        if not files.exists(self.spark, f"{audit_path}/to_remove.json"):
            folders = [
                path
                for table in self.stored.values()
                for path in table.superseded_folders()
            ]
            files.create_json(
                self.spark, f"{audit_path}/to_remove.json", {"folders": folders}
            )
        return union_all(self._report(table, audit_path) for table in PII_TABLES)

    def _affected_keys(self, requested_ids: DataFrame) -> dict[str, DataFrame]:
        """Map each table name to a single-column DataFrame of the keys to erase."""

        def lookup_keys(table: Table, keys: DataFrame, column: str) -> DataFrame:
            matched = semi_join_on_keys(
                self.stored[table.name].read(), keys, keys.columns
            )
            return materialize(matched.select(column).dropna().distinct())

        buyer_ids = lookup_keys(CUSTOMERS, requested_ids, "customer_unique_id")
        customer_ids = requested_ids.union(
            lookup_keys(CUSTOMERS, buyer_ids, "customer_id")
        )
        review_ids = lookup_keys(
            REVIEWS, lookup_keys(ORDERS, customer_ids, "order_id"), "review_id"
        )
        return {
            CUSTOMERS.name: customer_ids,
            ORDERS.name: customer_ids,
            REVIEWS.name: review_ids,
        }

    def _erase_from(self, table: PiiTable, keys: DataFrame, audit_path: str) -> None:
        name = table.source.name
        target = self.stored[table.source.name]

        def find_remaining_pii() -> DataFrame:
            return semi_join_on_keys(
                target.read().filter(table.is_personal()), keys, keys.columns
            )

        affected = materialize(find_remaining_pii())
        if name not in editions.current_editions(self.spark, audit_path):
            dfs_by_metric = {"n_before": target.read(), "n_changed": affected}
            counts = (
                df.groupBy(table.month()).agg(count("*").alias(metric))
                for metric, df in dfs_by_metric.items()
            )
            write_table(_combine_monthly_counts(counts), f"{audit_path}/{name}")
        if partitions := target.partitions_of(affected):
            replaced_keys = affected.select(*table.source.key)
            merged = union_with_stored(
                table.erased(affected), target, partitions, without=replaced_keys
            )
            target.replace(merged, partitions)
        if not find_remaining_pii().isEmpty():
            raise AuditError(f"{name} still holds values that were to be erased")

    def _report(self, table: PiiTable, audit_path: str) -> DataFrame:
        name = table.source.name
        aggs = (
            count("*").alias("n_after"),
            count_if(table.is_personal()).alias("n_personal"),
        )
        counts_after = self.stored[name].read().groupBy(table.month()).agg(*aggs)
        counts = _combine_monthly_counts(
            [read_table(self.spark, f"{audit_path}/{name}"), counts_after]
        )
        return counts.select(lit(name).alias("table_name"), "*")


def erase_buyers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Erase buyers deleted in the change feed from the customer, order and review tables.

    Their orders and review scores are retained, with the customer ID and review text set to null.
    Returns the erasure counts per table and month.
    """
    tables = Tables.for_job(spark, data_dir)
    buyer_data = BuyerData(spark, Lake.at(spark, lake_root))
    buyer_data.start_from(tables.read)
    return buyer_data.erase(tables.raw(CUSTOMER_UPDATES).filter(is_delete()))


def _combine_monthly_counts(counts: Iterable[DataFrame]) -> DataFrame:
    """Combine monthly counts into one row per month, filling missing counts with 0."""
    df = union_all(counts)
    return df.groupBy("month").agg(
        *(total(name).alias(name) for name in df.columns[1:])
    )
