"""Incremental loads that run every six hours and read only newly landed files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, pmod, zeroifnull
from pyspark.sql.types import StructType

from cartlake.functions.money import cast_decimals_to_double, total
from cartlake.functions.times import (
    TimestampLike,
    boundary_label,
    day_of,
    timestamp_literal,
    slice_start_from_number,
    slice_number,
)
from cartlake.operators.cleaning import REASONS, deduplicate, split_rejects
from cartlake.operators.joins import semi_join_on_keys
from cartlake.operators.merge import MergePlan, union_with_stored, plan_merge
from cartlake.operators.row_changes import STEP, read_changes_since, store_changes
from cartlake.plans.batch import (
    CARRIER_TABLE,
    JOINED_TABLE,
    LENIENT_COLUMNS,
    SELLER_TABLE,
    LandingBatch,
)
from cartlake.plans.cataloging import register_delivered_table
from cartlake.plans.conversion import filter_archived_files, restore_landing
from cartlake.plans.refreshing import JoinedItems
from cartlake.session import run_concurrently
from cartlake.sources import editions, landing
from cartlake.sources.landing import (
    DATASETS,
    LANDED_CUSTOMERS,
    LANDED_ITEMS,
    LANDED_ORDERS,
)
from cartlake.sources.scratch import materialize, short_lived_tables
from cartlake.sources.staging import validate_records
from cartlake.sources.tables import PRODUCTS, SELLERS, Table, Tables
from cartlake.sources.versioned import VersionedTable
from cartlake.sources.zones import Lake, read_table, write_table

LOADED_FILES_SCHEMA = "path string, folder string, file_id bigint, run string"
RUN_REPORT_SCHEMA = (
    "run_at timestamp_ntz, n_files bigint, n_records bigint, n_inserted bigint, "
    "n_replaced bigint, n_stale bigint, n_table_rows bigint, revenue decimal(38,2)"
)

# Datasets keyed by their join input name.
JOINED_DATASETS = {
    "items": LANDED_ITEMS,
    "orders": LANDED_ORDERS,
    "customers": LANDED_CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
}

SELLER_BUCKETS = 8


class DatasetLoader:
    """Incrementally upserts a dataset's newly landed files into the clean table ``name``.

    The record with the highest file id is kept for each key, so a late-arriving export never
    overwrites newer data. The table is partitioned by load date, so a run rewrites only its own
    partition and those containing rows it updates.

    A run appends to the file manifest and run reports, writes its quarantine, and then commits the
    table with its run label. Its output takes effect only once that commit succeeds, so a run that
    fails at any point can be safely retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_root: str,
        lake: Lake,
        dataset: Table,
        name: str,
        lenient: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = landing.dataset_folder(spark, landing_root, dataset)
        self.lake = lake
        self.dataset = dataset
        self.name = name
        self.lenient = lenient
        self.table = VersionedTable(spark, lake.clean(name), "loaded_on")

    @property
    def last_run(self) -> str:
        """The label of the latest committed run, or an empty string if there is none."""
        return self.table.commit.notes.get("run", "")

    def loaded_files(self) -> DataFrame:
        """Return the files loaded by committed runs, each with its ``run`` label."""
        return self._as_of_last_run("files", LOADED_FILES_SCHEMA)

    def reports(self) -> DataFrame:
        """Return one row per committed run with its input counts, merge counts and table totals."""
        return self._as_of_last_run("reports", RUN_REPORT_SCHEMA)

    def run(self, run_at: TimestampLike) -> None:
        """Load every unprocessed file that landed before ``run_at``.

        Runs are idempotent and catch up on any missed runs.
        """
        with short_lived_tables(self.spark):
            self.stage(run_at)
            self.merge(run_at)

    def stage(self, run_at: TimestampLike) -> None:
        """Add pending files to the manifest and stage their typed records (step 1 of a run)."""
        run_label = boundary_label(run_at)
        if run_label <= self.last_run:
            return
        landed_files = landing.list_files(self.spark, self.folder).filter(
            col("slice") < run_label
        )
        pending = landed_files.join(self.loaded_files(), "path", "left_anti")
        pending = pending.drop("slice").withColumn("run", lit(run_label))
        manifest = write_table(
            self.loaded_files().unionByName(pending), self._ledger("files")
        )
        pending = manifest.filter(col("run") == run_label)
        folders = [row.folder for row in pending.select("folder").distinct().collect()]
        records = landing.read_records(self.spark, folders).join(
            pending, "path", "left_semi"
        )
        validated = validate_records(records, self.dataset, self.lenient)
        write_table(validated, self.lake.staged(f"{self.name}/{run_label}"))

    def merge(self, run_at: TimestampLike) -> None:
        """Quarantine invalid staged records, upsert the rest and commit (step 2 of a run)."""
        run_label = boundary_label(run_at)
        if run_label <= self.last_run:
            return
        run_path = f"{self.name}/{run_label}"
        valid, rejected = split_rejects(
            read_table(self.spark, self.lake.staged(run_path))
        )
        write_table(
            rejected.select("file_id", "record", REASONS),
            self.lake.quarantine(run_path),
        )

        key_cols = self.dataset.key
        version_cols = ["file_id"]
        latest = deduplicate(
            valid.select(*self.dataset.columns, *version_cols), key_cols, version_cols
        )
        incoming = materialize(
            latest.withColumn("loaded_on", day_of(timestamp_literal(run_at)))
        )
        merge_plan = plan_merge(self.table, incoming, key_cols, version_cols)
        write_table(
            self.reports().union(self._report(run_at, valid, merge_plan)),
            self._ledger("reports"),
        )
        notes = {
            kind: editions.current_edition(self.spark, self._ledger(kind)).rsplit(
                "/", 1
            )[1]
            for kind in ("files", "reports")
        }
        notes |= {"run": run_label} | store_changes(self.table, merge_plan.changes)
        self.table.rewrite(merge_plan.rows, merge_plan.partitions, notes=notes)

    def _report(
        self, run_at: TimestampLike, valid: DataFrame, merge_plan: MergePlan
    ) -> DataFrame:
        """Build the run report. Table totals are the previous totals plus this run's deltas."""
        manifest = read_table(self.spark, self._ledger("files"))
        price = col("price") if "price" in self.dataset.columns else lit(0)

        def compute_running_total(column: str, delta: Column) -> Column:
            previous = self.reports().agg(zeroifnull(max_by(column, "run_at"))).scalar()
            return (previous + merge_plan.changes.agg(total(delta)).scalar()).alias(
                column
            )

        return (
            self.spark.range(1)
            .select(
                timestamp_literal(run_at).alias("run_at"),
                manifest.agg(count_if(col("run") == boundary_label(run_at)))
                .scalar()
                .alias("n_files"),
                valid.agg(count("*")).scalar().alias("n_records"),
                lit(merge_plan.n_inserted).alias("n_inserted"),
                lit(merge_plan.n_replaced).alias("n_replaced"),
                lit(merge_plan.n_stale).alias("n_stale"),
                compute_running_total("n_table_rows", col(STEP)),
                compute_running_total("revenue", price * col(STEP)),
            )
            .to(StructType.fromDDL(RUN_REPORT_SCHEMA))
        )

    def _ledger(self, kind: str) -> str:
        return self.lake.control(f"loads/{self.name}_{kind}")

    def _as_of_last_run(self, kind: str, schema: str) -> DataFrame:
        """Read the control table edition recorded in the latest commit, ignoring failed runs."""
        edition = self.table.commit.notes.get(kind)
        folders = [f"{self._ledger(kind)}/{edition}"] if edition else []
        return self.spark.read.schema(schema).parquet(*folders)


def create_item_loader(
    spark: SparkSession, landing_root: str, lake: Lake
) -> DatasetLoader:
    """Create the items loader, which accepts every record with a parseable key."""
    non_key_cols = [
        name for name in LANDED_ITEMS.columns if name not in LANDED_ITEMS.key
    ]
    return DatasetLoader(
        spark, landing_root, lake, LANDED_ITEMS, "all_items", lenient=non_key_cols
    )


@dataclass(frozen=True)
class IncrementalBatch(LandingBatch):
    """A batch as of ``run_at`` in which every stage processes only new data.

    It converts and cleans unprocessed files, rejoins the affected orders, and recomputes the
    metrics for those orders' sellers. Its tables are prefixed with ``merged_`` and hold the same
    rows as a full batch over the whole landing folder.
    """

    run_at: TimestampLike

    def convert(self) -> None:
        """Stage the records of every dataset's new files."""
        self._for_each_loader(DatasetLoader.stage)

    def clean(self) -> None:
        """Merge the staged records into the clean tables."""
        self._for_each_loader(DatasetLoader.merge)

    def join(self) -> None:
        """Refresh the joined table, rewriting only the month partitions that change."""
        source_tables = {
            name: self._loader(dataset).table
            for name, dataset in JOINED_DATASETS.items()
            if dataset in self.datasets
        }
        joined = JoinedItems(self.spark, self._delivered(JOINED_TABLE).path)
        joined.refresh(self.join_inputs(), source_tables, joined.table.commit.number)

    def catalog(self) -> None:
        """Register the joined table in the catalog."""
        register_delivered_table(self.spark, self.lake, f"merged_{JOINED_TABLE}")

    def sellers(self) -> None:
        """Recompute metrics for sellers whose joined rows changed, and register the tables."""
        tables = (SELLER_TABLE, CARRIER_TABLE)
        run_concurrently(
            self.spark, [partial(self._refresh_figures, table) for table in tables]
        )

    def clean_rows(self, dataset: Table) -> DataFrame:
        """Read a dataset's merged table."""
        return self._loader(dataset).table.read().select(*dataset.columns)

    def delivered(self, table: str) -> DataFrame:
        """Read one of the batch's three output tables, without its metadata columns."""
        return self._delivered(table).read().drop("changed_in", "bucket")

    def orders_of(self, wide_items: DataFrame) -> DataFrame:
        """Return the clean orders referenced by ``wide_items``."""
        return semi_join_on_keys(
            self.clean_rows(LANDED_ORDERS), wide_items, ["order_id"]
        )

    def _refresh_figures(self, name: str) -> None:
        """Fully recompute each changed seller, since distinct buyer counts are not additive."""
        joined = self._delivered(JOINED_TABLE)
        table = self._delivered(name, "bucket")
        wide_items = joined.read()
        processed_commit = table.commit.notes.get("joined_commit", 0)
        if processed_commit < joined.commit.number:
            bucket = pmod(F.hash("seller_id"), lit(SELLER_BUCKETS))
            changed_sellers = materialize(
                read_changes_since(joined, processed_commit)
                .select("seller_id")
                .distinct()
            )
            buckets = table.partitions_of(changed_sellers.withColumn("bucket", bucket))
            metrics = self.figures(
                semi_join_on_keys(wide_items, changed_sellers, ["seller_id"])
            )[name]
            merged = union_with_stored(
                metrics.withColumn("bucket", bucket), table, buckets, changed_sellers
            )
            table.replace(
                merged, buckets, notes={"joined_commit": joined.commit.number}
            )
        register_delivered_table(self.spark, self.lake, f"merged_{name}")

    def _delivered(self, name: str, partition_by: str | None = None) -> VersionedTable:
        return VersionedTable(
            self.spark, self.lake.delivery(f"merged_{name}"), partition_by
        )

    def _for_each_loader(
        self, step: Callable[[DatasetLoader, TimestampLike], None]
    ) -> None:
        run_concurrently(
            self.spark,
            [partial(step, self._loader(d), self.run_at) for d in self.datasets],
        )

    def _loader(self, dataset: Table) -> DatasetLoader:
        name = f"merged_{dataset.name}"
        return DatasetLoader(
            self.spark, self.landing, self.lake, dataset, name, LENIENT_COLUMNS
        )


def scheduled_landing_runs(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Replay the archived item files, merging each in the first six-hourly run after it landed.

    Returns one report per run; see :class:`DatasetLoader`.
    """
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    restore_landing(tables, lake, [LANDED_ITEMS])
    loader = create_item_loader(spark, lake.landing, lake)
    for run_at in _get_due_runs(filter_archived_files(tables, [LANDED_ITEMS])):
        loader.run(run_at)
    return cast_decimals_to_double(loader.reports())


def incremental_lake_batch(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load the first half of the archived files, then run the batch incrementally on the rest.

    Returns shipment, freight and on-time delivery metrics per carrier and seller, which match
    those of a full batch over all files.
    """
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    restore_landing(tables, lake)
    run_times = _get_due_runs(filter_archived_files(tables, DATASETS)) or [date.min]
    initial_batch = IncrementalBatch(
        spark, lake.landing, lake, data_dir, run_times[len(run_times) // 2]
    )
    initial_batch.run_stage("convert")
    initial_batch.run_stage("clean")
    final_batch = replace(initial_batch, run_at=run_times[-1])
    final_batch.run()
    return cast_decimals_to_double(final_batch.delivered(CARRIER_TABLE))


def _get_due_runs(archive: DataFrame) -> list[str]:
    """Return the first scheduled run time after each file landed, deduplicated and sorted."""
    next_run = slice_start_from_number(slice_number("landed_at") + 1).cast("string")
    return sorted(row[0] for row in archive.select(next_run).distinct().collect())
