"""End-to-end batch pipeline, from landed CSV files to published seller and carrier metrics."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, lit, struct

from cartlake.functions.delivery import APPROVED_AT, SHIPPED_AT
from cartlake.functions.money import cast_decimals_to_double
from cartlake.operators import summaries
from cartlake.operators.audit import COPY_COUNT, audit_stage, assert_balanced
from cartlake.operators.cleaning import REASONS, deduplicate, split_rejects
from cartlake.operators.frames import union_all
from cartlake.operators.joins import with_seller_state
from cartlake.plans.cataloging import register_delivered_table
from cartlake.plans.conversion import convert_landing, restore_landing
from cartlake.plans.joining import publish_wide_items, join_items_with_month
from cartlake.plans.stages import Batch
from cartlake.session import run_concurrently
from cartlake.sources.landing import (
    DATASETS,
    LANDED_CUSTOMERS,
    LANDED_ITEMS,
    LANDED_ORDERS,
    LOOKUPS,
)
from cartlake.sources.staging import cast_records
from cartlake.sources.tables import PRODUCTS, SELLERS, Table, Tables
from cartlake.sources.zones import Lake, read_table, write_table

JOINED_TABLE = "landed_sales"
SELLER_TABLE = "landed_sellers"
CARRIER_TABLE = "landed_carrier_deliveries"

# Invalid values in these columns become null, as they don't justify rejecting a sale or delivery.
LENIENT_COLUMNS = (APPROVED_AT, SHIPPED_AT, "shipping_limit_date", "freight_value")


@dataclass(frozen=True)
class LandingBatch(Batch):
    """Batch pipeline over the files in the landing zone.

    Sellers and products are read from the tables in ``data_dir`` if set, or else from landed files.
    """

    data_dir: str | None

    @property
    def datasets(self) -> tuple[Table, ...]:
        """The datasets that the batch cleans."""
        return DATASETS if self.data_dir else (*DATASETS, *LOOKUPS)

    def lookup(self, table: Table, column: str) -> DataFrame:
        """Read the key and one column from the sellers or products lookup table."""
        if self.data_dir:
            return Tables(self.spark, self.data_dir).read(table, column)
        return self.clean_rows(table).select(*table.key, column)

    def join_inputs(self) -> dict[str, DataFrame]:
        """Return the tables to join, keyed by the join's parameter names."""
        return {
            "items": self.clean_rows(LANDED_ITEMS),
            "orders": self.clean_rows(LANDED_ORDERS),
            "customers": self.clean_rows(LANDED_CUSTOMERS),
            "sellers": self.lookup(SELLERS, "seller_state"),
            "products": self.lookup(PRODUCTS, "product_category_name"),
        }

    def figures(self, wide: DataFrame) -> dict[str, DataFrame]:
        """Compute the seller and carrier-seller metrics for the sellers in ``wide``."""
        distinct = {
            "n_buyers": "customer_unique_id",
            "n_categories": "product_category_name",
        }
        scorecard = summaries.seller_scorecard(wide, distinct=distinct)
        items = wide.select(*LANDED_ITEMS.columns)
        orders = self.orders_of(wide)
        return {
            SELLER_TABLE: with_seller_state(
                scorecard, self.lookup(SELLERS, "seller_state")
            ),
            CARRIER_TABLE: summaries.carrier_seller_deliveries(items, orders),
        }

    def orders_of(self, wide: DataFrame) -> DataFrame:
        """Return cleaned orders, including at least those referenced by ``wide``."""
        return self.clean_rows(LANDED_ORDERS)

    def clean_rows(self, dataset: Table) -> DataFrame:
        """Read a dataset's cleaned table."""
        return read_table(self.spark, self._clean_path(dataset)).select(
            *dataset.columns
        )

    def delivered(self, table_name: str) -> DataFrame:
        """Read one of the three tables that the batch publishes."""
        return read_table(self.spark, self.lake.delivery(table_name))

    def refusals(self, dataset: Table) -> DataFrame:
        """Return the ``stage``, ``file_id`` and ``reason`` of a dataset's quarantined records."""
        malformed = read_table(
            self.spark, self.lake.quarantine(f"{dataset.name}_malformed")
        )
        rejected = read_table(
            self.spark, self.lake.quarantine(f"{dataset.name}_rejected")
        )
        return (
            malformed.select(lit("convert").alias("stage"), "file_id", "reason")
            .union(rejected.select(lit("clean"), "file_id", explode(REASONS)))
            .withColumn("dataset", lit(dataset.name))
        )

    def convert(self) -> None:
        """Stage every dataset as Parquet with string columns, and quarantine malformed records."""
        convert_landing(self.spark, self.landing, self.lake, self.datasets)

    def clean(self) -> None:
        """Cast each dataset, quarantine rejects, and deduplicate to the latest export per key."""
        run_concurrently(
            self.spark, [partial(self._clean, dataset) for dataset in self.datasets]
        )

    def join(self) -> None:
        """Publish every cleaned item joined to its order, customer, seller and product."""
        inputs = self.join_inputs()
        path = self.lake.delivery(JOINED_TABLE)
        publish_wide_items(inputs["items"], join_items_with_month(inputs), path)

    def catalog(self) -> None:
        """Register the joined table in the catalog."""
        register_delivered_table(self.spark, self.lake, JOINED_TABLE)

    def sellers(self) -> None:
        """Publish the seller and carrier-seller metrics, and register them in the catalog."""
        metrics = self.figures(self.delivered(JOINED_TABLE))
        run_concurrently(
            self.spark, [partial(self._deliver, *table) for table in metrics.items()]
        )

    def _clean(self, dataset: Table) -> None:
        staged = read_table(self.spark, self.lake.staged(dataset.name))
        with_raw = staged.withColumn("_raw", struct("*"))
        typed = cast_records(
            with_raw, dataset, LENIENT_COLUMNS, keep=["file_id", "_raw"]
        )
        valid, rejects = split_rejects(typed)
        quarantined = write_table(
            rejects.select("_raw.*", REASONS),
            self.lake.quarantine(f"{dataset.name}_rejected"),
        )

        def reconcile(cleaned: DataFrame) -> None:
            assert_balanced(
                audit_stage(staged, cleaned, quarantined), f"cleaning {dataset.name}"
            )

        # Each deduplicated row keeps its source record count, which the audit sums to reconcile.
        latest = deduplicate(
            valid.drop("_raw"), dataset.key, ["file_id"], count_as=COPY_COUNT
        )
        write_table(latest, self._clean_path(dataset), check=reconcile)

    def _clean_path(self, dataset: Table) -> str:
        return self.lake.clean(f"landed_{dataset.name}")

    def _deliver(self, table_name: str, df: DataFrame) -> None:
        write_table(df, self.lake.delivery(table_name))
        register_delivered_table(self.spark, self.lake, table_name)


def run_lake_batch(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Run the full batch on the archived landing files, and return the per-seller metrics."""
    batch = _restore_batch(spark, data_dir, lake_root)
    batch.run()
    return cast_decimals_to_double(batch.delivered(SELLER_TABLE))


def quarantine_summary(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Convert and clean the archived files, and summarize why records were quarantined.

    Returns one row per dataset, stage and reason, with the record count, file count and first
    file ID. A record that was rejected for several reasons is counted under each.
    """
    batch = _restore_batch(spark, data_dir, lake_root)
    batch.run_stage("convert")
    batch.run_stage("clean")
    return (
        union_all(batch.refusals(dataset) for dataset in DATASETS)
        .groupBy("dataset", "stage", "reason")
        .agg(
            count("*").alias("n_records"),
            count_distinct("file_id").alias("n_files"),
            F.min("file_id").alias("first_file_id"),
        )
    )


def _restore_batch(
    spark: SparkSession, data_dir: str, lake_root: str | None
) -> LandingBatch:
    lake = Lake.at(spark, lake_root)
    restore_landing(Tables.for_job(spark, data_dir), lake)
    return LandingBatch(spark, lake.landing, lake, data_dir)
