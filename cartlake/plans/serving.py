"""Serving delivered tables with explicit release and rollback of editions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, regexp_substr

from cartlake.errors import IncompleteOutputError
from cartlake.plans.cataloging import register_delivered_table
from cartlake.sources import editions
from cartlake.sources.zones import Lake, read_table, write_edition


@dataclass(frozen=True)
class ServedTable:
    """A delivered table whose catalog entry always points to one complete edition.

    A new edition is not visible to readers until it is released. The release is recorded in the
    table's folder before the catalog is updated, so :meth:`serve` can restore the entry after a
    failure between the two steps, or in a new session.
    """

    spark: SparkSession
    lake: Lake
    table: str
    partition_by: Sequence[str] = ()

    @property
    def path(self) -> str:
        """The root folder containing all editions."""
        return self.lake.delivery(self.table)

    def write(self, df: DataFrame) -> str:
        """Write a complete edition and return its path for :meth:`release`."""
        edition_path = editions.new_edition_path(self.spark, self.path)
        write_edition(df, edition_path, self.partition_by)
        return edition_path

    def release(self, edition_path: str) -> str:
        """Publish an edition, retaining the current one for rollback, and return the table name."""
        current_release = editions.released_editions(self.spark, self.path)[:1]
        if current_release != [edition_path]:
            editions.record_release(
                self.spark, self.path, [edition_path, *current_release]
            )
        return self.serve()

    def roll_back(self) -> str:
        """Restore the previous edition's data and schema, and return the table name."""
        previous_releases = editions.released_editions(self.spark, self.path)[1:]
        if not previous_releases:
            raise IncompleteOutputError(
                f"{self.path} has no earlier release to go back to"
            )
        editions.record_release(self.spark, self.path, previous_releases)
        return self.serve()

    def serve(self) -> str:
        """Register the released edition in the catalog and return the table name."""
        return register_delivered_table(self.spark, self.lake, self.table)

    def read(self) -> DataFrame:
        """Read the released Parquet edition with its recorded schema, bypassing the catalog."""
        return read_table(self.spark, self.path)

    def unneeded_folders(self) -> list[str]:
        """List superseded editions and failed writes not needed for reads or rollback."""
        return editions.superseded_editions(self.spark, self.path)


def orders_by_zip_area(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``zip_area`` to orders: the first two digits of the customer's five-digit zip prefix."""
    zip_area = regexp_substr(
        "customer_zip_code_prefix", lit(r"\A[0-9]{2}(?=[0-9]{3}\z)")
    )
    return orders.join(
        customers.select("customer_id", zip_area.alias("zip_area")),
        "customer_id",
        "left",
    )


def zip_area_metrics(orders: DataFrame) -> DataFrame:
    """Count all, delivered and carrier-assigned orders per ``zip_area``, with the last update."""
    carrier = "carrier" if "carrier" in orders.columns else lit(None)
    return orders.groupBy("zip_area").agg(
        count("*").alias("n_orders"),
        count_if(col("order_status") == "delivered").alias("n_delivered"),
        count(carrier).alias("n_with_carrier"),
        F.max("updated_at").alias("last_updated_at"),
    )
