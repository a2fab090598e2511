"""Batch pipeline for full-table exports of items and orders with a fixed, typed schema.

It runs the same five stages as the landed-file batch and outputs revenue per seller.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from cartlake.functions.money import total
from cartlake.operators.cleaning import split_rejects
from cartlake.operators.frames import union_all
from cartlake.operators.joins import join_order_items
from cartlake.plans.cataloging import register_delivered_table
from cartlake.plans.cleaning import validity_rules
from cartlake.plans.joining import publish_wide_items
from cartlake.plans.stages import Batch, RunRecord
from cartlake.session import run_concurrently
from cartlake.sources.exports import read_export
from cartlake.sources.tables import ORDER_ITEMS, ORDERS, Table
from cartlake.sources.zones import publish_delivery, read_table, write_table

ITEMS_TABLE = "exported_items"
ORDERS_TABLE = "exported_orders"
JOINED_TABLE = "exported_sales"
SELLER_TABLE = "exported_seller_revenue"


class ExportBatch(Batch):
    """Batch job for the CSV exports in ``<landing>/order_items`` and ``<landing>/shop_orders``."""

    def convert(self) -> None:
        """Stage every exported row as Parquet."""

        def stage_export(table: Table, staged_name: str) -> None:
            df = read_export(self.spark, f"{self.landing}/{table.name}", table)
            write_table(df, self.lake.staged(staged_name))

        run_concurrently(
            self.spark,
            [
                partial(stage_export, ORDER_ITEMS, ITEMS_TABLE),
                partial(stage_export, ORDERS, ORDERS_TABLE),
            ],
        )

    def clean(self) -> None:
        """Drop exact duplicates and quarantine items with a missing or negative price."""
        items = read_table(self.spark, self.lake.staged(ITEMS_TABLE)).distinct()
        orders = read_table(self.spark, self.lake.staged(ORDERS_TABLE)).distinct()
        valid, rejected = split_rejects(items, validity_rules()[ORDER_ITEMS.name])
        write_tasks = [
            partial(write_table, valid, self.lake.clean(ITEMS_TABLE)),
            partial(write_table, rejected, self.lake.quarantine(ITEMS_TABLE)),
            partial(write_table, orders, self.lake.clean(ORDERS_TABLE)),
        ]
        run_concurrently(self.spark, write_tasks)

    def join(self) -> None:
        """Join the clean items to their orders and publish the result."""
        items = read_table(self.spark, self.lake.clean(ITEMS_TABLE))
        orders = read_table(self.spark, self.lake.clean(ORDERS_TABLE))
        publish_wide_items(
            items, self.joined(items, orders), self.lake.delivery(JOINED_TABLE)
        )

    def joined(self, items: DataFrame, orders: DataFrame) -> DataFrame:
        """Build the DataFrame that the join stage publishes."""
        return join_order_items(items, orders)

    def catalog(self) -> None:
        """Register the joined table in the catalog."""
        register_delivered_table(self.spark, self.lake, JOINED_TABLE)

    def sellers(self) -> None:
        """Aggregate and publish revenue per seller."""
        wide_items = read_table(self.spark, self.lake.delivery(JOINED_TABLE))
        revenue = wide_items.groupBy("seller_id").agg(total("price").alias("revenue"))
        publish_delivery(revenue, self.lake.delivery(SELLER_TABLE))

    def report(self, batch_id: str) -> DataFrame:
        """Return the successful attempt, row count and revenue per stage of a completed batch."""
        read = partial(read_table, self.spark)
        outputs = {
            "convert": (read(self.lake.staged(ITEMS_TABLE)), "price"),
            "clean": (read(self.lake.clean(ITEMS_TABLE)), "price"),
            "join": (read(self.lake.delivery(JOINED_TABLE)), "price"),
            "catalog": (
                self.spark.table(f"{self.lake.database}.{JOINED_TABLE}"),
                "price",
            ),
            "sellers": (read(self.lake.delivery(SELLER_TABLE)), "revenue"),
        }
        attempts = RunRecord(self.spark, self.lake, batch_id).finished()
        return union_all(
            df.agg(
                lit(stage).alias("stage"),
                lit(attempts[stage]).alias("finished_in_attempt"),
                count("*").alias("n_rows"),
                total(amount_column).alias("revenue"),
            )
            for stage, (df, amount_column) in outputs.items()
        )
