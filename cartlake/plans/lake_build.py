"""Build the entire lake from full-table CSV exports, using only the landing zone."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    length,
    lit,
    struct,
)

from cartlake.functions.columns import quoted
from cartlake.functions.formats import parse_exported_value
from cartlake.functions.money import total
from cartlake.operators.audit import COPY_COUNT, audit_stage, assert_balanced
from cartlake.operators.cleaning import add_reasons, deduplicate, split_rejects
from cartlake.operators.frames import union_all
from cartlake.operators.joins import join_order_items
from cartlake.plans.cataloging import register_delivered_table, qualified_table_name
from cartlake.plans.joining import reconcile_join
from cartlake.plans.stages import Batch
from cartlake.session import run_concurrently
from cartlake.sources import catalog, editions, landing, staging, tables
from cartlake.sources.tables import MONEY, Table
from cartlake.sources.zones import read_table, write_table

JOINED_TABLE = "sold_items"
JOINED_COLUMNS = (
    "seller_id",
    "price",
    "carrier",
    "seller_state",
    "product_category_name",
)
SELLER_TABLE = "seller_sales"

DECLARED_TABLES = (
    tables.ORDER_ITEMS,
    tables.ORDERS,
    tables.PAYMENTS,
    tables.REVIEWS,
    tables.CUSTOMERS,
    tables.SELLERS,
    tables.PRODUCTS,
    tables.CATEGORIES,
    tables.GEO_POINTS,
)


@dataclass(frozen=True)
class LakeBuild(Batch):
    """Builds a catalog table for each landing zone folder, plus the derived sales tables.

    ``declared`` maps folder names to schemas and keys. Undeclared folders and columns are loaded
    as strings, and tables without a key only have exact duplicates removed. Files may have any
    name and size; the most recently landed record is kept for each key.
    """

    declared: Mapping[str, Table] = field(
        default_factory=lambda: {t.name: t for t in DECLARED_TABLES}
    )

    def convert(self) -> None:
        """Stage each folder as Parquet with string columns and quarantine malformed records."""
        sources = landing.dataset_folders(self.spark, self.landing)
        lake = self.lake
        staging.convert_to_parquet(
            self.spark, sources, self._staged(), lake.quarantine(), landing.landing_time
        )

    def clean(self) -> None:
        """Cast staged tables, quarantine unparseable rows and keep the latest record per key."""
        run_concurrently(
            self.spark, [partial(self._clean, name) for name in self._datasets()]
        )

    def join(self) -> None:
        """Publish items enriched with carrier, seller state and product category."""
        items = self._clean_rows(tables.ORDER_ITEMS, "seller_id", "product_id", "price")
        joined = join_order_items(
            items,
            self._clean_rows(tables.ORDERS, "carrier"),
            sellers=self._clean_rows(tables.SELLERS, "seller_state"),
            products=self._clean_rows(tables.PRODUCTS, "product_category_name"),
        )
        path = self.lake.delivery(JOINED_TABLE)
        write_table(
            joined.select(*JOINED_COLUMNS), path, check=partial(reconcile_join, items)
        )

    def catalog(self) -> None:
        """Register the clean tables and the joined table in the catalog."""
        for name in self._datasets():
            qualified_name = qualified_table_name(self.spark, self.lake, name)
            catalog.register_table(self.spark, qualified_name, self.lake.clean(name))
        register_delivered_table(self.spark, self.lake, JOINED_TABLE)

    def sellers(self) -> None:
        """Publish revenue per seller and register the table in the catalog."""
        sold_items = read_table(self.spark, self.lake.delivery(JOINED_TABLE))
        revenue = sold_items.groupBy("seller_id").agg(total("price").alias("revenue"))
        write_table(revenue, self.lake.delivery(SELLER_TABLE))
        register_delivered_table(self.spark, self.lake, SELLER_TABLE)

    def inventory(self) -> DataFrame:
        """Profile every column, as read through the catalog, to help detect data loss.

        ``total`` sums the values of monetary columns and the lengths of string columns.
        """
        names = [*self._datasets(), JOINED_TABLE, SELLER_TABLE]
        catalog_tables = {
            name: self.spark.table(qualified_table_name(self.spark, self.lake, name))
            for name in names
        }
        cells = union_all(
            _unpivot_values(name, df.drop(COPY_COUNT))
            for name, df in catalog_tables.items()
        )
        return cells.groupBy("table_name", "column_name").agg(
            F.sum(COPY_COUNT).alias("n_rows"),
            count("value").alias("n_filled"),
            count_distinct("value").alias("n_distinct"),
            total("amount").alias("total"),
        )

    def _staged(self, name: str = "") -> str:
        return self.lake.staged(f"exports/{name}")

    def _datasets(self) -> list[str]:
        return list(editions.current_editions(self.spark, self._staged()))

    def _clean_rows(self, table: Table, *columns: str) -> DataFrame:
        return read_table(self.spark, self.lake.clean(table.name)).select(
            *table.key, *columns
        )

    def _clean(self, name: str) -> None:
        staged = read_table(self.spark, self._staged(name))
        table = self.declared.get(name, Table(name, {}))
        missing_columns = table.columns.keys() - staged.columns
        raw = staged.withColumns(
            dict.fromkeys(missing_columns, lit(None).cast("string"))
        )
        parsed = {
            column: parse_exported_value(col(column), dtype)
            for column, dtype in table.columns.items()
        }
        parse_errors = {
            f"bad_{c}": col(c).isNotNull() & value.isNull()
            for c, value in parsed.items()
        }
        valid, rejected = split_rejects(add_reasons(raw, parse_errors))
        quarantined = write_table(rejected, self.lake.quarantine(f"{name}_rejected"))

        def reconcile(written: DataFrame) -> None:
            assert_balanced(
                audit_stage(staged, written, quarantined), f"cleaning {name}"
            )

        # Pack the columns into a struct, since undeclared columns can have arbitrary names.
        columns = dict.fromkeys([*table.columns, *staged.drop("file_id").columns])
        record_struct = struct(*map(quoted, columns)).alias("_record")
        records = valid.withColumns(parsed).select(*table.key, "file_id", record_struct)
        latest = deduplicate(
            records, table.key or ["_record"], ["file_id"], count_as=COPY_COUNT
        )
        write_table(
            latest.select("_record.*", COPY_COUNT),
            self.lake.clean(name),
            check=reconcile,
        )


def _unpivot_values(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell. A zero-count placeholder row keeps an empty table's columns."""

    def build_cell_struct(name: str, dtype: str) -> Column:
        value = col(quoted(name))
        amount = length(value) if dtype == "string" else lit(0)
        amount = value if dtype.startswith("decimal") else amount.cast(MONEY)
        # Add zero to normalize -0.0 to 0.0 before casting to string.
        string_value = (value + 0 if dtype == "double" else value).cast("string")
        return struct(
            lit(name).alias("column_name"),
            string_value.alias("value"),
            amount.alias("amount"),
        )

    placeholder = df.sparkSession.range(1).select(lit(0).alias(COPY_COUNT))
    cells = array(*(build_cell_struct(*column) for column in df.dtypes))
    cells = cells.cast(
        "array<struct<column_name:string, value:string, amount:decimal(38,2)>>"
    )
    with_counts = union_all([df.withColumn(COPY_COUNT, lit(1)), placeholder])
    return with_counts.select(
        lit(table_name).alias("table_name"), COPY_COUNT, inline(cells)
    )
