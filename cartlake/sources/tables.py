"""Schemas and readers for the marketplace's source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlake.errors import SchemaMismatchError
from cartlake.session import apply_job_settings

MONEY = "decimal(18,2)"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Table:
    """A source table definition. If ``repeats`` is set, rows sharing a key are exact duplicates."""

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    repeats: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def exported_as(self, name: str, without: str | None = None) -> "Table":
        """Return a table with this schema and key under a new name, optionally omitting a column."""
        columns = {
            column: data_type
            for column, data_type in self.columns.items()
            if column != without
        }
        return Table(name, columns, self.key)


ORDER_ITEMS = Table(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
        "landed_at": TIME,
    },
    key=("order_id", "order_item_id"),
    repeats=True,
)

ORDERS = Table(
    "shop_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
        "carrier": "string",
        "updated_at": TIME,
    },
    key=("order_id",),
    repeats=True,
)

PAYMENTS = Table(
    "order_payments",
    {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": MONEY,
    },
    key=("order_id", "payment_sequential"),
    repeats=True,
)

REVIEWS = Table(
    "order_reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
    key=("review_id", "order_id"),
    repeats=True,
)

CUSTOMERS = Table(
    "shop_customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    key=("customer_id",),
)

SELLERS = Table(
    "sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    key=("seller_id",),
)

PRODUCTS = Table(
    "products",
    {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_length": "int",
        "product_description_length": "int",
        "product_photos_qty": "int",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    key=("product_id",),
)

CATEGORIES = Table(
    "category_names",
    {"product_category_name": "string", "product_category_name_english": "string"},
    key=("product_category_name",),
)

GEO_POINTS = Table(
    "geo_points",
    {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
)

ORDER_UPDATES = Table(
    "order_updates",
    {
        "update_id": "bigint",
        "change_type": "string",
        **ORDERS.columns,
        "landed_at": TIME,
    },
    key=("update_id",),
    repeats=True,
)

ITEM_UPDATES = Table(
    "item_updates",
    {
        "update_id": "bigint",
        "change_type": "string",
        **ORDER_ITEMS.columns,
        "updated_at": TIME,
    },
    key=("update_id",),
    repeats=True,
)

CUSTOMER_UPDATES = Table(
    "customer_updates",
    {
        "update_id": "bigint",
        "change_type": "string",
        **CUSTOMERS.columns,
        "updated_at": TIME,
        "landed_at": TIME,
    },
    key=("update_id",),
    repeats=True,
)

STAGED_LINES = Table(
    "staged_lines",
    {
        "record_id": "bigint",
        "order_id": "string",
        "order_item_id": "string",
        "seller_id": "string",
        "zip_code_prefix": "string",
        "city": "string",
        "price": "string",
        "shipped_at": "string",
        "note": "string",
    },
    key=("record_id",),
)

LANDING_FILES = Table(
    "landing_files",
    {
        "file_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "landed_at": TIME,
        "content": "string",
    },
    key=("file_id",),
)


class Tables:
    """Reader for source tables stored in one folder as ``<name>.parquet`` files or subfolders.

    The per-table methods return deduplicated rows with the key and the requested columns, or
    all columns if none are given. Columns are pruned before deduplication, so only the selected
    ones are scanned and shuffled.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @classmethod
    def for_job(cls, spark: SparkSession, data_dir: str) -> "Tables":
        """Apply the job settings to the session and return a reader for ``data_dir``."""
        apply_job_settings(spark)
        return cls(spark, data_dir)

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.data_dir}/{table.name}.parquet"

    def raw(self, table: Table) -> DataFrame:
        """Read all stored rows, including duplicates."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def read(self, table: Table, *columns: str) -> DataFrame:
        """Read the key and ``columns`` (default: all), deduplicating if ``table.repeats`` is set."""
        df = self.raw(table)
        if columns:
            df = df.select(*dict.fromkeys((*table.key, *columns)))
        return df.distinct() if table.repeats else df

    def check_schema(self, table: Table) -> None:
        """Raise :class:`SchemaMismatchError` if a declared column is missing or has the wrong type."""
        actual_types = dict(self.spark.read.parquet(self.path(table)).dtypes)
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, not {expected_type}"
            for name, expected_type in table.columns.items()
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")

    def items(self, *columns: str) -> DataFrame:
        """Return one row per unit sold."""
        return self.read(ORDER_ITEMS, *columns)

    def orders(self, *columns: str) -> DataFrame:
        """Return one row per order."""
        return self.read(ORDERS, *columns)

    def payments(self, *columns: str) -> DataFrame:
        """Return one row per payment."""
        return self.read(PAYMENTS, *columns)

    def reviews(self, *columns: str) -> DataFrame:
        """Return one row per review and order."""
        return self.read(REVIEWS, *columns)

    def updates(self, *columns: str) -> DataFrame:
        """Return one row per order change event."""
        return self.read(ORDER_UPDATES, *columns)

    def customers(self, *columns: str) -> DataFrame:
        """Return the customer and address for each order."""
        return self.read(CUSTOMERS, *columns)

    def sellers(self, *columns: str) -> DataFrame:
        """Return one row per seller."""
        return self.read(SELLERS, *columns)

    def products(self, *columns: str) -> DataFrame:
        """Return one row per product."""
        return self.read(PRODUCTS, *columns)
