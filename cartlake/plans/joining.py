"""Third stage: join the tables at item or order grain."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from cartlake.errors import AuditError
from cartlake.functions.delivery import DELIVERY_TIME_COLUMNS, PURCHASED_AT
from cartlake.functions.money import cast_decimals_to_double, item_charge, total
from cartlake.functions.reviews import is_scored
from cartlake.functions.times import month_start
from cartlake.operators import joins
from cartlake.operators.audit import audit_stage, assert_balanced
from cartlake.operators.frames import union_all
from cartlake.sources.tables import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Table,
    Tables,
)
from cartlake.sources.zones import Lake, write_table

# Referential integrity checks: relation name -> (child table, parent table, join key).
RELATIONS = {
    "item_order": (ORDER_ITEMS, ORDERS, "order_id"),
    "payment_order": (PAYMENTS, ORDERS, "order_id"),
    "review_order": (REVIEWS, ORDERS, "order_id"),
    "order_item": (ORDERS, ORDER_ITEMS, "order_id"),
    "order_payment": (ORDERS, PAYMENTS, "order_id"),
    "item_seller": (ORDER_ITEMS, SELLERS, "seller_id"),
    "item_product": (ORDER_ITEMS, PRODUCTS, "product_id"),
    "order_customer": (ORDERS, CUSTOMERS, "customer_id"),
    "product_category": (PRODUCTS, CATEGORIES, "product_category_name"),
}


def join_items_with_month(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Join items, orders and lookup tables, keeping their columns and adding ``purchase_month``.

    ``customer_id`` is only needed as a join key and is dropped.
    """
    columns = dict.fromkeys(column for df in inputs.values() for column in df.columns)
    joined = joins.join_order_items(**inputs).select(*columns).drop("customer_id")
    return joined.withColumn("purchase_month", month_start(PURCHASED_AT))


def reconcile_join(items: DataFrame, joined: DataFrame) -> None:
    """Raise if the join changed the item count or total revenue."""
    assert_balanced(audit_stage(items, joined, measures=["price"]), "joining the items")


def publish_wide_items(items: DataFrame, wide_items: DataFrame, path: str) -> DataFrame:
    """Publish the wide table, partitioned by purchase month, if it reconciles with ``items``."""
    with_month = wide_items.withColumn("purchase_month", month_start(PURCHASED_AT))
    return write_table(
        with_month, path, ["purchase_month"], check=partial(reconcile_join, items)
    )


def join_order_items(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the wide table of items joined to their order, customer, seller and category.

    Unmatched items are kept, with nulls for the missing side of the join.
    """
    tables = Tables.for_job(spark, data_dir)
    items = tables.items("product_id", "seller_id", "price", "freight_value")
    order_columns = ["order_status", *DELIVERY_TIME_COLUMNS, "carrier"]
    customer_columns = ["customer_unique_id", "customer_state"]
    wide_items = joins.join_order_items(
        items,
        tables.orders("customer_id", *order_columns),
        tables.customers(*customer_columns),
        tables.sellers("seller_state"),
        joins.with_category(
            tables.products("product_category_name"), tables.raw(CATEGORIES)
        ),
    ).select(
        *items.columns, *order_columns, *customer_columns, "seller_state", "category"
    )
    path = Lake.at(spark, lake_root).delivery("wide_items")
    return cast_decimals_to_double(
        publish_wide_items(tables.items("price"), wide_items, path)
    )


def join_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the item count and total value to each order, keeping orders that have no items."""
    tables = Tables.for_job(spark, data_dir)
    items = tables.items("product_id", "seller_id", "price", "freight_value")
    return cast_decimals_to_double(
        joins.join_order_totals(tables.orders("order_status"), items)
    )


def billed_per_order(tables: Tables) -> DataFrame:
    """Return ``n_items`` and ``billed`` (price plus freight) for each order that has items."""
    return (
        tables.items("price", "freight_value")
        .groupBy("order_id")
        .agg(count("*").alias("n_items"), total(item_charge()).alias("billed"))
    )


def order_facts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the order fact table: one row per order with buyer, item, payment and review data.

    Each child table is aggregated to order grain before the join to avoid fan-out. The main
    payment type comes from the largest payment; ties go to the lowest ``payment_sequential``.
    """
    tables = Tables.for_job(spark, data_dir)
    payment_sort_key = struct(
        "payment_value", -col("payment_sequential"), "payment_type"
    )
    payments = (
        tables.payments("payment_type", "payment_value")
        .groupBy("order_id")
        .agg(
            count("*").alias("n_payments"),
            total("payment_value").alias("paid"),
            F.max(payment_sort_key)["payment_type"].alias("main_payment_type"),
        )
    )
    reviews = (
        tables.reviews("review_score")
        .filter(is_scored())
        .groupBy("order_id")
        .agg(count("*").alias("n_reviews"), avg("review_score").alias("mean_score"))
    )
    facts = (
        tables.orders("customer_id")
        .join(
            tables.customers("customer_unique_id", "customer_state"),
            "customer_id",
            "left",
        )
        .drop("customer_id")
        .join(billed_per_order(tables), "order_id", "left")
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
        .transform(
            joins.zero_filled, "n_items", "billed", "n_payments", "paid", "n_reviews"
        )
    )

    def assert_one_row_per_order(written: DataFrame) -> None:
        expected_count = tables.orders("order_id").agg(count("*")).scalar()
        counts = written.agg(count("*"), count_distinct("order_id")).select(
            "*", expected_count
        )
        n_rows, n_distinct, n_orders = counts.first()
        if not n_rows == n_distinct == n_orders:
            raise AuditError(
                f"{n_rows} rows describe {n_distinct} of {n_orders} orders"
            )

    path = Lake.at(spark, lake_root).delivery("order_facts")
    return cast_decimals_to_double(
        write_table(facts, path, check=assert_one_row_per_order)
    )


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched join keys for every relation in ``RELATIONS``.

    Each table is scanned once, and a single aggregation counts each table's rows per key value.
    This checks all relations in one pass and avoids skew from hot keys.
    """
    tables = Tables.for_job(spark, data_dir)
    tables_by_name = {
        table.name: table for spec in RELATIONS.values() for table in spec[:2]
    }
    count_exprs = [
        count_if(col("table") == name).alias(name) for name in tables_by_name
    ]
    key_values = union_all(
        _extract_join_keys(tables, table) for table in tables_by_name.values()
    )

    def build_orphan_struct(
        relation: str, child: Table, parent: Table, key: str
    ) -> Column:
        is_unmatched = (col(parent.name) == 0) | col("key_value").isNull()
        orphan = struct(
            lit(relation).alias("relation"),
            "key_value",
            col(child.name).alias("n_rows"),
        )
        return when((col("key") == key) & (col(child.name) > 0) & is_unmatched, orphan)

    orphans = array(
        *(build_orphan_struct(name, *spec) for name, spec in RELATIONS.items())
    )
    counts = key_values.groupBy("key", "key_value").agg(*count_exprs)
    return counts.select(inline(array_compact(orphans)))


def _extract_join_keys(tables: Tables, table: Table) -> DataFrame:
    """Unpivot the table's join keys into one row per distinct source row and ``key``."""
    keys = list(
        dict.fromkeys(
            key for *table_pair, key in RELATIONS.values() if table in table_pair
        )
    )
    key_values = tables.read(table, *keys).unpivot([], keys, "key", "key_value")
    return key_values.withColumn("table", lit(table.name))
