"""Register delivered tables in the catalog and query them with Spark SQL."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from cartlake.functions.delivery import PURCHASED_AT
from cartlake.functions.money import cast_decimals_to_double
from cartlake.operators.joins import join_order_items
from cartlake.sources import catalog, files
from cartlake.sources.tables import ORDER_ITEMS, ORDERS, PRODUCTS, Table, Tables
from cartlake.sources.versioned import VersionedTable
from cartlake.sources.zones import Lake, publish_delivery

YEARLY_STATE_SALES_SQL = """
SELECT CAST(purchase_year AS INT) AS purchase_year,
       customer_state,
       count(*) AS n_items,
       count(DISTINCT order_id) AS n_orders,
       count(DISTINCT customer_unique_id) AS n_buyers,
       coalesce(sum(price), 0) AS revenue,
       coalesce(sum(freight_value), 0) AS freight
FROM IDENTIFIER(:table)
GROUP BY ALL
"""

MONTHLY_LANDINGS_SQL = """
SELECT landed_month,
       count(*) AS n_items,
       coalesce(sum(price), 0) AS revenue,
       count({freight}) AS n_with_freight
FROM IDENTIFIER(:table)
GROUP BY landed_month
"""

TOP_SELLERS_SQL = """
WITH priced_items AS (
    SELECT DISTINCT order_id, order_item_id, seller_id, product_id, price
    FROM IDENTIFIER(:order_items)
    WHERE seller_id IS NOT NULL AND price IS NOT NULL
), period_orders AS (
    SELECT DISTINCT order_id, order_purchase_timestamp
    FROM IDENTIFIER(:shop_orders)
    WHERE order_purchase_timestamp >= :start AND order_purchase_timestamp < :end
), seller_sales AS (
    SELECT product_category_name, seller_id,
           sum(price) AS revenue, count(DISTINCT order_id) AS n_orders
    FROM priced_items
    JOIN IDENTIFIER(:products) USING (product_id)
    JOIN period_orders USING (order_id)
    WHERE product_category_name IS NOT NULL
    GROUP BY ALL
), category_sales AS (
    SELECT product_category_name AS category, sum(revenue) AS total, count(*) AS n_sellers
    FROM seller_sales
    GROUP BY ALL
)
SELECT product_category_name, seller_id, revenue, n_orders,
       CAST(total AS DOUBLE) / n_sellers AS category_mean, n_sellers
FROM seller_sales
JOIN category_sales ON product_category_name <=> category
WHERE revenue * n_sellers > :factor * total
"""


def register_delivered_table(spark: SparkSession, lake: Lake, table_name: str) -> str:
    """Register the current state of a delivery zone table and return its qualified name."""
    qualified_name = qualified_table_name(spark, lake, table_name)
    path = lake.delivery(table_name)
    versioned_table = VersionedTable(spark, path)
    if versioned_table.exists:
        catalog.register_versioned(versioned_table, qualified_name)
    else:
        catalog.register_table(spark, qualified_name, path)
    return qualified_name


def register_source_table(tables: Tables, lake: Lake, table: Table) -> str:
    """Register a source table at its existing location and return its qualified name."""
    qualified_name = qualified_table_name(tables.spark, lake, table.name)
    catalog.register_table(
        tables.spark, qualified_name, tables.path(table), marked=False
    )
    return qualified_name


def monthly_landings(spark: SparkSession, table_name: str) -> DataFrame:
    """Aggregate a registered items table by ``landed_month`` using SQL.

    ``n_with_freight`` is 0 if the table has no ``freight_value`` column yet.
    """
    has_freight = "freight_value" in spark.table(table_name).columns
    sql = MONTHLY_LANDINGS_SQL.format(
        freight="freight_value" if has_freight else "NULL"
    )
    return catalog.query_sql(spark, sql, {"table": table_name})


def catalog_joined_table(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish and register items joined with orders and customers, partitioned by purchase year.

    Returns sales by year and customer state, queried from the registered table.
    """
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    joined = join_order_items(tables.items(), tables.orders(), tables.customers())
    items_with_year = joined.withColumn("purchase_year", year(PURCHASED_AT))
    publish_delivery(
        items_with_year, lake.delivery("customer_items"), ["purchase_year"]
    )
    table_name = register_delivered_table(spark, lake, "customer_items")
    return cast_decimals_to_double(
        catalog.query_sql(spark, YEARLY_STATE_SALES_SQL, {"table": table_name})
    )


def query_sql(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    start: date = date(2022, 1, 1),
    end: date = date(2023, 1, 1),
    factor: int = 2,
) -> DataFrame:
    """Find sellers whose revenue in a category exceeds ``factor`` times its mean per seller.

    Registers the source tables in place and queries orders purchased in ``[start, end)``.
    """
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    table_names = {
        t.name: register_source_table(tables, lake, t)
        for t in (ORDER_ITEMS, ORDERS, PRODUCTS)
    }
    params = {**table_names, "start": start, "end": end, "factor": factor}
    return cast_decimals_to_double(catalog.query_sql(spark, TOP_SELLERS_SQL, params))


def qualified_table_name(spark: SparkSession, lake: Lake, table_name: str) -> str:
    """Return ``<database>.<table>``, creating the lake's database if needed.

    Characters other than ASCII letters and digits in the table name become underscores.
    """
    catalog.create_database(
        spark, lake.database, files.qualify_path(spark, lake.control("database"))
    )
    return f"{lake.database}.{re.sub('[^A-Za-z0-9]', '_', table_name)}"
