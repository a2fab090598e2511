"""Sales reports: revenue summaries, top products, price changes and order anomalies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    grouping,
    lag,
    lit,
    row_number,
    sequence,
    sqrt,
)

from cartlake.functions.columns import all_not_null
from cartlake.functions.delivery import PURCHASED_AT
from cartlake.functions.money import cast_decimals_to_double, safe_divide, total
from cartlake.functions.times import day_of
from cartlake.operators import summaries
from cartlake.operators.joins import join_null_safe, join_order_items, zero_filled
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import ORDER_ITEMS, Tables

CATEGORY_COLUMN = "product_category_name"


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, items and revenue by purchase month and product category.

    Includes all items regardless of order status. A missing month or category forms a null group.
    """
    tables = Tables.for_job(spark, data_dir)
    enriched_items = join_order_items(
        tables.items("product_id", "price"),
        tables.orders(PURCHASED_AT),
        products=tables.products(CATEGORY_COLUMN),
    )
    return cast_decimals_to_double(
        summaries.sales_summary(enriched_items, [CATEGORY_COLUMN])
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over year, buyer state and category, including all subtotals.

    ``level`` is a bitmask of the rolled-up dimensions (4 = year, 2 = state, 1 = category) that
    distinguishes subtotal nulls from nulls in the data. Order and buyer counts are exact.
    """
    tables = Tables.for_job(spark, data_dir)
    items = tables.items("product_id", "price")
    items = items.join(tables.products(CATEGORY_COLUMN), "product_id", "left")
    # Year, state and buyer are constant within an order; only category varies. Pre-aggregating
    # per order turns order counts into row counts and avoids expanding the item rows 8x.
    order_grouping_sets = [["order_id", CATEGORY_COLUMN], ["order_id"]]
    order_totals = items.groupingSets(
        order_grouping_sets, "order_id", CATEGORY_COLUMN
    ).agg(
        grouping(CATEGORY_COLUMN).alias("all_categories"),
        F.count("*").alias("n_items"),
        total("price").alias("revenue"),
    )
    enriched_totals = join_order_items(
        order_totals,
        tables.orders("customer_id", PURCHASED_AT).withColumn(
            "purchase_year", F.year(PURCHASED_AT)
        ),
        tables.customers("customer_unique_id", "customer_state"),
    )
    year = "purchase_year"
    state = "customer_state"
    category_keys = [CATEGORY_COLUMN, "all_categories"]
    grouping_sets = [
        [*dims, *category_keys] for dims in ([year, state], [year], [state], [])
    ]
    level = grouping(year) * 4 + grouping(state) * 2 + col("all_categories")
    cube = enriched_totals.groupingSets(grouping_sets, year, state, *category_keys).agg(
        level.cast("int").alias("level"),
        F.sum("n_items").alias("n_items"),
        F.count("*").alias("n_orders"),
        count_distinct("customer_unique_id").alias("n_buyers"),
        total("revenue").alias("revenue"),
    )
    return cast_decimals_to_double(
        cube.select(
            "level",
            year,
            state,
            CATEGORY_COLUMN,
            "n_items",
            "n_orders",
            "n_buyers",
            "revenue",
        )
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top products by revenue in each category, with their share of category revenue."""
    tables = Tables.for_job(spark, data_dir)
    product_sales = (
        tables.items("product_id", "price")
        .filter(col("price") > 0)
        .groupBy("product_id")
        .agg(F.count("*").alias("n_items"), total("price").alias("revenue"))
        .join(tables.products(CATEGORY_COLUMN), "product_id")
    )
    # Spark also applies the row_number limit before the shuffle, avoiding a full sort per category.
    rank_window = Window.partitionBy(CATEGORY_COLUMN).orderBy(
        desc("revenue"), "product_id"
    )
    top_products = product_sales.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= top)
    category_totals = product_sales.groupBy(CATEGORY_COLUMN).agg(
        total("revenue").alias("category_revenue")
    )
    share = safe_divide("revenue", "category_revenue").alias("revenue_share")
    return cast_decimals_to_double(
        join_null_safe(top_products, category_totals, [CATEGORY_COLUMN]).select(
            CATEGORY_COLUMN, "position", "product_id", "n_items", "revenue", share
        )
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price changes for each seller and product from the sales history.

    Compares each day's minimum price with that of the previous day with sales.
    """
    tables = Tables.for_job(spark, data_dir)
    offer_keys = ["seller_id", "product_id"]
    daily_prices = (
        tables.raw(ORDER_ITEMS)
        .join(tables.orders(PURCHASED_AT), "order_id")
        .filter(all_not_null(*offer_keys, PURCHASED_AT) & (col("price") > 0))
        .groupBy(*offer_keys, day_of(PURCHASED_AT).alias("sale_date"))
        .agg(F.min("price").alias("price"))
    )
    offer_window = Window.partitionBy(*offer_keys).orderBy("sale_date")
    changes = (
        daily_prices.withColumn("previous_date", lag("sale_date").over(offer_window))
        .withColumn("previous_price", lag("price").over(offer_window))
        .filter("price != previous_price")
        .withColumn("change_ratio", safe_divide("price", "previous_price"))
    )
    return cast_decimals_to_double(changes)


def daily_state_orders(tables: Tables) -> DataFrame:
    """Count orders by ``customer_state`` and ``order_date``, omitting days without orders."""
    return (
        tables.orders("customer_id", PURCHASED_AT)
        .join(tables.customers("customer_state"), "customer_id")
        .filter(all_not_null(PURCHASED_AT, "customer_state"))
        .groupBy("customer_state", day_of(PURCHASED_AT).alias("order_date"))
        .agg(F.count("*").alias("n_orders"))
    )


def fill_missing_dates(
    states: DataFrame, daily_counts: DataFrame, first: date, last: date
) -> DataFrame:
    """Expand ``states`` to every date from ``first`` to ``last``, filling missing counts with 0."""
    date_spine = states.withColumn(
        "order_date", explode(sequence(lit(first), lit(last)))
    )
    return zero_filled(
        date_spine.join(daily_counts, ["customer_state", "order_date"], "left"),
        "n_orders",
    )


def daily_order_anomalies(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2021, 1, 29),
    last: date = date(2022, 12, 31),
    baseline_days: int = 28,
) -> DataFrame:
    """Compute rolling z-scores of daily orders per state to detect spikes and missed data loads.

    The baseline is the preceding ``baseline_days`` days. Days without orders count as 0.
    ``z_score`` is null when the baseline has zero variance.
    """
    daily_counts = materialize(daily_state_orders(Tables.for_job(spark, data_dir)))
    states = daily_counts.select("customer_state").distinct()
    filled_counts = fill_missing_dates(
        states, daily_counts, first - timedelta(baseline_days), last
    )

    baseline_window = (
        Window.partitionBy("customer_state")
        .orderBy("order_date")
        .rowsBetween(-baseline_days, -1)
    )
    # Use integer-valued decimals until the last step so zero variance and zero deviation are exact.
    count = col("n_orders").cast("decimal(15,0)")
    sum_x = F.sum(count).over(baseline_window)
    sum_xx = F.sum(count * count).over(baseline_window)
    scaled_stddev = sqrt(sum_xx * baseline_days - sum_x * sum_x)
    scored = filled_counts.withColumns(
        {
            "baseline_mean": safe_divide(sum_x, lit(baseline_days)),
            "baseline_sd": scaled_stddev / baseline_days,
            "z_score": safe_divide(count * baseline_days - sum_x, scaled_stddev),
        }
    )
    return scored.filter(col("order_date") >= first)
