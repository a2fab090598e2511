"""Buyer reports: activity, cohort retention and RFM scores.

A *buyer* is identified by ``customer_unique_id``; ``customer_id`` only identifies the address
of a single order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    count,
    datediff,
    first,
    lit,
    months_between,
    when,
)

from cartlake.functions.columns import all_not_null
from cartlake.functions.delivery import PURCHASED_AT
from cartlake.functions.money import cast_decimals_to_double, safe_divide, total
from cartlake.functions.times import day_of, month_start
from cartlake.operators import frequencies
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import Tables

BUYER_KEY = "customer_unique_id"


def buyer_orders(tables: Tables, *customer_columns: str) -> DataFrame:
    """Return orders with a non-null buyer and purchase timestamp, regardless of status."""
    return (
        tables.orders("customer_id", PURCHASED_AT)
        .join(tables.customers(BUYER_KEY, *customer_columns), "customer_id")
        .filter(all_not_null(BUYER_KEY, PURCHASED_AT))
    )


def buyer_activity(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``n_orders`` and ``spend`` for each buyer.

    Recency is relative to the latest purchase date across all buyers.
    """
    order_values = items.groupBy("order_id").agg(total("price").alias("order_value"))
    buyers = materialize(
        orders.join(order_values, "order_id", "left")
        .groupBy(BUYER_KEY)
        .agg(
            F.max(day_of(PURCHASED_AT)).alias("last_day"),
            count("*").alias("n_orders"),
            total("order_value").alias("spend"),
        )
    )
    latest_date = lit(buyers.agg(F.max("last_day")).first()[0]).cast("date")
    recency = datediff(latest_date, "last_day").alias("recency_days")
    return buyers.select(BUYER_KEY, recency, "n_orders", "spend")


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first purchase month."""
    monthly_activity = (
        buyer_orders(Tables.for_job(spark, data_dir))
        .groupBy(BUYER_KEY, month_start(PURCHASED_AT).alias("month"))
        .agg(count("*").alias("n_orders"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(BUYER_KEY)))
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        monthly_activity.groupBy("cohort_month", months_since)
        .agg(count("*").alias("n_buyers"), F.sum("n_orders").alias("n_orders"))
        .withColumn("cohort_size", first("n_buyers").over(cohort_window))
        .withColumn("retention", safe_divide("n_buyers", "cohort_size"))
    )


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer recency, frequency and monetary (RFM) quintile scores from 1 to 5.

    A score increases by one for every 20% of buyers that rank strictly lower, so ties get the
    same score.
    """
    tables = Tables.for_job(spark, data_dir)
    buyers = buyer_activity(buyer_orders(tables), tables.items("price"))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("n_orders"),
        "m_score": col("spend"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    score = call_function("div", col("n_below") * 5, col("n_values")) + 1
    # Collects at most 15 rows: the minimum value for each measure and score.
    thresholds = (
        frequencies.histogram(metric_values, ["measure"], "merit", continuous=True)
        .groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def score_metric(measure: str, metric: Column) -> Column:
        candidates = [
            when(metric >= t.least, t.score) for t in thresholds if t.measure == measure
        ]
        return array_max(array(lit(1), *candidates))

    scores = {
        measure: score_metric(measure, metric) for measure, metric in metrics.items()
    }
    return cast_decimals_to_double(buyers.withColumns(scores))
