"""Approximate metrics from sketches and samples, whose cost does not grow with cardinality."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    element_at,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
    year,
)

from cartlake.functions import delivery
from cartlake.functions.columns import all_not_null
from cartlake.functions.delivery import DELIVERED_AT, PURCHASED_AT
from cartlake.functions.times import hours_between, month_start
from cartlake.operators.joins import zero_filled
from cartlake.operators.sampling import stratified_sample
from cartlake.reports.buyers import BUYER_KEY, buyer_orders
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import ORDER_ITEMS, ORDERS, Tables
from cartlake.sources.zones import Lake, write_table

# HyperLogLog with 2 ** 15 registers: at most 32 kB per sketch, and a standard error of 0.6%.
SKETCH_BITS = 15

LEAD_PERCENTILES = (50, 90, 95, 99)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Counters per frequent-items sketch. Keeps the error below 0.04% of the row count.
MAX_TRACKED_VALUES = 10_000


def monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the exact order count and an HLL sketch of buyers per state and purchase month."""
    # Hash the IDs first because the sketch ignores empty strings.
    return orders.groupBy(
        "customer_state", month_start(PURCHASED_AT).alias("purchase_month")
    ).agg(
        count("*").alias("n_orders"),
        hll_sketch_agg(xxhash64(BUYER_KEY), SKETCH_BITS).alias("buyers"),
    )


def combine_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up order counts and distinct buyer estimates to state-year, state and overall levels."""
    level = element_at(lit(["state_year", "state", None, "all"]), col("totalled") + 1)
    return (
        sketches.withColumn("purchase_year", year("purchase_month"))
        .rollup("customer_state", "purchase_year")
        .agg(
            grouping_id().cast("int").alias("totalled"),
            F.sum("n_orders").alias("n_orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select(level.alias("level"), "*")
        .drop("totalled")
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct buyers per state and year.

    Sketches merge without double-counting buyers, so other periods can be queried from the
    same small table without rescanning the orders.
    """
    orders = buyer_orders(Tables.for_job(spark, data_dir), "customer_state")
    sketches = monthly_buyer_sketches(orders.filter(all_not_null("customer_state")))
    stored_sketches = write_table(
        sketches, Lake.at(spark, lake_root).delivery("buyer_sketches")
    )
    return combine_buyer_sketches(stored_sketches)


def approx_lead_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of purchase-to-delivery hours for each carrier."""
    orders = Tables.for_job(spark, data_dir).orders(
        "carrier", PURCHASED_AT, DELIVERED_AT
    )
    quantiles = [percentile / 100 for percentile in LEAD_PERCENTILES]
    hours = percentile_approx(
        hours_between(PURCHASED_AT, DELIVERED_AT), quantiles, PERCENTILE_ACCURACY
    )
    carrier_stats = (
        orders.filter(delivery.is_valid())
        .groupBy("carrier")
        .agg(count("*").alias("n_valid"), hours.alias("hours"))
    )
    percentile_map = map_from_arrays(lit(list(LEAD_PERCENTILES)), "hours")
    exploded = carrier_stats.select(
        "*", explode(percentile_map).alias("percentile", "lead_hours")
    )
    return exploded.select("carrier", "percentile", "n_valid", "lead_hours")


def approx_best_sellers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the sellers and products that account for at least ``min_share`` of all item rows.

    A single scan builds a fixed-size frequent-items sketch per entity type. The threshold is
    90% of ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    max_candidates = lit(math.ceil(1 / threshold) + 1)
    entities = (
        Tables.for_job(spark, data_dir)
        .raw(ORDER_ITEMS)
        .select(col("seller_id").alias("seller"), col("product_id").alias("product"))
        .unpivot([], ["seller", "product"], "kind", "id")
        .filter(all_not_null("id"))
    )
    top_k = call_function(
        "approx_top_k", col("id"), max_candidates, lit(MAX_TRACKED_VALUES)
    )
    return (
        entities.groupBy("kind")
        .agg(top_k.alias("frequent"), count("*").alias("n_total"))
        .select("kind", inline("frequent").alias("entity_id", "approx_rows"), "n_total")
        .filter(col("approx_rows") >= col("n_total") * threshold)
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    percent: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of orders, stratified by carrier.

    Writes the sampled orders and all their items as tables for manual audits and test runs.
    Returns the sampled orders with sampling weights that scale them to their carrier's total.
    """
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    sampled_keys = stratified_sample(
        tables.orders("carrier"), "order_id", ["carrier"], percent, seed
    )
    sampled_keys = materialize(sampled_keys.drop("carrier"))
    orders = write_table(
        tables.raw(ORDERS).join(sampled_keys, "order_id").distinct(),
        lake.delivery("sample_orders"),
    )
    items = write_table(
        tables.raw(ORDER_ITEMS).join(sampled_keys, "order_id", "left_semi").distinct(),
        lake.delivery("sample_items"),
    )
    item_counts = items.groupBy("order_id").agg(count("*").alias("n_items"))
    sample = orders.select("order_id", "carrier", "stratum_size", "weight")
    return zero_filled(sample.join(item_counts, "order_id", "left"), "n_items")
