"""Freight reports: cost by distance, outlier detection and carrier rate models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    when,
)

from cartlake.functions import delivery
from cartlake.functions.columns import all_not_null
from cartlake.functions.delivery import DELIVERED_AT, PURCHASED_AT
from cartlake.functions.geo import distance_km
from cartlake.functions.money import cast_decimals_to_double, safe_divide
from cartlake.operators import frequencies
from cartlake.operators.joins import join_null_safe, join_order_items
from cartlake.plans.dimensions import get_zip_prefix_locations, with_location
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import Tables


def freight_by_distance(
    spark: SparkSession, data_dir: str, band_km: int = 250
) -> DataFrame:
    """Compute mean freight and lead time by seller-to-buyer distance band.

    Each band is ``band_km`` wide. Items with missing seller or buyer coordinates are grouped
    in the null band.
    """
    tables = Tables.for_job(spark, data_dir)
    locations = materialize(get_zip_prefix_locations(tables))
    enriched_items = join_order_items(
        tables.items("seller_id", "freight_value"),
        tables.orders("customer_id", PURCHASED_AT, DELIVERED_AT),
        with_location(tables.customers(), locations, "customer"),
        with_location(tables.sellers(), locations, "seller"),
    ).withColumn(
        "km", distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    )
    band = (floor(col("km") / band_km) * band_km).cast("int")
    return enriched_items.groupBy(band.alias("band_km")).agg(
        count("*").alias("n_items"),
        avg("km").alias("mean_km"),
        safe_divide(F.sum("freight_value"), count("freight_value")).alias(
            "mean_freight"
        ),
        avg(delivery.lead_days()).alias("mean_lead_days"),
    )


def freight_outliers(
    spark: SparkSession, data_dir: str, min_peers: int = 20
) -> DataFrame:
    """Return items with unusually high freight for their destination state and weight band.

    The ``fence`` is Tukey's upper outer fence, Q3 + 3 * IQR, computed from each group's exact
    quartiles. Groups with fewer than ``min_peers`` items are skipped.
    """
    group_keys = ["customer_state", "weight_kg"]
    items = materialize(
        _load_items_with_freight(Tables.for_job(spark, data_dir))
        .withColumn("weight_kg", ceil("kg").cast("int"))
        .select("order_id", "order_item_id", *group_keys, "freight_value")
    )
    q1 = frequencies.quantile(0.25)
    q3 = frequencies.quantile(0.75)
    fences = (
        frequencies.histogram(items, group_keys, "freight_value")
        .groupBy(*group_keys)
        .agg((q3 + (q3 - q1) * 3).alias("fence"), F.sum("n_equal").alias("n_peers"))
        .filter(col("n_peers") >= min_peers)
    )
    outliers = join_null_safe(items, materialize(fences), group_keys).filter(
        "freight_value > fence"
    )
    return cast_decimals_to_double(outliers)


def freight_rate_model(
    spark: SparkSession, data_dir: str, min_items: int = 30
) -> DataFrame:
    """Fit a linear rate model per carrier: base fee, price per kilogram and interstate fee.

    Solves ordinary least squares for all carriers in one pass. Intrastate and interstate items
    share a slope, computed from their pooled moments; the intercepts come from the group means.
    Estimates are null if the model is underdetermined or has fewer than ``min_items`` items.
    """
    tables = Tables.for_job(spark, data_dir)
    items = (
        _load_items_with_freight(tables)
        .join(tables.sellers("seller_state"), "seller_id")
        .filter(all_not_null("carrier", "seller_state"))
        .withColumn("fee", col("freight_value").cast("double"))
    )
    is_interstate = col("seller_state") != col("customer_state")
    group_stats = items.groupBy("carrier", is_interstate.alias("interstate")).agg(
        count("*").alias("n"),
        struct(avg("kg").alias("kg"), avg("fee").alias("fee")).alias("mean"),
        (F.min("kg") < F.max("kg")).alias("weights_vary"),
        regr_sxx("fee", "kg").alias("sxx"),
        regr_sxy("fee", "kg").alias("sxy"),
        regr_syy("fee", "kg").alias("syy"),
    )
    pooled_stats = group_stats.groupBy("carrier").agg(
        F.sum("n").alias("n_items"),
        ((count("*") == 2) & bool_or("weights_vary")).alias("determined"),
        F.max(when(~col("interstate"), col("mean"))).alias("local"),
        F.max(when(col("interstate"), col("mean"))).alias("remote"),
        *(F.sum(moment).alias(moment) for moment in ("sxx", "sxy", "syy")),
    )

    slope = safe_divide("sxy", "sxx")

    def intercept(group: str) -> Column:
        return col(f"{group}.fee") - slope * col(f"{group}.kg")

    squared_error = greatest(col("syy") - slope * col("sxy"), lit(0.0))
    estimates = {
        "base_fee": intercept("local"),
        "per_kg": slope,
        "interstate_fee": intercept("remote") - intercept("local"),
        "rmse": sqrt(squared_error / col("n_items")),
    }
    is_reliable = col("determined") & (col("n_items") >= min_items)
    return pooled_stats.select(
        "carrier",
        "n_items",
        *(when(is_reliable, expr).alias(name) for name, expr in estimates.items()),
    )


def _load_items_with_freight(tables: Tables) -> DataFrame:
    """Load items with positive freight and weight and a non-null customer state, adding ``kg``."""
    enriched_items = join_order_items(
        tables.items("product_id", "seller_id", "freight_value"),
        tables.orders("customer_id", "carrier"),
        tables.customers("customer_state"),
        products=tables.products("product_weight_g"),
    )
    has_freight_and_weight = (col("freight_value") > 0) & (col("product_weight_g") > 0)
    return enriched_items.filter(
        has_freight_and_weight & all_not_null("customer_state")
    ).withColumn("kg", col("product_weight_g") / 1000)
