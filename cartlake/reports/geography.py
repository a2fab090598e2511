"""Geospatial reports: seller coverage and delivery hub placement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, zeroifnull

from cartlake.operators import spatial
from cartlake.plans.dimensions import ZIP_PREFIX_COLUMN, get_zip_prefix_locations
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import Tables


def seller_coverage(
    spark: SparkSession, data_dir: str, reach_km: float = 100.0
) -> DataFrame:
    """Find the nearest seller and count sellers in range for each geocoded customer zip prefix."""
    tables = Tables.for_job(spark, data_dir)
    locations = materialize(get_zip_prefix_locations(tables))
    areas = _customer_areas(tables, locations).withColumnRenamed(
        ZIP_PREFIX_COLUMN, "point"
    )
    sellers = tables.sellers().select(
        col("seller_id").alias("site"),
        col("seller_zip_code_prefix").alias(ZIP_PREFIX_COLUMN),
    )
    nearest_sellers = spatial.find_nearest_sites(
        areas, sellers.join(locations, ZIP_PREFIX_COLUMN), reach_km
    )
    return areas.join(nearest_sellers, "point", "left").select(
        col("point").alias("customer_zip_code_prefix"),
        "n_customers",
        col("nearest_site").alias("nearest_seller_id"),
        "nearest_km",
        zeroifnull("n_in_reach").alias("n_sellers_near"),
    )


def delivery_hubs(
    spark: SparkSession, data_dir: str, n_hubs: int = 8, iterations: int = 10
) -> DataFrame:
    """Place delivery hubs by weighted k-means, seeded with the zip prefixes with most customers."""
    tables = Tables.for_job(spark, data_dir)
    areas = _customer_areas(tables, get_zip_prefix_locations(tables))
    seed_areas = areas.orderBy(desc("n_customers"), ZIP_PREFIX_COLUMN).take(n_hubs)
    hubs = spatial.weighted_kmeans(
        areas.select("lat", "lng", col("n_customers").alias("weight")),
        [(area.lat, area.lng) for area in seed_areas],
        iterations,
    )
    return hubs.withColumnsRenamed({"cluster": "hub", "weight": "n_customers"})


def _customer_areas(tables: Tables, locations: DataFrame) -> DataFrame:
    """Return the coordinates and ``n_customers`` of each geocoded customer zip prefix."""
    customer_counts = (
        tables.customers()
        .groupBy(col("customer_zip_code_prefix").alias(ZIP_PREFIX_COLUMN))
        .agg(count("*").alias("n_customers"))
    )
    return materialize(customer_counts.join(locations, ZIP_PREFIX_COLUMN))
