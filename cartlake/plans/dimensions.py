"""Build cleaned dimension tables for locations and products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    levenshtein,
    lit,
    when,
)

from cartlake.functions.geo import in_service_area
from cartlake.functions.text import normalized
from cartlake.operators import frequencies
from cartlake.operators.joins import join_null_safe, with_category
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import CATEGORIES, GEO_POINTS, Tables
from cartlake.sources.zones import Lake, write_table

ZIP_PREFIX_COLUMN = "zip_code_prefix"

# Maximum Levenshtein distance from a zip prefix's most frequent city that is treated as a typo.
MAX_TYPO_EDITS = 2


def get_zip_prefix_locations(tables: Tables) -> DataFrame:
    """Return the mean ``lat`` and ``lng`` per zip prefix, using only points in the service area."""
    return (
        _load_geo_points(tables)
        .filter(in_service_area("lat", "lng"))
        .groupBy(ZIP_PREFIX_COLUMN)
        .agg(avg("lat").alias("lat"), avg("lng").alias("lng"))
    )


def with_location(df: DataFrame, locations: DataFrame, role: str) -> DataFrame:
    """Join ``<role>_lat`` and ``<role>_lng`` on ``<role>_zip_code_prefix``; null if unmatched."""
    prefixed_locations = locations.withColumnsRenamed(
        {name: f"{role}_{name}" for name in locations.columns}
    )
    return df.join(prefixed_locations, f"{role}_{ZIP_PREFIX_COLUMN}", "left")


def zip_dimension(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Aggregate the noisy geolocation points to one location, city and state per zip prefix.

    The location is the mean of the points in the service area. City and state are the most
    frequent values across all of the prefix's points.
    """
    points = _load_geo_points(Tables.for_job(spark, data_dir))
    is_in_area = in_service_area("lat", "lng")
    locations = points.groupBy(ZIP_PREFIX_COLUMN).agg(
        count("*").alias("n_points"),
        count_if(is_in_area).alias("n_usable"),
        avg(when(is_in_area, col("lat"))).alias("lat"),
        avg(when(is_in_area, col("lng"))).alias("lng"),
    )
    states = frequencies.most_frequent(points, [ZIP_PREFIX_COLUMN], "state")
    dimension = locations.join(_most_frequent_cities(points), ZIP_PREFIX_COLUMN).join(
        states, ZIP_PREFIX_COLUMN
    )
    return write_table(dimension, Lake.at(spark, lake_root).clean("zip_prefixes"))


def product_dimension(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the product dimension with English category name, weight and package volume.

    Null or non-positive weights are imputed with the category median, falling back to the overall
    median. ``weight_source`` records which value was used.
    """
    tables = Tables.for_job(spark, data_dir)
    products = tables.products().withColumn(
        "own", _positive_or_null("product_weight_g")
    )
    # Also count every product under the null category, so that group yields the overall median.
    category_col = "product_category_name"
    rollup_key = explode(array_distinct(array(category_col, lit(None))))
    weight_histogram = frequencies.histogram(
        products.withColumn(category_col, rollup_key), [category_col], "own"
    )
    medians = materialize(
        weight_histogram.groupBy(category_col).agg(
            frequencies.quantile(0.5).alias("median")
        )
    )
    overall_median = (
        medians.filter(col(category_col).isNull()).select("median").scalar()
    )

    weight_source = (
        when(col("own").isNotNull(), "own")
        .when(col("median").isNotNull(), "category")
        .otherwise("overall")
    )
    length, height, width = (
        _positive_or_null(f"product_{axis}_cm")
        for axis in ("length", "height", "width")
    )
    dimension = (
        with_category(products, tables.raw(CATEGORIES))
        .join(medians, category_col, "left")
        .select(
            "product_id",
            coalesce("category", lit("unknown")).alias("category"),
            coalesce("own", "median", overall_median).alias("weight_g"),
            weight_source.alias("weight_source"),
            (length * height * width).alias("volume_cm3"),
        )
    )
    return write_table(dimension, Lake.at(spark, lake_root).clean("products"))


def repair_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace misspelled or missing customer cities with their zip prefix's most frequent city.

    ``action`` records the outcome. A city that differs by more than ``MAX_TYPO_EDITS`` edits is
    kept and flagged as a ``conflict``.
    """
    tables = Tables.for_job(spark, data_dir)
    customers = tables.customers().select(
        "customer_id",
        col("customer_zip_code_prefix").alias(ZIP_PREFIX_COLUMN),
        normalized("customer_city").alias("own"),
    )
    customer_city = col("own")
    reference_city = col("city")
    has_similar_length = (
        F.abs(F.length(customer_city) - F.length(reference_city)) <= MAX_TYPO_EDITS
    )
    action = (
        when(reference_city.isNull(), "no_reference")
        .when(customer_city.isNull(), "filled")
        .when(customer_city == reference_city, "confirmed")
        .when(
            has_similar_length
            & (levenshtein(customer_city, reference_city) <= MAX_TYPO_EDITS),
            "corrected",
        )
        .otherwise("conflict")
    )
    repaired_city = when(
        col("action").isin("filled", "corrected"), reference_city
    ).otherwise(customer_city)
    return (
        join_null_safe(
            customers,
            _most_frequent_cities(_load_geo_points(tables)),
            [ZIP_PREFIX_COLUMN],
            "left",
        )
        .withColumn("action", action)
        .select("customer_id", repaired_city.alias("city"), "action")
    )


def _load_geo_points(tables: Tables) -> DataFrame:
    """Load points with a non-null zip prefix, stripping ``geolocation_`` from the column names."""
    renames = {name: name.removeprefix("geolocation_") for name in GEO_POINTS.columns}
    return (
        tables.raw(GEO_POINTS)
        .withColumnsRenamed(renames)
        .filter(col(ZIP_PREFIX_COLUMN).isNotNull())
    )


def _most_frequent_cities(points: DataFrame) -> DataFrame:
    # Pre-aggregate by raw spelling so each one is normalized only once per zip prefix.
    city_counts = (
        points.groupBy(ZIP_PREFIX_COLUMN, "city")
        .count()
        .withColumn("city", normalized("city"))
    )
    return frequencies.most_frequent(
        city_counts, [ZIP_PREFIX_COLUMN], "city", weight="count"
    )


def _positive_or_null(col_name: str) -> Column:
    return when(col(col_name) > 0, col(col_name).cast("double"))
