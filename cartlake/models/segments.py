"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    get,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from cartlake.functions.money import cast_decimals_to_double
from cartlake.models.training import in_fixed_order
from cartlake.reports.buyers import BUYER_KEY, buyer_activity, buyer_orders
from cartlake.sources.tables import Tables
from cartlake.sources.zones import Lake, publish_delivery

MEASURES = ("recency_days", "n_orders", "spend")
FEATURE_COLUMNS = [f"{measure}_z" for measure in MEASURES]


def buyer_segments(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    n_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster buyers by recency, frequency and spend; segment 1 has the lowest spend.

    K-means runs on log-transformed, standardized features, so that neither feature scale nor
    outliers dominate the clusters. The segment centroids are published as a table.
    """
    tables = Tables.for_job(spark, data_dir)
    priced_items = tables.items("price").filter(col("price") > 0)
    buyers = cast_decimals_to_double(buyer_activity(buyer_orders(tables), priced_items))
    features = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(_standardize_measures(buyers))
    segmented = _with_segment(features, n_segments, seed)
    centroids = segmented.groupBy("segment").agg(
        count("*").alias("n_buyers"),
        *(avg(name).alias(name) for name in FEATURE_COLUMNS),
        *(
            expm1(avg(log1p(measure))).alias(f"typical_{measure}")
            for measure in MEASURES
        ),
    )
    publish_delivery(
        centroids, Lake.at(spark, lake_root).delivery("buyer_segment_centres")
    )
    return segmented.select(*buyers.columns, "segment")


def _standardize_measures(buyers: DataFrame) -> DataFrame:
    """Add the z-score of each log-transformed measure, or 0 if the measure is constant."""
    log_cols = [log1p(measure) for measure in MEASURES]
    stats = buyers.agg(
        *(struct(avg(log_col), stddev_pop(log_col)) for log_col in log_cols)
    ).first()
    return buyers.withColumns(
        {
            name: (log_col - mean) / stddev if stddev else lit(0.0)
            for name, log_col, (mean, stddev) in zip(FEATURE_COLUMNS, log_cols, stats)
        }
    )


def _with_segment(features: DataFrame, n_segments: int, seed: int) -> DataFrame:
    if features.isEmpty():
        return features.withColumn("segment", lit(1))
    kmeans = KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.01)
    model = kmeans.fit(in_fixed_order(features, [BUYER_KEY]))
    spend_sort_keys = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    segments = [
        sorted(spend_sort_keys).index(centroid) + 1 for centroid in spend_sort_keys
    ]
    return model.transform(features).withColumn(
        "segment", get(lit(segments), "prediction")
    )
