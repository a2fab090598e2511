"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from cartlake.operators.joins import join_null_safe

# Key hashes are counted in 2 ** RANGE_BITS equal-width buckets.
RANGE_BITS = 12


def stratified_sample(
    df: DataFrame, key: str, strata: Sequence[str], percent: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``percent`` of every stratum, rounded up. ``key`` must be unique.

    Adds ``stratum_size`` and ``weight``, the number of rows that each sampled row represents. The
    rows with the lowest key hashes are selected, so the sample is deterministic. A histogram of
    the hashes identifies the buckets needed; only those are sorted, each independently.
    """
    hashed = df.withColumn("_lot", xxhash64(lit(seed), key))
    hashed = hashed.withColumn("_range", shiftright("_lot", 64 - RANGE_BITS))
    stratum_window = Window.partitionBy(*strata)
    buckets = (
        hashed.groupBy(*strata, "_range")
        .agg(count("*").alias("_n"))
        .withColumn("stratum_size", F.sum("_n").over(stratum_window))
        .withColumn(
            "_before", F.sum("_n").over(stratum_window.orderBy("_range")) - col("_n")
        )
        .withColumn(
            "_quota", ceil(col("stratum_size").cast("decimal(20,0)") * percent / 100)
        )
        .filter("_before < _quota")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*strata, "_range").orderBy("_lot", key)
    )
    weight = col("stratum_size") / col("_quota").cast("bigint")
    return (
        join_null_safe(hashed, buckets, [*strata, "_range"])
        .withColumn("_place", col("_before") + rank_in_bucket)
        .filter("_place <= _quota")
        .select(*df.columns, "stratum_size", weight.alias("weight"))
    )
