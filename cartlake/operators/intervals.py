"""Counts of open intervals over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from cartlake.functions.times import day_of


def daily_occupancy(
    intervals: DataFrame, group_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return ``n_entered``, ``n_left`` and end-of-day ``n_open`` per group and ``day`` with a change.

    An interval with a null ``end_col`` stays open. Only endpoints are counted, rather than every
    day an interval spans, so the running sum processes one row per group and day.
    """
    endpoints = posexplode(array(day_of(start_col), day_of(end_col))).alias(
        "is_end", "day"
    )
    running_window = Window.partitionBy(group_col).orderBy("day")
    return (
        intervals.select(group_col, endpoints)
        .filter(col("day").isNotNull())
        .groupBy(group_col, "day")
        .agg(
            F.sum(1 - col("is_end")).alias("n_entered"), F.sum("is_end").alias("n_left")
        )
        .withColumn(
            "n_open", F.sum(col("n_entered") - col("n_left")).over(running_window)
        )
    )
