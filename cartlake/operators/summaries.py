"""Delivery, sales and seller metrics computed from the wide table of items."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    trunc,
    try_divide,
)

from cartlake.functions import delivery
from cartlake.functions.delivery import PURCHASED_AT, SLA_DAYS
from cartlake.functions.money import safe_divide, total
from cartlake.functions.times import day_of
from cartlake.operators import frequencies

GRAINS = ("day", "week", "month", "quarter", "year")


def delivery_times(wide: DataFrame, sla_days: int = SLA_DAYS) -> DataFrame:
    """Add ``due_date``, ``delivery_status``, ``lead_days`` and ``delay_days`` to each row."""
    return wide.withColumns(
        {
            "due_date": delivery.due_date(sla_days),
            "delivery_status": delivery.delivery_status(sla_days),
            "lead_days": delivery.lead_days(),
            "delay_days": delivery.delay_days(sla_days),
        }
    )


def delivery_summary(deliveries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the late rate and mean and median lead time per group from :func:`delivery_times`."""
    lead_times = frequencies.histogram(
        deliveries,
        by,
        "lead_days",
        count("*").alias("n_rows"),
        count_if(col("delivery_status") == "late").alias("n_late"),
    )
    return lead_times.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_equal").alias("n_valid"),
        F.sum("n_late").alias("n_late"),
        try_divide(F.sum("n_late"), F.sum("n_equal")).alias("late_rate"),
        frequencies.mean().alias("mean_lead_days"),
        frequencies.quantile(0.5).cast("double").alias("median_lead_days"),
    )


def sales_summary(
    wide: DataFrame, by: Sequence[str], grain: str = "month"
) -> DataFrame:
    """Aggregate orders, items and revenue by group and period (column ``purchase_<grain>``)."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    period = (
        day_of(PURCHASED_AT) if grain == "day" else trunc(day_of(PURCHASED_AT), grain)
    )
    sales = wide.groupBy(period.alias(f"purchase_{grain}"), *by).agg(
        count_distinct("order_id").alias("n_orders"),
        count("*").alias("n_items"),
        total("price").alias("revenue"),
    )
    return sales.withColumn("revenue_per_order", safe_divide("revenue", "n_orders"))


def seller_scorecard(
    wide: DataFrame, sla_days: int = SLA_DAYS, distinct: Mapping[str, str] | None = None
) -> DataFrame:
    """Aggregate orders, items, revenue, and valid and late item deliveries per seller.

    ``distinct`` adds distinct counts, mapping each output name to the column to count.
    """
    distinct_cols = {"n_orders": "order_id", **(distinct or {})}
    return wide.groupBy("seller_id").agg(
        *(count_distinct(column).alias(name) for name, column in distinct_cols.items()),
        count("*").alias("n_items"),
        total("price").alias("revenue"),
        count_if(delivery.is_valid()).alias("n_valid_deliveries"),
        count_if(delivery.is_late(sla_days)).alias("n_late"),
    )


def carrier_seller_deliveries(
    items: DataFrame, orders: DataFrame, sla_days: int = SLA_DAYS
) -> DataFrame:
    """Aggregate shipment count, value and delivery performance by carrier and seller.

    A shipment is one seller's items in one order. Items without a matching order are excluded.
    """
    shipments = items.groupBy("order_id", "seller_id").agg(
        total("price").alias("revenue"), total("freight_value").alias("freight")
    )
    return (
        shipments.join(orders, "order_id")
        .groupBy("carrier", "seller_id")
        .agg(
            count("*").alias("n_shipments"),
            total("revenue").alias("revenue"),
            total("freight").alias("freight"),
            count_if(delivery.is_valid()).alias("n_valid"),
            count_if(delivery.is_late(sla_days)).alias("n_late"),
            avg(delivery.lead_days()).alias("mean_lead_days"),
        )
    )
