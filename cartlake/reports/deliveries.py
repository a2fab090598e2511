"""Delivery reports: carrier lead times and on-time performance."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    product,
    row_number,
    struct,
    when,
)

from cartlake.functions import delivery
from cartlake.functions.columns import all_not_null
from cartlake.functions.delivery import (
    APPROVED_AT,
    DELIVERED_AT,
    DELIVERY_TIME_COLUMNS,
    SHIPPED_AT,
    PURCHASED_AT,
    SLA_DAYS,
)
from cartlake.functions.money import cast_decimals_to_double, safe_divide
from cartlake.functions.times import (
    day_of,
    days_between,
    hours_between,
    timestamp_literal,
    month_start,
    seconds_between,
)
from cartlake.operators import frequencies, summaries
from cartlake.operators.intervals import daily_occupancy
from cartlake.operators.joins import join_order_items
from cartlake.reports.sellers import shipments
from cartlake.sources.tables import Tables
from cartlake.sources.zones import Lake, publish_delivery

# Maps each fulfilment step to its start and end timestamp columns.
FUNNEL_STEPS = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handover": (APPROVED_AT, SHIPPED_AT),
    "delivery": (SHIPPED_AT, DELIVERED_AT),
}


def delivery_times(
    spark: SparkSession, data_dir: str, sla_days: int = SLA_DAYS
) -> DataFrame:
    """Compute the due date, delivery status, lead time and delay for each order item."""
    tables = Tables.for_job(spark, data_dir)
    enriched_items = join_order_items(
        tables.items("order_id"), tables.orders(*DELIVERY_TIME_COLUMNS)
    )
    return summaries.delivery_times(enriched_items, sla_days).drop(
        *DELIVERY_TIME_COLUMNS
    )


def delivery_summary(
    spark: SparkSession, data_dir: str, sla_days: int = SLA_DAYS
) -> DataFrame:
    """Summarize on-time performance and lead time by carrier and purchase month.

    Lead time is reported as a mean and an exact median.
    """
    orders = Tables.for_job(spark, data_dir).orders("carrier", *DELIVERY_TIME_COLUMNS)
    return (
        orders.withColumn("purchase_month", month_start(PURCHASED_AT))
        .transform(summaries.delivery_times, sla_days)
        .transform(summaries.delivery_summary, ["carrier", "purchase_month"])
        .withColumnRenamed("n_rows", "n_orders")
    )


def carrier_seller_deliveries(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    sla_days: int = SLA_DAYS,
) -> DataFrame:
    """Publish shipment, freight and on-time metrics for each carrier-seller pair."""
    tables = Tables.for_job(spark, data_dir)
    pair_metrics = summaries.carrier_seller_deliveries(
        tables.items("seller_id", "price", "freight_value"),
        tables.orders("carrier", *DELIVERY_TIME_COLUMNS),
        sla_days,
    )
    path = Lake.at(spark, lake_root).delivery("carrier_seller_deliveries")
    return cast_decimals_to_double(publish_delivery(pair_metrics, path))


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers on each state-to-state lane by 90th percentile lead time.

    At least 90% of a carrier's shipments on the lane arrived within ``p90_lead_days``, which
    makes it a safe lead time to quote.
    """
    tables = Tables.for_job(spark, data_dir)
    lane_keys = ["seller_state", "customer_state"]
    group_keys = [*lane_keys, "carrier"]
    delivered = join_order_items(
        shipments(tables),
        tables.orders("customer_id", "carrier", PURCHASED_AT, DELIVERED_AT).filter(
            delivery.is_valid()
        ),
        tables.customers("customer_state"),
        tables.sellers("seller_state"),
    ).filter(all_not_null(*group_keys))
    lane_stats = (
        frequencies.histogram(delivered, group_keys, delivery.lead_days())
        .groupBy(*group_keys)
        .agg(
            F.sum("n_equal").alias("n_shipments"),
            frequencies.mean().alias("mean_lead_days"),
            frequencies.covering_value(0.9).alias("p90_lead_days"),
        )
    )
    rank_window = Window.partitionBy(*lane_keys).orderBy(
        "p90_lead_days", desc("n_shipments"), "carrier"
    )
    return lane_stats.withColumn("lane_position", row_number().over(rank_window))


def late_delivery_causes(
    spark: SparkSession, data_dir: str, sla_days: int = SLA_DAYS
) -> DataFrame:
    """Attribute each late shipment to the seller or the carrier.

    The seller is responsible if they handed the shipment to the carrier after their deadline.
    """
    tables = Tables.for_job(spark, data_dir)
    late_orders = tables.orders("carrier", SHIPPED_AT, *DELIVERY_TIME_COLUMNS).filter(
        delivery.is_late(sla_days)
    )
    delay = hours_between("deadline", SHIPPED_AT)
    cause = (
        when(delay.isNull(), "unknown").when(delay > 0, "seller").otherwise("carrier")
    )
    return (
        shipments(tables)
        .join(late_orders, "order_id")
        .select(
            "order_id",
            "seller_id",
            "carrier",
            delivery.delay_days(sla_days).alias("days_late"),
            delay.alias("handover_delay_hours"),
            cause.alias("cause"),
        )
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly pass rates and median durations for approval, handover and delivery.

    An order enters a step only if it passed the previous one, and passes if the step's end
    timestamp is non-null and not before its start. The median is exact.
    """
    orders = Tables.for_job(spark, data_dir).orders(
        PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT
    )
    step_structs, entered = [], lit(True)
    for step, (start, end) in FUNNEL_STEPS.items():
        passed = entered & (col(end) >= col(start))
        seconds = when(passed, seconds_between(start, end))
        step_structs.append(
            struct(
                lit(step).alias("step"),
                entered.alias("entered"),
                seconds.alias("seconds"),
            )
        )
        entered = passed
    order_steps = orders.filter(col(PURCHASED_AT).isNotNull()).select(
        month_start(PURCHASED_AT).alias("purchase_month"), inline(array(*step_structs))
    )

    group_keys = ["purchase_month", "step"]
    duration_histogram = frequencies.histogram(
        order_steps,
        group_keys,
        "seconds",
        count_if("entered").alias("n_entered"),
        continuous=True,
    )
    return duration_histogram.groupBy(*group_keys).agg(
        F.sum("n_entered").alias("n_entered"),
        F.sum("n_equal").alias("n_passed"),
        safe_divide(F.sum("n_equal"), F.sum("n_entered")).alias("pass_rate"),
        safe_divide(frequencies.quantile(0.5), lit(3600)).alias("median_hours"),
    )


def carrier_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's in-transit orders at the end of each day with activity.

    An order that is never delivered stays in transit.
    """
    daily_backlog = daily_occupancy(
        _load_shipped_orders(Tables.for_job(spark, data_dir)),
        "carrier",
        SHIPPED_AT,
        DELIVERED_AT,
    )
    return daily_backlog.toDF(
        "carrier", "activity_date", "n_handed_over", "n_delivered", "n_in_transit"
    )


def delivery_probability_curve(
    spark: SparkSession, data_dir: str, last_day: date = date(2022, 12, 31)
) -> DataFrame:
    """Estimate each carrier's cumulative delivery probability by days since handover.

    Uses the Kaplan-Meier estimator. Orders still in transit at the end of ``last_day`` are
    right-censored rather than dropped, which avoids a bias toward fast deliveries.
    """
    cutoff = timestamp_literal(last_day + timedelta(days=1))
    is_delivered = col(DELIVERED_AT) < cutoff
    observed_until = when(is_delivered, day_of(DELIVERED_AT)).otherwise(lit(last_day))
    durations = (
        _load_shipped_orders(Tables.for_job(spark, data_dir))
        .filter(col(SHIPPED_AT) < cutoff)
        .groupBy(
            "carrier", days_between(SHIPPED_AT, observed_until).alias("transit_days")
        )
        .agg(count("*").alias("n_ended"), count_if(is_delivered).alias("n_delivered"))
    )
    carrier_window = Window.partitionBy("carrier")
    n_at_risk = F.sum("n_ended").over(carrier_window.orderBy(desc("transit_days")))
    survival = product(1 - safe_divide("n_delivered", "n_at_risk"))
    return (
        durations.select(
            "carrier", "transit_days", n_at_risk.alias("n_at_risk"), "n_delivered"
        )
        .filter(col("n_delivered") > 0)
        .withColumn(
            "delivered_share", 1 - survival.over(carrier_window.orderBy("transit_days"))
        )
    )


def _load_shipped_orders(tables: Tables) -> DataFrame:
    """Load shipped orders, excluding those whose delivery timestamp precedes the handover."""
    orders = tables.orders("carrier", SHIPPED_AT, DELIVERED_AT)
    is_chronological = col(DELIVERED_AT).isNull() | (
        col(DELIVERED_AT) >= col(SHIPPED_AT)
    )
    return orders.filter(col(SHIPPED_AT).isNotNull() & is_chronological)
