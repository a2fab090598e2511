"""Delivery validity and lateness expressions, shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_add, lit, when

from cartlake.functions.times import day_of, days_between

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

# Order columns required by the expressions below.
DELIVERY_TIME_COLUMNS = (PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT)

# Days allowed from purchase to delivery when an order has no estimated delivery date.
SLA_DAYS = 30


def is_valid() -> Column:
    """Return whether the order was delivered at or after its purchase time. Never null."""
    return coalesce(col(DELIVERED_AT) >= col(PURCHASED_AT), lit(False))


def due_date(sla_days: int = SLA_DAYS) -> Column:
    """Return the estimated delivery date, falling back to the purchase date plus ``sla_days``."""
    return coalesce(
        day_of(ESTIMATED_DELIVERY_AT), date_add(day_of(PURCHASED_AT), sla_days)
    )


def lead_days() -> Column:
    """Return calendar days from purchase to delivery; null unless the delivery is valid."""
    return when(is_valid(), days_between(PURCHASED_AT, DELIVERED_AT))


def delay_days(sla_days: int = SLA_DAYS) -> Column:
    """Return calendar days past due, negative if early; null unless the delivery is valid."""
    return when(is_valid(), days_between(due_date(sla_days), DELIVERED_AT))


def is_late(sla_days: int = SLA_DAYS) -> Column:
    """Return whether a valid delivery arrived after its due date. Never null."""
    return coalesce(delay_days(sla_days) > 0, lit(False))


def delivery_status(sla_days: int = SLA_DAYS) -> Column:
    """Classify a delivery as ``pending``, ``invalid``, ``late`` or ``on_time``."""
    return (
        when(col(DELIVERED_AT).isNull(), "pending")
        .when(~is_valid(), "invalid")
        .when(is_late(sla_days), "late")
        .otherwise("on_time")
    )
