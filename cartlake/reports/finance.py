"""Finance reports: payment reconciliation, seller payouts and receivables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    when,
    zeroifnull,
)

from cartlake.functions.columns import all_not_null
from cartlake.functions.delivery import APPROVED_AT
from cartlake.functions.money import (
    cast_decimals_to_double,
    to_cents,
    item_charge,
    total,
)
from cartlake.functions.times import month_start
from cartlake.operators.allocation import apportion
from cartlake.operators.joins import join_null_safe, zero_filled
from cartlake.plans.joining import billed_per_order
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import Tables

MAX_INSTALLMENTS = 24


def payment_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return orders whose payments do not match the amount billed for items and freight."""
    tables = Tables.for_job(spark, data_dir)
    difference = zeroifnull("paid") - zeroifnull("billed")
    discrepancy_type = (
        when(col("billed").isNull(), "no_items")
        .when(col("paid").isNull(), "no_payment")
        .when(difference > tolerance, "overpaid")
        .when(difference < -tolerance, "underpaid")
    )
    discrepancies = (
        billed_per_order(tables)
        .join(_paid_per_order(tables), "order_id", "full")
        .select("order_id", "billed", "paid")
        .withColumns({"difference": difference, "finding": discrepancy_type})
        .filter(all_not_null("finding"))
    )
    return cast_decimals_to_double(zero_filled(discrepancies, "billed", "paid"))


def seller_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's total payment to its sellers pro rata by claim, in whole cents.

    A seller's claim is the price plus freight of their items. Only positive claims and payment
    totals are included, and an order's payouts sum to exactly the amount paid.
    """
    tables = Tables.for_job(spark, data_dir)
    claims = (
        tables.items("seller_id", "price", "freight_value")
        .filter(all_not_null("seller_id"))
        .groupBy("order_id", "seller_id")
        .agg(to_cents(total(item_charge())).alias("claim_cents"))
    )
    paid_totals = _paid_per_order(tables).select(
        "order_id", to_cents("paid").alias("pot_cents")
    )
    payable_claims = join_null_safe(claims, paid_totals, ["order_id"]).filter(
        "claim_cents > 0 AND pot_cents > 0"
    )
    payouts = apportion(
        materialize(payable_claims), "order_id", "seller_id", "claim_cents", "pot_cents"
    )
    return payouts.withColumnRenamed("share", "payout_cents").drop("pot_cents")


def monthly_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split payments into installments and aggregate receivables by due month and payment type.

    Installments start in the approval month and are rounded down to the cent, with the remainder
    added to the first. A null or out-of-range installment count is treated as one installment.
    """
    tables = Tables.for_job(spark, data_dir)
    installments = col("payment_installments")
    term = when(installments.between(1, MAX_INSTALLMENTS), installments).otherwise(1)
    payment_cents = to_cents("payment_value").cast("decimal(19,0)")
    installment_plans = (
        tables.payments("payment_type", "payment_installments", "payment_value")
        .filter(col("payment_value") > 0)
        .groupBy("order_id", "payment_type", term.alias("term"))
        .agg(
            count("*").alias("n_payments"),
            F.sum(floor(payment_cents / term)).alias("monthly"),
            F.sum(payment_cents % term).alias("remainder"),
        )
        .join(tables.orders(APPROVED_AT).filter(all_not_null(APPROVED_AT)), "order_id")
    )
    # Count each order only on its longest plan per payment type, which covers all its due months.
    # This allows pre-aggregating by start month, type and term before exploding into due months.
    is_longest = col("term") == F.max("term").over(
        Window.partitionBy("order_id", "payment_type")
    )
    schedules = (
        installment_plans.withColumn("n_orders", is_longest.cast("int"))
        .groupBy(month_start(APPROVED_AT).alias("first_month"), "payment_type", "term")
        .agg(
            *(
                F.sum(c).alias(c)
                for c in ("n_payments", "n_orders", "monthly", "remainder")
            )
        )
        .withColumn("offset", explode(sequence(lit(0), col("term") - 1)))
    )
    due_cents = col("monthly") + when(col("offset") == 0, col("remainder")).otherwise(0)
    due_month = add_months("first_month", "offset").alias("due_month")
    return cast_decimals_to_double(
        schedules.groupBy(due_month, "payment_type").agg(
            F.sum("n_payments").alias("n_installments"),
            F.sum("n_orders").alias("n_orders"),
            (F.sum(due_cents) / 100).alias("amount"),
        )
    )


def _paid_per_order(tables: Tables) -> DataFrame:
    payments = tables.payments("payment_value")
    return payments.groupBy("order_id").agg(total("payment_value").alias("paid"))
