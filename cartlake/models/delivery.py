"""Models that predict an order's delivery outcome at purchase time."""

from collections.abc import Iterable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from cartlake.functions import delivery
from cartlake.functions.delivery import (
    DELIVERY_TIME_COLUMNS,
    PURCHASED_AT,
    ESTIMATED_DELIVERY_AT,
)
from cartlake.functions.geo import distance_km
from cartlake.functions.times import TimestampLike, days_between, timestamp_literal
from cartlake.models.training import TRAIN_UNTIL, fit_and_score, positive_probability
from cartlake.plans.dimensions import get_zip_prefix_locations, with_location
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import ORDER_ITEMS, Tables
from cartlake.sources.zones import Lake

# Quoted delivery dates and shipping deadlines further out than this are treated as data entry errors.
MAX_PLAUSIBLE_DAYS = 90

# Cap predictions at ten years to limit extrapolation from outlier inputs.
MAX_ESTIMATE_DAYS = 3650


def predict_late_delivery(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    train_until: TimestampLike = TRAIN_UNTIL,
) -> DataFrame:
    """Train on past deliveries and predict the probability that each later order arrives late.

    Fits a logistic regression on carrier, route and quoted lead times. Returns the predicted
    probability and actual outcome for valid deliveries purchased at or after ``train_until``.
    """
    tables = Tables.for_job(spark, data_dir)
    orders = _delivered_orders(tables, tables.customers(), tables.sellers())
    features = _purchase_features()
    label = delivery.is_late().cast("double")
    train_df, test_df = _split_train_test(
        orders, {**features, "label": label}, train_until
    )
    pipeline = Pipeline(
        stages=[
            _build_feature_hasher(features),
            LogisticRegression(regParam=0.003, tol=1e-4),
        ]
    )
    path = Lake.at(spark, lake_root).model("late_delivery")
    scored = fit_and_score(
        pipeline, train_df, test_df, path, positive_probability(), 0.5
    )
    return scored.select(
        "order_id",
        (col("label") == 1).alias("is_late"),
        col("estimate").alias("late_probability"),
    )


def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    train_until: TimestampLike = TRAIN_UNTIL,
) -> DataFrame:
    """Predict each order's lead time in days, to improve quoted delivery dates.

    Fits a linear regression on log lead time, since carrier and distance have multiplicative
    effects. The log transform also keeps a few very slow deliveries from inflating every estimate.
    """
    tables = Tables.for_job(spark, data_dir)
    locations = materialize(get_zip_prefix_locations(tables))
    orders = _delivered_orders(
        tables,
        with_location(tables.customers(), locations, "customer"),
        with_location(tables.sellers(), locations, "seller"),
    )
    km = distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    features = {
        **_purchase_features(),
        "km": km,
        "root_km": sqrt(km),
        "no_km": km.isNull(),
    }
    targets = {"lead_days": delivery.lead_days(), "label": log1p(delivery.lead_days())}
    train_df, test_df = _split_train_test(orders, features | targets, train_until)
    pipeline = Pipeline(
        stages=[
            _build_feature_hasher(features),
            LinearRegression(regParam=0.01, tol=1e-4),
        ]
    )
    predicted_days = greatest(
        least(expm1("prediction"), lit(MAX_ESTIMATE_DAYS)), lit(0)
    )
    path = Lake.at(spark, lake_root).model("delivery_days")
    scored = fit_and_score(
        pipeline, train_df, test_df, path, predicted_days, float(delivery.SLA_DAYS)
    )
    return scored.select(
        "order_id", "lead_days", col("estimate").alias("predicted_days")
    )


def _delivered_orders(
    tables: Tables, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Join valid deliveries to their customer and the seller with the latest shipping deadline."""
    latest_deadline = F.max(struct("shipping_limit_date", "seller_id")).alias("slowest")
    order_sellers = (
        tables.raw(ORDER_ITEMS)
        .groupBy("order_id")
        .agg(
            latest_deadline,
            (F.min("seller_id") < F.max("seller_id")).alias("several_sellers"),
        )
        .select("order_id", "slowest.*", "several_sellers")
    )
    return (
        tables.orders("customer_id", "carrier", *DELIVERY_TIME_COLUMNS)
        .filter(delivery.is_valid())
        .join(order_sellers, "order_id", "left")
        .join(sellers, "seller_id", "left")
        .join(customers, "customer_id", "left")
    )


def _purchase_features() -> dict[str, Column]:
    """Return the feature columns available at purchase time."""

    def days_until(deadline_col: str) -> Column:
        days = days_between(PURCHASED_AT, deadline_col)
        return when(days.between(0, MAX_PLAUSIBLE_DAYS), days)

    quoted_days = days_until(ESTIMATED_DELIVERY_AT)
    handling_days = days_until("shipping_limit_date")
    return {
        "carrier": col("carrier"),
        "customer_state": col("customer_state"),
        "seller_state": col("seller_state"),
        "interstate": col("seller_state") != col("customer_state"),
        "several_sellers": col("several_sellers"),
        "log_quoted_days": log1p(quoted_days),
        "no_quote": quoted_days.isNull(),
        "log_handling_days": log1p(handling_days),
        "no_deadline": handling_days.isNull(),
    }


def _split_train_test(
    orders: DataFrame, columns: dict[str, Column], train_until: TimestampLike
) -> tuple[DataFrame, DataFrame]:
    """Select ``columns`` and split into train (purchased before ``train_until``) and test sets."""
    is_train = (col(PURCHASED_AT) < timestamp_literal(train_until)).alias("is_past")
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    examples = materialize(orders.select("order_id", is_train, *aliased_cols))
    return examples.filter("is_past"), examples.filter("NOT is_past")


def _build_feature_hasher(features: Iterable[str]) -> FeatureHasher:
    """Build a hasher, which needs no fitting, skips nulls and handles unseen carriers and states."""
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**14
    )
