"""Daily order demand forecasting."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    floor,
    greatest,
    lit,
    struct,
    weekday,
    when,
    zeroifnull,
)

from cartlake.functions.money import safe_divide
from cartlake.reports.sales import daily_state_orders, fill_missing_dates
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import Tables


def forecast_state_demand(
    spark: SparkSession,
    data_dir: str,
    origin: date = date(2022, 10, 1),
    horizon_days: int = 28,
    half_life_weeks: float = 13.0,
) -> DataFrame:
    """Return forecast and actual daily orders per state, starting at ``origin``.

    Most states have too few orders to model separately, so the linear trend and weekly
    seasonality are fitted on all states together and the forecast is allocated by state share.
    All history before ``origin`` is used, with a weight that halves every ``half_life_weeks``.
    """
    daily = materialize(daily_state_orders(Tables.for_job(spark, data_dir)))
    calendar_cols = {
        "week": floor(datediff("order_date", lit(origin)) / 7),
        "weekday": weekday("order_date"),
    }
    weight = F.pow(2, col("week") / half_life_weeks)
    history = daily.withColumns(calendar_cols).filter(col("week") < 0)
    weighted_volume = F.sum(weight * col("n_orders"))
    weekday_volumes = history.groupBy("weekday").agg(
        weighted_volume.alias("weekday_volume")
    )
    state_volumes = history.groupBy("customer_state").agg(
        weighted_volume.alias("state_volume")
    )

    trend = col("fit.level") + col("fit.slope") * col("week")
    forecast = (
        trend
        * safe_divide("weekday_volume", "fit.volume")
        * safe_divide("state_volume", "fit.volume")
    )
    return (
        fill_missing_dates(
            state_volumes, daily, origin, origin + timedelta(days=horizon_days - 1)
        )
        .withColumns(calendar_cols)
        .join(weekday_volumes, "weekday", "left")
        .withColumn("fit", _weekly_trend(history, weight).scalar())
        .select(
            "customer_state",
            col("order_date").alias("forecast_date"),
            col("n_orders").alias("actual_orders"),
            greatest(forecast, lit(0.0)).alias("forecast_orders"),
        )
    )


def _weekly_trend(history: DataFrame, weight: Column) -> DataFrame:
    """Fit a weighted least-squares line to the weekly totals.

    Returns a single struct with the weighted ``volume`` and the line's ``level`` and ``slope``.
    """
    [first_week] = history.agg(zeroifnull(F.min("week"))).first()
    week_spine = history.sparkSession.range(first_week, 0).select("id", lit(0))
    by_week = history.select("week", "n_orders").union(week_spine).groupBy("week")
    week, n_orders = col("week"), col("n_orders")

    def weighted_mean(value: Column) -> Column:
        return safe_divide(F.sum(weight * value), F.sum(weight))

    covariance = weighted_mean(week * n_orders) - weighted_mean(week) * weighted_mean(
        n_orders
    )
    slope = when(
        count("*") > 1,
        safe_divide(covariance, weighted_mean(week * week) - weighted_mean(week) ** 2),
    )
    slope = slope.otherwise(0)
    fit = struct(
        F.sum(weight * n_orders).alias("volume"),
        (weighted_mean(n_orders) - slope * weighted_mean(week)).alias("level"),
        slope.alias("slope"),
    )
    return by_week.agg(F.sum("n_orders").alias("n_orders")).agg(fit)
