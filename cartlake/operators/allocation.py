"""Proportional integer allocation that preserves totals exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr

from cartlake.operators import ordered
from cartlake.operators.frames import union_all
from cartlake.operators.joins import join_null_safe
from cartlake.sources.scratch import materialize


def apportion(
    df: DataFrame, group_col: str, recipient_col: str, weight_col: str, amount_col: str
) -> DataFrame:
    """Add each recipient's ``share`` of its group's amount, using the largest remainder method.

    Weights and amounts must be positive integers, with the amount repeated on every row of its
    group. Shares are rounded down, then the remaining units go one each to the recipients with
    the largest remainders. Ties are broken by ``recipient_col`` ascending.
    """
    decimal_weight = col(weight_col).cast("decimal(19,0)")
    total_weights = df.groupBy(group_col).agg(F.sum(decimal_weight).alias("_claimed"))
    numerator = decimal_weight * col(amount_col).cast("decimal(19,0)")
    base_shares = materialize(
        join_null_safe(df, total_weights, [group_col]).withColumns(
            {
                "share": call_function("div", numerator, col("_claimed")),
                "_remainder": numerator % col("_claimed"),
            }
        )
    )

    # Only rows with a remainder can get an extra unit; their fractional parts sum to the units left.
    priority = [-col("_remainder"), recipient_col]
    ranked = ordered.with_neighbours(
        ordered.split_into_blocks(
            base_shares.filter("_remainder > 0"), [group_col], priority
        ),
        [group_col],
        priority,
        preceding={
            "_n_ahead": ordered.row_count(),
            "_ahead": ordered.sum_of("_remainder"),
        },
        following={"_behind": ordered.sum_of("_remainder")},
    )
    gets_extra_unit = expr("_n_ahead * _claimed < _ahead + _remainder + _behind")
    adjusted_shares = ranked.withColumn(
        "share", col("share") + gets_extra_unit.cast("int")
    )
    return union_all([base_shares.filter("_remainder = 0"), adjusted_shares]).select(
        *df.columns, "share"
    )
