"""Monetary expressions. Jobs sum decimals and cast to double only in the final projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, zeroifnull
from pyspark.sql.types import DecimalType

from cartlake.functions.columns import ColumnOrName, as_column


def total(amount: ColumnOrName) -> Column:
    """Return the exact sum of a group, or 0 if it has no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles to avoid decimal scale limits; return null for a zero denominator."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def item_charge() -> Column:
    """Return an item's price plus freight, treating nulls as 0."""
    return zeroifnull("price") + zeroifnull("freight_value")


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents."""
    return (as_column(amount) * 100).cast("bigint")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Apply only after all calculations are complete."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
