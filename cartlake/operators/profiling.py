"""Data profiling and type inference for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    trim,
    when,
    zeroifnull,
)

from cartlake.functions.columns import quoted
from cartlake.functions.formats import read_amount, read_integer, read_time
from cartlake.functions.money import total
from cartlake.functions.text import trim_to_null
from cartlake.operators.frequencies import commonest

# Zip code prefixes look numeric, but casting them would drop their leading zeros.
TEXT_ONLY_SUFFIX = "zip_code_prefix"


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of exact statistics for each of the string ``columns``, in a single scan.

    Values are compared without normalization, and lengths are in code points.
    """
    names = lit(list(columns)).cast("array<string>")
    values = array(*map(quoted, columns)).cast("array<string>")
    long_df = df.select(
        inline(arrays_zip(names.alias("column_name"), values.alias("value")))
    )
    value_counts = long_df.groupBy("column_name", "value").count()
    # Add a zero count per column, so each one gets a row even if the table is empty.
    zero_counts = df.sparkSession.range(1).select(explode(names), lit(None), lit(0))
    value = col("value")
    count = col("count")
    length = F.length("value")
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            total(count).alias("n_rows"),
            total(when(value.isNull(), count)).alias("n_null"),
            total(when(trim(value) == "", count)).alias("n_blank"),
            F.count(value).alias("n_distinct"),
            total(length * count).alias("n_chars"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            commonest("value", "count").alias("top_value"),
            zeroifnull(F.max(when(value.isNotNull(), count))).alias("top_count"),
        )
    )


def propose_types(
    long_df: DataFrame, keys: Sequence[str], min_percent: int = 95
) -> DataFrame:
    """Infer a type per ``keys`` and ``column_name`` from every string ``value`` of the column.

    Picks the narrowest type that parses at least ``min_percent`` of the values, so a few invalid
    values, which the cleaning stage will reject, do not force a fallback to string.
    """
    value = col("value")
    counts = (
        long_df.withColumn("value", trim_to_null(value))
        .groupBy(*keys, "column_name")
        .agg(
            F.count(value).alias("n_values"),
            F.count(read_integer(value)).alias("n_integer"),
            F.count(read_amount(value)).alias("n_amount"),
            F.count(read_time(value)).alias("n_time"),
        )
    )

    def meets_threshold(count_col: str) -> Column:
        return col(count_col) * 100 >= col("n_values") * min_percent

    keep_as_string = (col("n_values") == 0) | col("column_name").endswith(
        TEXT_ONLY_SUFFIX
    )
    proposed_type = (
        when(keep_as_string, "string")
        .when(meets_threshold("n_integer"), "bigint")
        .when(meets_threshold("n_amount"), "decimal(18,2)")
        .when(meets_threshold("n_time"), "timestamp_ntz")
        .otherwise("string")
    )
    return counts.withColumn("proposed_type", proposed_type)
