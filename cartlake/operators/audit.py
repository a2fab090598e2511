"""Reconciliation of row counts and monetary totals across a pipeline stage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from cartlake.errors import AuditError
from cartlake.functions.money import total
from cartlake.operators.frames import union_all

ROWS = "rows"

# Tables with this column store each distinct row once, along with its occurrence count.
COPY_COUNT = "_copies"


def audit_stage(
    input_df: DataFrame,
    output_df: DataFrame,
    rejects: DataFrame | None = None,
    measures: Sequence[str] = (),
    duplicates: DataFrame | None = None,
) -> DataFrame:
    """Reconcile a stage's input with its output.

    Returns one row for the row count (``measure`` "rows") and one for the sum of each column in
    ``measures``. Each has the exact totals ``input``, ``kept``, ``rejected`` and ``duplicates``,
    and the ``difference`` between ``input`` and the sum of the other three.
    """
    datasets = {
        "input": input_df,
        "kept": output_df,
        "rejected": rejects,
        "duplicates": duplicates,
    }
    totals = union_all(
        _aggregate_measures(df, measures).withColumn("side", lit(name))
        for name, df in datasets.items()
        if df is not None
    )
    pivot_cols = [
        total(when(col("side") == name, col("figure"))).alias(name) for name in datasets
    ]
    output_total = col("kept") + col("rejected") + col("duplicates")
    audit = totals.groupBy("measure").agg(*pivot_cols)
    return audit.withColumn("difference", col("input") - output_total)


def assert_balanced(audit: DataFrame, stage: str) -> None:
    """Raise :class:`AuditError` if the result of :func:`audit_stage` shows any difference."""
    mismatches = audit.filter(col("difference") != 0).collect()
    if mismatches:
        details = ", ".join(
            sorted(f"{row.measure} by {row.difference}" for row in mismatches)
        )
        raise AuditError(f"{stage}: input and output differ in {details}")


def get_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return rows with ``_copies`` above 1, decrementing it to exclude the first occurrence."""
    return df.filter(col(COPY_COUNT) > 1).withColumn(COPY_COUNT, col(COPY_COUNT) - 1)


def _aggregate_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    def sum_measure(measure: str, value: Column) -> Column:
        weighted = value * col(COPY_COUNT) if COPY_COUNT in df.columns else value
        decimal_total = total(weighted).cast("decimal(38,2)")
        return struct(lit(measure).alias("measure"), decimal_total.alias("figure"))

    totals = [
        sum_measure(ROWS, lit(1)),
        *(sum_measure(name, col(name)) for name in measures),
    ]
    return df.agg(array(*totals).alias("figures")).select(inline("figures"))
