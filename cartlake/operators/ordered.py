"""Skew-resistant running totals, ranks and lag/lead values within groups of any size.

A window sorts each group in one task, which fails for skewed groups and for global rankings.
This module range-partitions the rows into evenly sized blocks, regardless of group boundaries.
Windows run within each block, and a group that spans several gets one carry-in value per block.

``order_by`` is always ascending; negate a numeric column for descending order.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from cartlake.functions.columns import ColumnOrName
from cartlake.operators.joins import join_null_safe
from cartlake.sources.scratch import materialize

BLOCK = "_block"


@dataclass(frozen=True)
class Fold:
    """An aggregate of ``value`` whose partial results can be combined."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: ColumnOrName) -> Fold:
    """Return a sum fold, which yields 0 for an empty frame."""
    return Fold(value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0)))


def row_count() -> Fold:
    """Return a fold that counts rows."""
    return sum_of(lit(1))


def min_of(value: ColumnOrName) -> Fold:
    """Return a minimum fold, which yields null for an empty frame."""
    return Fold(value, F.min, least)


def max_of(value: ColumnOrName) -> Fold:
    """Return a maximum fold, which yields null for an empty frame."""
    return Fold(value, F.max, greatest)


def split_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition the rows by ``keys`` and then ``order_by`` into numbered blocks.

    The result is materialized, because range boundaries are sampled and must be the same for every
    reader. Filtering it or adding columns keeps the blocks valid.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(BLOCK, spark_partition_id()))


def with_preceding(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **folds: Fold,
) -> DataFrame:
    """Add one column per fold, aggregated over the group's rows strictly before each row."""
    return with_neighbours(blocks, keys, order_by, preceding=folds)


def with_neighbours(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    preceding: Mapping[str, Fold] | None = None,
    following: Mapping[str, Fold] | None = None,
) -> DataFrame:
    """Add aggregates over the group's preceding and following rows, excluding the current row."""
    folds = {**(preceding or {}), **(following or {})}

    def window(
        name: str, partition: Sequence[str], order: Sequence[ColumnOrName]
    ) -> WindowSpec:
        # Reverse the sort for following rows: growing frames take one pass, shrinking ones do not.
        direction = desc if name in (following or {}) else asc
        spec = Window.partitionBy(*partition).orderBy(*map(direction, order))
        return spec.rowsBetween(Window.unboundedPreceding, -1)

    local_aggs, carry_in, combined_aggs = {}, [], {}
    for name, fold in folds.items():
        local_aggs[name] = fold.aggregate(fold.value).over(
            window(name, [BLOCK, *keys], order_by)
        )
        carry_in.append(
            fold.aggregate(name).over(window(name, keys, [BLOCK])).alias(f"_in_{name}")
        )
        combined_aggs[name] = fold.combine(col(name), col(f"_in_{name}"))

    # Only a block's first and last groups can span blocks, so at most two rows per block are sent.
    carry_df = broadcast(
        _block_totals(blocks, keys, folds).select(BLOCK, *keys, *carry_in)
    )
    joined = join_null_safe(
        blocks.withColumns(local_aggs), carry_df, [BLOCK, *keys], "left"
    )
    return joined.withColumns(combined_aggs).select(*blocks.columns, *folds)


def _block_totals(
    blocks: DataFrame, keys: Sequence[str], folds: Mapping[str, Fold]
) -> DataFrame:
    """Compute per-block aggregates for groups that end a block and so may continue in the next."""
    if keys:
        last_groups = blocks.groupBy(BLOCK).agg(F.max(struct(*keys)).alias("group"))
        blocks = join_null_safe(
            blocks, broadcast(last_groups.select("group.*")), keys, "left_semi"
        )
    return blocks.groupBy(BLOCK, *keys).agg(
        *(fold.aggregate(fold.value).alias(name) for name, fold in folds.items())
    )
