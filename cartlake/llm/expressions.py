"""Column expression helpers for operators that use only built-in Spark functions."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    translate,
    when,
)

from cartlake.functions.columns import ColumnOrName, as_column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array; 0 must be ``combine``'s identity.

    The stride doubles each round, since appending one element at a time would take quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(levels, array, scan_step)

    return let(values.cast("array<int>"), scan)


def long_array(values: Sequence[int]) -> Column:
    """Build an array literal from one SQL string, since ``lit`` makes a JVM call per element."""
    return expr(f"array({', '.join(f'{value:d}L' for value in values)})")


def binary_search_floor(sorted_values: Sequence[int], value: Column) -> Column:
    """Binary search for the index of the last entry <= ``value``, or 0 if there is none."""
    entries = long_array(sorted_values)
    steps = lit([1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(get(entries, idx + step) <= value, idx + step).otherwise(
            idx
        ),
    )
