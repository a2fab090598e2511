"""Type casting, normalization, null handling, deduplication and validation.

These operators never drop invalid rows. They record validation failures in the ``_reasons`` array
column, which :func:`split_rejects` uses to separate valid rows from rejects.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from cartlake.functions.formats import PARSERS, Parser
from cartlake.functions.text import normalized, trim_to_null

REASONS = "_reasons"


def cast_columns(
    df: DataFrame,
    schema: Mapping[str, str],
    formats: Mapping[str, Parser] | None = None,
    renames: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select, rename and cast string columns.

    ``schema`` maps the new names to their types, and ``renames`` maps old names to new ones. Values
    are trimmed and parsed with their type's parser, or with a per-column override in ``formats``.
    Unparseable values become null and add the reason ``bad_<column>``. Columns in ``keep`` pass
    through unchanged.
    """
    renamed = df.withColumnsRenamed(dict(renames or {}))
    trimmed = renamed.withColumns({name: trim_to_null(name) for name in schema})
    parsers = {
        name: PARSERS[dtype] for name, dtype in schema.items() if dtype in PARSERS
    }
    parsers.update(formats or {})
    unsupported_cols = [
        name for name in schema if name not in parsers and schema[name] != "string"
    ]
    if unsupported_cols:
        raise ValueError(f"no text format is known for {', '.join(unsupported_cols)}")

    typed = trimmed.withColumns(
        {
            f"_typed_{name}": parse(col(name)).cast(schema[name])
            for name, parse in parsers.items()
        }
    )
    parse_failures = {
        f"bad_{name}": col(name).isNotNull() & col(f"_typed_{name}").isNull()
        for name in schema
        if name in parsers
    }
    columns = [
        col(f"_typed_{name}" if name in parsers else name).alias(name)
        for name in schema
    ]
    return add_reasons(typed, parse_failures).select(*keep, *columns, REASONS)


def normalize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize whitespace, case and accents in the given columns."""
    return df.withColumns({name: normalized(name) for name in columns})


def handle_nulls(
    df: DataFrame,
    required: Sequence[str] = (),
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Flag nulls in required columns and fill those in optional ones.

    A null in ``required`` adds the reason ``missing_<column>``, unless it is already flagged as a
    parse failure. ``defaults`` may contain literals or columns.
    """
    missing = {
        f"missing_{name}": col(name).isNull()
        & ~array_contains(_reasons(df), f"bad_{name}")
        for name in required
    }
    filled = {
        name: coalesce(name, lit(default).cast(df.schema[name].dataType))
        for name, default in (defaults or {}).items()
    }
    return add_reasons(df, missing).withColumns(filled)


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Drop exact duplicates or, given ``keys``, keep one row per key.

    Keeps the row with the greatest ``order_by`` values, with nulls sorting lowest. The remaining
    columns break ties, so the result does not depend on row order. ``count_as`` names an optional
    column for the number of input rows in each group.

    Both modes use aggregations, so partial aggregation reduces hot keys before the shuffle.
    """
    count_cols = [count("*").alias(count_as)] if count_as else []
    if keys is None:
        return df.groupBy(*df.columns).agg(*count_cols) if count_cols else df.distinct()
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tiebreakers)).alias("_row"), *count_cols
    )
    return deduplicated.select("*", "_row.*").select(
        *df.columns, *([count_as] if count_as else [])
    )


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Append the names of failed rules to ``_reasons``. A rule that evaluates to null fails."""
    return add_reasons(
        df, {name: ~rule.eqNullSafe(True) for name, rule in rules.items()}
    )


def split_rejects(
    df: DataFrame, rules: Mapping[str, Column] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows, based on ``rules`` and previously recorded reasons.

    Every row appears in exactly one output; only the rejects keep ``_reasons``.
    """
    checked = check_rules(df, rules or {})
    return checked.filter(~has_reasons()).drop(REASONS), checked.filter(has_reasons())


def add_reasons(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Append to ``_reasons`` the name of every failure condition that is true."""
    labels = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    # Unlike array_compact, array_remove stays inside whole-stage code generation.
    new_reasons = array_remove(array(lit(""), *labels), "")
    return df.withColumn(REASONS, concat(_reasons(df), new_reasons))


def has_reasons() -> Column:
    """Return whether the row has any rejection reasons."""
    return size(REASONS) > 0


def reasons_text(alphabetical: bool = False) -> Column:
    """Return the reasons as a comma-separated string, in recorded order unless ``alphabetical``."""
    return array_join(sort_array(REASONS) if alphabetical else REASONS, ",").alias(
        "reasons"
    )


def _reasons(df: DataFrame) -> Column:
    return col(REASONS) if REASONS in df.columns else array().cast("array<string>")
