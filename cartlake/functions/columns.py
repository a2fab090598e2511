"""Helpers for column references."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in names))


def quoted(name: str) -> str:
    """Quote an identifier derived from data so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
