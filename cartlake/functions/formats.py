"""Strict parsers for numeric and timestamp strings.

A plain cast accepts ``1.999`` as a two-place decimal, ``1e3``, or a bare year. These parsers first
match the whole string against a pattern, and return null for malformed input instead of coercing
it or raising an error.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, when

Parser = Callable[[Column], Column]

# String formats used in source system exports.
INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"
AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
DAY_FIRST_TIME_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"


def read_integer(text: Column) -> Column:
    """Parse an integer of up to nine digits with an optional minus sign."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def read_amount(text: Column) -> Column:
    """Parse a monetary amount with up to two decimal places and ``.`` as the separator."""
    return when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(18,2)"))


def read_local_amount(text: Column) -> Column:
    """Parse like :func:`read_amount`, also accepting an ``R$`` prefix and a decimal comma."""
    return read_amount(translate(regexp_replace(text, r"\AR\$ *", ""), ",", "."))


def read_time(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def read_time_or_day_first(text: Column) -> Column:
    """Parse like :func:`read_time`, also accepting ``dd/MM/yyyy HH:mm``."""
    return read_time(regexp_replace(text, DAY_FIRST_TIME_PATTERN, "$3-$2-$1 $4:00"))


def parse_exported_value(text: Column, data_type: str) -> Column:
    """Parse a value exported from a typed table, allowing its type's full range and precision."""
    return (
        read_amount(text) if data_type == "decimal(18,2)" else text.try_cast(data_type)
    )


PARSERS: dict[str, Parser] = {
    "int": read_integer,
    "bigint": read_integer,
    "decimal(18,2)": read_amount,
    "timestamp_ntz": read_time,
}
