"""Parse CSV files whose headers vary from file to file.

``spark.read.csv`` maps every file to one schema by position, cannot distinguish a short record from
one with trailing empty fields, and rewrites line breaks inside quotes. Landed files can reorder,
omit and add columns, so this module pairs each record with its own file's header, using only
built-in string functions.

CSV dialect: fields are comma-separated; records end with LF or CRLF, consistently within a file; a
quoted field may contain commas, line breaks and escaped (doubled) quotes; an empty field is null;
empty lines and a leading byte order mark are not data. The header is the first line. A field is
quoted only if it starts with a quote and ends at the next unescaped quote. Any other quote is a
literal character, so a stray quote does not corrupt other records. This holds for any file size.

The output columns are ``header`` (the file's column names), ``usable`` (whether the header is
valid), ``record`` (the raw text) and ``fields``. The header line produces a row with null
``record`` and ``fields``, so the header is available even for a file with no records.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    forall,
    left,
    length,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from cartlake.sources.line_breaks import (
    UNCLOSED_RECORD_PATTERN,
    FIELD,
    QUOTED_TEXT,
    merge_multiline_records,
)
from cartlake.sources.scratch import materialize

RECORD_PATTERN = rf"(?=[^\n]){FIELD}(?:,{FIELD})*+\r?"
FIELD_PATTERN = rf',("{QUOTED_TEXT}"(?=,|\z)|[^,]*+)'

# Column names must not contain uppercase letters or control characters.
NAME_PATTERN = r"\A[^\p{Lu}\p{Cc}]++\z"


def parse_records_from_files(files_df: DataFrame, spread: bool = False) -> DataFrame:
    """Parse records from ``content``, given one row per file. Other columns are passed through.

    With ``spread``, each file is split into records, which are repartitioned for parallel parsing.
    """
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    raw_records = regexp_extract_all("content", lit(rf"\A[^\n]*+|{RECORD_PATTERN}"), 0)
    raw_df = _with_header(files_df, substring_index("content", "\n", 1)).select(
        "*", posexplode_outer(raw_records).alias("_position", "_text")
    )
    if spread:
        raw_df = raw_df.repartition("_position")
    return _parse_records(
        raw_df, passthrough_cols, when(col("_position") > 0, col("_text"))
    )


def parse_records_from_lines(lines_df: DataFrame) -> DataFrame:
    """Parse files too large for one task from rows of ``path``, ``place`` and ``text``.

    ``place`` is the sort key for a file's lines. Other file-level columns are passed through. A
    file is sorted only if one of its lines ends in an unclosed quoted field.
    """
    passthrough_cols = lines_df.drop("place", "text").columns
    lines_df = materialize(
        lines_df.withColumn("opens", col("text").rlike(rf"\A{UNCLOSED_RECORD_PATTERN}"))
    )
    file_info_df = lines_df.groupBy("path").agg(
        F.min(struct("place", "text")).alias("first"),
        bool_or("opens").alias("spans_lines"),
    )
    file_info_df = materialize(_with_header(file_info_df, col("first.text")))
    body_df = lines_df.join(file_info_df, "path").filter(
        col("place") != col("first.place")
    )
    raw_df = body_df.filter(~col("spans_lines")).select(*passthrough_cols, "text")
    if not file_info_df.filter("spans_lines").isEmpty():
        raw_df = raw_df.union(
            merge_multiline_records(
                body_df.filter("spans_lines").select(lines_df.columns), passthrough_cols
            )
        )
    raw_df = raw_df.unionByName(
        lines_df.select(passthrough_cols).distinct(), allowMissingColumns=True
    )
    return _parse_records(
        raw_df.join(file_info_df, "path"), passthrough_cols, col("text")
    )


def extra_field_count() -> Column:
    """Return the record's field count minus the header's, or null if the row has no record."""
    return array_size("fields") - array_size("header")


def record_error() -> Column:
    """Return the reason a record's fields cannot be mapped to columns, or null if they can."""
    return (
        when(extra_field_count() < 0, "too_few_fields")
        .when(extra_field_count() > 0, "too_many_fields")
        .when(col("record").isNotNull() & ~col("usable"), "unusable_header")
    )


def is_well_formed() -> Column:
    """Return whether the row is a record with a valid header and exactly one field per column."""
    return col("usable") & (extra_field_count() == 0)


def field_value(name: str) -> Column:
    """Return the named field's unquoted value, or null if it is empty or not in the header."""
    return unquote(raw_field(name))


def raw_field(name: str) -> Column:
    """Return the named field's raw text, including any quotes."""
    position = nullif(array_position("header", name), lit(0)).cast("int")
    return try_element_at("fields", position)


def field_columns(names: Iterable[str]) -> list[Column]:
    """Return one string column per name. See :func:`field_value`."""
    return [field_value(name).alias(name) for name in names]


def unquote(text: Column) -> Column:
    """Unquote and unescape an element of ``fields``. Empty values become null."""
    unescaped = replace(substr(text, lit(2), length(text) - 2), lit('""'), lit('"'))
    value = when(text.startswith('"') & text.endswith('"'), unescaped).otherwise(text)
    return nullif(value, lit(""))


def _split_fields(text: Column) -> Column:
    quote_aware_split = regexp_extract_all(
        concat(lit(","), text), lit(FIELD_PATTERN), 1
    )
    return when(text.contains('"'), quote_aware_split).otherwise(split(text, ","))


def _has_valid_header() -> Column:
    """Return whether the header consists of unique, lowercase column names."""
    header = col("header")
    all_names_valid = forall(header, lambda name: name.rlike(NAME_PATTERN))
    return all_names_valid & (array_size(array_distinct(header)) == array_size(header))


def _with_header(files_df: DataFrame, first_line: Column) -> DataFrame:
    """Add the parsed ``header`` and the flags ``usable`` (valid header) and ``_crlf``."""
    names = _split_fields(regexp_replace(first_line, r"\A\x{FEFF}|\r\z", ""))
    header = transform(names, lambda name: coalesce(unquote(name), lit("")))
    return files_df.withColumns(
        {"header": coalesce(header, array()), "_crlf": first_line.endswith("\r")}
    ).withColumn("usable", _has_valid_header())


def _parse_records(
    raw_df: DataFrame, passthrough_cols: list[str], text: Column
) -> DataFrame:
    record = col("record")
    has_crlf_ending = col("_crlf") & record.endswith("\r")
    stripped = when(has_crlf_ending, left(record, length(record) - 1)).otherwise(record)
    return (
        raw_df.withColumn("record", text)
        .withColumn("record", nullif(stripped, lit("")))
        .select(
            *passthrough_cols,
            "header",
            "usable",
            "record",
            _split_fields(record).alias("fields"),
        )
    )
