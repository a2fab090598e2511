"""Reassemble multiline CSV records that were split by reading a large file line by line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cartlake.operators import ordered
from cartlake.operators.joins import join_null_safe
from cartlake.sources.scratch import materialize

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
CLOSING_QUOTE = r'"(?=,|\r?\n|\r?\z)'
FIELD = rf'(?>"{QUOTED_TEXT}{CLOSING_QUOTE}|[^,\n]*+)'

# Match lines that end in an unclosed quoted field, and lines that close one.
OPEN_FIELD = rf'"{QUOTED_TEXT}\z'
UNCLOSED_RECORD_PATTERN = rf"(?:(?!{OPEN_FIELD}){FIELD},)*+{OPEN_FIELD}"
FIELD_CLOSE_PATTERN = rf"\A{QUOTED_TEXT}{CLOSING_QUOTE}"

# If a merged record would exceed this size, assume stray quotes and leave its lines unmerged.
MAX_RECORD_BYTES = 64 * 1024 * 1024


def merge_multiline_records(
    lines_df: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    """Merge the lines spanned by each multiline quoted field into a single record.

    ``lines_df`` must have ``path``, ``place`` (the sort key), ``text`` and ``opens`` (whether the
    line ends in an unclosed quoted field).
    """
    partition_by, order_by = ["path"], ["place"]
    blocks_df = ordered.split_into_blocks(lines_df, partition_by, order_by)
    has_unescaped_quote = ~col("text").rlike(rf"\A{QUOTED_TEXT}\z")
    quote_lines_df = _flag_continuation_lines(blocks_df.filter(has_unescaped_quote))
    is_continuation = col("continues")
    lines_df = ordered.with_neighbours(
        quote_lines_df.unionByName(
            blocks_df.filter(~has_unescaped_quote), allowMissingColumns=True
        ),
        partition_by,
        order_by,
        preceding={"opened_at": ordered.max_of(when(~is_continuation, col("place")))},
        following={
            "next": ordered.min_of(
                when(is_continuation.isNotNull(), struct("place", is_continuation))
            )
        },
    )
    record_start = when(coalesce(is_continuation, "next.continues"), col("opened_at"))
    fragments_df = materialize(
        lines_df.select(
            *passthrough_cols,
            "place",
            "text",
            coalesce(record_start, "place").alias("start"),
        )
    )

    n_bytes = F.sum(octet_length("text")).alias("n_bytes")
    record_sizes_df = fragments_df.groupBy("path", "start").agg(n_bytes)
    oversized_df = record_sizes_df.filter(col("n_bytes") > MAX_RECORD_BYTES)
    record_key = when(col("n_bytes").isNull(), col("start")).otherwise(col("place"))
    sorted_lines = sort_array(collect_list(struct("place", "text")))["text"]
    return (
        join_null_safe(
            fragments_df, materialize(oversized_df), ["path", "start"], "left"
        )
        .groupBy(*passthrough_cols, record_key)
        .agg(array_join(sorted_lines, "\n").alias("text"))
        .select(*passthrough_cols, "text")
    )


def _flag_continuation_lines(quote_lines_df: DataFrame) -> DataFrame:
    """Flag whether each line with an unescaped quote ``continues`` an unclosed quoted field.

    Each such line either resets the in-quotes state to a known value, preserves it or toggles it.
    The state before a line is therefore the last reset value, flipped once per toggle since then.
    """
    partition_by = ["path"]
    order_by = ["place"]
    text = col("text")
    reopens = text.rlike(f"{FIELD_CLOSE_PATTERN},{UNCLOSED_RECORD_PATTERN}")
    next_state_if_open = when(text.rlike(FIELD_CLOSE_PATTERN), reopens).otherwise(
        col("opens")
    )
    toggle_flag = (col("opens") & ~next_state_if_open).cast("int")
    toggles_df = ordered.with_preceding(
        quote_lines_df, partition_by, order_by, n_flips=ordered.sum_of(toggle_flag)
    )
    parity = (col("opens").cast("int") + col("n_flips")).alias("parity")
    state_reset = when(col("opens") == next_state_if_open, struct("place", parity))
    toggles_df = materialize(toggles_df.withColumn("settling", state_reset))
    states_df = ordered.with_preceding(
        toggles_df, partition_by, order_by, settled=ordered.max_of("settling")
    )
    starts_in_quotes = (zeroifnull("settled.parity") + col("n_flips")) % 2 == 1
    return materialize(
        states_df.select(
            *quote_lines_df.columns,
            (starts_in_quotes & text.rlike(FIELD_CLOSE_PATTERN)).alias("continues"),
        )
    )
