"""Merge an incremental load into a stored table.

Only stored rows that may match the load's keys are shuffled for comparison. Only affected
partitions are rewritten, and their other rows are copied without a shuffle. Callers that know
which partitions can contain the keys can pass them in ``search`` to prune the rest.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count_if, explode, lit, struct, when

from cartlake.functions.times import (
    SLICE_HOURS,
    TimestampLike,
    boundary_label,
    slice_label,
    in_time_range,
)
from cartlake.operators.frames import union_all
from cartlake.operators.joins import (
    join_null_safe,
    split_by_bloom_filter,
    semi_join_on_keys,
)
from cartlake.operators.row_changes import build_changelog, store_changes
from cartlake.sources.scratch import materialize
from cartlake.sources.versioned import CODEC, NULL_PARTITION, VersionedTable

SLICE = "slice"

# Each write task adds a file to every partition, so use few tasks to avoid small files.
LOADED_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class MergePlan:
    """A planned merge: its ``changes``, the ``partitions`` to rewrite, and their new ``rows``."""

    rows: DataFrame
    partitions: set[str]
    changes: DataFrame
    n_inserted: int
    n_replaced: int
    n_stale: int


def upsert(
    table: VersionedTable,
    changes: DataFrame,
    keys: Sequence[str],
    delete_where: Column | None = None,
    notes: dict | None = None,
    search: Collection[str] | None = None,
) -> None:
    """Upsert ``changes`` into the table by key, in a single commit with ``notes``.

    Rows that match ``delete_where`` delete their key instead. An update may move a row to another
    partition; if that cannot happen, include the partition column in ``keys`` to skip scanning
    the other partitions. ``changes`` is read several times.
    """
    affected = changes.select(table.partition_by)
    if table.exists and table.partition_by not in keys:
        matched = semi_join_on_keys(table.read(search), changes, keys)
        affected = affected.union(matched.select(table.partition_by))
    partitions = table.partitions_of(affected)
    if partitions or notes or not table.exists:
        upserts = changes if delete_where is None else changes.filter(~delete_where)
        merged = union_with_stored(
            upserts, table, partitions, without=changes.select(*keys)
        )
        table.replace(merged, partitions, notes=notes)


def plan_merge(
    table: VersionedTable,
    source: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    search: Collection[str] | None = None,
) -> MergePlan:
    """Plan the merge of ``source``, which must have unique keys, without modifying the table.

    A row is inserted if its key is new, and replaces the stored row if its ``version`` columns
    are greater. Otherwise it is stale. ``source`` is read several times.
    """
    stored = (
        split_by_bloom_filter(table.read(search), source, keys)[0]
        if table.exists
        else source.limit(0)
    )
    stored = stored.select(
        *keys, table.partition_name().alias("_stored_in"), struct("*").alias("_stored")
    )
    is_newer = struct(*version) > struct(*(f"_stored.{name}" for name in version))
    action = (
        when(col("_loaded").isNull(), "keep")
        .when(col("_stored").isNull(), "insert")
        .when(is_newer, "replace")
        .otherwise("stale")
    )
    joined = join_null_safe(
        source.withColumn("_loaded", lit(True)), stored, keys, "full"
    )
    joined = materialize(joined.withColumn("_action", action), compression=CODEC)

    is_changed = col("_action").isin("insert", "replace")
    *counts, new_row_partitions, old_row_partitions = joined.agg(
        *(
            count_if(col("_action") == action)
            for action in ("insert", "replace", "stale")
        ),
        collect_set(when(is_changed, table.partition_name())),
        collect_set(when(is_changed, col("_stored_in"))),
    ).first()
    partitions = {*new_row_partitions, *old_row_partitions}
    added = joined.filter(is_changed).select(*source.columns)
    removed = joined.filter(col("_action") == "replace").select("_stored.*")
    merged = coalesce_for_write(added, sum(counts))
    if table.exists:
        scanned = partitions if search is None else partitions & set(search)
        _, unmatched = split_by_bloom_filter(table.read(scanned), source, keys)
        retained = joined.filter(~is_changed & col("_stored_in").isin(scanned)).select(
            "_stored.*"
        )
        retained = join_null_safe(retained, removed.select(*keys), keys, "left_anti")
        retained = retained.hint("rebalance", table.partition_by)
        unchanged_dfs = [unmatched, table.read(partitions - scanned), retained]
        merged = union_all(unchanged_dfs).unionByName(merged)
    return MergePlan(merged, partitions, build_changelog(removed, added), *counts)


def upsert_newer(
    table: VersionedTable,
    source: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    search: Collection[str] | None = None,
) -> MergePlan:
    """Apply :func:`plan_merge`, skipping the write if the table exists and nothing changes."""
    plan = plan_merge(table, source, keys, version, search)
    if plan.partitions or not table.exists:
        table.rewrite(
            plan.rows, plan.partitions, notes=store_changes(table, plan.changes)
        )
    return plan


def insert_missing(
    table: VersionedTable,
    source: DataFrame,
    keys: Sequence[str],
    search: Collection[str] | None = None,
) -> None:
    """Insert the rows of ``source`` with new keys, leaving existing rows unchanged."""
    upsert_newer(table, source, keys, version=keys, search=search)


def load_time_slice(
    df: DataFrame,
    path: str,
    ts: str,
    start: TimestampLike,
    end: TimestampLike,
    width_hours: int = SLICE_HOURS,
) -> VersionedTable:
    """Overwrite the table's time slices in ``[start, end)`` with the rows of ``df`` in that range.

    Slices in the range that receive no rows are emptied and those outside are not touched, so a
    rerun or a backfill replaces exactly its range. Both bounds must be slice boundaries.
    """
    start_label = boundary_label(start, width_hours)
    end_label = boundary_label(end, width_hours)
    if start_label >= end_label:
        raise ValueError(f"the range from {start} to {end} is empty")
    table = VersionedTable(df.sparkSession, path, SLICE)
    stored_width = table.commit.notes.get("width_hours", width_hours)
    if stored_width != width_hours:
        raise ValueError(
            f"{path} is cut into slices of {stored_width} hours, not {width_hours}"
        )
    table.replace(
        df.filter(in_time_range(ts, start, end)).withColumn(
            SLICE, slice_label(ts, width_hours)
        ),
        [label for label in table.partitions if start_label <= label < end_label],
        notes={"width_hours": width_hours},
    )
    return table


def find_partitions_in_ranges(
    table: VersionedTable, df: DataFrame, lower: Column, upper: Column
) -> set[str]:
    """Return the partitions whose value is within ``[lower, upper]`` for any row of ``df``."""
    ranges = df.select(lower.alias("first"), upper.alias("last")).distinct()
    partition_names = lit(sorted(table.partitions - {NULL_PARTITION})).cast(
        "array<string>"
    )
    partition_value = col("name").cast(ranges.schema["first"].dataType)
    matches = ranges.withColumn("name", explode(partition_names))
    matches = matches.filter(partition_value.between(col("first"), col("last")))
    return {row.name for row in matches.select("name").distinct().collect()}


def union_with_stored(
    df: DataFrame,
    table: VersionedTable,
    partitions: set[str],
    without: DataFrame | None,
) -> DataFrame:
    """Union ``df`` with the stored rows in ``partitions`` whose keys are not in ``without``."""
    if not table.exists:
        return df
    stored = table.read(partitions)
    if without is not None:
        candidates, unmatched = split_by_bloom_filter(stored, without, without.columns)
        stored = unmatched.union(
            join_null_safe(candidates, without, without.columns, "left_anti")
        )
    return stored.unionByName(df)


def coalesce_for_write(materialized_df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a load of about ``n_rows`` into few enough tasks to write it without a shuffle."""
    return materialized_df.coalesce(n_rows // LOADED_ROWS_PER_TASK + 1)
