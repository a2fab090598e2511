"""Reprocess quarantined order lines once the parsers support additional formats."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cartlake.functions.formats import Parser, read_local_amount, read_time_or_day_first
from cartlake.functions.money import cast_decimals_to_double
from cartlake.operators.audit import audit_stage, assert_balanced
from cartlake.operators.cleaning import REASONS, reasons_text, split_rejects
from cartlake.plans.cleaning import (
    select_clean_columns,
    select_quarantine_columns,
    clean_lines,
    classify_lines,
)
from cartlake.sources.scratch import materialize, short_lived_tables
from cartlake.sources.tables import STAGED_LINES, Tables
from cartlake.sources.versioned import VersionedTable
from cartlake.sources.zones import Lake, read_table, write_table

LOCAL_FORMATS = {"price": read_local_amount, "shipped_at": read_time_or_day_first}


class ReplayableLines:
    """A clean table of shipped order lines and a quarantine table that can be replayed into it.

    The clean table is partitioned by ``replay``, with the initial load in partition 0, so a replay
    never rewrites existing files.
    """

    def __init__(self, spark: SparkSession, lake: Lake, name: str = "replayed_lines"):
        self.spark = spark
        self.clean = VersionedTable(spark, lake.clean(name), "replay")
        self.quarantine = lake.quarantine(name)

    def start_from(self, lines: DataFrame) -> None:
        """Run the initial load with strict parsing, unless the clean table already exists."""
        if self.clean.exists:
            return
        with short_lived_tables(self.spark):
            classified = materialize(classify_lines(lines))
            valid, rejected, duplicates = (
                classified.filter(col("outcome") == outcome)
                for outcome in ("valid", "rejected", "duplicate")
            )
            quarantined = write_table(
                select_quarantine_columns(rejected), self.quarantine
            )

            def reconcile(written: DataFrame) -> None:
                audit = audit_stage(lines, written, quarantined, duplicates=duplicates)
                assert_balanced(audit, "cleaning the shipped lines")

            self.clean.replace(
                select_clean_columns(valid).withColumn("replay", lit(0)),
                check=reconcile,
            )

    def held(self) -> DataFrame:
        """Return quarantined records, excluding any already recovered by an interrupted replay."""
        recovered = self.clean.read(self.clean.partitions - {"0"})
        return read_table(self.spark, self.quarantine).join(
            recovered, "record_id", "left_anti"
        )

    def replay(self, parsers: Mapping[str, Parser]) -> None:
        """Reparse quarantined records with ``parsers`` and move valid ones to the clean table.

        Recovered records are committed before the updated quarantine becomes visible, and only if
        the row counts reconcile. An interrupted replay therefore loses no data and can be retried.
        """
        with short_lived_tables(self.spark):
            pending = self.held().drop(REASONS)
            valid, rejected = split_rejects(materialize(clean_lines(pending, parsers)))
            recovered = select_clean_columns(valid).withColumn(
                "replay", lit(self.clean.commit.number)
            )

            def commit_recovered(quarantined: DataFrame) -> None:
                def reconcile(written: DataFrame) -> None:
                    assert_balanced(
                        audit_stage(pending, written, quarantined),
                        "replaying the quarantine",
                    )

                self.clean.replace(recovered, check=reconcile)

            write_table(
                select_quarantine_columns(rejected),
                self.quarantine,
                check=commit_recovered,
            )


def replay_quarantine(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Clean the shipped lines, then recover those rejected only for local price or time formats.

    Returns each line's outcome from the final tables (``valid``, ``recovered`` or ``held``), with
    any remaining rejection reasons and its price and timestamp where they can be parsed.
    """
    lines = ReplayableLines(spark, Lake.at(spark, lake_root))
    lines.start_from(Tables.for_job(spark, data_dir).raw(STAGED_LINES))
    lines.replay(LOCAL_FORMATS)
    outcome = when(col("replay") == 0, "valid").otherwise("recovered")
    clean = lines.clean.read().withColumns({"outcome": outcome, "reasons": lit("")})
    quarantined = clean_lines(lines.held().drop(REASONS), LOCAL_FORMATS).select(
        "*", lit("held").alias("outcome"), reasons_text(alphabetical=True)
    )
    columns = ["record_id", "outcome", "reasons", "price", "shipped_at"]
    return cast_decimals_to_double(
        clean.select(columns).union(quarantined.select(columns))
    )
