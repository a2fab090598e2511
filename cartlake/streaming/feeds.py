"""File stream sources, streaming query helpers, and replay of static tables as streams."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.times import day_of
from cartlake.sources import editions, files
from cartlake.sources.scratch import materialize, short_lived_tables
from cartlake.sources.tables import Table, Tables
from cartlake.sources.zones import Lake, write_table

# Default number of deliveries to split a table into when replaying it.
N_DELIVERIES = 3

# By default Spark would ignore a new file whose modification time is over a week old.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


@dataclass(frozen=True)
class Feed:
    """A Parquet file stream source for a table, with one subdirectory per delivery."""

    spark: SparkSession
    folder: str
    table: Table

    @classmethod
    def of_job(
        cls, spark: SparkSession, lake: Lake, job_name: str, table: Table
    ) -> "Feed":
        """Create the feed that a job uses to replay a table."""
        return cls(spark, lake.staged(f"feeds/{job_name}/{table.name}"), table)

    def deliver(self, delivery_id: int, df: DataFrame) -> None:
        """Write a delivery, skipping it if one with the same ID is already complete."""
        path = f"{self.folder}/{delivery_id:06d}"
        if not editions.is_complete(self.spark, path):
            df.write.mode("append").parquet(path)

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read the feed as a streaming DataFrame using the table's declared schema."""
        files.make_folder(self.spark, self.folder)
        reader = self.spark.readStream.schema(self.table.ddl).options(
            **FILE_STREAM_OPTIONS
        )
        if max_bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.parquet(self.folder)


def without_repeats(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream across all micro-batches, keeping the first row for each key.

    Spark deduplicates streams only after the shuffle. Dropping duplicates within each Arrow batch
    first prevents all rows for a hot key from being sent to a single task.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(batches):
        for batch in batches:
            is_duplicate = (
                batch.select(list(keys))
                .to_pandas(integer_object_nulls=True)
                .duplicated()
            )
            yield batch.filter(~is_duplicate.to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def start_query(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``.

    ``write_batch`` must be idempotent because the last batch is retried after a failure.
    ``every`` sets the trigger interval. If omitted, the query processes available data and stops.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first, or every action on the batch would rerun its stateful operators.
        # Read it back in the caller's session because AQE is disabled in the query's session.
        with short_lived_tables(stream_df.sparkSession):
            write_batch(materialize(batch_df, stream_df.sparkSession), batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(materialize_and_write).trigger(**trigger).start()


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch to a table in its own subdirectory, which a retry overwrites."""
    write_table(df, f"{path}/batch-{batch_id:09d}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches that :func:`append_batch` has committed to a table."""
    return spark.read.schema(schema).parquet(
        *editions.current_editions(spark, path).values()
    )


def drain(query: StreamingQuery) -> None:
    """Wait for a query to process available data and terminate, raising if any batch failed."""
    query.awaitTermination()


def compute_delivery_boundaries(
    df: DataFrame, arrival_col: str, n_deliveries: int
) -> list[date]:
    """Return the boundary dates that split the rows into deliveries of roughly equal size."""
    quantiles = [i / n_deliveries for i in range(n_deliveries)]
    dates = df.agg(percentile_approx(day_of(arrival_col), quantiles)).first()[0]
    return dates[1:] if dates else []


def delivery_number(arrival_col: str, boundaries: Sequence[date]) -> Column:
    """Return each row's zero-based delivery ID. Rows with a null arrival time get ID 0."""
    return sum(
        (
            when(day_of(arrival_col) >= boundary, 1).otherwise(0)
            for boundary in boundaries
        ),
        lit(0),
    )


def replay(
    tables: Tables,
    feed: Feed,
    arrival_col: str,
    start_stream: Callable[[DataFrame], StreamingQuery],
    n_deliveries: int = N_DELIVERIES,
) -> None:
    """Replay the feed's table in ``arrival_col`` order, restarting the query for each delivery."""
    source_df = tables.raw(feed.table)
    boundaries = compute_delivery_boundaries(source_df, arrival_col, n_deliveries)
    for delivery_id in range(n_deliveries):
        feed.deliver(
            delivery_id,
            source_df.where(delivery_number(arrival_col, boundaries) == delivery_id),
        )
        drain(start_stream(feed.stream()))
