"""Find lake folders eligible for cleanup. Jobs do not delete files from earlier runs."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from cartlake.sources import editions, files
from cartlake.sources.versioned import VersionedTable
from cartlake.sources.zones import Lake


def superseded_folders(spark: SparkSession, lake: Lake) -> Iterator[str]:
    """Yield the superseded edition and partition folders of the lake's tables and models.

    Only queries that started before a folder was superseded can still be reading it.
    """
    zones = (
        lake.staged(),
        lake.clean(),
        lake.quarantine(),
        lake.delivery(),
        lake.model(),
    )
    for zone in (*zones, lake.staged("exports"), lake.control("loads")):
        for name in editions.current_editions(spark, zone):
            yield from editions.superseded_editions(spark, f"{zone}/{name}")
        for name in files.list_names(spark, zone):
            yield from VersionedTable(spark, f"{zone}/{name}").superseded_folders()
