"""Batch stages and the persisted run state used to resume an interrupted batch.

convert -> clean -> join -> catalog -> sellers
"""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from cartlake.session import apply_job_settings
from cartlake.sources import files
from cartlake.sources.scratch import short_lived_tables
from cartlake.sources.zones import Lake

log = logging.getLogger(__name__)

STAGES = ("convert", "clean", "join", "catalog", "sellers")


class RunRecord:
    """The persisted state of one batch: its attempts and completed stages."""

    def __init__(self, spark: SparkSession, lake: Lake, batch_id: str):
        self.spark = spark
        self.folder = lake.control(f"runs/{batch_id}")

    def start_attempt(self) -> int:
        """Record the start of a new attempt and return its number."""
        attempt = len(files.list_names(self.spark, f"{self.folder}/attempts")) + 1
        files.create_json(
            self.spark, f"{self.folder}/attempts/{attempt}", {"started_at": _now()}
        )
        return attempt

    def finish(self, stage: str, attempt: int) -> None:
        """Record that a stage's output is complete."""
        entry = {"attempt": attempt, "finished_at": _now()}
        files.create_json(self.spark, f"{self.folder}/finished/{stage}", entry)

    def finished(self) -> dict[str, int]:
        """Map each completed stage to the attempt that completed it."""
        folder = f"{self.folder}/finished"
        return {
            stage: files.read_json(self.spark, f"{folder}/{stage}")["attempt"]
            for stage in files.list_names(self.spark, folder)
        }


@dataclass(frozen=True)
class Batch(ABC):
    """A batch pipeline that loads a landing folder into a lake.

    Stages exchange data only through the lake's zones and reject partially written input,
    so they can run in one Spark application or be scheduled as separate applications.
    """

    spark: SparkSession
    landing: str
    lake: Lake

    @abstractmethod
    def convert(self) -> None:
        """Stage the landed CSV files as Parquet."""

    @abstractmethod
    def clean(self) -> None:
        """Write the clean tables and quarantine rejected records."""

    @abstractmethod
    def join(self) -> None:
        """Write the wide items table to the delivery zone."""

    @abstractmethod
    def catalog(self) -> None:
        """Register the wide table in the catalog."""

    @abstractmethod
    def sellers(self) -> None:
        """Write the seller metrics to the delivery zone."""

    def run(self, batch_id: str | None = None) -> None:
        """Run the stages in order, stopping at the first failure.

        Pass the ``batch_id`` of an interrupted batch to resume it, skipping completed stages.
        """
        batch_id = batch_id or uuid4().hex
        run_record = RunRecord(self.spark, self.lake, batch_id)
        attempt = run_record.start_attempt()
        completed_stages = run_record.finished()
        for stage in STAGES:
            if stage not in completed_stages:
                log.info("batch %s, attempt %d: %s", batch_id, attempt, stage)
                self.run_stage(stage)
                run_record.finish(stage, attempt)

    def run_stage(self, stage: str) -> None:
        """Run a single stage on the stored output of earlier stages."""
        if stage not in STAGES:
            raise ValueError(f"the stages are {', '.join(STAGES)}, not {stage!r}")
        apply_job_settings(self.spark)
        with short_lived_tables(self.spark):
            getattr(self, stage)()


def _now() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")
