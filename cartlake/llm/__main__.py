"""Command-line interface for the corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartlake.llm import jobs
from cartlake.session import build_session

JOBS = (
    jobs.token_counts,
    jobs.repeated_passages,
    jobs.near_duplicates,
    jobs.url_verdicts,
    jobs.secret_findings,
    jobs.balanced_shards,
    jobs.quality_scores,
    jobs.benchmark_overlap,
    jobs.document_fingerprints,
    jobs.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its full result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m cartlake.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(job.__name__, help=summary.replace("%", "%%"))
        subparser.add_argument("--data", required=True, help="folder of the tables")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"cartlake {args.job.__name__}"
    )
    args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
