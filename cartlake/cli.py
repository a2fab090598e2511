"""Command-line interface, with one subcommand per scheduled or manual task."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.jobs import JOBS
from cartlake.operators.compaction import compact
from cartlake.operators.merge import load_time_slice
from cartlake.plans.batch import LandingBatch
from cartlake.plans.cataloging import register_delivered_table
from cartlake.plans.export_batch import ExportBatch
from cartlake.plans.lake_build import LakeBuild
from cartlake.plans.refreshing import refresh_seller_metrics
from cartlake.plans.scheduled import IncrementalBatch, create_item_loader
from cartlake.plans.serving import ServedTable
from cartlake.plans.stages import STAGES, Batch
from cartlake.session import build_session
from cartlake.sources import catalog
from cartlake.sources.retention import superseded_folders
from cartlake.sources.tables import Tables
from cartlake.sources.versioned import VersionedTable
from cartlake.sources.zones import Lake

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

OPTION_HELP = {
    "--data": "folder of the source tables",
    "--landing": "folder of the landed CSV files",
    "--lake": "root of the lake",
    "--at": "the scheduled time of the run, such as 2023-01-01T06:00",
    "--run": "number under which the run's changes are stored",
    "--source": "Parquet file or folder to load from",
    "--table": "folder of the versioned table",
    "--time-column": "the column that places a row in its slice",
    "--start": "first moment of the range",
    "--end": "first moment after the range",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Write any result to ``--output`` if set; otherwise show its first rows."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:28}{_get_docstring_summary(job)}")
        return
    spark = SparkSession.getActiveSession() or build_session(f"cartlake {args.command}")
    result_df = args.handler(spark, args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _run_job(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one job on the source tables."""
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    options = {"lake_root": args.lake} if "lake_root" in parameters else {}
    for name, raw_value in args.set:
        if name not in list(parameters)[2:]:
            raise SystemExit(f"{args.job} has no parameter {name}")
        options[name] = _parse_parameter(parameters[name].default, raw_value)
    return job(spark, args.data, **options)


def _run_landing_batch(spark: SparkSession, args: Arguments) -> None:
    """Convert, clean, join, catalog and summarize the landed files, or run one of these stages."""
    batch_args = (spark, args.landing, Lake.at(spark, args.lake), args.data)
    _run_batch_or_stage(
        (
            IncrementalBatch(*batch_args, args.at)
            if args.at
            else LandingBatch(*batch_args)
        ),
        args,
    )


def _run_export_batch(spark: SparkSession, args: Arguments) -> None:
    """Run the batch stages on full exports of the items and orders tables."""
    _run_batch_or_stage(
        ExportBatch(spark, args.landing, Lake.at(spark, args.lake)), args
    )


def _build_tables(spark: SparkSession, args: Arguments) -> None:
    """Build and catalog a table for every directory of CSV files in the landing zone."""
    _run_batch_or_stage(LakeBuild(spark, args.landing, Lake.at(spark, args.lake)), args)


def _refresh_figures(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally refresh carrier and seller metrics from the changes landed in a time range."""
    tables = Tables.for_job(spark, args.data)
    lake = Lake.at(spark, args.lake)
    metrics = refresh_seller_metrics(
        tables, lake, int(args.run), (args.start, args.end)
    )
    changed_df = metrics.changed_groups(since=metrics.table.commit.number - 1)
    return changed_df.filter(changed_df.run == int(args.run))


def _roll_back(spark: SparkSession, args: Arguments) -> None:
    """Roll back a published table to its previous version."""
    ServedTable(spark, Lake.at(spark, args.lake), args.name).roll_back()


def _load_items(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the item files that have landed since the last run into the items table."""
    loader = create_item_loader(spark, args.landing, Lake.at(spark, args.lake))
    loader.run(args.at)
    return loader.reports().orderBy("run_at", ascending=False)


def _load_slices(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a time range of a table partitioned into six-hour slices."""
    source_df = spark.read.parquet(args.source).distinct()
    load_time_slice(source_df, args.table, args.time_column, args.start, args.end)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files of a versioned table."""
    table = VersionedTable(spark, args.table)
    log.info("compacted %d partitions", len(compact(table)))


def _list_superseded_paths(spark: SparkSession, args: Arguments) -> None:
    """Print the directories that the lake no longer uses, for a retention job to delete."""
    for path in superseded_folders(spark, Lake.at(spark, args.lake)):
        print(path)


def _infer_schema(spark: SparkSession, args: Arguments) -> DataFrame:
    """Infer the schema of the files in a directory."""
    return catalog.discover_schema(spark, args.folder, args.format)


def _run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL query against delivered tables, registered as cartlake.<table>."""
    for table in args.register:
        register_delivered_table(spark, Lake.at(spark, args.lake), table)
    return catalog.query_sql(spark, args.statement, dict(args.set))


def _run_batch_or_stage(batch: Batch, args: Arguments) -> None:
    if args.stage:
        batch.run_stage(args.stage)
    else:
        batch.run(args.batch_id)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartlake", description="Jobs of the marketplace lake."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(handler=handler)
        for option in required_options:
            subparser.add_argument(option, required=True, help=OPTION_HELP[option])
        return subparser

    subparsers.add_parser("jobs", help="List the jobs.")
    run = add_command("run", _run_job, "--data")
    run.add_argument("job", choices=JOBS, metavar="job", help="see the command 'jobs'")
    run.add_argument(
        "--lake", help="root of the lake; without it, nothing written is kept"
    )

    landing_batch = add_command("batch", _run_landing_batch, "--landing", "--lake")
    landing_batch.add_argument(
        "--data", help="tables of sellers and products, unless they land too"
    )
    landing_batch.add_argument(
        "--at", help="take only the files that are new at this run time"
    )
    export_batch = add_command("export-batch", _run_export_batch, "--landing", "--lake")
    for batch_parser in (
        landing_batch,
        export_batch,
        add_command("build", _build_tables, "--landing", "--lake"),
    ):
        mode_group = batch_parser.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--batch-id", help="give the id of a stopped batch to resume it"
        )
        mode_group.add_argument("--stage", choices=STAGES, help="run only this stage")

    load_items = add_command("load-items", _load_items, "--landing", "--lake", "--at")
    add_command(
        "load-slices",
        _load_slices,
        "--source",
        "--table",
        "--time-column",
        "--start",
        "--end",
    )
    refresh = add_command(
        "refresh-figures",
        _refresh_figures,
        "--data",
        "--lake",
        "--run",
        "--start",
        "--end",
    )
    add_command("roll-back", _roll_back, "--lake").add_argument(
        "name", help="the delivered table"
    )
    add_command("compact", _compact, "--table")
    add_command("superseded", _list_superseded_paths, "--lake")

    describe = add_command("describe", _infer_schema)
    describe.add_argument("folder")
    describe.add_argument(
        "--format", choices=catalog.DISCOVERY_OPTIONS, default="parquet"
    )

    sql = add_command("sql", _run_sql, "--lake")
    sql.add_argument("statement")
    sql.add_argument(
        "--register", action="append", default=[], help="catalog this table first"
    )

    for subparser in (run, sql):
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_parse_key_value,
            metavar="NAME=VALUE",
        )
    for subparser in (run, load_items, refresh, describe, sql):
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _parse_parameter(default: object, text: str) -> object:
    """Parse a parameter string into the type of its default value."""
    if isinstance(default, date):
        return date.fromisoformat(text)
    if isinstance(default, tuple):
        return tuple(text.split(","))
    return text if default is None else type(default)(text)
