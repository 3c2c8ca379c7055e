"""Turn laboratory compound submissions into a warehouse and its reports."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from assaymill.errors import AssaymillError, MissingInputError, UsageError
from assaymill.jobs import analyse, clean, consolidate, export, ingest, land, reconcile
from assaymill.jobs.refresh import RefreshPipeline
from assaymill.jobs.registry import IncrementalSummary, Registry
from assaymill.jobs.tables import open_table
from assaymill.jobs.warehouse import DEFAULT_DATABASE, Warehouse
from assaymill.plans import reports
from assaymill.queries.catalog import QUERIES
from assaymill.session import build_session
from assaymill.sources.files import join_path
from assaymill.sources.published import FILE_FORMATS, publish
from assaymill.sources.tables import INPUT_TABLES, read_parquet, stream_parquet
from assaymill.streaming.arrivals import ArrivalScreening, FileIngestion
from assaymill.streaming.base import StreamingJob
from assaymill.streaming.dashboards import DailyQuality, Leaderboard, LiveSummary
from assaymill.streaming.tables import FirstRows, RevisionFeed

Command = Callable[[SparkSession, Namespace], list[DataFrame]]

# Each streaming job and the input table whose layout its source has.
_STREAMS = {
    "ingest": (FileIngestion, "raw_files"),
    "first-rows": (FirstRows, "raw_compounds"),
    "daily-quality": (DailyQuality, "raw_compounds"),
    "screen": (ArrivalScreening, "raw_compounds"),
    "summary": (LiveSummary, "compound_registry"),
    "top-three": (Leaderboard, "compound_registry"),
    "revisions": (RevisionFeed, "compound_revisions"),
}
_SUBMISSIONS = (
    "a CSV file, a folder of them, or a *.parquet table with one row per file"
)
_TABLE = "the folder of a warehouse or working copy, a catalog table, or a *.parquet registry"
_REGISTRY = f"the compounds so far, which are only read: {_TABLE}"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the beginning of its results, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        for result in args.run(build_session(args.master), args):
            result.show(args.show, truncate=40)
    except AssaymillError as error:
        print(f"assaymill: {error}", file=sys.stderr)
        return 1
    return 0


def _land(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Store submitted files unchanged in the raw zone."""
    return [land.land(spark, args.source, args.raw_zone)]


def _clean(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Deduplicate, validate, fill, classify and number the submitted rows."""
    zone = args.cleaned_zone
    if args.estimate and args.kind != "table":
        raise UsageError("--estimate needs --kind table")
    if args.kind == "table":
        job = clean.clean_table_with_estimates if args.estimate else clean.clean_table
        job(_read(spark, args.source, "raw_compounds"), zone)
        return [clean.read_log(spark, zone)]
    parse = ingest.ingest_csv_folder if args.kind == "csv" else ingest.ingest
    clean.clean_ingested(parse(spark, args.source, zone), zone)
    return [clean.read_log(spark, zone), clean.read_quality_report(spark, zone)]


def _load(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Replace the warehouse table with the cleaned rows, and verify it."""
    warehouse = Warehouse(spark, args.warehouse, args.database)
    warehouse.load(args.cleaned_zone, args.format)
    return [
        warehouse.table(reports.SUMMARY_VIEW).orderBy(desc("n_compounds")),
        warehouse.top_three().orderBy(asc_nulls_last("target"), "potency_rank"),
    ]


def _analyse(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Write the target summary, chart data, top candidates and metrics."""
    analysis = analyse.analyse(open_table(spark, args.table), args.output)
    return [analysis.metrics]


def _sql(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Run a script of SQL reports on the compounds and save every result."""
    if args.script and not args.script.is_file():
        raise MissingInputError(f"script not found at {args.script}")
    script = (
        args.script.read_text(encoding="utf-8")
        if args.script
        else reports.STANDING_REPORTS
    )
    return [analyse.run_script(open_table(spark, args.table), args.output, script)]


def _reconcile(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Save the standing reports, and explain how they differ from the quality report."""
    return [
        reconcile.reconcile(
            args.cleaned_zone, Warehouse(spark, args.warehouse), args.output
        )
    ]


def _consolidate(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Merge all submissions of each compound into one consensus record."""
    raw = _read(spark, args.source, "raw_compounds")
    return [consolidate.consolidate_submissions(raw, args.output).records]


def _refresh(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Land, clean, load and analyse in one run."""
    refresh = RefreshPipeline(spark, args.source, args.root, args.database)
    return [refresh.resume() if args.resume else refresh.start()]


def _export(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Export the compounds as CSV with headers."""
    return [export.export_csv(open_table(spark, args.table), args.output)]


def _append(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Add the newly submitted compounds to a working copy of the registry."""
    return [
        _open_working_copy(spark, args).append_new(
            _read(spark, args.source, "raw_compounds")
        )
    ]


def _upsert(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Merge revisions into a working copy of the registry."""
    registry = _open_working_copy(spark, args)
    table = IncrementalSummary(registry) if args.summary else registry
    table.upsert(_read(spark, args.source, "compound_revisions"))
    return [table.read()]


def _history(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Write every version that the records of the registry take on through the revisions."""
    revisions = _read(spark, args.source, "compound_revisions")
    return [_open_working_copy(spark, args).write_history(revisions)]


def _stream(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Keep a table current from the Parquet files that arrive in a folder."""
    _, table = _STREAMS[args.job]
    stream = stream_parquet(
        spark, args.source, INPUT_TABLES[table], table, args.files_per_batch
    )
    job = _build_streaming_job(spark, args)
    job.start(stream, args.interval).awaitTermination()
    return [job.read()]


def _query(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Run a named query on a folder of input tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    return [
        (
            publish(result, join_path(args.output, args.name), args.format)
            if args.output
            else result
        )
    ]


def _read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return read_parquet(spark, location, INPUT_TABLES[table], table)


def _open_working_copy(spark: SparkSession, args: Namespace) -> Registry:
    return Registry(open_table(spark, args.registry), args.folder)


def _build_streaming_job(spark: SparkSession, args: Namespace) -> StreamingJob:
    kind, _ = _STREAMS[args.job]
    if kind not in (ArrivalScreening, RevisionFeed):
        return kind(spark, args.folder)
    if not args.registry:
        raise UsageError(f"the job {args.job} needs --registry")
    if kind is RevisionFeed:
        return RevisionFeed(_open_working_copy(spark, args))
    return ArrivalScreening(open_table(spark, args.registry), args.folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assaymill", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )
    parser.add_argument(
        "--show", type=int, default=60, help="rows to show of each result"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command, **positional: str) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        command = commands.add_parser(name, help=purpose, description=purpose)
        command.set_defaults(run=run)
        for argument, meaning in positional.items():
            command.add_argument(argument, help=meaning)
        return command

    add(_land, source=_SUBMISSIONS, raw_zone="the folder to store them in")

    command = add(
        _clean, source="the input; see --kind", cleaned_zone="the folder to publish in"
    )
    command.add_argument(
        "--kind",
        choices=("zone", "csv", "table"),
        default="zone",
        help="a raw zone (default), CSV files of any size read in place, or typed rows in Parquet",
    )
    command.add_argument(
        "--estimate", action="store_true", help="estimate medians and quartiles"
    )

    command = add(
        _load, cleaned_zone="the output of clean", warehouse="the warehouse folder"
    )
    command.add_argument(
        "--format", choices=FILE_FORMATS, default="csv", help="as cleaning wrote"
    )
    command.add_argument("--database", default=DEFAULT_DATABASE)

    add(_analyse, table=_TABLE, output="the folder to write to")
    add(
        _reconcile,
        cleaned_zone="the zone that was loaded",
        warehouse="the warehouse's folder",
        output="the folder for the reports",
    )
    add(
        _consolidate,
        source="typed rows as Parquet",
        output="the folder for the results",
    )
    add(
        _history,
        source="all revisions as Parquet",
        registry=_REGISTRY,
        folder="where to write",
    )
    add(_export, table=_TABLE, output="the folder to write to")

    command = add(_sql, table=_TABLE, output="the folder to write to")
    command.add_argument(
        "--script", type=Path, help="a local file; else the standing reports"
    )

    command = add(
        _refresh, source=_SUBMISSIONS, root="the folder for all zones and reports"
    )
    command.add_argument(
        "--resume", action="store_true", help="finish the latest run instead"
    )
    command.add_argument("--database", default=DEFAULT_DATABASE)

    working_copy = {"registry": _REGISTRY, "folder": "where the working copy is kept"}
    add(_append, source="typed raw rows in Parquet", **working_copy)
    command = add(_upsert, source="revisions in Parquet", **working_copy)
    command.add_argument(
        "--summary", action="store_true", help="also adjust the stored summary"
    )

    command = add(_stream)
    command.add_argument("job", choices=_STREAMS)
    command.add_argument("source", help="the folder in which Parquet files arrive")
    command.add_argument(
        "folder", help="where the job keeps its checkpoint and its table"
    )
    command.add_argument("--registry", help=f"for screen and revisions: {_REGISTRY}")
    command.add_argument(
        "--interval", help="such as '5 minutes'; by default stop when caught up"
    )
    command.add_argument("--files-per-batch", type=int)

    command = add(_query)
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    command.add_argument("data_dir", help="the folder of input tables")
    command.add_argument("--output", help="a folder to save the whole result in")
    command.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    return parser
