"""Command-line interface. Each command builds a ``Study`` from its options and runs one job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from kitwatch.jobs import consolidation, report, upserts, wearables
from kitwatch.jobs.morning import run_morning
from kitwatch.jobs.roster import publish_rosters
from kitwatch.plans import discover_queries
from kitwatch.runtime import session_builder
from kitwatch.schemas import EXPORT_TYPES, SENSOR_TYPES
from kitwatch.settings import STORAGE_PERIODS, Settings
from kitwatch.sources.path_filters import DATE_LAYOUTS
from kitwatch.sources.tables import infer_format, write_table
from kitwatch.sources.trees import search_tree
from kitwatch.streaming.alerts import InactivityAlerts
from kitwatch.streaming.landing import read_input_stream
from kitwatch.streaming.report import IncrementalReport
from kitwatch.streaming.sensors import DeviceDayCounts, LoanDayCounts, PairedDays
from kitwatch.streaming.timely import TimelyDeviceDays
from kitwatch.streaming.wearables import DailyExports, HourlyCoverage, WearSessions
from kitwatch.study import Study

BATCH_JOBS: dict[str, Callable[[Study], object]] = {
    "morning": run_morning,
    "roster": publish_rosters,
    "consolidate": consolidation.consolidate_dailies,
    "consolidate-types": consolidation.consolidate_types,
    "typed-snapshot": consolidation.publish_typed_exports,
    "csv-snapshot": consolidation.publish_csv_exports,
    "csv-summaries": consolidation.publish_csv_snapshot,
    "measures": wearables.publish_measures,
    "wearables": wearables.publish_statistics,
    "csv-wearables": wearables.publish_csv_statistics,
    "merge-listing": upserts.upsert_device_listing,
    "merge-exports": upserts.upsert_daily_summaries,
}
STREAM_JOBS = {
    job.name: job
    for job in (
        DailyExports,
        HourlyCoverage,
        WearSessions,
        DeviceDayCounts,
        LoanDayCounts,
        TimelyDeviceDays,
        PairedDays,
        InactivityAlerts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:34}{_get_doc_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kitwatch").setLevel(logging.INFO)
    settings = _settings(options)
    study = Study(session_builder().getOrCreate(), options.input, settings)
    if options.command in BATCH_JOBS:
        BATCH_JOBS[options.command](study)
    else:
        options.run(study, options)


def _run_report(study: Study, options: argparse.Namespace) -> None:
    """Publish each batch's matrix, using the run date's hourly coverage hand-off by default."""
    has_coverage_input = study.inputs.is_given("hourly_coverage")
    report.publish_report(
        study, None if has_coverage_input else wearables.read_handoff(study)
    )


def _run_backfill(study: Study, options: argparse.Namespace) -> None:
    """Backfill the file counts that missed morning runs would have reported."""
    report.backfill_counts(study, options.first, options.last)


def _run_stream(study: Study, options: argparse.Namespace) -> None:
    """Run a streaming job on the data that has arrived since its last run."""
    job = STREAM_JOBS[options.name](study)
    job.catch_up(read_input_stream(study, job.reads, job.in_order))
    if isinstance(job, InactivityAlerts):
        job.advance_clock(study.settings.run_time)
    _write_or_show(job.result(), options.save)


def _run_refresh(study: Study, options: argparse.Namespace) -> None:
    """Incrementally refresh the report from newly landed sensor paths and exports."""
    streams = (
        read_input_stream(study, name) for name in ("device_listing", "export_files")
    )
    IncrementalReport(study).refresh(*streams)


def _query(study: Study, options: argparse.Namespace) -> None:
    """Run one of the predefined queries."""
    _write_or_show(
        discover_queries()[options.name](study.spark, options.input, study.settings),
        options.save,
    )


def _run_search(study: Study, options: argparse.Namespace) -> None:
    """Search a directory tree by name pattern and date range, pruning out-of-range directories."""
    criteria = study.settings.zone, options.pattern, options.first, options.last
    _write_or_show(
        search_tree(study.spark, options.root, *criteria, dates=options.dates),
        options.save,
    )


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        write_table(df, path, infer_format(path) or "parquet", replace=False)
    else:
        df.show(truncate=60)


def _settings(options: argparse.Namespace) -> Settings:
    kwargs = {
        f.name: value for f in fields(Settings) if (value := getattr(options, f.name))
    }
    now = datetime.now(ZoneInfo(kwargs.get("zone", Settings.zone)))
    kwargs.setdefault("run_time", now.replace(tzinfo=None, microsecond=0))
    kwargs["locations"] = dict(kwargs.get("locations", ()))
    kwargs["sensor_types"] = tuple(kwargs.get("sensor_types", SENSOR_TYPES))
    all_types = (kwargs.get("daily_type", Settings.daily_type), *EXPORT_TYPES)
    default_types = all_types if options.command.endswith("-snapshot") else EXPORT_TYPES
    kwargs["export_types"] = tuple(kwargs.get("export_types", default_types))
    return Settings(**kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "kitwatch", description="On which days did data arrive?"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, publishes: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        sub.set_defaults(run=handler)
        _add_study_options(sub, publishes)
        return sub

    for name, job in BATCH_JOBS.items():
        add_command(name, job)
    add_command("report", _run_report)
    backfill = add_command("backfill", _run_backfill)
    backfill.add_argument("first", type=date.fromisoformat, help="the first run date")
    backfill.add_argument("last", type=date.fromisoformat, help="the last run date")
    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=STREAM_JOBS)
    add_command("refresh", _run_refresh)
    query = add_command("query", _query, publishes=False)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    search = add_command("search", _run_search, publishes=False)
    search.add_argument("root", help="the folder to search")
    search.add_argument(
        "pattern", nargs="?", default="%", help="a whole file name; %% is any text"
    )
    search.add_argument(
        "--first", type=date.fromisoformat, help="the first date to find"
    )
    search.add_argument("--last", type=date.fromisoformat, help="the last date to find")
    search.add_argument(
        "--dates", choices=DATE_LAYOUTS, help="yyyy-MM-dd, or yyyy/MM/dd/ folders"
    )
    for sub in (stream, query, search):
        sub.add_argument(
            "--save", help="store the result at a new path instead of showing it"
        )
    commands.add_parser("queries", help="List the ready-made queries.")
    return parser


def _add_study_options(parser: argparse.ArgumentParser, publishes: bool) -> None:
    add = parser.add_argument
    parse_date = date.fromisoformat
    add("--input", help="the folder with the study's tables")
    add(
        "--output",
        dest="output_root",
        required=publishes,
        help="the folder to publish under",
    )
    add(
        "--table",
        dest="locations",
        nargs=2,
        action="append",
        metavar=("NAME", "PATH"),
        help="an input table that lies elsewhere",
    )
    add(
        "--run-time",
        type=datetime.fromisoformat,
        help="local time of the run (default: now)",
    )
    add("--start-date", type=parse_date, help="ignore exports dated earlier")
    add(
        "--sensors-since",
        type=parse_date,
        help="list no earlier day in a tree of sensor files",
    )
    add(
        "--training-end",
        type=parse_date,
        help="forecasts learn from the days before this one",
    )
    add("--batch", dest="batch_name", help="limit the run to one batch")
    add(
        "--send-date",
        type=parse_date,
        help="the day on which that batch's kits went out",
    )
    add("--zone", help=f"the participants' time zone (default: {Settings.zone})")
    add("--sensor-types", nargs="+", choices=SENSOR_TYPES)
    add("--air-root", help=f"where air sensors upload (default: {Settings.air_root})")
    add("--track-root", help=f"where trackers upload (default: {Settings.track_root})")
    add(
        "--daily-type",
        help=f"what marks daily summaries (default: {Settings.daily_type})",
    )
    add(
        "--export-types",
        nargs="+",
        metavar="TYPE",
        help="the types to publish (default: all)",
    )
    add(
        "--batch-bytes",
        type=int,
        help="how much of a backlog a stream takes on at a time",
    )
    add(
        "--upload-seconds",
        type=float,
        help="the longest time a raw file takes to be written",
    )
    add(
        "--all-loan-days",
        action="store_true",
        help="give days without any data a column too",
    )
    add(
        "--storage-period",
        choices=STORAGE_PERIODS,
        help="how incremental tables are split",
    )


def _get_doc_summary(func: Callable) -> str:
    return func.__doc__.partition("\n")[0].replace("``", "")
