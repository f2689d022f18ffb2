"""Queries that replay the archive through a streaming job and return its stored output.

The archive is replayed in three increments. The job stops after each one and resumes from its
checkpoint, as it would on a daily schedule. Each replay starts with empty tables in a new
directory, so it never affects a live job's tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kitwatch.functions.paths import is_under
from kitwatch.operators.exports import PAYLOAD_COLUMNS
from kitwatch.operators.report import format_days
from kitwatch.plans.panel import EXPORT_CUTOFFS, PANEL_SETTINGS
from kitwatch.runtime import new_scratch_path, ensure_scan_parallelism
from kitwatch.settings import Settings
from kitwatch.sources.trees import filter_writable_paths, write_tree
from kitwatch.streaming.alerts import InactivityAlerts
from kitwatch.streaming.job import StreamJob
from kitwatch.streaming.landing import (
    read_input_stream,
    replay_archive,
    split_by_arrival,
)
from kitwatch.streaming.report import IncrementalReport
from kitwatch.streaming.sensors import LoanDayCounts, PairedDays
from kitwatch.streaming.timely import TimelyDeviceDays
from kitwatch.streaming.wearables import DailyExports, HourlyCoverage, WearSessions
from kitwatch.study import Study


def _create_study(spark: SparkSession, folder: str, settings: Settings) -> Study:
    return Study(spark, folder, replace(settings, output_root=None))


def _run_replay(job: StreamJob, study: Study) -> DataFrame:
    for stream in replay_archive(
        study.table(job.reads), study.settings.batch_bytes, job.in_order
    ):
        job.catch_up(stream)
    return job.result()


def stream_daily_exports(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Consolidate daily summaries incrementally, processing only new export files."""
    study = _create_study(spark, folder, settings)
    return _run_replay(DailyExports(study), study).drop(*PAYLOAD_COLUMNS)


def stream_export_tree(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Consolidate daily summaries from raw files as they land in new or existing directories."""
    root = new_scratch_path(spark, "exports")
    archive_df = filter_writable_paths(
        ensure_scan_parallelism(Study(spark, folder, settings).table("export_files"))
    )
    study = _create_study(
        spark, folder, replace(settings, locations={"export_files": root})
    )
    for increment in split_by_arrival(archive_df, EXPORT_CUTOFFS):
        write_tree(increment, root, keep_empty=True)
        DailyExports(study).catch_up(read_input_stream(study, "export_files"))
    return DailyExports(study).result().drop(*PAYLOAD_COLUMNS)


def stream_hourly_coverage(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Incrementally count samples per participant and hour, deduplicating resent samples."""
    study = _create_study(spark, folder, settings)
    return _run_replay(HourlyCoverage(study), study)


def stream_wear_sessions(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Build wear sessions, extending and merging them as late samples fill the gaps."""
    study = _create_study(spark, folder, settings)
    return _run_replay(WearSessions(study), study)


def stream_device_days(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Incrementally count files per loan and day as new paths arrive."""
    study = _create_study(spark, folder, settings)
    return _run_replay(LoanDayCounts(study), study)


def stream_device_days_bounded_state(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Count files per device and day, routing rows over three days late to a separate output."""
    study = _create_study(spark, folder, settings)
    return _run_replay(TimelyDeviceDays(study, lateness_days=3), study)


def stream_silence_alerts(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Return alerts, up to the run time, for loaned devices that were inactive for 36 hours."""
    study = _create_study(spark, folder, settings)
    job = InactivityAlerts(study, until=settings.run_time)
    _run_replay(job, study)
    job.advance_clock(settings.run_time)
    return job.result()


def stream_paired_days(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Find days with both portable sensor and tracker data, so measurements can be geolocated."""
    study = _create_study(spark, folder, settings)
    job = PairedDays(study)
    listing_df = study.table("device_listing")
    path = col("file_path")
    air_streams = replay_archive(
        listing_df.filter(is_under(path, settings.air_root)), settings.batch_bytes
    )
    track_streams = replay_archive(
        listing_df.filter(is_under(path, settings.track_root)), settings.batch_bytes
    )
    for air_stream, track_stream in zip(air_streams, track_streams, strict=True):
        job.catch_up(air_stream.unionByName(track_stream))
    return job.result()


def stream_completeness_report(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Republish the full report after each increment of sensor paths and exports."""
    study = _create_study(spark, folder, settings)
    job = IncrementalReport(study)
    listing_streams = replay_archive(
        study.table("device_listing"), settings.batch_bytes
    )
    export_streams = replay_archive(study.table("export_files"), settings.batch_bytes)
    report_versions = [
        job.refresh(*streams)
        for streams in zip(listing_streams, export_streams, strict=True)
    ]
    return format_days(report_versions[-1])
