"""Queries over daily summary snapshots and their heart-rate samples."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kitwatch.functions.times import wall_time_literal
from kitwatch.jobs import wearables as jobs
from kitwatch.jobs.consolidation import publish_csv_exports
from kitwatch.operators import (
    report,
    sample_audits,
    samples,
    sessions,
    sketches,
    snapshots,
    wearables,
)
from kitwatch.plans.panel import PANEL_SETTINGS
from kitwatch.settings import Settings
from kitwatch.study import Study


def _snapshot_date(study: Study) -> date:
    return (
        study.newest_snapshot.date if study.newest_snapshot else study.settings.run_date
    )


def latest_snapshot(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """List the stored snapshots and flag the one used for the wearable statistics."""
    study = Study(spark, folder, settings)
    return snapshots.list_snapshots(study.snapshots.read(), study.newest_snapshot)


def snapshot_typed_load(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Convert all text snapshots to a typed table and return it without the sample maps."""
    return jobs.convert_text_snapshots(Study(spark, folder, settings)).drop(
        "samples", "snapshot"
    )


def snapshot_diff(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Return the wearable days that differ between the latest and previous snapshots."""
    study = Study(spark, folder, settings)
    latest = study.newest_snapshot
    previous = latest and snapshots.newest_snapshot(
        study.snapshots.paths(), settings.daily_type, latest.date
    )
    return snapshots.snapshot_diff(
        study.summaries_in(previous, latest), previous, latest
    )


def sample_map_quarantine(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Quarantine summaries in the latest snapshot that have invalid samples."""
    study = Study(spark, folder, settings)
    return jobs.quarantine_summaries(study, study.summaries, _snapshot_date(study))


def resent_summaries(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Find resent wearable days and check whether the most complete version has every sample."""
    return sample_audits.resent_summaries(Study(spark, folder, settings).summaries)


def unknown_tokens(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Find summary tokens that match no participant and report which lookup failed."""
    study = Study(spark, folder, settings)
    accounts_df = study.table("wearable_accounts")
    links_df = study.table("account_links")
    return wearables.unknown_tokens(
        study.summaries, study.holders, accounts_df, links_df
    )


def wearable_overview(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Publish each wearable's count of reported days and its first and last reported dates."""
    study = Study(spark, folder, settings)
    return jobs.publish_overview(study, study.summaries)


def heart_rate_samples(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Write the latest snapshot's heart-rate samples as one row per token and timestamp."""
    return jobs.publish_samples(Study(spark, folder, settings))


def hourly_coverage(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Publish sample counts per participant and local hour, and the report's hand-off table."""
    study = Study(spark, folder, settings)
    return jobs.publish_hourly_coverage(study, study.summaries, _snapshot_date(study))


def stored_snapshot_statistics(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Publish today's CSV snapshot, then yesterday's, and compute statistics on the latest by date.

    Each snapshot contains the exports that arrived before its run time. The statistics run as a
    separate job that knows only the directory the snapshots were published to.
    """
    study = Study(spark, folder, replace(settings, export_types=(settings.daily_type,)))
    for run_time in (settings.run_time, settings.run_time - timedelta(1)):
        arrived_df = study.table("export_files").filter(
            col("stored_at") < wall_time_literal(run_time)
        )
        daily_run = study.with_settings(run_time=run_time)
        publish_csv_exports(daily_run.with_tables(export_files=arrived_df))
    jobs.publish_csv_statistics(study)
    return jobs.read_statistics(study)


def hourly_counts_per_summary(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Count hourly readings separately per summary, to reconcile with metrics computed that way."""
    study = Study(spark, folder, settings)
    return wearables.hourly_counts_per_summary(
        study.holders, study.summaries, settings.zone
    )


def daily_sample_totals(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Compute sample count, sampled hours and a presence flag per participant and local date."""
    study = Study(spark, folder, settings)
    hourly_df = wearables.hourly_coverage(study.holders, study.day_profiles)
    return wearables.daily_sample_totals(hourly_df)


def wearable_availability(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """List each participant's dates with heart-rate data, read from the hourly hand-off table."""
    study = Study(spark, folder, settings)
    dates_df = report.get_sampled_dates(jobs.replace_handoff(study, study.summaries))
    return report.format_days(report.compute_wearable_availability(dates_df))


def reported_versus_sampled_days(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Find dates counted in the overview but not in the report, or vice versa."""
    study = Study(spark, folder, settings)
    return wearables.reconcile_summaries_with_samples(
        study.holders, study.summaries, study.sample_days
    )


def day_coverage_true_length(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Compute coverage per participant and local day, accounting for 23- and 25-hour DST days."""
    study = Study(spark, folder, settings)
    return wearables.compute_day_coverage(
        study.holders, study.sample_days, settings.zone
    )


def hour_of_day_profile(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Compute how often wearables are worn in each hour of the week."""
    study = Study(spark, folder, settings)
    return wearables.hour_of_day_profile(
        wearables.holder_hours(study.holders, study.day_profiles)
    )


def wear_sessions(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Sessionize each wearable's samples, ending a session at any gap longer than 30 minutes."""
    return sessions.wear_sessions(Study(spark, folder, settings).sample_days)


def approx_sample_intervals(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Estimate each wearable's typical sampling interval as a baseline for its hourly counts."""
    return sketches.estimate_sample_interval_quantiles(
        Study(spark, folder, settings).sample_days
    )


def heart_rate_quality(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Flag wearable days that count as present despite stuck or out-of-range readings."""
    summaries_df = Study(spark, folder, settings).summaries
    return sample_audits.heart_rate_quality(
        samples.heart_rate_samples(summaries_df, settings.zone)
    )
