"""Queries for the completeness report, its components and the morning pipeline that builds it."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kitwatch.jobs import report as jobs
from kitwatch.jobs.morning import run_morning
from kitwatch.jobs.roster import publish_rosters
from kitwatch.jobs.wearables import replace_handoff
from kitwatch.operators import report
from kitwatch.plans.panel import PANEL_SETTINGS
from kitwatch.runtime import run_concurrently
from kitwatch.settings import Settings
from kitwatch.study import Study


def device_file_counts(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Count the files each assigned sensor uploaded during its loan, or 0 if there are none."""
    study = Study(spark, folder, settings)
    return report.count_device_files(study.assignments, study.deliveries)


def device_overview(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Return each sensor's file count and the dates with data for its role."""
    study = Study(spark, folder, settings)
    return report.format_days(
        report.build_device_overview(study.assignments, study.deliveries)
    )


def completeness_report(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Publish the main report of data volume and dates with data per participant and device.

    Reads the published ``roster`` and ``hourly_coverage`` tables if their locations are configured,
    and otherwise derives them from their source tables.
    """
    return report.format_days(jobs.publish_report(Study(spark, folder, settings)))


def morning_run(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Run the full morning pipeline, from raw exports and the listing to the published report."""
    return report.format_days(run_morning(Study(spark, folder, settings)))


def report_matrix_publish(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Publish each batch's participant-by-date matrix and describe the output columns."""
    study = Study(spark, folder, settings)
    return jobs.describe_matrices(
        study, jobs.publish_report(study).select("batch_name")
    )


def week_matrix(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Pivot the first eight days of each batch by days since the kits were shipped."""
    study = Study(spark, folder, settings)
    deliveries_df = study.on_loan(study.active_days)
    batches_df = study.table("study_batches")
    return report.week_matrix(
        study.assignments, deliveries_df, study.wearable_dates, batches_df
    )


def report_backfill(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Backfill point-in-time file counts for the last eight run dates."""
    run_date = settings.run_date
    return jobs.backfill_counts(
        Study(spark, folder, settings), run_date - timedelta(days=7), run_date
    )


def report_calendar_publish(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Run ``report_matrix_publish`` with a column for every loan day, so outages are visible."""
    return report_matrix_publish(spark, folder, replace(settings, all_loan_days=True))


def report_from_handoffs(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Publish the rosters and hourly hand-off table, then build the report from those outputs."""
    study = Study(spark, folder, settings)
    run_concurrently(
        spark,
        lambda: publish_rosters(study),
        lambda: replace_handoff(study, study.summaries),
    )
    published_paths = {
        "roster": study.outputs.rosters,
        "hourly_coverage": study.outputs.hourly_handoff,
    }
    downstream_study = study.with_settings(
        locations={**settings.locations, **published_paths}
    )
    return report.format_days(jobs.publish_report(downstream_study))
