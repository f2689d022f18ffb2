"""Queries for daily data completeness during device loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitwatch.operators import delivery, wearables
from kitwatch.plans.panel import PANEL_SETTINGS
from kitwatch.settings import Settings
from kitwatch.study import Study


def _build_wearable_days(study: Study) -> DataFrame:
    daily_totals = wearables.count_participant_day_samples(
        study.holders, study.sample_days
    )
    return delivery.wearable_day_status(
        study.loans, study.holders, daily_totals, study.settings.run_date
    )


def loan_day_status(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Label each sensor loan day to date as present or missing."""
    study = Study(spark, folder, settings)
    return delivery.loan_day_status(study.loans, study.device_days, settings.run_date)


def wearable_day_status(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Label each wearer's kit days as present or missing, and include their days outside any kit."""
    return _build_wearable_days(Study(spark, folder, settings))


def morning_call_list(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """List participants to contact today because a sensor they still hold has stopped sending data."""
    study = Study(spark, folder, settings)
    return delivery.morning_call_list(
        study.assignments, study.loan_days, settings.run_date
    )


def delivery_gaps(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Find runs of consecutive missing loan days: late starts, dropouts and interruptions."""
    return delivery.delivery_gaps(Study(spark, folder, settings).loan_days)


def completeness_rollup(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Compute the share of expected days with data per batch and device type, with subtotals."""
    study = Study(spark, folder, settings)
    return delivery.completeness_rollup(study.loan_days, _build_wearable_days(study))


def loan_day_curve(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Compute the delivery rate by day of loan for each sensor type."""
    return delivery.loan_day_curve(Study(spark, folder, settings).loan_days)


def full_kit_days(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Count each kit's days that are usable for analysis: those with data from all its devices."""
    study = Study(spark, folder, settings)
    return delivery.full_kit_days(
        study.loans, study.loan_days, study.wearable_dates, settings.run_date
    )


def fleet_daily_delivery(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Compute the daily share of loaned devices that delivered data, and flag family-wide outages."""
    return delivery.fleet_daily_delivery(Study(spark, folder, settings).loan_days)


def device_track_record(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Summarise each device's delivery history across loans, to decide which to repair or retire."""
    return delivery.device_track_record(Study(spark, folder, settings).loan_days)


def late_filled_days(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Find loan days that were reported as missing only because their files arrived late."""
    deliveries = Study(spark, folder, settings).deliveries
    return delivery.late_filled_days(deliveries, settings.run_time.time())


def empty_file_days(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Find loan days that are reported as present although their files are empty."""
    return delivery.empty_file_days(Study(spark, folder, settings).deliveries)


def wearable_call_list(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """List current kit holders to contact today because their wearable has stopped sending data."""
    study = Study(spark, folder, settings)
    return delivery.wearable_call_list(
        study.assignments,
        study.loans,
        study.holders,
        study.wearable_dates,
        settings.run_date,
    )
