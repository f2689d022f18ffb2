"""Queries over participants, their kits and data quality issues in the administrative records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitwatch.jobs.roster import publish_rosters
from kitwatch.operators import attribution, loans, roster, tangles
from kitwatch.plans.panel import PANEL_SETTINGS
from kitwatch.schemas import ENROLMENT
from kitwatch.settings import Settings
from kitwatch.sources.tables import read_table, write_table
from kitwatch.study import Study


def roster_build(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Publish each batch's roster of participants with their sensors, tracker and tokens."""
    return publish_rosters(Study(spark, folder, settings))


def enrolment_csv_load(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Round-trip the enrolment table through semicolon-delimited CSV, preserving text values."""
    study = Study(spark, folder, settings)
    path = study.outputs.path("enrolment_export")
    write_table(study.table("enrolment"), path, "csv")
    return read_table(spark, path, ENROLMENT, "csv")


def participant_tokens(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Return one row per participant and wearable token, with a null token if they have none."""
    return Study(spark, folder, settings).holders


def device_loans(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Return the loan period for each kit and sensor; open loans end at the run time."""
    return Study(spark, folder, settings).loans.drop("last_day")


def kit_return_curve(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Compute each batch's share of unreturned kits by days elapsed, for planning future loans."""
    return loans.kit_return_curve(Study(spark, folder, settings).loans)


def roster_validation(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Find enrolment errors that would make a working device appear to send no data."""
    study = Study(spark, folder, settings)
    return roster.validate_enrolment(
        *study.tables("enrolment", "study_batches", "trackers")
    )


def overlapping_loans(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Find kit pairs with overlapping loans of a device, whose files are attributed to both."""
    return attribution.overlapping_loans(
        Study(spark, folder, settings).loans, settings.run_date
    )


def loan_conflict_groups(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Find connected components of double-booked kits, so each can be corrected as a whole."""
    return tangles.find_loan_conflict_groups(
        Study(spark, folder, settings).loans, settings.run_date
    )


def identity_groups(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Group the people, numbers and tokens linked by the lookup tables, including ambiguous links."""
    study = Study(spark, folder, settings)
    return tangles.find_identity_groups(
        *study.tables("wearable_accounts", "account_links")
    )


def blocked_bookings(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Find unreturned devices that are booked for an upcoming batch, with their last holder."""
    return attribution.blocked_bookings(
        Study(spark, folder, settings).loans, settings.run_date
    )
