"""Queries over stored sensor files and their attribution to loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitwatch.jobs import upserts
from kitwatch.operators import attribution, inventory, sketches
from kitwatch.plans.panel import LISTING_CUTOFFS, PANEL_SETTINGS
from kitwatch.schemas import LOAN_KEY
from kitwatch.settings import Settings
from kitwatch.sources.tables import write_table
from kitwatch.streaming.landing import split_by_arrival
from kitwatch.study import Study


def device_inventory(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """List each sensor file with the device and date parsed from its path."""
    return Study(spark, folder, settings).inventory.select(
        *inventory.FILE_KEY, "first_stored_at"
    )


def inventory_upsert(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Upsert three increments into the inventory table, one of which is delivered twice."""
    study = Study(spark, folder, settings)
    first, second, third = split_by_arrival(
        study.table("device_listing"), LISTING_CUTOFFS
    )
    for increment in (first, second, third, second):
        upserts.upsert_device_listing(study.with_tables(device_listing=increment))
    return upserts.get_inventory_table(study).read()


def listing_path_audit(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Count valid and invalid paths per arrival date to detect naming convention changes."""
    return inventory.audit_paths(
        Study(spark, folder, settings).table("device_listing"), settings
    )


def upload_bursts(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Find device days with unusually high file counts, which inflate the report's totals."""
    return inventory.upload_bursts(Study(spark, folder, settings).device_days)


def loan_files(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Join each sensor file to every kit that had its device on loan on the file date."""
    study = Study(spark, folder, settings)
    return study.on_loan(study.inventory).select(
        *LOAN_KEY, "file_path", "file_date", "first_stored_at"
    )


def silent_devices(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Find loans with no files and report the likely cause."""
    study = Study(spark, folder, settings)
    return attribution.silent_devices(study.loans, study.active_days)


def unattributed_files(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Count files that match no loan, grouped by device and reason."""
    study = Study(spark, folder, settings)
    return attribution.unattributed_files(
        study.loans, study.device_days, settings.run_date
    )


def imei_typo_matches(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Suggest the likely intended devices for loans whose IMEI has never uploaded a file."""
    study = Study(spark, folder, settings)
    return attribution.imei_typo_matches(
        study.loans, study.device_days, settings.run_date
    )


def approx_active_devices(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct active devices from stored daily sketches."""
    study = Study(spark, folder, settings)
    sketches_df = sketches.build_daily_device_sketches(study.uploads)
    path = study.outputs.device_sketches
    write_table(sketches_df, path)
    return sketches.estimate_active_devices(
        spark.read.schema(sketches_df.schema).parquet(path)
    )


def approx_upload_delay(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Estimate monthly upload delay quantiles, for tuning the allowed lateness."""
    return sketches.estimate_upload_delay_quantiles(
        Study(spark, folder, settings).inventory
    )


def approx_heavy_uploaders(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Find devices that account for at least 1% of a month's uploads."""
    return sketches.find_heavy_uploaders(Study(spark, folder, settings).uploads)


def deliveries_after_return(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Find devices that kept uploading after their recorded return date, which may be too early."""
    study = Study(spark, folder, settings)
    return attribution.deliveries_after_return(
        study.loans, study.device_days, settings.run_date
    )
