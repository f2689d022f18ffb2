"""Build the file inventory from the storage listing and aggregate it per device and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, median, when, xxhash64

from kitwatch.functions.paths import (
    get_sensor_family,
    extract_folder_date,
    extract_imei,
)
from kitwatch.operators.frames import with_columns_evaluated_once
from kitwatch.runtime import materialize
from kitwatch.schemas import DEVICE_KEY
from kitwatch.settings import Settings

FILE_KEY = ("file_path", *DEVICE_KEY, "file_date")
DEVICE_DAY_KEY = (*DEVICE_KEY, "file_date")


def parse_paths(listing: DataFrame, settings: Settings) -> DataFrame:
    """Add the ``family``, ``imei`` and ``file_date`` parsed from each path, or null if absent."""
    path = col("file_path")
    with_family = listing.withColumn(
        "family", get_sensor_family(path, settings.air_root, settings.track_root)
    )
    return with_columns_evaluated_once(
        with_family, imei=extract_imei(path), file_date=extract_folder_date(path)
    )


def uploads(listing: DataFrame, settings: Settings) -> DataFrame:
    """Return the listing rows that belong to a device, including duplicates. Supports streaming."""
    return parse_paths(listing, settings).filter(
        "family IS NOT NULL AND imei IS NOT NULL"
    )


def device_inventory(listing: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per sensor file, with its first and last arrival time and its latest size.

    Rows are shuffled by path, which avoids skew from high-volume devices. Paths are parsed
    afterwards to keep derived columns out of the shuffle.
    """
    arrivals = listing.selectExpr(
        "file_path",
        "stored_at AS first_stored_at",
        "stored_at AS last_stored_at",
        "size_bytes",
    )
    files = uploads(_aggregate_per_file(arrivals, "file_path"), settings)
    return files.select(*FILE_KEY, "first_stored_at", "last_stored_at", "size_bytes")


def merge_inventory(rows: DataFrame) -> DataFrame:
    """Merge inventory rows into one per file. Row order and duplicates don't affect the result."""
    return _aggregate_per_file(rows, *FILE_KEY)


def _aggregate_per_file(rows: DataFrame, *keys: str) -> DataFrame:
    # Finding the latest size requires a sort. Paths share a prefix, so their hash sorts much faster.
    return (
        rows.groupBy(xxhash64("file_path").alias("hash"), *keys)
        .agg(
            expr("min(first_stored_at) AS first_stored_at"),
            expr("max(last_stored_at) AS last_stored_at"),
            expr("max(struct(last_stored_at, size_bytes)).size_bytes AS size_bytes"),
        )
        .drop("hash")
    )


def active_days(uploads_df: DataFrame) -> DataFrame:
    """Return the distinct device and date pairs in ``uploads`` output, including null dates.

    Duplicates don't affect whether a day has a file, so paths don't need to be shuffled.
    """
    return uploads_df.select(*DEVICE_DAY_KEY).distinct()


def device_days(inventory: DataFrame) -> DataFrame:
    """Aggregate the inventory to one row per device and ``file_date``, including null dates.

    Loans are joined to this aggregate, which has one row per device-day regardless of file count.
    """
    return inventory.groupBy(*DEVICE_DAY_KEY).agg(
        expr("count(*) AS files"),
        expr("count_if(size_bytes = 0) AS empty_files"),
        expr("min(first_stored_at) AS first_stored_at"),
    )


def audit_paths(listing: DataFrame, settings: Settings) -> DataFrame:
    """Count paths by first arrival date and validation outcome."""
    paths = listing.groupBy("file_path").agg(
        expr("CAST(min(stored_at) AS date) AS arrival_date"),
        expr("count(*) AS listing_rows"),
    )
    outcome = """
        CASE WHEN family IS NULL THEN 'other_root'
             WHEN imei IS NULL THEN 'no_imei'
             WHEN file_date IS NULL THEN 'undated'
             WHEN file_date > arrival_date THEN 'future_date'
             ELSE 'usable' END AS outcome"""
    return (
        parse_paths(paths, settings)
        .groupBy("arrival_date", expr(outcome))
        .agg(
            expr("count(*) AS paths"),
            expr("sum(listing_rows) AS listing_rows"),
            expr("min(file_path) AS example_path"),
        )
    )


def upload_bursts(daily_counts: DataFrame, factor: float = 5) -> DataFrame:
    """Return ``device_days`` rows with more than ``factor`` times their family's median file count.

    Spark's exact median keeps a count per distinct value and combines those before the shuffle,
    so its state stays small however many days a family has. The two family medians are broadcast.
    """
    daily_counts = materialize(
        daily_counts.filter("file_date IS NOT NULL").select(*DEVICE_DAY_KEY, "files")
    )
    family_medians = daily_counts.groupBy("family").agg(
        median("files").alias("family_median")
    )
    device_medians = daily_counts.groupBy(*DEVICE_KEY).agg(
        median("files").alias("device_median")
    )
    threshold = col("family_median") * factor
    kind = when(col("device_median") > threshold, "chronic").otherwise("burst")
    return (
        daily_counts.join(broadcast(family_medians), "family")
        .filter(col("files") > threshold)
        .join(device_medians, list(DEVICE_KEY))
        .select(
            *DEVICE_DAY_KEY,
            "files",
            "family_median",
            "device_median",
            kind.alias("kind"),
        )
    )
