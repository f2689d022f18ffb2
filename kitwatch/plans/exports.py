"""Queries over the wearable service's export files."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kitwatch.jobs import consolidation, upserts
from kitwatch.jobs.wearables import publish_measures
from kitwatch.operators import export_audits, exports
from kitwatch.plans.panel import EXPORT_CUTOFFS, MEASUREMENT_WEEK, PANEL_SETTINGS
from kitwatch.runtime import run_concurrently, new_scratch_path, ensure_scan_parallelism
from kitwatch.settings import Settings
from kitwatch.sources.trees import read_tree, search_tree, write_tree
from kitwatch.streaming.landing import split_by_arrival
from kitwatch.study import Study


def _study_without_start_date(
    spark: SparkSession, folder: str, settings: Settings
) -> Study:
    return Study(spark, folder, replace(settings, start_date=None))


def _study_with_dailies(spark: SparkSession, folder: str, settings: Settings) -> Study:
    export_types = (settings.daily_type, *settings.export_types)
    return Study(spark, folder, replace(settings, export_types=export_types))


def export_tree_load(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Extract the export archive to a directory tree and list its files with sizes and checksums."""
    root = new_scratch_path(spark, "exports")
    write_tree(
        ensure_scan_parallelism(Study(spark, folder, settings).table("export_files")),
        root,
    )
    return exports.with_lineage(read_tree(spark, root, settings.zone)).selectExpr(
        "file_path", "file_name", "size_bytes", "sha2(body, 256) AS body_sha256"
    )


def export_tree_search(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Extract the export archive and search for all files, daily files and one week's files."""
    root = new_scratch_path(spark, "exports")
    write_tree(
        ensure_scan_parallelism(Study(spark, folder, settings).table("export_files")),
        root,
        keep_empty=True,
    )

    def run_search(name: str, *criteria: object) -> DataFrame:
        matches_df = search_tree(spark, root, settings.zone, *criteria)
        return matches_df.select(lit(name).alias("search"), "*").drop("stored_at")

    results = run_concurrently(
        spark,
        partial(run_search, "all", "%"),
        partial(run_search, "daily_names", "daily%"),
        partial(run_search, "measurement_week", "%.json", *MEASUREMENT_WEEK),
    )
    return reduce(DataFrame.unionByName, results)


def export_file_selection(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """List each export file with its lineage and why daily consolidation includes or skips it."""
    paths_df = Study(spark, folder, settings).table("export_files").select("file_path")
    return exports.with_selection_decision(
        paths_df, settings.daily_type, settings.start_date
    )


def export_body_repair(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Classify each export as valid, repairable or rejected, and quarantine the rejected files."""
    return consolidation.validate_files(Study(spark, folder, settings))


def daily_exports_consolidate(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Publish the run date's snapshot of daily summaries and return its typed columns."""
    return consolidation.consolidate_dailies(Study(spark, folder, settings)).drop(
        *exports.PAYLOAD_COLUMNS
    )


def all_exports_consolidate(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Publish a snapshot of each of the eight export types, regardless of schema or date."""
    return consolidation.consolidate_types(
        _study_without_start_date(spark, folder, settings)
    )


def export_csv_publish(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Publish the daily summaries and each export type as CSV, and describe the output columns."""
    study = _study_with_dailies(spark, folder, settings)
    return consolidation.describe_csv_exports(
        study, consolidation.publish_csv_exports(study)
    )


def export_schema_inference(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Publish each export type with numeric and nested columns, and describe the output schemas."""
    study = _study_with_dailies(spark, folder, settings)
    consolidation.publish_typed_exports(study)
    return consolidation.describe_typed_exports(study)


def csv_schema_inference(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Publish the daily summaries as CSV and describe the column types inferred on read."""
    study = Study(spark, folder, replace(settings, export_types=(settings.daily_type,)))
    consolidation.publish_csv_exports(study)
    return consolidation.describe_csv_types(study)


def wearable_daily_measures(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Publish daily metrics per participant for heart rate, sleep and five other measures."""
    return publish_measures(Study(spark, folder, settings))


def snapshot_publish_rerun(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Publish CSV snapshots for three run dates and summarise the history after a rerun.

    The rerun restricts the previous day's snapshot to its last week of exports.
    """
    study = Study(spark, folder, settings)
    publish = consolidation.publish_csv_snapshot
    daily_runs = [
        study.with_settings(run_time=settings.run_time - timedelta(n))
        for n in (2, 1, 0)
    ]
    run_concurrently(spark, *(partial(publish, run) for run in daily_runs))
    publish(
        daily_runs[1].with_settings(
            start_date=daily_runs[1].settings.run_date - timedelta(7)
        )
    )
    return (
        study.outputs.daily_csv_snapshots(settings.daily_type)
        .read_all()
        .groupBy("snapshot_date", "file_date")
        .agg(
            expr("count(*) AS records"),
            expr("count(DISTINCT file_name) AS files"),
            expr("sum(coalesce(sample_entries, 0)) AS sample_entries"),
        )
    )


def summary_upsert(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Upsert three increments, keeping the most complete summary for each wearable day."""
    study = Study(spark, folder, settings)
    for increment in split_by_arrival(study.table("export_files"), EXPORT_CUTOFFS):
        upserts.upsert_daily_summaries(study.with_tables(export_files=increment))
    return upserts.get_summaries_table(study).read(without=exports.PAYLOAD_COLUMNS)


def export_field_drift(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Report schema drift: each export type's fields, their JSON types and when each was seen."""
    files_df = _study_without_start_date(spark, folder, settings).typed_files
    return export_audits.detect_schema_drift(exports.typed_records(files_df))


def export_type_coverage(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Report which export types were received for each participant, and over what date range."""
    study = _study_without_start_date(spark, folder, settings)
    records_df = exports.typed_records(study.typed_files)
    return export_audits.compute_type_coverage(
        study.holders, records_df, settings.export_types
    )


def summary_arrival_lag(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Compute the arrival lag in days of a wearable day's first and most complete summaries."""
    return export_audits.compute_arrival_lag(Study(spark, folder, settings).daily_files)
