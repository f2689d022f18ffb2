"""Wearable statistics: days reported, samples per hour, and the handoff table for the report."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kitwatch.functions.paths import safe_folder_name
from kitwatch.jobs.consolidation import quarantine_files
from kitwatch.operators import exports, measures, samples, snapshots, wearables
from kitwatch.operators.sample_bitmaps import day_profiles, build_sample_bitmaps
from kitwatch.runtime import StagingScope, run_concurrently, ensure_scan_parallelism
from kitwatch.schemas import HOURLY_COVERAGE, TYPED_SNAPSHOTS
from kitwatch.sources.history import SnapshotHistory
from kitwatch.sources.store import Folder
from kitwatch.sources.swaps import resolve_read_path
from kitwatch.sources.tables import write_partitions, write_table
from kitwatch.sources.text_snapshots import PublishedSnapshots
from kitwatch.study import Study

log = logging.getLogger(__name__)

_RUN_DATE = "_run_date"


class StaleHandoffError(RuntimeError):
    """Raised when the wearable statistics have not been computed for the report's run date."""


def publish_statistics(study: Study) -> None:
    """Publish the overview and hourly coverage of the latest consolidated snapshot."""
    settings = study.settings
    snapshot_df = study.outputs.daily_snapshots(settings.daily_type).read_latest(
        settings.run_date
    )
    _publish_overview_and_coverage(
        study.settled,
        exports.to_summaries(ensure_scan_parallelism(snapshot_df)),
        settings.run_date,
    )


def publish_csv_statistics(study: Study) -> None:
    """Publish the overview and hourly coverage of the latest published CSV snapshot.

    Uses the snapshot with the latest run date on or before the current one, regardless of when it
    was written. If there is none, all counts are zero.
    """
    settings = study.settings
    folder = study.outputs.export_csv_snapshots(settings.daily_type).root
    csv_snapshots = PublishedSnapshots(study.spark, folder)
    latest_dates = [day for day in csv_snapshots.dates() if day <= settings.run_date][
        -1:
    ]
    snapshot_df = csv_snapshots.read(
        [csv_snapshots.name_of(day) for day in latest_dates]
    )
    summaries = snapshots.cast_summary_columns(ensure_scan_parallelism(snapshot_df))
    _publish_overview_and_coverage(
        study.settled, summaries, max(latest_dates, default=settings.run_date)
    )


def read_statistics(study: Study) -> DataFrame:
    """Read the run date's overview and add each holder's hourly coverage totals."""
    outputs = study.outputs
    run_date = study.settings.run_date
    hourly_df = outputs.hourly_coverage.read(run_date)
    return wearables.with_hour_totals(
        outputs.wearable_overview.read(run_date), hourly_df
    )


def _publish_overview_and_coverage(
    study: Study, summaries: DataFrame, snapshot_date: date
) -> None:
    with _validate_summaries(study, summaries, snapshot_date) as validated_df:
        run_concurrently(
            study.spark,
            lambda: publish_overview(study, validated_df),
            lambda: _write_hourly_coverage(study, validated_df, snapshot_date),
        )


@contextmanager
def _validate_summaries(
    study: Study, summaries: DataFrame, snapshot_date: date
) -> Iterator[DataFrame]:
    """Validate and stage a snapshot in a single pass, and log the observed metrics."""
    with StagingScope(study.spark) as staging:
        validated_df = samples.validate_summaries(summaries, study.settings.zone)
        validated_df, metrics = staging.stage_observed(
            validated_df, *samples.validation_metrics()
        )
        log.info(
            "the snapshot of %s has %d summaries with %d samples; rejected: %s",
            snapshot_date,
            metrics["summaries"],
            metrics["samples"],
            ", ".join(
                f"{metrics[reason]} {reason}" for reason in samples.REJECTION_REASONS
            ),
        )
        yield validated_df


def publish_overview(study: Study, summaries: DataFrame) -> DataFrame:
    """Publish the days reported per holder under the run date and return the stored rows."""
    history = study.outputs.wearable_overview
    run_date = study.settings.run_date
    history.publish(wearables.wearable_overview(study.holders, summaries), run_date)
    return history.read(run_date)


def publish_hourly_coverage(
    study: Study, summaries: DataFrame, snapshot_date: date
) -> DataFrame:
    """Overwrite the handoff table, save a dated CSV copy, and quarantine invalid summaries."""
    with _validate_summaries(study, summaries, snapshot_date) as validated_df:
        return _write_hourly_coverage(study, validated_df, snapshot_date)


def _write_hourly_coverage(
    study: Study, validated_df: DataFrame, snapshot_date: date
) -> DataFrame:
    rejected_df = validated_df.filter("reason IS NOT NULL")
    hourly_df, _ = run_concurrently(
        study.spark,
        lambda: replace_handoff(study, validated_df, study.outputs.hourly_coverage),
        lambda: study.outputs.rejected_summaries.publish(rejected_df, snapshot_date),
    )
    return hourly_df


def quarantine_summaries(
    study: Study, summaries: DataFrame, snapshot_date: date
) -> DataFrame:
    """Quarantine summaries with invalid samples under the snapshot date; return the stored rows."""
    history = study.outputs.rejected_summaries
    history.publish(
        samples.rejected_summaries(summaries, study.settings.zone), snapshot_date
    )
    return history.read(snapshot_date)


def replace_handoff(
    study: Study, summaries: DataFrame, history: SnapshotHistory | None = None
) -> DataFrame:
    """Overwrite the report's handoff table with sample counts per holder and hour, and return it.

    If ``history`` is given, the same rows are published to it under the run date. Both writes read
    from the checkpoint in ``hourly_coverage``, which has one row for every 24 handoff rows.
    """
    profiles_df = day_profiles(build_sample_bitmaps(summaries, study.settings.zone))
    hourly_df = wearables.hourly_coverage(study.holders, profiles_df)
    metadata = {_RUN_DATE: str(study.settings.run_date)}
    write_table(hourly_df, study.outputs.hourly_handoff, notes=metadata)
    if history is not None:
        history.publish(hourly_df, study.settings.run_date)
    return read_handoff(study)


def read_handoff(study: Study) -> DataFrame:
    """Read the hourly handoff table for the run date.

    A table from another run date raises an error, because any later days would otherwise look like
    days without data.
    """
    path = resolve_read_path(study.spark, study.outputs.hourly_handoff)
    run_date = study.settings.run_date
    folder = Folder(study.spark, path)
    if not folder.has(_RUN_DATE):
        raise FileNotFoundError(f"there is no finished hand-off at {path}")
    if (handoff_date := folder.read_text(_RUN_DATE)) != str(run_date):
        raise StaleHandoffError(
            f"the hand-off at {path} is that of {handoff_date}, not of {run_date}"
        )
    return study.spark.read.schema(HOURLY_COVERAGE).parquet(path)


def publish_measures(study: Study) -> DataFrame:
    """Publish daily aggregates of all wearable measures, computed from the raw exports."""
    settings, outputs = study.settings, study.outputs
    files_df = study.export_files(
        lambda listing_df: measures.select_measure_files(listing_df, settings)
    )
    with StagingScope(study.spark) as staging:
        parsed_df = staging.stage(measures.parse_measures(files_df))
        accepted_df = exports.filter_accepted(parsed_df)
        daily_df = measures.daily_measures(study.holders, accepted_df, settings.zone)
        rejected_df = measures.rejected_readings(accepted_df, settings.zone)
        run_concurrently(
            study.spark,
            lambda: outputs.daily_measures.publish(daily_df, settings.run_date),
            lambda: outputs.rejected_readings.publish(rejected_df, settings.run_date),
            lambda: quarantine_files(study, parsed_df, "measures"),
        )
    return outputs.daily_measures.read(settings.run_date)


def publish_samples(study: Study) -> DataFrame:
    """Write the latest snapshot as one row per token and timestamp, in time order, and return it.

    Rows are range-partitioned by token and day, so a token with many samples spans several files.
    """
    path = study.outputs.path("heart_rate_samples")
    samples_df = samples.heart_rate_samples(
        study.summaries, study.settings.zone, in_order=True
    )
    write_table(samples_df, path)
    return study.spark.read.schema(samples_df.schema).parquet(path)


def convert_text_snapshots(study: Study) -> DataFrame:
    """Write the text snapshots as a typed table partitioned by ``snapshot``, and return it."""
    path = study.outputs.path("typed_snapshots")
    summaries = snapshots.cast_summary_columns(
        ensure_scan_parallelism(study.table("snapshot_rows"))
    )
    typed_df = snapshots.with_sample_maps(
        snapshots.with_reading_counts(summaries)
    ).select(
        *TYPED_SNAPSHOTS.names, safe_folder_name(col("snapshot_path")).alias("snapshot")
    )
    write_partitions(typed_df, path, "snapshot")
    return study.spark.read.schema(typed_df.schema).parquet(path)
