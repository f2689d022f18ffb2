"""Compaction of the wearable service's many small files into one dated snapshot per export type."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, when

from kitwatch.functions.times import wall_time_literal
from kitwatch.operators import export_audits, exports, inference
from kitwatch.operators.inference import FieldType
from kitwatch.operators.repeats import with_row_ids, deduplicate
from kitwatch.runtime import (
    StagingScope,
    materialize,
    materialize_with_metrics,
    run_concurrently,
    ensure_scan_parallelism,
    stage,
    allocate_write_tasks,
)
from kitwatch.sources.field_snapshots import read_cells, write_with_headers
from kitwatch.study import Study

log = logging.getLogger(__name__)


class _RecordsByType(NamedTuple):
    """Deduplicated ``records`` of all export types, with each type's field names and byte size."""

    records: DataFrame
    names: dict[str, list[str]]
    sizes: dict[str, int]


def quarantine_files(study: Study, parsed: DataFrame, selection: str) -> None:
    """Quarantine a selection's unrepairable files for manual inspection."""
    quarantine = study.outputs.rejected_files(selection)
    quarantine.publish(exports.rejected_files(parsed), study.settings.run_date)


def validate_files(study: Study) -> DataFrame:
    """Return each file's ``status`` and ``record_count``, and quarantine the rejected files."""
    validated_df = materialize(
        exports.validate_file_bodies(
            ensure_scan_parallelism(study.table("export_files"))
        ).selectExpr(
            "file_path",
            "status",
            "record_count",
            "if(status = 'rejected', body, NULL) AS body",
        )
    )
    quarantine = study.outputs.rejected_files("all_files")
    quarantine.publish(
        validated_df.filter("status = 'rejected'"), study.settings.run_date
    )
    return validated_df.drop("body")


def consolidate_dailies(study: Study) -> DataFrame:
    """Publish the run date's snapshot of daily summaries and read it back."""
    settings = study.settings
    snapshots = study.outputs.daily_snapshots(settings.daily_type)
    with StagingScope(study.spark) as staging:
        parsed, metrics = staging.stage_observed(
            with_row_ids(exports.parse_dailies(study.daily_files)),
            expr("count_if(rejected IS NULL) AS records"),
            expr("count(rejected) AS files"),
        )
        log.info("read %(records)d daily records and rejected %(files)d files", metrics)

        def publish() -> None:
            summaries_df = deduplicate(
                exports.filter_accepted(parsed), store=staging.stage
            )
            snapshots.publish(summaries_df, settings.run_date)

        quarantine = partial(quarantine_files, study, parsed, settings.daily_type)
        run_concurrently(study.spark, publish, quarantine)
    return snapshots.read(settings.run_date)


def publish_csv_snapshot(study: Study) -> None:
    """Publish the daily summaries as CSV, using only files that arrived before the run time."""
    settings = study.settings
    files_df = study.daily_files.filter(
        col("stored_at") < wall_time_literal(settings.run_time)
    )
    snapshots = study.outputs.daily_csv_snapshots(settings.daily_type)
    with StagingScope(study.spark) as staging:
        snapshots.publish(
            exports.daily_summaries(files_df, staging.stage), settings.run_date
        )


def consolidate_types(study: Study) -> DataFrame:
    """Publish a Parquet snapshot per export type, with all fields as strings; return the records."""

    def publish(
        export_type: str, records_df: DataFrame, field_names: list[str]
    ) -> None:
        snapshot_df = exports.pivot_fields(records_df, field_names)
        study.outputs.export_snapshots(export_type).publish(
            snapshot_df, study.settings.run_date
        )

    staged = _load_records_by_type(study, "all_types", stage)
    _for_each_type(study, staged, staged.names, publish)
    return staged.records.select(
        "export_type", *exports.LINEAGE_COLUMNS, "token", "field_count", "record"
    )


def publish_typed_exports(study: Study) -> None:
    """Publish a Parquet snapshot per export type, with an inferred schema.

    Columns may be renamed to avoid collisions, so each keeps its source field name in its metadata.
    """

    def publish(
        export_type: str, records_df: DataFrame, field_types: dict[str, FieldType]
    ) -> None:
        snapshot_df = inference.cast_columns(
            exports.pivot_fields(records_df, list(field_types)), field_types
        )
        study.outputs.typed_snapshots(export_type).publish(
            snapshot_df, study.settings.run_date
        )

    with StagingScope(study.spark) as staging:
        staged = _load_records_by_type(
            study, _get_selection_name(study, "typed"), staging.stage
        )
        inferred_types = inference.infer_types(
            exports.explode_field_values(staged.records)
        )
        _for_each_type(study, staged, inferred_types, publish)


def describe_typed_exports(study: Study) -> DataFrame:
    """Return one row per field of the snapshots written by ``publish_typed_exports``."""
    run_date = study.settings.run_date
    return _describe_snapshots(
        study, lambda name: study.outputs.typed_snapshots(name).read(run_date)
    )


def read_csv_export(study: Study, export_type: str) -> DataFrame:
    """Read the run date's CSV snapshot for an export type, inferring its column types."""
    path = study.outputs.export_csv_snapshots(export_type).stored_path(
        study.settings.run_date
    )
    headers, raw_df = read_cells(study.spark, path)
    field_names = headers[: -len(exports.LINEAGE_COLUMNS)]
    renamed_df = raw_df.toDF(
        *exports.disambiguate_column_names(field_names), *exports.LINEAGE_COLUMNS
    )
    typed_df = inference.with_inferred_types(renamed_df, field_names)
    return typed_df.withColumn("file_date", col("file_date").cast("date"))


def describe_csv_types(study: Study) -> DataFrame:
    """Return one row per field of the CSV snapshots, as read by :func:`read_csv_export`."""
    return _describe_snapshots(study, partial(read_csv_export, study))


def _describe_snapshots(
    study: Study, read_snapshot: Callable[[str], DataFrame]
) -> DataFrame:
    export_types = sorted(set(study.settings.export_types))
    snapshot_dfs = run_concurrently(
        study.spark, *(partial(read_snapshot, name) for name in export_types)
    )
    fields_df = inference.describe_columns(
        study.spark, dict(zip(export_types, snapshot_dfs))
    )
    payload_fields_df = fields_df.filter(~col("field").isin(*exports.LINEAGE_COLUMNS))
    return payload_fields_df.withColumnRenamed("table", "export_type")


def publish_csv_exports(study: Study) -> dict[str, int]:
    """Publish a CSV snapshot per export type, with a column per field; return the column counts.

    Headers are the exact source field names. Lineage columns replace fields of the same name.
    """
    column_counts = {}

    def publish(
        export_type: str, records_df: DataFrame, field_names: list[str]
    ) -> None:
        field_names = [
            name for name in field_names if name not in exports.LINEAGE_COLUMNS
        ]
        headers = [*field_names, *exports.LINEAGE_COLUMNS]
        path = study.outputs.export_csv_snapshots(export_type).path(
            study.settings.run_date
        )
        write_with_headers(exports.pivot_fields(records_df, field_names), headers, path)
        column_counts[export_type] = len(headers)

    with StagingScope(study.spark) as staging:
        staged = _load_records_by_type(
            study, _get_selection_name(study, "csv"), staging.stage
        )
        _for_each_type(study, staged, staged.names, publish)
    return column_counts


def describe_csv_exports(study: Study, column_counts: dict[str, int]) -> DataFrame:
    """Return one row per column of the CSV snapshots written by ``publish_csv_exports``."""

    def read_snapshot(
        export_type: str, num_columns: int
    ) -> tuple[list[dict], DataFrame]:
        path = study.outputs.export_csv_snapshots(export_type).stored_path(
            study.settings.run_date
        )
        headers, raw_df = read_cells(study.spark, path, num_columns)
        columns = [
            {"export_type": export_type, "place": idx, "column_name": header}
            for idx, header in enumerate(headers)
        ]
        cells_df = raw_df.select(
            array("*").alias("cells"), lit(export_type).alias("export_type")
        )
        return columns, cells_df

    snapshots = run_concurrently(
        study.spark, *(partial(read_snapshot, *item) for item in column_counts.items())
    )
    columns_table = pa.Table.from_pylist(
        [column for columns, _ in snapshots for column in columns]
    )
    cells_df = reduce(DataFrame.unionByName, (df for _, df in snapshots))
    return (
        study.spark.createDataFrame(columns_table)
        .join(export_audits.profile_columns(cells_df), ["export_type", "place"], "left")
        .drop("place")
        .fillna(0)
    )


def _get_selection_name(study: Study, prefix: str) -> str:
    return "_".join([prefix, *sorted(study.settings.export_types)])


def _load_records_by_type(
    study: Study, selection: str, store: Callable[..., DataFrame]
) -> _RecordsByType:
    """Load deduplicated records for the configured export types and quarantine rejected files.

    All types are parsed in one pass and staged partitioned by export type, so each snapshot reads
    only its own partition.
    """
    export_types = sorted(set(study.settings.export_types))
    size_cols = (
        when(col("export_type") == name, col("text_bytes")) for name in export_types
    )
    parsed, metrics = materialize_with_metrics(
        lambda df: store(df, "export_type"),
        with_row_ids(exports.parse_typed_files(study.typed_files)),
        expr("count(export_type) AS records"),
        expr("count(rejected) AS files"),
        *(F.sum(size).alias(f"bytes_{idx}") for idx, size in enumerate(size_cols)),
    )
    log.info("read %(records)d export records and rejected %(files)d files", metrics)
    bytes_by_type = {
        name: metrics[f"bytes_{idx}"] or 0 for idx, name in enumerate(export_types)
    }
    accepted_df = parsed.filter("export_type IS NOT NULL").drop("rejected")
    records_df, field_names, _ = run_concurrently(
        study.spark,
        lambda: exports.deduplicate_records(accepted_df, store),
        lambda: dict(exports.get_field_names(accepted_df).collect()),
        lambda: quarantine_files(
            study, parsed.filter("export_type IS NULL"), selection
        ),
    )
    return _RecordsByType(records_df, field_names, bytes_by_type)


def _for_each_type(
    study: Study,
    staged: _RecordsByType,
    fields_by_type: Mapping[str, Collection[str]],
    publish: Callable,
) -> None:
    """Call ``publish`` with each export type, its records and its fields, even if it is empty.

    Write tasks are allocated by data size, so a small type isn't split into one file per core.
    """

    def write(export_type: str, num_tasks: int) -> None:
        records_df = staged.records.filter(col("export_type") == export_type).coalesce(
            num_tasks
        )
        publish(export_type, records_df, fields_by_type.get(export_type, {}))

    tasks_by_type = allocate_write_tasks(study.spark, staged.sizes)
    run_concurrently(
        study.spark, *(partial(write, *item) for item in tasks_by_type.items())
    )
