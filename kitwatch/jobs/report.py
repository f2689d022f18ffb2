"""Publish the completeness report as one participant-by-date matrix per batch."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    split,
)

from kitwatch.functions.paths import safe_folder_name
from kitwatch.operators import report
from kitwatch.operators.loans import clip_to_today, explode_dates
from kitwatch.runtime import materialize, run_concurrently, stage
from kitwatch.schemas import MATRIX_DESCRIPTION
from kitwatch.sources.swaps import resolve_read_path
from kitwatch.sources.tables import (
    empty_table,
    create_reader,
    write_partitions,
    write_table,
)
from kitwatch.study import Study

_ROW_ORDER = ("participant_id", "sensor_type", "imei", "short_code", "email")
# About half of a spreadsheet's row limit.
_ROWS_PER_FILE = 500_000


def publish_report(study: Study, handoff_df: DataFrame | None = None) -> DataFrame:
    """Build the study's completeness report, publish it and return its rows.

    Wearable dates come from the hourly ``handoff_df`` if one is given.
    """
    study = study.settled
    wearable_dates_df = (
        study.wearable_dates
        if handoff_df is None
        else report.get_sampled_dates(handoff_df)
    )
    report_df = report.build_completeness_report(
        study.assignments, study.deliveries, wearable_dates_df
    )
    return publish_matrices(study, report_df)


def publish_matrices(study: Study, report_df: DataFrame) -> DataFrame:
    """Overwrite the matrix of every batch in a report and return the published rows.

    Each batch has different date columns, so it needs a separate write. The report is computed once
    and staged, partitioned by batch. Each write reads and sorts only its own partition, and numbers
    its files in row order. Only one row of dates per batch is collected to the driver.
    """
    batch_folder = safe_folder_name(col("batch_name"))
    staged_df = stage(
        report_df.withColumn("batch", batch_folder).hint("rebalance", "batch"), "batch"
    )
    dates_df = staged_df.selectExpr(
        "batch_name", "posexplode_outer(days) AS (place, date)"
    ).selectExpr("batch_name", "date", "coalesce(place, 0) = 0 AS starts_row")
    if study.settings.all_loan_days:
        loan_days_df = explode_dates(
            clip_to_today(study.loans, study.settings.run_date)
        )
        dates_df = dates_df.unionByName(
            loan_days_df.select("batch_name", "date"), allowMissingColumns=True
        )
    batch_dates_df = dates_df.groupBy("batch_name").agg(
        batch_folder, collect_set("date"), count_if("starts_row")
    )

    def write_matrix(folder: str, dates: list[date], row_count: int) -> None:
        sort_cols = [asc_nulls_last(name) for name in _ROW_ORDER]
        batch_df = staged_df.filter(col("batch") == folder)
        num_files = row_count // _ROWS_PER_FILE + 1
        partitioned_df = (
            batch_df.repartitionByRange(num_files, *sort_cols)
            if num_files > 1
            else batch_df.coalesce(1)
        )
        matrix_df = report.matrix(
            partitioned_df.sortWithinPartitions(*sort_cols), dates
        )
        write_table(matrix_df, _matrix_path(study, folder), "csv")

    run_concurrently(
        study.spark,
        *(partial(write_matrix, *row[1:]) for row in batch_dates_df.collect()),
    )
    return staged_df.drop("batch")


def describe_matrices(study: Study, batch_names_df: DataFrame) -> DataFrame:
    """Return the columns of the given batches' stored matrices, with their non-null counts."""

    def describe_matrix(batch_name: str | None, folder: str) -> DataFrame:
        path = resolve_read_path(study.spark, _matrix_path(study, folder))
        matrix_df = create_reader(study.spark, "csv").load(path)
        header = split(lit(";".join(matrix_df.columns)), ";")
        return (
            matrix_df.selectExpr("array(*) AS cells")
            .selectExpr("posexplode_outer(cells) AS (place, cell)")
            .groupBy("place")
            .agg(
                lit(batch_name).cast("string").alias("batch_name"),
                header[col("place")].alias("column_name"),
                expr("place + 1 AS position"),
                expr("count(cell) AS filled_cells"),
                expr("count(*) AS matrix_rows"),
            )
            .drop("place")
        )

    batches_df = batch_names_df.distinct().select(
        "batch_name", safe_folder_name(col("batch_name"))
    )
    description_dfs = run_concurrently(
        study.spark, *(partial(describe_matrix, *row) for row in batches_df.collect())
    )
    return reduce(
        DataFrame.unionByName,
        description_dfs,
        empty_table(study.spark, MATRIX_DESCRIPTION),
    )


def _matrix_path(study: Study, folder: str) -> str:
    return f"{study.outputs.reports}/batch={folder}"


def backfill_counts(study: Study, start_date: date, end_date: date) -> DataFrame:
    """Backfill point-in-time file counts for an inclusive date range, partitioned by run date."""
    if start_date > end_date:
        raise ValueError(
            f"the range of run dates ends before it starts: {start_date}, {end_date}"
        )
    spark = study.spark
    path = study.outputs.file_counts
    loans_df = materialize(study.loans)
    daily_run_time = study.settings.run_time.time()
    counts_df = report.compute_point_in_time_counts(
        loans_df, study.inventory, start_date, end_date, daily_run_time
    )
    write_partitions(counts_df, path, "run_date")

    # Dates before the first loan have no rows to write, so clear their stale partitions explicitly.
    first_sent_date = loans_df.select(F.min("sent_at")).first()[0] or date.max
    empty_df = empty_table(spark, counts_df.drop("run_date").schema)
    for offset in range((end_date - start_date).days + 1):
        if (run_date := start_date + timedelta(days=offset)) < first_sent_date:
            write_table(empty_df, f"{path}/run_date={run_date}")
    stored_df = (
        spark.read.schema(counts_df.schema).parquet(path).select(counts_df.columns)
    )
    return stored_df.filter(col("run_date").between(start_date, end_date))
