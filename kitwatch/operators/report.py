"""The completeness report: file counts and delivery dates per participant and device.

The report stays in long format, with each row's dates in one array, until a batch's matrix is
written. Array size is bounded by the number of calendar days, not by the number of files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, time
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    from_json,
    greatest,
    inline,
    lit,
    to_json,
)

from kitwatch.functions.times import ascending_range, format_date_list, first_run_after
from kitwatch.operators.frames import join_null_safe
from kitwatch.operators.inventory import DEVICE_DAY_KEY
from kitwatch.operators.loans import join_covering_loans
from kitwatch.runtime import materialize, run_concurrently
from kitwatch.schemas import (
    KIT_KEY,
    LOAN_KEY,
    ROLE_KEY,
    TEXT,
    WEARABLE_TYPE,
    build_schema,
)

MATRIX_COLUMNS = (
    "participant_id",
    "email",
    "imei",
    "short_code",
    "total_files_present",
    "sensor_type",
)
COUNT_COLUMNS = ("batch_name", *MATRIX_COLUMNS)
PRESENT_MARK = "yes"


def count_device_files(assignments: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count files per assigned device during its loan; 0 for inactive devices and unassigned roles.

    ``deliveries`` has a row per loan and ``file_date`` with its number of ``files``.
    """
    totals = deliveries.groupBy(*LOAN_KEY).agg(
        F.sum("files").alias("total_files_present")
    )
    devices = assignments.select(*LOAN_KEY, "email", "short_code").distinct()
    file_counts = join_null_safe(devices, totals, LOAN_KEY, "left").fillna(
        0, ["total_files_present"]
    )
    return file_counts.select(*COUNT_COLUMNS)


def build_device_overview(assignments: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Extend ``count_device_files`` with the ``days`` on which any device in the role sent files."""
    deliveries = materialize(deliveries.select(*LOAN_KEY, "file_date", "files"))
    role_days = deliveries.groupBy(*ROLE_KEY).agg(
        expr("sort_array(collect_set(file_date)) AS days")
    )
    overview = join_null_safe(
        count_device_files(assignments, deliveries), role_days, ROLE_KEY, "left"
    )
    return overview.withColumn("days", expr("coalesce(days, array())"))


def get_sampled_dates(hourly_coverage: DataFrame) -> DataFrame:
    """Select ``participant_id, date`` from hourly coverage; rows without samples get a null date."""
    return hourly_coverage.selectExpr(
        "participant_id", "if(measurements >= 1, date, NULL) AS date"
    )


def compute_wearable_availability(dates: DataFrame) -> DataFrame:
    """Collect and count each participant's distinct non-null dates with heart-rate samples."""
    return (
        dates.groupBy("participant_id")
        .agg(expr("sort_array(collect_set(date)) AS days"))
        .selectExpr(
            "participant_id",
            f"'{WEARABLE_TYPE}' AS sensor_type",
            "CAST(size(days) AS bigint) AS total_files_present",
            "days",
        )
    )


def build_completeness_report(
    assignments: DataFrame, deliveries: DataFrame, wearable_dates: DataFrame
) -> DataFrame:
    """Union the output of ``build_device_overview`` with one wearable row per kit.

    Wearables aren't on loan, so their days aren't limited to a loan period and their total counts days.
    """
    wearables = (
        assignments.select(*KIT_KEY)
        .distinct()
        .join(compute_wearable_availability(wearable_dates), "participant_id", "left")
        .selectExpr(
            *KIT_KEY,
            f"'{WEARABLE_TYPE}' AS sensor_type",
            "coalesce(total_files_present, 0) AS total_files_present",
            "coalesce(days, array()) AS days",
        )
    )
    sensors, wearables = run_concurrently(
        assignments.sparkSession,
        partial(build_device_overview, assignments, deliveries),
        partial(materialize, wearables),
    )
    return sensors.unionByName(wearables, allowMissingColumns=True)


def format_days(report: DataFrame) -> DataFrame:
    return report.withColumn("days", format_date_list(col("days")))


def matrix(report: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Convert the report to wide format, with a ``yes`` or null column per date in ascending order.

    Each row's days are parsed as the fields of one struct. Unlike a pivot this needs no shuffle, and
    unlike a check per column its cost scales with the row's days rather than the matrix's width.
    """
    if not dates:
        return report.select(*MATRIX_COLUMNS)
    presence_map = (
        f"map_from_entries(transform(days, day -> (string(day), '{PRESENT_MARK}')))"
    )
    date_schema = build_schema(**dict.fromkeys(map(str, sorted(dates)), TEXT))
    presence_struct = from_json(to_json(expr(presence_map)), date_schema)
    return report.select(*MATRIX_COLUMNS, inline(array(presence_struct)))


def week_matrix(
    assignments: DataFrame,
    deliveries: DataFrame,
    wearable_dates: DataFrame,
    batches: DataFrame,
    num_days: int = 8,
) -> DataFrame:
    """Build one matrix for all batches: a row per kit and role, a column per day since the send date."""
    kit_wearable_dates = (
        assignments.select(*KIT_KEY)
        .distinct()
        .join(wearable_dates, "participant_id", "left")
    )
    day_columns = (
        f"if(array_contains(days, send_date + {n}), '{PRESENT_MARK}', NULL) AS day_{n + 1}"
        for n in range(num_days)
    )
    days_in_week = (
        f"filter(days, day -> datediff(day, send_date) BETWEEN 0 AND {num_days - 1})"
    )
    return (
        deliveries.selectExpr(*ROLE_KEY, "file_date AS date")
        .unionByName(
            kit_wearable_dates.selectExpr(
                *KIT_KEY, f"'{WEARABLE_TYPE}' AS sensor_type", "date"
            )
        )
        .unionByName(assignments.select(*ROLE_KEY), allowMissingColumns=True)
        .groupBy(*ROLE_KEY)
        .agg(collect_set("date").alias("days"))
        .join(batches, "batch_name", "left")
        .selectExpr(
            *ROLE_KEY, *day_columns, f"size(days) - size({days_in_week}) AS other_days"
        )
    )


def compute_point_in_time_counts(
    loans: DataFrame,
    inventory: DataFrame,
    first_run: date,
    last_run: date,
    daily_run_time: time,
) -> DataFrame:
    """Compute each loan's counts as of every run in a date range, in one pass over the files.

    A file is visible to a run if it arrived before the run started and isn't dated after it. Each
    file is counted under the first such run, and the counts are then accumulated per loan.
    """
    first_visible_run = greatest(
        first_run_after(col("first_stored_at"), daily_run_time),
        "file_date",
        lit(first_run),
    )
    arrivals = inventory.groupBy(
        *DEVICE_DAY_KEY, first_visible_run.alias("run_date")
    ).count()
    increments = join_covering_loans(
        arrivals.filter(col("run_date") <= last_run), loans, last_run
    )
    run_dates = ascending_range(greatest("sent_at", lit(first_run)), lit(last_run))
    runs = loans.filter("sent_at IS NOT NULL").select(
        explode(run_dates).alias("run_date"), *LOAN_KEY
    )
    cumulative_window = Window.partitionBy(*LOAN_KEY).orderBy("run_date")
    return (
        runs.unionByName(increments, allowMissingColumns=True)
        .groupBy("run_date", *LOAN_KEY)
        .agg(
            expr("coalesce(sum(count), 0) AS files"),
            collect_set("file_date").alias("dates"),
        )
        .withColumns(
            {
                "files": F.sum("files").over(cumulative_window),
                "dates": array_distinct(
                    flatten(collect_list("dates").over(cumulative_window))
                ),
            }
        )
        .selectExpr(
            "run_date",
            *LOAN_KEY,
            "files AS total_files_present",
            "CAST(size(dates) AS bigint) AS days_present",
            "array_max(dates) AS last_file_date",
        )
    )
