"""Audit the wearable service's exports: schema drift, column profiles, coverage and arrival lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_keys,
    posexplode,
    when,
)

from kitwatch.functions import json_records
from kitwatch.functions.json_records import json_type, object_entries, parse_value
from kitwatch.operators.exports import extract_daily_records
from kitwatch.operators.frames import with_columns_evaluated_once
from kitwatch.schemas import EXPORT_TYPES


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report the frequency and date range of each top-level field and JSON type, per export type.

    ``records`` is the output of ``typed_records``.
    """
    fields = records.selectExpr(
        "export_type",
        "file_date",
        "posexplode_outer(arrays_zip(names, texts)) AS (place, own)",
    ).selectExpr(
        "export_type", "file_date", "place", "own.names AS field", "own.texts AS text"
    )
    # Count each record once per export type: by its first field, or by its null row if it has none.
    total_records = F.sum("opened").over(Window.partitionBy("export_type"))
    return (
        fields.groupBy(
            "export_type", "field", json_type(col("text")).alias("json_type")
        )
        .agg(
            expr("count(*) AS records"),
            expr("count_if(coalesce(place, 0) = 0) AS opened"),
            expr("min(file_date) AS first_date"),
            expr("max(file_date) AS last_date"),
        )
        .withColumn("share", col("records") / total_records)
        .filter("field IS NOT NULL")
        .select(
            "export_type",
            "field",
            "json_type",
            "records",
            "share",
            "first_date",
            "last_date",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile the values in ``cells`` per ``export_type`` and column position (``place``).

    JSON objects and arrays are profiled by their entry count, and all other cells by their text.
    """
    cell, value = col("cell"), col("value")
    cells = df.select("export_type", posexplode("cells").alias("place", "cell"))
    entry_count = coalesce(
        array_size(map_keys(object_entries(value))),
        array_size(json_records.array_elements(value)),
    )
    return (
        with_columns_evaluated_once(
            cells, value=when(cell.rlike(r"\A\s*+[\[{]"), parse_value(cell))
        )
        .withColumn("entries", entry_count)
        .groupBy(
            "export_type", "place", expr("if(entries IS NULL, cell, NULL) AS plain")
        )
        .agg(
            expr("count(*) AS rows"),
            expr("count(cell) AS filled"),
            expr("sum(entries) AS entries"),
        )
        .groupBy("export_type", "place")
        .agg(
            expr("sum(rows) AS snapshot_rows"),
            expr("sum(filled) AS filled_cells"),
            expr("sum(entries) AS nested_entries"),
            expr("count(plain) AS plain_values"),
            expr("max(plain) AS max_value"),
        )
    )


def compute_type_coverage(
    holders: DataFrame, records: DataFrame, export_types: Sequence[str] = EXPORT_TYPES
) -> DataFrame:
    """Compute the record count and date range per participant and export type.

    ``records`` is the output of ``typed_records``.
    """
    deliveries = (
        records.groupBy("token", "export_type", "file_date")
        .count()
        .join(holders, "token")
        .groupBy("participant_id", "export_type")
        .agg(
            expr("sum(count) AS records"),
            expr("count(DISTINCT file_date) AS delivery_days"),
            expr("min(file_date) AS first_date"),
            expr("max(file_date) AS last_date"),
        )
    )
    return (
        holders.select("participant_id")
        .distinct()
        .withColumn("export_type", explode(lit(list(export_types))))
        .join(deliveries, ["participant_id", "export_type"], "left")
        .fillna(0, ["records", "delivery_days"])
    )


def compute_arrival_lag(files: DataFrame) -> DataFrame:
    """Count wearable days per month by the lag, in days, of their first and most complete versions.

    The shares are cumulative and indicate how long to wait before treating a missing day as lost.
    """
    daily_lags = (
        extract_daily_records(files, "stored_at")
        .dropna(subset=["token", "calendar_date"])
        .withColumn("lag", expr("datediff(CAST(stored_at AS date), calendar_date)"))
        .groupBy("token", "calendar_date")
        .agg(
            expr("min(lag) AS first_lag"),
            expr("min(struct(-coalesce(sample_entries, 0), lag)).lag AS fullest_lag"),
        )
    )
    month_window = Window.partitionBy("month")

    def cumulative_share(count_col: str) -> Column:
        return F.sum(count_col).over(month_window.orderBy("days_after")) / F.sum(
            count_col
        ).over(month_window)

    return (
        daily_lags.selectExpr(
            "trunc(calendar_date, 'month') AS month",
            "explode(map(true, first_lag, false, fullest_lag)) AS (is_first, days_after)",
        )
        .groupBy("month", "days_after")
        .agg(
            expr("count_if(is_first) AS first_came"),
            expr("count_if(!is_first) AS completed"),
        )
        .withColumn("share_come", cumulative_share("first_came"))
        .withColumn("share_complete", cumulative_share("completed"))
    )
