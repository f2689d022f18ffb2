"""Aggregate wearable measurements from all export types into one table of daily statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    transform,
    when,
)

from kitwatch.functions import json_records
from kitwatch.functions.json_records import integer_value, object_entries, string_value
from kitwatch.functions.times import is_in_date_range, parse_iso_date, local_date
from kitwatch.operators import exports, samples
from kitwatch.schemas import REJECTED_READINGS
from kitwatch.settings import Settings

_DAILIES = "dailies"
# Export type and source field of each measure: time series first, then scalars.
SERIES_MEASURES = {
    "heart_rate": (_DAILIES, exports.SAMPLES_FIELD),
    "stress": ("stress", "stressByOffset"),
    "oxygen": ("pulseox", "oxygenByOffset"),
    "breaths": ("respiration", "breathsByOffset"),
}
SCALAR_MEASURES = {
    "steps": (_DAILIES, exports.STEPS_FIELD),
    "weight": ("bodycomposition", "weightGrams"),
    "sleep": ("sleep", "stages"),
}


def select_measure_files(files: DataFrame, settings: Settings) -> DataFrame:
    """Select files that contain any ``measures``. The start date applies to daily summaries only."""

    def is_selected(export_type: str) -> Column:
        if export_type == _DAILIES:
            return col("decision") == "selected"
        return exports.is_export_type(export_type) & ~exports.is_excluded()

    measure_names = (
        when(is_selected(kind), name)
        for name, (kind, _) in (SERIES_MEASURES | SCALAR_MEASURES).items()
    )
    return (
        exports.with_selection_decision(files, settings.daily_type, settings.start_date)
        .withColumn("measures", array_compact(array(*measure_names)))
        .filter("size(measures) > 0")
    )


def parse_measures(files: DataFrame) -> DataFrame:
    """Return a row per record and ``measure`` with its ``samples`` or ``value``, plus rejected files."""
    fields = col("fields")

    def parse_reading(name: str, field: str) -> Column:
        value = fields[field]
        if name in SERIES_MEASURES:
            return json_records.render_variant(value, object_entries(value))
        return _sum_stage_seconds(value) if name == "sleep" else integer_value(value)

    def select_reading(measures: dict[str, tuple[str, str]]) -> Column:
        cases = (
            when(col("measure") == n, parse_reading(n, f))
            for n, (_, f) in measures.items()
        )
        return coalesce(*cases)

    return (
        exports.parse_files(files)
        .withColumn("measure", exports.explode_unless_rejected("measures"))
        .select(
            "measure",
            string_value(fields[exports.TOKEN_FIELD]).alias("token"),
            parse_iso_date(string_value(fields[exports.DATE_FIELD])).alias(
                "calendar_date"
            ),
            integer_value(fields[exports.START_FIELD]).alias("start_epoch"),
            select_reading(SERIES_MEASURES).alias("samples"),
            select_reading(SCALAR_MEASURES).alias("value"),
            "file_name",
            "rejected",
        )
        .withColumn(
            "samples",
            nullif(json_records.restore_number_literals(col("samples")), lit("null")),
        )
    )


def _sum_stage_seconds(stages: Column) -> Column:
    """Sum the stages' integer ``seconds``; return null if there are none or the sum overflows."""
    seconds = transform(
        json_records.array_elements(stages),
        lambda s: integer_value(object_entries(s)["seconds"]),
    )
    initial_value = lit(None).cast("decimal(38,0)")
    total = aggregate(seconds, initial_value, lambda acc, x: coalesce(acc + x, acc, x))
    return total.try_cast("bigint")


def _extract_scalar_readings(records: DataFrame, time_zone: str) -> DataFrame:
    start = col("start_epoch")
    day = coalesce(
        "calendar_date",
        when(is_in_date_range(start, time_zone), local_date(start, time_zone)),
    )
    return records.dropna(subset=["token", "start_epoch", "value"]).withColumn(
        "date", day
    )


def rejected_readings(records: DataFrame, time_zone: str) -> DataFrame:
    """Return the ``parse_measures`` records with invalid readings, and the rejection reason."""
    undated = _extract_scalar_readings(records, time_zone).filter("date IS NULL")
    rejected_scalars = undated.withColumns(
        {"reason": lit(samples.BEYOND_CALENDAR), "samples": col("value").cast("string")}
    )
    rejected_series = samples.rejected_summaries(records, time_zone, "measure")
    return rejected_series.unionByName(rejected_scalars.select(REJECTED_READINGS.names))


def daily_measures(
    token_holders: DataFrame, records: DataFrame, time_zone: str
) -> DataFrame:
    """Aggregate readings per token holder, measure and date, keeping the maximum per timestamp."""
    group_keys = ["token", "measure", "date"]
    series_readings = samples.merge_readings(records, time_zone, "measure").select(
        "token", "measure", local_date(col("sample_epoch"), time_zone), "reading"
    )
    return (
        _extract_scalar_readings(records, time_zone)
        .filter("date IS NOT NULL")
        .groupBy(*group_keys, "start_epoch")
        .agg(expr("max(value) AS value"))
        .select(*group_keys, "value")
        .union(series_readings)
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS readings"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("avg(value) AS mean_value"),
        )
        .join(token_holders, "token")
    )
