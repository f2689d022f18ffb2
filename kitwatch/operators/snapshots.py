"""Select, cast and diff text snapshots of daily summaries."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when

from kitwatch.functions.paths import base_name, extract_iso_date
from kitwatch.functions.sample_maps import (
    parse_sample_map,
    count_readings,
    readings_by_offset,
)
from kitwatch.functions.text import marker_as_null, parse_count
from kitwatch.functions.times import parse_iso_date
from kitwatch.operators.samples import with_map_status


class Snapshot(NamedTuple):
    path: str
    date: date


def list_snapshots(df: DataFrame, latest: Snapshot | None) -> DataFrame:
    """Return one row per stored snapshot, with its row count and the date parsed from its path."""
    row_counts = df.groupBy("snapshot_path").agg(count("*").alias("row_count"))
    snapshot_date = extract_iso_date(col("snapshot_path")).alias("snapshot_date")
    return row_counts.select(
        "snapshot_path",
        snapshot_date,
        "row_count",
        _is_in_snapshot(latest).alias("is_latest"),
    )


def newest_snapshot(
    paths: DataFrame, name: str, before: date | None = None
) -> Snapshot | None:
    """Return the latest dated snapshot whose file name starts with ``name``, breaking ties by path."""
    path = col("snapshot_path")
    matching_paths = paths.filter(base_name(path).startswith(name))
    candidates = matching_paths.select(
        path, extract_iso_date(path).alias("day")
    ).dropna()
    if before is not None:
        candidates = candidates.filter(col("day") < before)
    latest = candidates.orderBy(desc("day"), path).first()
    return latest and Snapshot(*latest)


def _is_in_snapshot(snapshot: Snapshot | None) -> Column:
    return col("snapshot_path") == snapshot.path if snapshot else lit(False)


def cast_summary_columns(df: DataFrame) -> DataFrame:
    """Cast the summary columns, leaving ``samples`` as a string. Unparseable values become null."""
    return df.withColumns(
        {
            "token": marker_as_null(col("token")),
            "calendar_date": parse_iso_date(col("calendar_date")),
            "start_epoch": parse_count(col("start_epoch")),
            "steps": parse_count(col("steps")),
            "samples": marker_as_null(col("samples")),
            "file_name": marker_as_null(col("file_name")),
            "file_date": parse_iso_date(col("file_date")),
        }
    )


def with_reading_counts(summaries: DataFrame) -> DataFrame:
    """Add each summary's ``map_status`` and ``readings`` count (0 unless the status is ``ok``)."""
    reading_count = when(
        expr("map_status = 'ok'"), count_readings(col("samples"))
    ).otherwise(0)
    return with_map_status(summaries).withColumn("readings", reading_count)


def with_sample_maps(summaries: DataFrame) -> DataFrame:
    """Parse ``samples`` into a map from offset to reading, or null if it is missing or malformed."""
    parsed = when(
        expr("map_status IN ('ok', 'empty')"), parse_sample_map(col("samples"))
    )
    return summaries.withColumn("samples", parsed).withColumn(
        "samples", readings_by_offset(col("samples"))
    )


def snapshot_diff(
    summaries: DataFrame, old: Snapshot | None, new: Snapshot | None
) -> DataFrame:
    """Diff two snapshots: return wearable days added, removed or changed in maximum reading count."""
    change_sql = """
        CASE WHEN old_readings IS NULL THEN 'added'
             WHEN new_readings IS NULL THEN 'removed'
             WHEN new_readings > old_readings THEN 'grown'
             ELSE 'shrunk' END AS change"""
    return (
        with_reading_counts(summaries)
        .dropna(subset=["token", "calendar_date"])
        .groupBy("token", "calendar_date")
        .agg(
            F.max(when(_is_in_snapshot(old), col("readings"))).alias("old_readings"),
            F.max(when(_is_in_snapshot(new), col("readings"))).alias("new_readings"),
        )
        .filter("NOT old_readings <=> new_readings")
        .selectExpr(
            "token", "calendar_date", change_sql, "old_readings", "new_readings"
        )
    )
