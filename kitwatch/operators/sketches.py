"""Approximate aggregations using compact sketches that are partially merged before the shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    percentile_approx,
    unix_date,
)

from kitwatch.functions.times import seconds_since_midnight
from kitwatch.operators.samples import adjacent_diffs_sql
from kitwatch.runtime import materialize

# 2**14 registers: a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14
# Quantiles have a rank error of at most 1/10,000 of the group size.
_QUANTILE_ACCURACY = 10_000


def build_daily_device_sketches(uploads: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the devices with uploads, per family and ``file_date``."""
    return (
        uploads.filter("file_date IS NOT NULL")
        .groupBy("file_date", "family")
        .agg(hll_sketch_agg("imei", _SKETCH_BITS).alias("sketch"))
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct device counts per family."""
    date_window = Window.partitionBy("family").orderBy(unix_date("file_date"))
    sketch_union = hll_union_agg("sketch")
    return sketches.select(
        "family",
        "file_date",
        hll_sketch_estimate("sketch").alias("devices_day"),
        hll_sketch_estimate(sketch_union.over(date_window.rangeBetween(-6, 0))).alias(
            "devices_week"
        ),
        hll_sketch_estimate(sketch_union.over(date_window)).alias("devices_to_date"),
    )


def estimate_upload_delay_quantiles(inventory: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of the seconds from the start of ``file_date`` to file arrival."""
    return (
        inventory.filter("file_date IS NOT NULL")
        .withColumn(
            "delay", seconds_since_midnight(col("file_date"), col("first_stored_at"))
        )
        .groupBy(
            "family", expr("trunc(CAST(first_stored_at AS date), 'month') AS month")
        )
        .agg(
            expr("count(*) AS files"),
            percentile_approx("delay", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias("q"),
        )
        .selectExpr(
            "family", "month", "files", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def find_heavy_uploaders(uploads: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find devices with at least ``min_share`` of a month's uploads.

    Uses a monthly frequent-items sketch instead of exact per-device counts, so devices with a
    smaller share may be included, but never those below ``min_share / 2``. The sketch is sized for
    an error under ``min_share / 20``, and the threshold is midway between the two bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(100 / min_share)
    return (
        uploads.groupBy(expr("trunc(CAST(stored_at AS date), 'month') AS month"))
        .agg(
            expr("count(*) AS month_rows"),
            expr(
                f"approx_top_k(concat(family, ':', imei), {top_k}, {max_items_tracked}) AS top"
            ),
        )
        .select("month", "month_rows", inline("top"))
        .filter(col("count") >= col("month_rows") * (0.75 * min_share))
        .selectExpr(
            "month",
            "split_part(item, ':', 1) AS family",
            "split_part(item, ':', 2) AS imei",
            "count AS estimated_rows",
            "month_rows",
        )
    )


def estimate_sample_interval_quantiles(days: DataFrame) -> DataFrame:
    """Compute per-token quantiles of the seconds between consecutive samples in ``sample_days``.

    Intervals within a day are computed without a shuffle. Only each day's first and last instant
    pass through the per-token window that computes the intervals between days. A wearable has few
    distinct intervals, so a histogram is both exact and smaller than a sketch.
    """
    days = materialize(days)
    intraday_intervals = days.selectExpr(
        "token", f"explode({adjacent_diffs_sql('instants')}) AS seconds"
    )
    previous_end = lag("last_epoch").over(
        Window.partitionBy("token").orderBy("first_epoch")
    )
    cross_day_intervals = (
        days.selectExpr(
            "token", "instants[0] AS first_epoch", "array_max(instants) AS last_epoch"
        )
        .select("token", (col("first_epoch") - previous_end).alias("seconds"))
        .dropna()
    )
    token_window = Window.partitionBy("token")
    cumulative_share = F.sum("count").over(token_window.orderBy("seconds")) / F.sum(
        "count"
    ).over(token_window)
    return (
        intraday_intervals.unionByName(cross_day_intervals)
        .groupBy("token", "seconds")
        .count()
        .withColumn("share", cumulative_share)
        .groupBy("token")
        .agg(
            expr("sum(count) AS intervals"),
            expr("min(seconds) FILTER (WHERE share >= 0.5) AS p50"),
            expr("min(seconds) FILTER (WHERE share >= 0.95) AS p95"),
        )
    )
