"""Anomaly detection for sensors that still deliver data but behave abnormally."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    unix_date,
    when,
)

from kitwatch.functions.times import DAY, HOUR, seconds_since_midnight
from kitwatch.operators.inventory import DEVICE_DAY_KEY
from kitwatch.runtime import materialize
from kitwatch.schemas import DEVICE_KEY


class _Signal(NamedTuple):
    value: str
    least_spread: float


# Most days have no empty or late files, so each signal's spread needs a lower bound.
_SIGNALS = {
    "file_count": _Signal("ln(files)", 0.35),
    "file_size": _Signal("ln(mean_bytes)", 0.2),
    "empty_share": _Signal("empty_files / (files + 1)", 0.1),
    "arrival_time": _Signal("log1p(hours_off)", 0.7),
}
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# A signal's daily value is an outlier if it is more than this many standard deviations from the median.
_OUTLIER_THRESHOLD = 2.5
_METRIC_COLUMNS = ("files", "empty_files", "mean_bytes", "hours_off")


def compute_anomaly_scores(
    inventory: DataFrame,
    threshold: float = 3.5,
    window_days: int = 14,
    min_days: int = 7,
) -> DataFrame:
    """Score each device-day on its file count, file sizes and arrival times.

    ``day_score`` is the day's robust z-score against its family's median, or against the device's
    own median if it has at least ``min_days`` of data. ``hours_off`` is the median number of hours
    by which files arrived outside their day, so a single late file among others has no effect.

    Healthy devices also have outlier days, so an outlier alone is not flagged. ``score`` measures,
    in standard deviations, how far the same ``signal``'s outlier rate over the last ``window_days``
    exceeds the family's rate. It is 0 on non-outlier days and above ``threshold`` for an anomaly.
    """
    device_days = materialize(_aggregate_device_days(inventory))
    # Both fleet-level tables are safe to broadcast: one row for each of the two families.
    fleet_quartiles = device_days.groupBy("family").agg(
        *(
            percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"fleet_{name}")
            for name in _SIGNALS
        )
    )
    device_medians = device_days.groupBy(*DEVICE_KEY).agg(
        *(
            expr(f"if(count(*) >= {min_days}, median({n}), NULL) AS own_{n}")
            for n in _SIGNALS
        )
    )
    z_scores = materialize(
        device_days.join(broadcast(fleet_quartiles), "family")
        .join(device_medians, list(DEVICE_KEY))
        .select(
            *DEVICE_DAY_KEY,
            *_METRIC_COLUMNS,
            *(_robust_z_score(name).alias(name) for name in _SIGNALS),
        )
    )
    outlier_rates = z_scores.groupBy("family").agg(
        *(
            ((count_if(_is_outlier(n)) + 1) / (count("*") + 2)).alias(f"rate_{n}")
            for n in _SIGNALS
        )
    )
    trailing_window = Window.partitionBy(*DEVICE_KEY).orderBy(unix_date("file_date"))
    trailing_window = trailing_window.rangeBetween(1 - window_days, 0)
    return (
        z_scores.join(broadcast(outlier_rates), "family")
        .withColumn(
            "worst",
            greatest(*(_recurrence_score(name, trailing_window) for name in _SIGNALS)),
        )
        .select(
            *DEVICE_DAY_KEY,
            *_METRIC_COLUMNS,
            greatest(*_SIGNALS).alias("day_score"),
            "worst.signal",
            expr("coalesce(worst.odd_days, 0) AS odd_days"),
            expr("coalesce(worst.score, 0) AS score"),
        )
        .withColumn("is_anomaly", col("score") > threshold)
    )


def classify_device_health(scores: DataFrame) -> DataFrame:
    """Summarise ``compute_anomaly_scores`` per device: failure status, fault and flagged dates."""
    return scores.groupBy(*DEVICE_KEY).agg(
        expr("count(*) AS days"),
        expr("max(score) AS score"),
        expr("bool_or(is_anomaly) AS is_failing"),
        expr(
            "max_by(signal, struct(score, signal)) FILTER (WHERE is_anomaly) AS fault"
        ),
        expr("count_if(is_anomaly) AS anomalous_days"),
        expr("min(file_date) FILTER (WHERE is_anomaly) AS first_flagged"),
        expr("max(file_date) FILTER (WHERE is_anomaly) AS last_flagged"),
    )


def _aggregate_device_days(inventory: DataFrame) -> DataFrame:
    since_midnight = seconds_since_midnight(col("file_date"), col("first_stored_at"))
    hours_off = ceil(greatest(-since_midnight, since_midnight - DAY, lit(0)) / HOUR)
    return (
        inventory.filter("file_date IS NOT NULL")
        .groupBy(*DEVICE_DAY_KEY)
        .agg(
            expr("count(*) AS files"),
            expr("count_if(size_bytes = 0) AS empty_files"),
            expr("avg(size_bytes) FILTER (WHERE size_bytes > 0) AS mean_bytes"),
            percentile_approx(hours_off, 0.5).alias("hours_off"),
        )
        .selectExpr(
            "*", *(f"{signal.value} AS {name}" for name, signal in _SIGNALS.items())
        )
    )


def _is_outlier(name: str) -> Column:
    return col(name) > _OUTLIER_THRESHOLD


def _recurrence_score(name: str, window: WindowSpec) -> Column:
    """Score an outlier day by the square root of the binomial deviance of the window's outlier count.

    The current day is excluded to avoid selection bias: it is only scored because it is an outlier.
    """
    outlier_days = count_if(_is_outlier(name)).over(window)
    other_days = count("*").over(window) - 1
    rate = col(f"rate_{name}")
    outcomes = (outlier_days - 1, other_days * rate), (
        other_days - outlier_days + 1,
        other_days * (1 - rate),
    )
    terms = (
        when(n > 0, n * log(n / expected)).otherwise(0) for n, expected in outcomes
    )
    score = when(
        outlier_days - 1 > other_days * rate, sqrt(F.abs(2 * sum(terms)))
    ).otherwise(0.0)
    fields = (
        score.alias("score"),
        outlier_days.alias("odd_days"),
        lit(name).alias("signal"),
    )
    return when(_is_outlier(name), struct(*fields))


def _robust_z_score(name: str) -> Column:
    """Return the larger deviation from the family or device median, in robust family standard deviations.

    A value closer to the family median than the device's median is counts as a recovery, so its
    deviation from the device median is ignored.
    """
    value = col(name)
    device_median = col(f"own_{name}")
    quartiles = col(f"fleet_{name}")
    robust_stddev = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
    family_deviation = F.abs(value - quartiles[1])
    device_deviation = when(
        family_deviation > F.abs(device_median - quartiles[1]),
        F.abs(value - device_median),
    )
    deviation = greatest(family_deviation, device_deviation)
    return deviation / greatest(robust_stddev, lit(_SIGNALS[name].least_spread))
