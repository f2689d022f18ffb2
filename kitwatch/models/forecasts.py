"""Forecast data delivery for loans, using only information available at prediction time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count_if, expr, lit

from kitwatch.runtime import materialize
from kitwatch.schemas import DEVICE_KEY, LOAN_KEY

EARLY_DAYS = 3
WEEK_DAYS = 7

_SHARED_FEATURES = (
    "sensor_type = 'static'",
    "sensor_type = 'gps'",
    "device_missing_share",
    "holder_missing_share",
)


def predict_next_day_missing(loan_days: DataFrame, training_end: date) -> DataFrame:
    """Predict, one day ahead, the probability that each loan day from ``training_end`` is missing.

    The longer a sensor has been silent, the less likely it is to resume, and kits that are kept
    beyond the measurement week tend to be switched off. Threshold features on the days since the
    last delivery and on the day number capture both effects.
    """
    prior_days_window = _prior_dates_window(LOAN_KEY)
    examples = (
        _with_historical_missing_rates(loan_days)
        .withColumns(
            {
                "last_delivery": expr("max(if(present, day_number, 0))").over(
                    prior_days_window
                ),
                "deliveries": count_if("present").over(prior_days_window),
                "missed": expr("CAST(NOT present AS int)"),
            }
        )
        .filter("day_number >= 2")
    )
    features = (
        *(f"day_number - last_delivery > {days}" for days in (1, 2, 3, 5, 8, 13)),
        *(f"day_number >= {day}" for day in (3, 4, 7, 9, 12, 15)),
        "deliveries = 0",
        "(deliveries + 1) / (last_delivery + 2)",
        *_SHARED_FEATURES,
    )
    scored = _fit_predict_logistic(
        examples, "missed", features, f"date < DATE '{training_end}'"
    )
    return scored.selectExpr(*LOAN_KEY, "date", "missed", "prediction AS probability")


def predict_loan_yield(loan_days: DataFrame, training_end: date) -> DataFrame:
    """Predict how many of days 4 to 7 will have data for each loan sent from ``training_end``."""
    horizon = WEEK_DAYS - EARLY_DAYS
    early_flags = {
        f"present_{day}": f"bool_or(present AND day_number = {day})"
        for day in range(1, EARLY_DAYS + 1)
    }
    # The historical rates on the first forecast day cover everything up to the last early day.
    as_of_filter = f"FILTER (WHERE day_number = {EARLY_DAYS + 1})"
    examples = (
        _with_historical_missing_rates(loan_days.filter(f"day_number <= {WEEK_DAYS}"))
        .groupBy(*LOAN_KEY, "sent_at")
        .agg(
            expr("count(*) AS days"),
            expr(
                f"CAST(count_if(present AND day_number <= {EARLY_DAYS}) AS int) AS early_days"
            ),
            expr(
                f"CAST(count_if(present AND day_number > {EARLY_DAYS}) AS int) AS later_days"
            ),
            expr(f"max(device_missing_share) {as_of_filter} AS device_missing_share"),
            expr(f"max(holder_missing_share) {as_of_filter} AS holder_missing_share"),
            *(expr(f"{flag} AS {name}") for name, flag in early_flags.items()),
        )
        .filter(f"days = {WEEK_DAYS}")
    )
    features = (*early_flags, "early_days = 0", *_SHARED_FEATURES)
    is_training = f"sent_at < DATE '{training_end}'"
    return _fit_predict_logistic(
        examples, f"later_days / {horizon}", features, is_training
    ).selectExpr(
        *LOAN_KEY,
        "early_days",
        "later_days",
        f"prediction * {horizon} AS predicted_days",
    )


def _prior_dates_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_historical_missing_rates(loan_days: DataFrame) -> DataFrame:
    """Add the share of prior measurement-week days that were missing, per device and per holder."""
    days = materialize(
        loan_days.select(
            *LOAN_KEY, "family", "sent_at", "date", "day_number", "present"
        )
    )
    enriched = days
    for entity, keys in (("device", DEVICE_KEY), ("holder", ("participant_id",))):
        # The window runs over one row per date, even if an entity has concurrent loans.
        window = _prior_dates_window(keys)
        missed, expected = (
            coalesce(F.sum(c).over(window), lit(0)) for c in ("missed", "all")
        )
        missing_rates = (
            days.groupBy(*keys, "date").agg(
                expr(f"count_if(day_number <= {WEEK_DAYS} AND NOT present) AS missed"),
                expr(f"count_if(day_number <= {WEEK_DAYS}) AS all"),
            )
            # Additive smoothing: entities without history start at two missed days in eight.
            .select(
                *keys,
                "date",
                ((missed + 2) / (expected + 8)).alias(f"{entity}_missing_share"),
            )
        )
        enriched = enriched.join(missing_rates, [*keys, "date"])
    return enriched


def _fit_predict_logistic(
    examples: DataFrame, label: str, features: Sequence[str], is_training: str
) -> DataFrame:
    """Fit a logistic regression on a label in [0, 1] and score the held-out rows."""
    vector = array_to_vector(array(*(expr(f"CAST({f} AS double)") for f in features)))
    examples = materialize(examples).withColumns(
        {"features": vector, "label": expr(label)}
    )
    training = examples.filter(is_training)
    holdout = examples.filter(f"NOT ({is_training})")
    min_label, max_label = training.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return holdout.withColumn(
            "prediction", lit(0.5 if min_label is None else float(min_label))
        )
    regression = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-3)
    return regression.fit(training).transform(holdout)
