"""Queries that fit and apply models on the study's historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitwatch.models import anomalies, effects, forecasts, wear_patterns
from kitwatch.operators.delivery import summarise_loan_outcomes
from kitwatch.operators.inventory import device_inventory
from kitwatch.plans.panel import PANEL_SETTINGS
from kitwatch.settings import Settings
from kitwatch.study import Study


def device_or_holder_effects(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Estimate the share of days with data per device and participant, each adjusted for the other."""
    outcomes_df = summarise_loan_outcomes(Study(spark, folder, settings).loan_days)
    return effects.fit_device_and_holder_effects(outcomes_df)


def next_day_silence_model(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Predict the probability of missing data for each loan day after the training period."""
    loan_days_df = Study(spark, folder, settings).loan_days
    return forecasts.predict_next_day_missing(
        loan_days_df, settings.training_end or settings.run_date
    )


def loan_yield_forecast(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Forecast data yield for days 4 to 7, as of day 3, for each loan after the training period."""
    loan_days_df = Study(spark, folder, settings).loan_days
    return forecasts.predict_loan_yield(
        loan_days_df, settings.training_end or settings.run_date
    )


def wear_pattern_clusters(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Assign each wearable day to the nearest of four wear pattern clusters."""
    study = Study(spark, folder, settings)
    return wear_patterns.cluster_wear_patterns(study.holders, study.day_profiles)


def device_anomaly_scores(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Score device days for file count, size and arrival anomalies, and report their frequency."""
    return anomalies.compute_anomaly_scores(Study(spark, folder, settings).inventory)


def endurance_verdicts(
    spark: SparkSession, folder: str, settings: Settings = PANEL_SETTINGS
) -> DataFrame:
    """Identify degrading sensors in the endurance test, with their failure mode and onset date."""
    listing_df = Study(spark, folder, settings).table("endurance_listing")
    return anomalies.classify_device_health(
        anomalies.compute_anomaly_scores(device_inventory(listing_df, settings))
    )
