"""Loan periods, and the range join that finds who held a device on a given day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    product,
    sequence,
    when,
    xxhash64,
)

from kitwatch.functions.times import (
    ascending_range,
    parse_manual_timestamp,
    last_date_before,
    wall_time_literal,
)
from kitwatch.schemas import DEVICE_KEY, KIT_KEY, LOAN_KEY, SENSOR_ROLES, SENSOR_TYPES


def build_device_assignments(
    roster: DataFrame, sensor_types: Sequence[str] = SENSOR_TYPES
) -> DataFrame:
    """Unpivot each roster row to one row per sensor role, so that all roles use the same joins."""
    if not sensor_types or set(sensor_types) - set(SENSOR_ROLES):
        raise ValueError(
            f"sensor types must be among {SENSOR_TYPES}, not {tuple(sensor_types)}"
        )
    role_structs = ", ".join(
        f"struct('{name}' AS sensor_type, '{role.family}' AS family,"
        f" {role.imei_column} AS imei, {role.code_column} AS short_code)"
        for name, role in SENSOR_ROLES.items()
        if name in sensor_types
    )
    return roster.filter("participant_id IS NOT NULL").selectExpr(
        *KIT_KEY, "email", "sent_at", "returned_at", f"inline(array({role_structs}))"
    )


def device_loans(assignments: DataFrame, run_time: datetime) -> DataFrame:
    """Return one loan period per kit, role and device.

    A loan without a parseable return time is open and ends at ``run_time``. Conflicting roster rows
    resolve to the latest end, preferring the recorded return on a tie. A loan covers the dates from
    ``sent_at`` to ``last_day``: a return without a time of day excludes the return date.
    """
    now = wall_time_literal(run_time)
    is_open = col("unreturned") & coalesce(col("returned") < now, lit(True))
    return (
        assignments.withColumn("returned", parse_manual_timestamp(col("returned_at")))
        .groupBy(*LOAN_KEY, "family")
        .agg(
            expr("min(sent_at) AS sent_at"),
            expr("max(returned) AS returned"),
            expr("bool_or(returned IS NULL) AS unreturned"),
        )
        .select(
            *LOAN_KEY,
            "family",
            "sent_at",
            when(is_open, now).otherwise(col("returned")).alias("loan_end"),
            is_open.alias("is_open"),
        )
        .withColumn("last_day", last_date_before(col("loan_end")))
    )


def clip_to_today(loans: DataFrame, today: date) -> DataFrame:
    """Cap ``last_day`` at ``today`` so that future days aren't counted as missing."""
    return loans.withColumn("last_day", least("last_day", lit(today)))


def join_covering_loans(
    df: DataFrame,
    loans: DataFrame,
    today: date,
    day: str = "file_date",
    how: str = "inner",
) -> DataFrame:
    """Range-join each row to the loans of its device that cover its ``day``.

    The week is part of the join key. This reduces skew from high-volume devices and compares each
    row only with loans in the same week. All weeks after ``today`` share one bucket, so a return
    mistyped as 2052 doesn't explode its loan into many rows.
    """

    def week_bucket(column: str) -> Column:
        return expr(f"unix_date(least({column}, DATE '{today}' + 7)) div 7")

    loan_weeks = loans.filter("imei IS NOT NULL AND sent_at <= last_day").select(
        *(name for name in loans.columns if name not in DEVICE_KEY),
        expr("family AS _family"),
        expr("imei AS _imei"),
        explode(sequence(week_bucket("sent_at"), week_bucket("last_day"))).alias(
            "_week"
        ),
    )
    within_loan = expr(
        f"family = _family AND imei = _imei AND {day} BETWEEN sent_at AND last_day"
    )
    # IMEIs share a prefix, so the join sorts much faster with a hash as its first key.
    same_hash = xxhash64("imei", week_bucket(day)) == xxhash64("_imei", "_week")
    joined = df.join(
        loan_weeks, same_hash & within_loan & (week_bucket(day) == col("_week")), how
    )
    return joined.drop("_family", "_imei", "_week")


def explode_dates(periods: DataFrame) -> DataFrame:
    """Return one row per ``date`` from ``sent_at`` to ``last_day``; none for an empty period."""
    dates = ascending_range(col("sent_at"), col("last_day"))
    return periods.withColumn("date", explode(dates))


def build_kit_periods(loans: DataFrame) -> DataFrame:
    """Return one period per kit, lasting as long as its longest loan."""
    return loans.groupBy(*KIT_KEY).agg(
        expr("min(sent_at) AS sent_at"),
        expr("max(last_day) AS last_day"),
        expr("max(loan_end) AS loan_end"),
        expr(
            "NOT max(loan_end) <=> max(loan_end) FILTER (WHERE NOT is_open) AS is_open"
        ),
    )


def kit_return_curve(loans: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier share of each batch's kits still on loan after ``days_out`` days.

    Unreturned kits are right-censored: they count as at risk for as long as they were observed. The
    windows run over a batch's histogram of durations, not over its kits.
    """
    duration_window = Window.partitionBy("batch_name").orderBy("days_out")
    at_risk_window = duration_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        build_kit_periods(loans)
        .withColumn("days_out", expr("datediff(CAST(loan_end AS date), sent_at)"))
        .filter("days_out >= 0")
        .groupBy("batch_name", "days_out")
        .agg(
            expr("count_if(NOT is_open) AS returned"),
            expr("count_if(is_open) AS still_open"),
        )
        .withColumn("at_risk", expr("sum(returned + still_open)").over(at_risk_window))
        .withColumn(
            "share_out", product(expr("1 - returned / at_risk")).over(duration_window)
        )
        .select(
            "batch_name", "days_out", "at_risk", "returned", "still_open", "share_out"
        )
    )
