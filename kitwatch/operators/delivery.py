"""Daily delivery status of loans, with gap and completeness analysis.

*Loan days* are the rows returned by ``mark_loan_days``. Windows in this module run over the days
of one loan or kit, or over one row per date, so partition size is bounded by the number of
calendar days regardless of the file count.
"""

from __future__ import annotations

from datetime import date, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    datediff,
    desc,
    expr,
    greatest,
    lit,
    unix_date,
)

from kitwatch.functions.times import first_run_after
from kitwatch.operators.frames import (
    join_with_hash_key,
    join_null_safe,
    consecutive_date_group,
)
from kitwatch.operators.loans import build_kit_periods, clip_to_today, explode_dates
from kitwatch.runtime import materialize
from kitwatch.schemas import DEVICE_KEY, KIT_KEY, LOAN_KEY, SENSOR_TYPES, WEARABLE_TYPE

_STATUS_EXPR = "if(present, 'present', 'missing') AS status"


def mark_loan_days(loans: DataFrame, active_days: DataFrame, today: date) -> DataFrame:
    """Explode assigned loans into one row per ``date`` up to ``today``, with a ``present`` flag."""
    delivered = active_days.withColumns(
        {"date": col("file_date"), "present": lit(True)}
    )
    return (
        explode_dates(clip_to_today(loans.filter("imei IS NOT NULL"), today))
        .transform(
            join_with_hash_key,
            delivered.drop("file_date"),
            [*DEVICE_KEY, "date"],
            "left",
        )
        .fillna({"present": False})
        .selectExpr("*", "datediff(date, sent_at) + 1 AS day_number", _STATUS_EXPR)
    )


def loan_day_status(loans: DataFrame, device_days: DataFrame, today: date) -> DataFrame:
    """Return each loan day with its ``files`` count and a ``present`` or ``missing`` status."""
    days = mark_loan_days(loans, device_days, today).fillna(0, ["files"])
    return days.select(*LOAN_KEY, "date", "day_number", "files", "status")


def wearable_day_status(
    loans: DataFrame, holders: DataFrame, participant_days: DataFrame, today: date
) -> DataFrame:
    """Return the status of each wearer's kit days, plus their sampled days outside any kit."""
    kits = clip_to_today(build_kit_periods(loans), today).join(
        _get_participants_with_tokens(holders), "participant_id"
    )
    return (
        explode_dates(kits)
        .selectExpr(*KIT_KEY, "date", "true AS in_loan")
        .join(participant_days, ["participant_id", "date"], "full")
        .fillna({"in_loan": False, "measurements": 0})
        .withColumn("present", expr("measurements >= 1"))
        .selectExpr(*KIT_KEY, "date", "in_loan", "measurements", _STATUS_EXPR)
    )


def delivery_gaps(loan_days: DataFrame) -> DataFrame:
    """Return each run of consecutive missing days, classified by its position in the loan."""
    gap_kind = """
        CASE WHEN first_date = sent_at AND last_date = last_day THEN 'whole'
             WHEN first_date = sent_at THEN 'leading'
             WHEN last_date = last_day THEN 'trailing'
             ELSE 'inner' END AS kind"""
    return (
        loan_days.filter("NOT present")
        .withColumn("run", consecutive_date_group(LOAN_KEY))
        .groupBy(*LOAN_KEY, "sent_at", "last_day", "run")
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("CAST(count(*) AS int) AS days"),
        )
        .selectExpr(*LOAN_KEY, "first_date", "last_date", "days", gap_kind)
    )


def loan_day_curve(loan_days: DataFrame) -> DataFrame:
    """Count the loans in each delivery phase, per sensor type and day number."""
    loan_window = Window.partitionBy(*LOAN_KEY)
    delivery_day = expr("if(present, day_number, NULL)")
    phases = ("present", "not_started", "stopped", "paused")
    phase = """
        CASE WHEN present THEN 'present'
             WHEN first_delivery IS NULL OR day_number < first_delivery THEN 'not_started'
             WHEN day_number > last_delivery THEN 'stopped'
             ELSE 'paused' END"""
    return (
        loan_days.withColumns(
            {
                "first_delivery": F.min(delivery_day).over(loan_window),
                "last_delivery": F.max(delivery_day).over(loan_window),
            }
        )
        .withColumn("phase", expr(phase))
        .groupBy("sensor_type", "day_number")
        .agg(
            expr("count(*) AS loans"),
            *(expr(f"count_if(phase = '{name}') AS {name}") for name in phases),
        )
        .withColumn("present_share", expr("present / loans"))
    )


def completeness_rollup(loan_days: DataFrame, wearable_days: DataFrame) -> DataFrame:
    """Compute the share of expected days with data by batch and device type, with all subtotals."""
    columns = (*KIT_KEY, "sensor_type", "status")
    wearable_loan_days = wearable_days.filter("in_loan").withColumn(
        "sensor_type", lit(WEARABLE_TYPE)
    )
    return (
        loan_days.select(*columns)
        .unionByName(wearable_loan_days.select(*columns))
        .groupBy(*KIT_KEY, "sensor_type")
        .agg(
            expr("count(*) AS expected"),
            expr("count_if(status = 'present') AS delivered"),
        )
        .cube("batch_name", "sensor_type")
        .agg(
            expr("array('batch_type', 'batch', 'type', 'all')[grouping_id()] AS level"),
            expr("count(DISTINCT participant_id) AS participants"),
            expr("sum(expected) AS expected_days"),
            expr("sum(delivered) AS present_days"),
        )
        .selectExpr(
            "level", "* EXCEPT (level)", "present_days / expected_days AS completeness"
        )
    )


def full_kit_days(
    loans: DataFrame, loan_days: DataFrame, wearable_dates: DataFrame, today: date
) -> DataFrame:
    """Count each kit's days with data from all sensors, and those that also have wearable data."""
    has_all_sensors = " AND ".join(
        f"bool_or(sensor_type = '{name}')" for name in SENSOR_TYPES
    )
    worn_dates = wearable_dates.selectExpr(
        "participant_id", "date", "true AS worn"
    ).distinct()
    full_day_counts = (
        loan_days.filter("present")
        .groupBy(*KIT_KEY, "date")
        .agg(expr(f"{has_all_sensors} AS complete"))
        .filter("complete")
        .join(worn_dates, ["participant_id", "date"], "left")
        .withColumn("run", consecutive_date_group(KIT_KEY))
        .groupBy(*KIT_KEY, "run")
        .agg(expr("count(*) AS days"), expr("count(worn) AS worn_days"))
        .groupBy(*KIT_KEY)
        .agg(
            expr("sum(days) AS all_sensor_days"),
            expr("sum(worn_days) AS all_four_days"),
            expr("max(days) AS longest_run"),
        )
    )
    kits = clip_to_today(build_kit_periods(loans), today).selectExpr(
        *KIT_KEY, "greatest(datediff(last_day, sent_at) + 1L, 0) AS kit_days"
    )
    return join_null_safe(kits, full_day_counts, KIT_KEY, "left").fillna(0)


def fleet_daily_delivery(
    loan_days: DataFrame, min_prior_share: float = 0.25
) -> DataFrame:
    """Compute the daily share of devices on loan that deliver, per family.

    An outage is a day with no deliveries after a week with a share of at least ``min_prior_share``.
    """
    prior_week = (
        Window.partitionBy("family").orderBy(unix_date("date")).rangeBetween(-7, -1)
    )
    prior_share = F.sum("delivering").over(prior_week) / F.sum("on_loan").over(
        prior_week
    )
    return (
        loan_days.select(*DEVICE_KEY, "date", "present")
        .distinct()
        .groupBy("family", "date")
        .agg(expr("count(*) AS on_loan"), expr("count_if(present) AS delivering"))
        .withColumns(
            {"share": expr("delivering / on_loan"), "prior_share": prior_share}
        )
        .withColumn(
            "outage",
            expr(f"(delivering = 0 AND prior_share >= {min_prior_share}) IS TRUE"),
        )
    )


def summarise_loan_outcomes(loan_days: DataFrame) -> DataFrame:
    """Count the present and missing days of each loan."""
    return loan_days.groupBy(*LOAN_KEY, "family", "sent_at").agg(
        expr("count_if(present) AS present_days"),
        expr("count_if(NOT present) AS missing_days"),
    )


def device_track_record(loan_days: DataFrame) -> DataFrame:
    """Aggregate each device's delivery over all loans and rank it in its family by missing days.

    Ranks are computed from a histogram of missing days to avoid sorting a whole family in one task.
    The histogram is small enough to broadcast: n distinct totals require about n^2/2 missing days.
    """
    outcomes = materialize(summarise_loan_outcomes(loan_days))
    devices = outcomes.groupBy(*DEVICE_KEY).agg(
        expr("count(*) AS loans"),
        expr("count(DISTINCT participant_id) AS holders"),
        expr("sum(present_days) AS present_days"),
        expr("sum(missing_days) AS missing_days"),
        expr("count_if(present_days = 0) AS silent_loans"),
        expr("max(sent_at) FILTER (WHERE present_days > 0) AS last_working"),
    )
    streaks = (
        join_with_hash_key(
            outcomes, devices.select(*DEVICE_KEY, "last_working"), DEVICE_KEY
        )
        .filter("last_working IS NULL OR sent_at > last_working")
        .groupBy(*DEVICE_KEY)
        .agg(expr("count(*) AS silent_streak"))
    )
    rank_window = Window.partitionBy("family").orderBy(desc("missing_days"))
    ranks = (
        devices.groupBy("family", "missing_days")
        .count()
        .withColumn("worst_rank", F.sum("count").over(rank_window) - col("count") + 1)
    )
    measures = ("loans", "holders", "present_days", "missing_days", "silent_loans")
    return (
        devices.join(streaks, list(DEVICE_KEY), "left")
        .fillna(0, ["silent_streak"])
        .join(broadcast(ranks), ["family", "missing_days"])
        .select(*DEVICE_KEY, *measures, "silent_streak", "worst_rank")
    )


def morning_call_list(
    assignments: DataFrame, loan_days: DataFrame, today: date, grace_days: int = 2
) -> DataFrame:
    """List participants who still hold a sensor that has sent nothing since ``grace_days`` ago."""
    cutoff = today - timedelta(days=grace_days)
    silent_kits = (
        loan_days.filter(f"is_open AND DATE '{cutoff}' BETWEEN sent_at AND last_day")
        .groupBy(*LOAN_KEY, "sent_at")
        .agg(expr("max(date) FILTER (WHERE present) AS last_delivery"))
        .filter(f"last_delivery IS NULL OR last_delivery < DATE '{cutoff}'")
        .withColumn(
            "silence", datediff(lit(today), coalesce("last_delivery", "sent_at"))
        )
        .groupBy(*KIT_KEY)
        .agg(
            expr(
                "array_join(sort_array(collect_set(sensor_type)), ',') AS quiet_sensors"
            ),
            expr("max(silence) AS silent_days"),
        )
    )
    return _with_contacts(assignments, silent_kits)


def wearable_call_list(
    assignments: DataFrame,
    loans: DataFrame,
    holders: DataFrame,
    wearable_dates: DataFrame,
    today: date,
    grace_days: int = 2,
) -> DataFrame:
    """List wearers who still hold a kit but have had no sample since ``grace_days`` ago.

    If the last sample predates the kit's send date, ``silent_days`` counts from the send date.
    """
    cutoff = today - timedelta(days=grace_days)
    last_sample_dates = (
        wearable_dates.filter(col("date") <= today)
        .groupBy("participant_id")
        .agg(F.max("date").alias("last_sampled"))
    )
    silent_days = datediff(lit(today), greatest("last_sampled", "sent_at"))
    silent_kits = (
        build_kit_periods(loans)
        .filter(col("is_open") & (col("sent_at") <= cutoff))
        .join(_get_participants_with_tokens(holders), "participant_id")
        .join(last_sample_dates, "participant_id", "left")
        .filter(f"last_sampled IS NULL OR last_sampled < DATE '{cutoff}'")
        .select(*KIT_KEY, "last_sampled", silent_days.alias("silent_days"))
    )
    return _with_contacts(assignments, silent_kits)


def _get_participants_with_tokens(holders: DataFrame) -> DataFrame:
    return holders.filter("token IS NOT NULL").select("participant_id").distinct()


def _with_contacts(assignments: DataFrame, kits: DataFrame) -> DataFrame:
    contacts = assignments.groupBy(*KIT_KEY).agg(F.min("email").alias("email"))
    return join_null_safe(contacts, kits, KIT_KEY, "inner")


def late_filled_days(deliveries: DataFrame, daily_at: time) -> DataFrame:
    """Return the loan days whose first file arrived after the next morning's report."""
    first_reported = first_run_after(col("first_stored_at"), daily_at)
    return (
        deliveries.withColumn("runs_missed", datediff(first_reported, "file_date") - 1)
        .filter("runs_missed >= 1")
        .selectExpr(
            *LOAN_KEY,
            "file_date",
            "first_stored_at AS filled_at",
            "runs_missed",
            "files",
        )
    )


def empty_file_days(deliveries: DataFrame) -> DataFrame:
    """Return the loan days that count as present although all their files are empty."""
    usable_days = expr("count_if(empty_files < files)").over(
        Window.partitionBy(*LOAN_KEY)
    )
    return (
        deliveries.withColumn("usable_days", usable_days)
        .filter("empty_files = files")
        .select(*LOAN_KEY, "file_date", "files", "usable_days")
    )
