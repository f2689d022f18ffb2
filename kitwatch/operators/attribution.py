"""Reconcile loans with files: silent loans, unattributed files, IMEI typos and double bookings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    expr,
)

from kitwatch.functions.text import imei_correction_candidates, is_imei
from kitwatch.operators.frames import join_with_hash_key, consecutive_date_group
from kitwatch.operators.inventory import DEVICE_DAY_KEY
from kitwatch.operators.loans import join_covering_loans, clip_to_today
from kitwatch.runtime import materialize
from kitwatch.schemas import DEVICE_KEY, KIT_KEY, LOAN_KEY, ROLE_KEY


def silent_devices(loans: DataFrame, active_days: DataFrame) -> DataFrame:
    """Return the loans during which no file arrived, with the likely reason.

    ``active_days`` has one row per device and date, so each collected list is bounded by the
    number of calendar days.
    """
    histories = active_days.groupBy(*DEVICE_KEY).agg(
        collect_list("file_date").alias("dates")
    )
    reason = """
        CASE WHEN imei IS NULL THEN 'unassigned'
             WHEN sent_at IS NULL OR last_day < sent_at THEN 'no_loan_days'
             WHEN dates IS NULL THEN 'never_seen'
             ELSE 'outside_loan' END AS reason"""
    return (
        join_with_hash_key(loans, histories, DEVICE_KEY, "left")
        .filter("exists(dates, day -> day BETWEEN sent_at AND last_day) IS NOT TRUE")
        .withColumn(
            "last_file_before", expr("array_max(filter(dates, day -> day < sent_at))")
        )
        .selectExpr(*LOAN_KEY, reason, "last_file_before")
    )


def find_unattributed_days(
    device_days: DataFrame, loans: DataFrame, today: date
) -> DataFrame:
    """Return the ``device_days`` that fall outside every loan period."""
    periods = loans.select(*DEVICE_KEY, "sent_at", "last_day")
    return join_covering_loans(device_days, periods, today, how="left_anti")


def unattributed_files(
    loans: DataFrame, device_days: DataFrame, today: date
) -> DataFrame:
    """Count unattributed files per device, grouped by their timing relative to its loans."""
    loan_bounds = (
        loans.filter("sent_at <= last_day")
        .groupBy(*DEVICE_KEY)
        .agg(expr("min(sent_at) AS first_lent"), expr("max(last_day) AS last_lent"))
    )
    reason = """
        CASE WHEN file_date IS NULL THEN 'undated'
             WHEN first_lent IS NULL THEN 'never_lent'
             WHEN file_date < first_lent THEN 'before_first'
             WHEN file_date > last_lent THEN 'after_last'
             ELSE 'between_loans' END AS reason"""
    return (
        find_unattributed_days(device_days, loans, today)
        .join(loan_bounds, list(DEVICE_KEY), "left")
        .groupBy(*DEVICE_KEY, expr(reason))
        .agg(
            expr("sum(files) AS files"),
            expr("min(file_date) AS first_date"),
            expr("max(file_date) AS last_date"),
        )
    )


def deliveries_after_return(
    loans: DataFrame, device_days: DataFrame, today: date
) -> DataFrame:
    """Find loans whose device kept delivering unattributed files immediately after its return.

    Either the recorded return date is too early and the report misses usable days, or the device
    is still recording in transit, which for a tracker means location data without consent.

    Files on the return date itself are expected. Only the consecutive days after it count, up to
    the first day without an unattributed file.
    """
    rest_of_run_window = Window.partitionBy(*DEVICE_KEY, "run").orderBy(
        desc("file_date")
    )
    runs = (
        find_unattributed_days(
            device_days.filter("file_date IS NOT NULL"), loans, today
        )
        .withColumn("run", consecutive_date_group(DEVICE_KEY, "file_date"))
        .select(
            *DEVICE_KEY,
            col("file_date").alias("first_date"),
            F.max("file_date").over(rest_of_run_window).alias("last_date"),
            count("*").over(rest_of_run_window).alias("days"),
            F.sum("files").over(rest_of_run_window).alias("files"),
        )
    )
    return (
        loans.filter("NOT is_open AND sent_at <= last_day")
        .withColumn("first_date", date_add(col("loan_end").cast("date"), 1))
        .join(runs, [*DEVICE_KEY, "first_date"])
        .select(*LOAN_KEY, "loan_end", "first_date", "last_date", "days", "files")
    )


def imei_typo_matches(
    loans: DataFrame, device_days: DataFrame, today: date
) -> DataFrame:
    """For loans whose IMEI has no files, suggest similar IMEIs that delivered during the loan."""
    days = materialize(device_days.select(*DEVICE_DAY_KEY, "files"))
    known_devices = days.select(*DEVICE_KEY).distinct()
    candidates = (
        loans.filter("imei IS NOT NULL AND sent_at <= last_day")
        .transform(join_with_hash_key, known_devices, DEVICE_KEY, "left_anti")
        .withColumnRenamed("imei", "typed")
        .withColumn("imei", explode(imei_correction_candidates(col("typed"))))
        .transform(join_with_hash_key, known_devices, DEVICE_KEY, "left_semi")
    )
    unattributed = find_unattributed_days(days, loans, today).withColumnRenamed(
        "files", "unclaimed"
    )
    return (
        join_covering_loans(days, candidates, today)
        .join(unattributed, list(DEVICE_DAY_KEY), "left")
        .withColumnsRenamed({"imei": "suggested_imei", "typed": "imei"})
        .groupBy(*ROLE_KEY, "imei", "suggested_imei")
        .agg(
            expr("sum(files) AS files"),
            expr("count(*) AS days"),
            expr("coalesce(sum(unclaimed), 0) AS unclaimed_files"),
        )
    )


def get_holding_periods(loans: DataFrame, today: date) -> DataFrame:
    """Return the period to date in which each kit held each valid-IMEI device, in any role."""
    return (
        clip_to_today(loans.filter(is_imei(col("imei"))), today)
        .filter("sent_at <= last_day")
        .groupBy(*DEVICE_KEY, *KIT_KEY)
        .agg(expr("min(sent_at) AS sent_at"), expr("max(last_day) AS last_day"))
    )


def overlapping_loans(loans: DataFrame, today: date) -> DataFrame:
    """Return the pairs of kits that were assigned the same device on the same days.

    Two periods overlap if and only if the later one starts during the earlier. Joining each start
    date to the periods that contain it finds those pairs without generating non-overlapping ones.
    """
    periods = get_holding_periods(loans, today).selectExpr(
        *DEVICE_KEY, "struct(batch_name, participant_id) AS kit", "sent_at", "last_day"
    )
    period_starts = periods.toDF(*DEVICE_KEY, "later_kit", "first_date", "later_end")
    return (
        join_covering_loans(period_starts, periods, today, day="first_date")
        .filter("sent_at < first_date OR kit < later_kit")
        .selectExpr(
            *DEVICE_KEY,
            "least(kit, later_kit).batch_name AS batch_a",
            "least(kit, later_kit).participant_id AS participant_a",
            "greatest(kit, later_kit).batch_name AS batch_b",
            "greatest(kit, later_kit).participant_id AS participant_b",
            "first_date",
            "least(last_day, later_end) AS last_date",
            "datediff(least(last_day, later_end), first_date) + 1 AS shared_days",
        )
    )


def blocked_bookings(loans: DataFrame, today: date) -> DataFrame:
    """Find future loans whose device hasn't been returned from its latest loan.

    Older loans that were never closed are ignored, because the device has been lent out since.
    """
    unreturned_devices = (
        loans.filter((col("sent_at") <= today) & is_imei(col("imei")))
        .groupBy(*DEVICE_KEY)
        .agg(
            expr("max(struct(sent_at, is_open, batch_name, participant_id)) AS latest")
        )
        .filter("latest.is_open")
    )
    return (
        loans.filter(col("sent_at") > today)
        .transform(join_with_hash_key, unreturned_devices, DEVICE_KEY)
        .selectExpr(
            *LOAN_KEY,
            "sent_at",
            "latest.batch_name AS holder_batch",
            "latest.participant_id AS holder_id",
            "latest.sent_at AS out_since",
        )
    )
