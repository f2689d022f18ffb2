"""Daily and hourly wearable data coverage per participant.

*Holders* are the rows returned by ``join_participant_tokens``. Summaries and samples are aggregated
per token before the join to holders, so even a heavily skewed token contributes one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    posexplode,
    transform,
    when,
)

from kitwatch.functions.sample_maps import entry_offsets, parse_sample_map
from kitwatch.functions.times import (
    HOUR,
    midnight_epoch,
    constant_utc_offset,
    wall_hour,
)
from kitwatch.operators import samples
from kitwatch.operators.frames import join_with_hash_key
from kitwatch.operators.roster import nullify_empty_strings
from kitwatch.runtime import materialize
from kitwatch.schemas import WEARABLE_OVERVIEW

HOURS = range(24)


def summarise_tokens(summaries: DataFrame) -> DataFrame:
    """Return the summary count, distinct date count and date range for each token."""
    return summaries.groupBy("token").agg(
        expr("count(*) AS summaries"),
        expr("count(DISTINCT calendar_date) AS days_reported"),
        expr("min(calendar_date) AS min_date"),
        expr("max(calendar_date) AS max_date"),
    )


def wearable_overview(holders: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return days reported per holder, with the date range across all the participant's tokens."""
    holder_stats = materialize(
        join_with_hash_key(holders, summarise_tokens(summaries), ["token"], "left")
    )
    date_ranges = holder_stats.groupBy("participant_id").agg(
        expr("min(min_date) AS min_date"), expr("max(max_date) AS max_date")
    )
    return (
        join_with_hash_key(
            holder_stats.drop("min_date", "max_date"), date_ranges, ["participant_id"]
        )
        .fillna(0, ["days_reported"])
        .select(WEARABLE_OVERVIEW.names)
    )


def _explode_hours(holder_profiles: DataFrame) -> DataFrame:
    hourly_counts = posexplode("counts").alias("hour", "measurements")
    return holder_profiles.select("participant_id", "token", "date", hourly_counts)


def holder_hours(holders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return 24 hourly rows for each holder and date with samples, including empty hours."""
    return _explode_hours(holders.join(profiles, "token"))


def hourly_coverage(holders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``holder_hours`` rows plus a placeholder for each participant without samples."""
    holder_profiles = materialize(holders.join(profiles, "token", "left"))
    placeholders = (
        holder_profiles.groupBy("participant_id")
        .agg(count("date").alias("days"))
        .filter("days = 0")
        .select("participant_id")
    )
    return _explode_hours(holder_profiles).unionByName(
        placeholders, allowMissingColumns=True
    )


def with_hour_totals(overview: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add each holder's counts of ``hourly_coverage`` rows, hours with samples, and samples."""
    holder_keys = ["participant_id", "token"]
    totals = hourly.groupBy(holder_keys).agg(
        expr("count(date) AS hour_rows"),
        expr("count_if(measurements > 0) AS sampled_hours"),
        expr("sum(measurements) AS measurements"),
    )
    return overview.join(totals, holder_keys, "left").fillna(0)


def hourly_counts_per_summary(
    holders: DataFrame, summaries: DataFrame, zone: str
) -> DataFrame:
    """Count readings per hour within each summary; a resend with a different count adds a row.

    Counts are computed within each summary row, so only distinct hourly results are shuffled.
    """
    start_epoch = col("start_epoch")
    zone_offset = col("ahead")
    first, last = (
        start_epoch + array_fn("offsets") for array_fn in (array_min, array_max)
    )
    # Time zone lookups are slow inside a lambda and only needed around DST transitions.
    local_hours = when(
        zone_offset.isNull(),
        transform("offsets", lambda offset: wall_hour(start_epoch + offset, zone)),
    ).otherwise(
        transform(
            "offsets",
            lambda offset: floor((start_epoch + offset + zone_offset) / HOUR).cast(
                "int"
            ),
        )
    )
    reading_hours_sql = "zip_with(hours, map_values(parsed), (hour, reading) -> nvl2(reading, hour, NULL))"
    return (
        samples.filter_valid_summaries(summaries)
        .withColumn("parsed", parse_sample_map(col("samples")))
        .withColumn("offsets", entry_offsets(col("parsed")))
        .withColumn("ahead", constant_utc_offset(first, last, zone))
        .withColumn("hours", local_hours)
        .withColumn("read_hours", expr(reading_hours_sql))
        .withColumn("at", explode(array_distinct("hours")))
        .selectExpr(
            "token",
            "at",
            "size(read_hours) - size(array_remove(read_hours, at)) AS read",
        )
        .distinct()
        .join(holders, "token")
        .selectExpr(
            "participant_id",
            "token",
            "date_from_unix_date(CAST(floor(at / 24) AS int)) AS date",
            "pmod(at, 24) AS hour",
            "CAST(read AS bigint) AS measurements",
        )
    )


def daily_sample_totals(hourly: DataFrame) -> DataFrame:
    """Aggregate ``hourly_coverage`` by day; a participant without samples keeps a null-date row."""
    hour_bitmask_sql = "bit_or(if(measurements > 0, shiftleft(1, hour), 0))"
    return (
        hourly.groupBy("participant_id", "date")
        .agg(
            expr("coalesce(sum(measurements), 0) AS measurements"),
            expr(f"bit_count({hour_bitmask_sql}) AS hours_with_data"),
        )
        .withColumn("present", expr("CAST(measurements >= 1 AS int)"))
    )


def count_participant_day_samples(holders: DataFrame, days: DataFrame) -> DataFrame:
    """Count samples per participant and date directly from ``sample_days``, omitting empty dates."""
    return (
        days.selectExpr("token", "date", "size(instants) AS samples")
        .join(holders, "token")
        .groupBy("participant_id", "date")
        .agg(F.sum("samples").alias("measurements"))
    )


def hour_of_day_profile(holder_hours: DataFrame) -> DataFrame:
    """Compute the share of ``holder_hours`` rows with samples per weekday (Monday = 1) and hour."""
    return (
        holder_hours.withColumn("covered", expr("measurements >= 1"))
        .groupBy(expr("weekday(date) + 1 AS weekday"), "hour")
        .agg(
            expr("count(*) AS slots"),
            expr("count_if(covered) AS covered_slots"),
            expr("count_if(covered) / count(*) AS covered_share"),
            expr("count(DISTINCT if(covered, participant_id, NULL)) AS participants"),
            expr("median(if(covered, measurements, NULL)) AS median_measurements"),
        )
    )


def compute_day_coverage(holders: DataFrame, days: DataFrame, zone: str) -> DataFrame:
    """Compute the share of elapsed hours with samples and the longest gap for each local day.

    ``sample_days`` rows are merged across a participant's tokens. Most participants have a single
    token, whose metrics are computed once regardless of how many participants share it.
    """
    token_holders = holders.filter("token IS NOT NULL")
    token_counts = token_holders.groupBy("participant_id").count()
    token_holders = materialize(
        join_with_hash_key(token_holders, token_counts, ["participant_id"])
    )
    multi_token_days = days.join(token_holders.filter("count > 1"), "token")
    merged_days = samples.merge_series(multi_token_days, ["participant_id", "date"])
    single_token_metrics = _compute_coverage_metrics(days, "token", zone).join(
        token_holders.filter("count = 1"), "token"
    )
    return _compute_coverage_metrics(merged_days, "participant_id", zone).unionByName(
        single_token_metrics.drop("token", "count")
    )


def _compute_coverage_metrics(days: DataFrame, key_col: str, zone: str) -> DataFrame:
    """Compute coverage in hours since local midnight, so DST transition days have 23 or 25 hours."""
    hour_numbers_sql = (
        f"transform(instants, instant -> (instant - day_start) div {HOUR})"
    )
    return (
        days.withColumn("day_start", midnight_epoch(col("date"), zone))
        .withColumn("day_end", midnight_epoch(date_add("date", 1), zone))
        .withColumn("marks", expr("concat(array(day_start), instants, array(day_end))"))
        .selectExpr(
            key_col,
            "date",
            f"CAST(ceil((day_end - day_start) / {HOUR}) AS int) AS day_hours",
            f"size(array_distinct({hour_numbers_sql})) AS covered_hours",
            "covered_hours / day_hours AS coverage",
            f"array_max({samples.adjacent_diffs_sql('marks')}) AS longest_gap",
        )
    )


def reconcile_summaries_with_samples(
    holders: DataFrame, summaries: DataFrame, days: DataFrame
) -> DataFrame:
    """Find dates on which a holder's token has a summary but no samples, or vice versa."""
    summary_counts = summaries.selectExpr(
        "token", "calendar_date AS date", "1 AS summaries", "0 AS samples"
    ).dropna()
    sample_counts = days.selectExpr(
        "token", "date", "0 AS summaries", "size(instants) AS samples"
    )
    return (
        summary_counts.unionByName(sample_counts)
        .groupBy("token", "date")
        .agg(expr("sum(summaries) AS summaries"), expr("sum(samples) AS samples"))
        .filter("summaries = 0 OR samples = 0")
        .join(holders, "token")
        .withColumn("kind", expr("if(samples = 0, 'reported_only', 'sampled_only')"))
        .select("participant_id", "token", "date", "kind", "summaries", "samples")
    )


def unknown_tokens(
    summaries: DataFrame, holders: DataFrame, accounts: DataFrame, links: DataFrame
) -> DataFrame:
    """Find tokens that have summaries but no matching participant, with the lookup step that failed."""
    linked_ids = (
        nullify_empty_strings(links)
        .dropna()
        .selectExpr("link_id", "true AS linked")
        .distinct()
    )
    link_counts = (
        join_with_hash_key(
            nullify_empty_strings(accounts), linked_ids, ["link_id"], "left"
        )
        .groupBy("token")
        .agg(expr("count(linked) AS links"))
    )
    reason_sql = """
        CASE WHEN token IS NULL THEN 'no_token'
             WHEN links IS NULL THEN 'no_account'
             WHEN links = 0 THEN 'no_link'
             ELSE 'not_enrolled' END AS reason"""
    return (
        summarise_tokens(summaries)
        .join(holders.select("token").distinct(), "token", "left_anti")
        .join(link_counts, "token", "left")
        .selectExpr(
            "token", reason_sql, "summaries", "days_reported", "min_date", "max_date"
        )
    )
