"""Data quality checks for delivered samples: resend consistency and heart-rate plausibility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, inline

from kitwatch.functions.sample_maps import parse_sample_map
from kitwatch.operators.frames import join_with_hash_key
from kitwatch.operators.samples import with_map_status
from kitwatch.runtime import materialize

# Physiologically plausible heart rates, in beats per minute.
PLAUSIBLE_HEART_RATE_RANGE = (25, 230)


def resent_summaries(summaries: DataFrame) -> DataFrame:
    """Classify wearable days that were sent more than once by how their copies differ.

    Deduplicating to the most complete copy is lossless for ``contained`` days but drops instants
    for ``scattered`` days. ``conflicting`` days have different readings for the same instant.
    """
    day_keys = ["token", "calendar_date"]
    pairs_sql = """
        sort_array(transform(
            filter(map_entries(parsed), e -> e.value IS NOT NULL),
            e -> struct(start_epoch + CAST(e.key AS int) AS instant, e.value AS reading)))"""
    # Most days are sent only once and can be filtered out without reading their samples.
    resent_days = summaries.groupBy(day_keys).count().filter("count > 1")
    deduplicated = summaries.groupBy(*day_keys, "start_epoch", "samples").agg(
        expr("count(*) AS equal")
    )
    versions = materialize(
        with_map_status(
            join_with_hash_key(deduplicated, resent_days, day_keys, "left_semi")
        )
        .filter("map_status IN ('ok', 'empty') AND start_epoch IS NOT NULL")
        .withColumn("parsed", parse_sample_map(col("samples")))
        .withColumn("pairs", expr(pairs_sql))
        .withColumn(
            "content",
            expr("filter(pairs, (pair, i) -> NOT pair <=> get(pairs, i - 1))"),
        )
        .groupBy(*day_keys, "content")
        .agg(expr("sum(equal) AS count"))
    )
    copy_stats = versions.groupBy(day_keys).agg(
        expr("sum(count) AS copies"),
        expr("count(*) AS versions"),
        expr("CAST(max(size(array_distinct(content.instant))) AS bigint) AS fullest"),
    )
    instant_stats = (
        versions.select(*day_keys, inline("content"))
        .groupBy(*day_keys, "instant")
        .agg(expr("min(reading) < max(reading) AS conflicting"))
        .groupBy(day_keys)
        .agg(expr("count(*) AS instants"), expr("bool_or(conflicting) AS conflicting"))
    )
    kind_sql = """
        CASE WHEN versions = 1 THEN 'identical'
             WHEN conflicting THEN 'conflicting'
             WHEN fullest = instants THEN 'contained'
             ELSE 'scattered' END AS kind"""
    return (
        copy_stats.filter("copies > 1")
        .join(instant_stats, day_keys, "left")
        .fillna(0, ["instants"])
        .selectExpr(*day_keys, "copies", "versions", "instants", "fullest", kind_sql)
    )


def heart_rate_quality(samples: DataFrame, min_stuck_samples: int = 20) -> DataFrame:
    """Compute quality flags per token and local date from ``heart_rate_samples`` output.

    The report counts any reading as data, regardless of quality. A day ``is_stuck`` if it has at
    least ``min_stuck_samples`` samples, all with the same value. It ``is_usable`` unless it is
    stuck or at least half of its samples are implausible.
    """
    is_implausible = ~col("heart_rate").between(*PLAUSIBLE_HEART_RATE_RANGE)
    return (
        samples.groupBy("token", col("local_time").cast("date").alias("date"))
        .agg(
            expr("count(*) AS samples"),
            count_if(is_implausible).alias("implausible"),
            expr("count_if(conflicting) AS conflicting"),
            expr("min(heart_rate) AS min_rate"),
            expr("max(heart_rate) AS max_rate"),
        )
        .withColumn(
            "is_stuck", expr(f"samples >= {min_stuck_samples} AND min_rate = max_rate")
        )
        .withColumn("is_usable", expr("NOT is_stuck AND 2 * implausible < samples"))
    )
