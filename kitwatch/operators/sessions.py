"""Sessionize each token's samples by inactivity gap, across days and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, inline, lag, lit, try_add

SESSION_GAP_SECONDS = 1800


def wear_sessions(days: DataFrame, max_gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Build wear sessions from ``sample_days``, each with the gap since the previous session."""
    previous_end = lag("last_epoch").over(
        Window.partitionBy("token").orderBy("first_epoch")
    )
    sessions = merge_spans(split_days_into_spans(days, max_gap), max_gap)
    return sessions.withColumn("gap_before", col("first_epoch") - previous_end)


def split_days_into_spans(
    days: DataFrame, max_gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Split each ``sample_days`` row into spans at gaps longer than ``max_gap`` seconds."""
    within_gap_sql = f"get(instants, i) - get(instants, i - 1) <= {max_gap}"
    boundaries_sql = (
        f"filter(sequence(0, size(instants)), i -> ({within_gap_sql}) IS NOT TRUE)"
    )
    spans_sql = """
        transform(slice(cuts, 2, size(cuts)), (cut, n) -> struct(
            instants[cuts[n]] AS first_epoch,
            instants[cut - 1] AS last_epoch,
            CAST(cut - cuts[n] AS bigint) AS samples))"""
    return days.withColumn("cuts", expr(boundaries_sql)).select(
        "token", inline(expr(spans_sql))
    )


def merge_spans(spans: DataFrame, max_gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge a token's spans that overlap or are at most ``max_gap`` seconds apart.

    The window runs over spans rather than samples: at most 48 per token and day at the default gap.
    """
    token_window = Window.partitionBy("token").orderBy("first_epoch", "last_epoch")
    max_previous_end = F.max("last_epoch").over(
        token_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "breaks", col("first_epoch") > try_add(max_previous_end, lit(max_gap))
        )
        .withColumn("session", count_if("breaks").over(token_window))
        .groupBy("token", "session")
        .agg(
            expr("min(first_epoch) AS first_epoch"),
            expr("max(last_epoch) AS last_epoch"),
            expr("sum(samples) AS samples"),
        )
        .drop("session")
    )
