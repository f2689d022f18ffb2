"""Deduplicate samples using bitmaps with one bit per second of local time.

Wearables sample at 15-second intervals (*ticks*), so the seconds of an hour are bucketed by
``phase``, their offset within the tick. The 60 ticks of a quarter hour then fit in one integer. A
device with a constant phase needs four integers per hour, and an hour has at most 15 such bitmaps
regardless of how many copies or versions are resent. The key includes the UTC offset (``ahead``),
so the hour that repeats at the end of daylight saving time gets separate bitmaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

from kitwatch.functions.times import DAY, HOUR
from kitwatch.operators.samples import explode_sample_instants
from kitwatch.schemas import DATE, INT, LONG, TEXT, build_schema

_TICK_SECONDS = 15
_QUARTER_HOUR_SECONDS = HOUR // 4
_QUARTER_COLUMNS = tuple(f"quarter_{quarter}" for quarter in range(4))
_KEY_FIELDS = {"token": TEXT, "date": DATE, "hour": INT, "phase": INT, "ahead": INT}

BITMAP_SCHEMA = build_schema(**_KEY_FIELDS, **dict.fromkeys(_QUARTER_COLUMNS, LONG))


def build_sample_bitmaps(summaries: DataFrame, zone: str) -> DataFrame:
    """Build a bitmap of sampled ticks for each token, local hour and phase with samples.

    The explode and partial hash aggregation run in one codegen stage, before the shuffle.
    """
    tick_mask_sql = (
        f"shiftleft(1L, int(second % {_QUARTER_HOUR_SECONDS} div {_TICK_SECONDS}))"
    )
    return merge_bitmaps(
        explode_sample_instants(summaries, zone)
        .withColumn("second", expr(f"int(pmod(instant + ahead, {DAY}))"))
        .selectExpr(
            "token",
            f"date_from_unix_date(int((instant + ahead - second) div {DAY})) AS date",
            f"int(second div {HOUR}) AS hour",
            f"second % {_TICK_SECONDS} AS phase",
            "int(ahead) AS ahead",
            *(
                f"if(second % {HOUR} div {_QUARTER_HOUR_SECONDS} = {quarter}, {tick_mask_sql}, 0L) AS {name}"
                for quarter, name in enumerate(_QUARTER_COLUMNS)
            ),
        )
    )


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge bitmaps with the same key using bitwise OR, which is idempotent and order-independent."""
    return bitmaps.groupBy(*_KEY_FIELDS).agg(
        *(bit_or(name).alias(name) for name in _QUARTER_COLUMNS)
    )


def day_profiles(bitmaps: DataFrame) -> DataFrame:
    """Return ``counts`` per token and date: an array of 24 sample counts, one per local hour."""
    sample_count_sql = " + ".join(f"bit_count({name})" for name in _QUARTER_COLUMNS)
    hourly_totals_sql = ", ".join(
        f"sum(if(hour = {hour}, samples, 0))" for hour in range(24)
    )
    return (
        bitmaps.withColumn("samples", expr(sample_count_sql))
        .groupBy("token", "date")
        .agg(expr(f"array({hourly_totals_sql}) AS counts"))
    )
