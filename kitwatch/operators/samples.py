"""Parse, validate and deduplicate heart-rate series per token, independently of participants.

The input is *summaries*: rows with ``token``, ``calendar_date``, ``start_epoch`` and the raw
``samples`` string, from a text snapshot or from consolidated exports. Samples are kept in arrays
where possible, because exploding them would shuffle about a hundred times as many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_if,
    exists,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    lit,
    map_entries,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    transform,
    try_add,
    try_element_at,
    unix_date,
    when,
    xxhash64,
)

from kitwatch.functions import sample_maps
from kitwatch.functions.sample_maps import MAX_OFFSET, map_status, parse_sample_map
from kitwatch.functions.times import (
    DAY,
    is_in_date_range,
    local_date,
    local_time,
    constant_utc_offset,
    utc_offset,
)
from kitwatch.operators.frames import with_columns_evaluated_once
from kitwatch.schemas import REJECTED_SUMMARIES

# Rejection reasons for individual samples: the instant is outside the supported date range, or it
# overflows 64 bits. The remaining samples in the summary are still used.
BEYOND_CALENDAR = "beyond_calendar"
OVERFLOW = "overflow"
REJECTION_REASONS = ("bad_map", "no_start", "no_token", BEYOND_CALENDAR)

# A day's versions are merged in two stages to limit skew: per salt bucket, then across buckets.
_SALT_BUCKETS = 256

# A packed reading is one integer. From high to low bits it holds the second, the value (biased to
# be positive) and a conflict flag, set if the same second also had a smaller value. Packed readings
# sort by those fields in that order.
_SECOND_SHIFT, _RAISED_BY = 32, 1 << 30


def with_map_status(summaries: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(summaries, map_status=map_status(col("samples")))


def _is_valid_instant(instant: Column, zone: str | None) -> Column:
    """Check that an instant is non-null and, if ``zone`` is given, has a valid local date."""
    return instant.isNotNull() & (is_in_date_range(instant, zone) if zone else True)


def _all_instants_valid(zone: str | None) -> Column:
    """Bounds-check ``start_epoch`` so that only extreme values need per-sample validation."""
    min_instant, max_instant = (
        try_add("start_epoch", lit(offset)) for offset in (-MAX_OFFSET, MAX_OFFSET)
    )
    return _is_valid_instant(min_instant, zone) & _is_valid_instant(max_instant, zone)


def _parse_instants() -> Column:
    return sample_maps.reading_epochs(
        parse_sample_map(col("samples")), col("start_epoch")
    )


def _rejection_reason(raw_instants: Column, zone: str | None) -> Column:
    has_invalid_instant = exists(
        raw_instants, lambda instant: ~_is_valid_instant(instant, zone)
    )
    return (
        when(col("map_status") == "bad", "bad_map")
        .when(col("map_status") != "ok", None)
        .when(col("start_epoch").isNull(), "no_start")
        .when(col("token").isNull(), "no_token")
        .when(
            ~_all_instants_valid(zone) & has_invalid_instant,
            BEYOND_CALENDAR if zone else OVERFLOW,
        )
    )


def _sorted_valid_instants(raw_instants: Column, zone: str | None) -> Column:
    valid_instants = F.filter(
        raw_instants, lambda instant: _is_valid_instant(instant, zone)
    )
    return sort_array(
        when(_all_instants_valid(zone), raw_instants).otherwise(valid_instants)
    ).alias("instants")


def rejected_summaries(
    summaries: DataFrame, zone: str | None, *extra_cols: str
) -> DataFrame:
    """Return summaries that have invalid samples, with the rejection reason and the raw text.

    Pass ``None`` as ``zone`` for jobs that work on instants and do not need local dates.
    """
    reason = _rejection_reason(_parse_instants(), zone).alias("reason")
    return (
        with_map_status(summaries)
        .select("token", "calendar_date", "file_name", reason, "samples", *extra_cols)
        .filter("reason IS NOT NULL")
    )


def validate_summaries(
    summaries: DataFrame, zone: str | None, *extra_cols: str
) -> DataFrame:
    """Validate and parse summaries in one pass, for jobs that need both samples and rejects.

    Rows with a ``reason`` are the :func:`rejected_summaries`, and only they retain the raw text.
    Usable rows have sorted ``instants``. Once materialized, the result can replace the summaries in
    any operator that does not need reading values, which avoids validating and parsing maps again.
    """
    is_usable = expr(
        "map_status = 'ok' AND token IS NOT NULL AND start_epoch IS NOT NULL"
    )
    raw_instants = col("written")
    return (
        with_columns_evaluated_once(
            with_map_status(summaries), written=when(is_usable, _parse_instants())
        )
        .withColumn("reason", _rejection_reason(raw_instants, zone))
        .withColumn("samples", expr("if(reason IS NULL, NULL, samples)"))
        .select(
            *REJECTED_SUMMARIES.names,
            _sorted_valid_instants(raw_instants, zone),
            *extra_cols,
        )
    )


def validation_metrics() -> list[Column]:
    """Return summary, sample and per-reason count aggregates for :func:`validate_summaries` output."""
    return [
        expr("count(*) AS summaries"),
        expr("coalesce(sum(array_size(instants)), 0) AS samples"),
        *(
            count_if(col("reason") == reason).alias(reason)
            for reason in REJECTION_REASONS
        ),
    ]


def filter_valid_summaries(summaries: DataFrame) -> DataFrame:
    non_null = summaries.dropna(subset=["token", "start_epoch"])
    return with_map_status(non_null).filter("map_status = 'ok'").drop("map_status")


def _extract_series(summaries: DataFrame, zone: str | None) -> DataFrame:
    """Return the sorted ``instants`` that have a reading, for each usable summary."""
    if "instants" in summaries.columns:
        return summaries.select("token", "instants").filter("instants IS NOT NULL")
    series = filter_valid_summaries(summaries).withColumn("written", _parse_instants())
    return series.select("token", _sorted_valid_instants(col("written"), zone))


def merge_readings(
    summaries: DataFrame, zone: str, *extra_keys: str, in_order: bool = False
) -> DataFrame:
    """Return the maximum ``reading`` per token, ``extra_keys`` and ``sample_epoch``.

    ``conflicting`` flags samples whose resends disagree, and ``in_order`` sorts the result by the
    key columns. Deduplication and sorting both run while each day's readings are still a single
    array, so no task has to hash or sort one row per sample.
    """
    day_keys = ["token", *extra_keys, "block"]
    salt = pmod(xxhash64("packed"), lit(_SALT_BUCKETS))
    days = _folded(
        _folded(_pack_readings_by_day(summaries, zone, *extra_keys), *day_keys, salt),
        *day_keys,
    )
    if in_order:
        days = days.orderBy(day_keys)
    packed = col("packed")
    biased_value = shiftright(packed.bitwiseAND((1 << _SECOND_SHIFT) - 1), 1)
    # The arrays are never empty, and the filter inferred for a plain explode would repeat the merge.
    return days.select(*day_keys, explode_outer(packed).alias("packed")).select(
        "token",
        (col("block") * DAY + _unpack_second(packed)).alias("sample_epoch"),
        (biased_value - _RAISED_BY).cast("int").alias("reading"),
        (packed.bitwiseAND(1) == 1).alias("conflicting"),
        *extra_keys,
    )


def _unpack_second(packed: Column) -> Column:
    return shiftright(packed, _SECOND_SHIFT)


def _pack_readings_by_day(
    summaries: DataFrame, zone: str, *extra_cols: str
) -> DataFrame:
    """Pack each summary's readings per ``block`` (epoch day), with seconds relative to that day."""
    start_epoch = col("start_epoch")
    packed = col("packed")

    def pack_entry(entry: Column) -> Column:
        second_bits = shiftleft(entry["key"].cast("bigint"), _SECOND_SHIFT)
        return second_bits + shiftleft(entry["value"].cast("bigint") + _RAISED_BY, 1)

    def epoch_day(reading: Column) -> Column:
        return floor((start_epoch + _unpack_second(reading)) / DAY)

    entries = map_entries(parse_sample_map(col("samples")))
    valid = F.filter(
        packed,
        lambda reading: _is_valid_instant(
            try_add(start_epoch, _unpack_second(reading)), zone
        ),
    )
    first, last = (try_element_at(packed, lit(index)) for index in (1, -1))
    series = (
        filter_valid_summaries(summaries)
        .select(
            "token",
            *extra_cols,
            start_epoch,
            array_compact(transform(entries, pack_entry)).alias("packed"),
        )
        .withColumn(
            "packed",
            sort_array(when(_all_instants_valid(zone), packed).otherwise(valid)),
        )
    )
    rebase_offset = shiftleft(start_epoch - col("block") * DAY, _SECOND_SHIFT)
    return (
        _split_by_day(
            series,
            transform(packed, epoch_day),
            epoch_day(first) == epoch_day(last),
            "packed",
        )
        .withColumn("block", epoch_day(first))
        .withColumn(
            "packed", transform(packed, lambda reading: reading + rebase_offset)
        )
    )


def _folded(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Merge ``packed`` arrays by ``keys`` into a sorted array of each second's maximum reading."""
    sorted_union = sort_array(array_distinct(flatten(collect_set("packed"))))

    def keep_max_per_second(reading: Column, index: Column) -> Column:
        has_prev, has_next = (
            _unpack_second(get("packed", index + step)) == _unpack_second(reading)
            for step in (-1, 1)
        )
        return (
            when(has_next, None).when(has_prev, reading.bitwiseOR(1)).otherwise(reading)
        )

    merged = df.groupBy(*keys).agg(sorted_union.alias("packed"))
    return merged.withColumn(
        "packed", array_compact(transform("packed", keep_max_per_second))
    )


def heart_rate_samples(
    summaries: DataFrame, zone: str, in_order: bool = False
) -> DataFrame:
    """Return one row per token and instant, with the maximum reading and a resend conflict flag."""
    return merge_readings(summaries, zone, in_order=in_order).select(
        "token",
        "sample_epoch",
        local_time(col("sample_epoch"), zone).alias("local_time"),
        col("reading").alias("heart_rate"),
        "conflicting",
    )


def _split_by_day(
    series: DataFrame,
    day_numbers: Column,
    is_single_day: Column,
    array_col: str = "instants",
) -> DataFrame:
    """Split ``array_col`` into one row per run of elements with the same value in ``day_numbers``."""
    boundaries_sql = (
        "filter(sequence(0, size(days)), i -> NOT get(days, i) <=> get(days, i - 1))"
    )
    slice_sql = f"slice({array_col}, cuts[n] + 1, cut - cuts[n])"
    segments_sql = f"coalesce(transform(slice(cuts, 2, size(cuts)), (cut, n) -> {slice_sql}), array({array_col}))"
    return (
        series.withColumn("days", when(~is_single_day, day_numbers))
        .withColumn("cuts", when(col("days").isNotNull(), expr(boundaries_sql)))
        .select(
            *series.drop(array_col).columns,
            explode(expr(segments_sql)).alias(array_col),
        )
        .filter(f"size({array_col}) > 0")
    )


def _extract_dated_series(summaries: DataFrame, zone: str) -> DataFrame:
    """Extract each summary's series and split it into one row per local ``date``."""
    first, last = (try_element_at("instants", lit(index)) for index in (1, -1))
    series = _extract_series(summaries, zone).withColumn(
        "ahead", constant_utc_offset(first, last, zone)
    )
    # Time zone lookups are slow inside a lambda and only needed around DST transitions.
    days_from_zone = transform(
        "instants", lambda instant: unix_date(local_date(instant, zone))
    )
    days_from_offset = transform(
        "instants", lambda instant: floor((instant + col("ahead")) / DAY)
    )
    day_numbers = when(col("ahead").isNull(), days_from_zone).otherwise(
        days_from_offset
    )
    daily_series = _split_by_day(
        series, day_numbers, local_date(first, zone) == local_date(last, zone)
    )
    return daily_series.withColumn("date", local_date(first, zone))


def explode_sample_instants(summaries: DataFrame, zone: str) -> DataFrame:
    """Return each sample's ``instant`` and UTC offset (``ahead``), without deduplicating resends."""
    first, last = (try_element_at("instants", lit(index)) for index in (1, -1))
    offset_seconds = coalesce("steady", utc_offset(col("instant"), zone))
    return (
        _extract_series(summaries, zone)
        .withColumn("steady", constant_utc_offset(first, last, zone))
        .select("token", "steady", explode_outer("instants").alias("instant"))
        .filter("instant IS NOT NULL")
        .select("token", "instant", offset_seconds.alias("ahead"))
    )


def get_token_dates(summaries: DataFrame, zone: str) -> DataFrame:
    """Return the distinct local dates on which each token has a sample."""
    return _extract_dated_series(summaries, zone).select("token", "date").distinct()


def sample_days(summaries: DataFrame, zone: str) -> DataFrame:
    """Return one row per token and local ``date``, with its sorted, deduplicated ``instants``."""
    return merge_series(_extract_dated_series(summaries, zone), ["token", "date"])


def build_sample_blocks(summaries: DataFrame) -> DataFrame:
    """Like ``sample_days``, but keyed by ``block`` (days since 1970), with no date range limit."""
    is_single_day = expr(
        f"array_min(instants) div {DAY} = array_max(instants) div {DAY}"
    )
    day_numbers = expr(f"transform(instants, instant -> instant div {DAY})")
    daily_series = _split_by_day(
        _extract_series(summaries, None), day_numbers, is_single_day
    )
    blocks = daily_series.withColumn("block", expr(f"get(instants, 0) div {DAY}"))
    return merge_series(blocks, ["token", "block"])


def merge_series(series: DataFrame, day_keys: Sequence[str]) -> DataFrame:
    """Merge ``instants`` arrays into one sorted, deduplicated array per ``day_keys`` group.

    Identical arrays are deduplicated before the shuffle, and distinct ones are salted by content
    hash. This spreads a heavily resent day across many tasks, and each partial result is bounded
    by the number of seconds in a day.
    """
    distinct_instants = array_distinct(flatten(collect_set("instants")))
    return (
        series.groupBy(*day_keys, pmod(xxhash64("instants"), lit(_SALT_BUCKETS)))
        .agg(distinct_instants.alias("instants"))
        .groupBy(*day_keys)
        .agg(sort_array(distinct_instants).alias("instants"))
    )


def adjacent_diffs_sql(array_col: str) -> str:
    """Return SQL for the differences between adjacent elements of a sorted array."""
    tail_sql = f"slice({array_col}, 2, size({array_col}))"
    return f"transform({tail_sql}, (instant, i) -> instant - {array_col}[i])"
