"""Packed sample operator tests, checked against a plain Python reference on synthetic series."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime
from itertools import pairwise
from zoneinfo import ZoneInfo

import pytest

from kitwatch.operators import sample_audits, samples, sketches
from kitwatch.operators.sessions import wear_sessions
from kitwatch.plans.panel import PANEL_SETTINGS
from kitwatch.schemas import LONG, TEXT, build_schema
from tests.support import (
    ZONE,
    create_df,
    january,
    midnight_epoch,
    max_intermediate_rows,
    rows,
    summary,
)


def _generate_series() -> list[tuple[str, date, dict]]:
    """Generate series with one heavily skewed (token, day) key and some offsets outside the day."""
    rng = random.Random(3)
    days = [date(2025, 3, 30), date(2025, 10, 26), january(23), january(24)]
    token_days = [("tFlood", days[1])] * 96
    token_days += [
        (rng.choice(["tA", "tB", "tFlood"]), rng.choice(days)) for _ in range(30)
    ]
    series = [("tLone", january(1), {"5": 60})]
    for token, day in token_days:
        offset_range = rng.choice([range(0, 80_000, 450), range(-4500, 200_000, 900)])
        offsets = rng.sample(offset_range, rng.randrange(25))
        series.append(
            (
                token,
                day,
                {str(offset): rng.choice([60, 61, None]) for offset in offsets},
            )
        )
    return series


SERIES = _generate_series()
SUMMARIES = [summary(*series) for series in SERIES]


def _expected_instants() -> dict[str, list[int]]:
    by_token = defaultdict(set)
    for token, day, readings in SERIES:
        by_token[token] |= {
            midnight_epoch(day) + int(offset)
            for offset, rate in readings.items()
            if rate
        }
    return {token: sorted(epochs) for token, epochs in by_token.items()}


@pytest.mark.parametrize("zone", [ZONE, "Asia/Kathmandu"])
def test_day_profiles_count_distinct_timestamps_per_hour(make_study, zone):
    expected = Counter()
    for token, epochs in _expected_instants().items():
        local_times = (
            datetime.fromtimestamp(epoch, ZoneInfo(zone)) for epoch in epochs
        )
        expected.update((token, ts.date(), ts.hour) for ts in local_times)

    profiles_df = make_study(
        replace(PANEL_SETTINGS, zone=zone), snapshot_rows=SUMMARIES
    ).day_profiles
    actual = {
        (t, day, h): n
        for t, day, counts in rows(profiles_df)
        for h, n in enumerate(counts)
    }
    assert Counter(actual) == expected
    assert len(actual) == 24 * len({key[:2] for key in expected})


@pytest.mark.parametrize(
    ("zone", "day"),
    [(ZONE, date(2025, 10, 26)), ("Australia/Lord_Howe", date(2025, 4, 5))],
)
def test_bitmaps_count_distinct_seconds_across_dst_fall_back(make_study, zone, day):
    rng = random.Random(5)
    offset_range = range(-5_000, 95_000)
    versions = [rng.sample(offset_range, size) for size in (40_000, 9_000, 1)]
    duplicates = {"007": 60, "7": 61}
    records = [
        summary("tA", day, dict.fromkeys(map(str, offsets), 60) | duplicates)
        for offsets in versions
    ]
    epochs = {
        midnight_epoch(day) + offset
        for offsets in [*versions, [7]]
        for offset in offsets
    }
    local_times = (datetime.fromtimestamp(epoch, ZoneInfo(zone)) for epoch in epochs)

    study = make_study(replace(PANEL_SETTINGS, zone=zone), snapshot_rows=records)
    actual = {
        (d, h): n
        for _, d, counts in rows(study.day_profiles)
        for h, n in enumerate(counts)
    }
    assert Counter(actual) == Counter((ts.date(), ts.hour) for ts in local_times)


def test_samples_keep_max_reading_per_timestamp_with_extreme_values_and_offsets(spark):
    limit = 999_999_999
    edge_cases = {
        "0": -limit,
        "-1": limit,
        f"{limit}": 0,
        f"-{limit}": -1,
        "007": 60,
        "7": 61,
        "8": None,
    }
    series = [
        *((token, midnight_epoch(day), rates) for token, day, rates in SERIES),
        ("tEdge", 0, edge_cases),
        ("tEdge", -86_400, {"86400": -limit, "86399": -limit, "86407": 61, "-1": 3}),
        ("tNone", 0, {"0": None}),
    ]
    rates_by_key = defaultdict(set)
    for token, start, rates in series:
        for offset, rate in rates.items():
            if rate is not None:
                rates_by_key[token, start + int(offset)].add(rate)

    out_of_range = [
        ("tFar", start, edge_cases) for start in (2**63 - 1, -(2**63), 10**15)
    ]
    records = [
        (token, start, str(rates)) for token, start, rates in series + out_of_range
    ]
    summaries_df = create_df(
        spark, build_schema(token=TEXT, start_epoch=LONG, samples=TEXT), records
    )
    assert rows(
        samples.heart_rate_samples(summaries_df, ZONE).drop("local_time")
    ) == sorted(
        (token, epoch, max(rates), len(rates) > 1)
        for (token, epoch), rates in rates_by_key.items()
    )


def test_quality_assessment_does_not_materialise_a_row_per_sample(make_study):
    versions = [
        dict.fromkeys(map(str, range(0, 86_400, step)), step) for step in (30, 60)
    ]
    study = make_study(
        snapshot_rows=[summary("tA", january(5), readings) for readings in versions]
    )
    quality_df = sample_audits.heart_rate_quality(
        samples.heart_rate_samples(study.summaries, ZONE)
    )
    assert max_intermediate_rows(quality_df) <= 4
    assert rows(quality_df) == [("tA", january(5), 2880, 0, 1440, 30, 60, False, True)]


@pytest.mark.parametrize("gap", [1800, 100_000])
def test_sessions_split_only_when_gap_threshold_is_exceeded(make_study, gap):
    expected = []
    for token, epochs in _expected_instants().items():
        expected.append([token, epochs[0], epochs[0], 1, None])
        for prev_epoch, epoch in pairwise(epochs):
            if epoch - prev_epoch > gap:
                expected.append([token, epoch, epoch, 0, epoch - prev_epoch])
            expected[-1][2:4] = epoch, expected[-1][3] + 1

    sessions_df = wear_sessions(make_study(snapshot_rows=SUMMARIES).sample_days, gap)
    assert rows(sessions_df) == sorted(map(tuple, expected))


def test_interval_quantiles_cover_all_consecutive_samples(make_study):
    expected = []
    for token, epochs in sorted(_expected_instants().items()):
        if intervals := sorted(later - earlier for earlier, later in pairwise(epochs)):
            quantiles = (
                intervals[math.ceil(q * len(intervals)) - 1] for q in (0.5, 0.95)
            )
            expected.append((token, len(intervals), *quantiles))

    sample_days_df = make_study(snapshot_rows=SUMMARIES).sample_days
    assert rows(sketches.estimate_sample_interval_quantiles(sample_days_df)) == expected
