"""Tests for daily aggregates of wearable measures on synthetic records."""

from __future__ import annotations

from kitwatch.operators.measures import daily_measures
from kitwatch.schemas import DATE, LONG, TEXT, build_schema
from tests.support import (
    ZONE,
    create_df,
    january,
    midnight_epoch,
    max_intermediate_rows,
    rows,
)

DAY = january(5)
RECORDS = build_schema(
    measure=TEXT,
    samples=TEXT,
    value=LONG,
    token=TEXT,
    calendar_date=DATE,
    start_epoch=LONG,
)


def test_deduplicates_resends_per_measure_without_exploding_readings(spark):
    def make_sample_map(value: int) -> str:
        return str(dict.fromkeys(map(str, range(0, 86_400, 60)), value))

    payloads = [
        ("heart_rate", make_sample_map(60), None),
        ("heart_rate", make_sample_map(70), None),
        ("stress", make_sample_map(-1), None),
        ("steps", None, 5),
        ("steps", None, 2**40),
    ]
    records = create_df(
        spark,
        RECORDS,
        [(*payload, "tA", DAY, midnight_epoch(DAY)) for payload in payloads],
    )
    holders = create_df(
        spark, build_schema(participant_id=TEXT, token=TEXT), [("1", "tA")]
    )

    daily_df = daily_measures(holders, records, ZONE)
    assert max_intermediate_rows(daily_df) <= 6
    assert rows(
        daily_df, "measure", "date", "readings", "min_value", "max_value", "mean_value"
    ) == [
        ("heart_rate", DAY, 1440, 70, 70, 70),
        ("steps", DAY, 1, 2**40, 2**40, 2**40),
        ("stress", DAY, 1440, -1, -1, -1),
    ]
