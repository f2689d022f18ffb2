"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import pytest

from kitwatch.operators import sketches
from kitwatch.plans import files, sql
from tests.support import open_duckdb, rows

parametrize_studies = pytest.mark.parametrize("study", ["panel", "awkward"])


def fetch_dated_files(folder: str) -> list[tuple]:
    inventory = open_duckdb(folder).sql(sql.build_statement("device_inventory"))
    return inventory.filter("file_date IS NOT NULL").fetchall()


@parametrize_studies
def test_approx_active_devices_within_error_bounds(spark, folders, study):
    device_days = {row[1:4] for row in fetch_dated_files(folders[study])}
    actual = rows(files.approx_active_devices(spark, folders[study]))

    assert [row[:2] for row in actual] == sorted(
        {(family, day) for family, _, day in device_days}
    )
    for family, window_end, *estimates in actual:
        for estimate, window_days in zip(estimates, (1, 7, 10**6), strict=True):
            exact = len(
                {
                    i
                    for f, i, d in device_days
                    if f == family and 0 <= (window_end - d).days < window_days
                }
            )
            assert abs(estimate - exact) <= max(3, 0.05 * exact)


@parametrize_studies
def test_approx_upload_delay_within_error_bounds(spark, folders, study):
    delays = defaultdict(list)
    for _, family, _, day, stored_at in fetch_dated_files(folders[study]):
        seconds = (stored_at - datetime.combine(day, time())) // timedelta(seconds=1)
        delays[family, stored_at.date().replace(day=1)].append(seconds)
    actual = rows(files.approx_upload_delay(spark, folders[study]))

    assert [row[:3] for row in actual] == sorted(
        (*key, len(values)) for key, values in delays.items()
    )
    for family, month, count, *quantiles in actual:
        for estimate, q in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert estimate in delays[family, month]
            assert (
                sum(d < estimate for d in delays[family, month]) <= (q + 0.005) * count
            )
            assert (
                sum(d <= estimate for d in delays[family, month]) >= (q - 0.005) * count
            )


@parametrize_studies
def test_approx_heavy_uploaders_within_error_bounds(spark, folders, study):
    listed_paths = open_duckdb(folders[study]).sql(sql.build_statement("listed_paths"))
    uploads = listed_paths.select(
        "date_trunc('month', stored_at)::DATE, family, imei"
    ).fetchall()
    device_counts = Counter(upload for upload in uploads if all(upload))
    monthly_totals = Counter(month for month, *_ in device_counts.elements())
    actual = {
        row[:3]: row[3:]
        for row in rows(files.approx_heavy_uploaders(spark, folders[study]))
    }

    assert {
        key for key, n in device_counts.items() if n >= 0.01 * monthly_totals[key[0]]
    } <= actual.keys()
    for key, (estimate, total) in actual.items():
        assert total == monthly_totals[key[0]]
        assert device_counts[key] >= 0.005 * total
        assert abs(estimate - device_counts[key]) <= 0.005 * total


def test_sketches_stay_accurate_when_cardinality_far_exceeds_capacity(spark):
    uploads_df = spark.range(200_000, numPartitions=4).selectExpr(
        "'air' AS family",
        "if(id % 100 = 0, 'heavy', if(id % 250 = 1, 'light', string(id))) AS imei",
        "DATE '2026-01-23' AS file_date",
        "TIMESTAMP_NTZ '2026-01-23 12:00:00' AS stored_at",
    )
    [heavy_hitter] = sketches.find_heavy_uploaders(uploads_df).collect()
    assert (heavy_hitter.imei, heavy_hitter.estimated_rows) == (
        "heavy",
        pytest.approx(2000, abs=100),
    )
    [daily_row] = sketches.estimate_active_devices(
        sketches.build_daily_device_sketches(uploads_df)
    ).collect()
    assert daily_row.devices_to_date == pytest.approx(197_202, rel=0.05)
