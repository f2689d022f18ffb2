"""Compare query output with results computed by hand from the table in ``worked_study``."""

from __future__ import annotations

from datetime import date

import pytest

from kitwatch.schemas import EXPORT_TYPES
from tests.support import imei, midnight_epoch, listing_row
from tests.support import january as jan
from tests.worked_study import january_at

KIT_1, KIT_2 = ("early", "001"), ("early", "002")
KIT_3 = ("january", "003")
KIT_4 = ("january", "004")
STATIC_1 = (*KIT_1, "static", imei(1))
DYNAMIC_1 = (*KIT_1, "dynamic", imei(2))
STATIC_2 = (*KIT_2, "static", imei(3))
STATIC_3 = (*KIT_3, "static", imei(1))
STATIC_4 = (*KIT_4, "static", imei(3))
DYNAMIC_4 = (*KIT_4, "dynamic", "9")
GPS_1 = (*KIT_1, "gps", imei(31))
EMPTY_STATS = (0, 0, None, None)

# For large results, only rows with these column values are compared against EXPECTED.
RESULT_FILTERS = {
    "loan_day_status": {"imei": {imei(1)}},
    "loan_day_curve": {"sensor_type": {"static"}, "day_number": {1, 2, 3, 4, 11}},
    "fleet_daily_delivery": {"date": {jan(20), jan(22), jan(27)}},
    "week_matrix": {"participant_id": {"001"}},
    "inventory_upsert": {"imei": {imei(1)}, "file_date": {jan(21), jan(28)}},
    "listing_path_audit": {"arrival_date": {jan(26)}},
    "hour_of_day_profile": {"hour": {0, 1}},
}

EXPECTED = {
    "loan_day_status": [
        (*STATIC_1, jan(20), 1, 0, "missing"),
        (*STATIC_1, jan(21), 2, 1, "present"),
        (*STATIC_1, jan(22), 3, 0, "missing"),
        (*STATIC_1, jan(23), 4, 1, "present"),
        (*STATIC_3, jan(27), 1, 1, "present"),
        (*STATIC_3, jan(28), 2, 1, "present"),
        (*STATIC_3, jan(29), 3, 6, "present"),
        (*STATIC_3, jan(30), 4, 0, "missing"),
    ],
    "wearable_day_status": [
        (*KIT_1, jan(21), True, 3, "present"),
        *((*KIT_1, jan(day), True, 0, "missing") for day in (20, 22, 23)),
        (None, "001", jan(25), False, 1, "present"),
        (*KIT_3, jan(27), True, 20, "present"),
        *((*KIT_3, jan(day), True, 0, "missing") for day in (28, 29, 30)),
    ],
    "morning_call_list": [(*KIT_2, "p002@example.org", "static", 10)],
    "wearable_call_list": [(*KIT_3, "p003@example.org", jan(27), 3)],
    "delivery_gaps": [
        (*STATIC_1, jan(20), jan(20), 1, "leading"),
        (*STATIC_1, jan(22), jan(22), 1, "inner"),
        (*DYNAMIC_1, jan(22), jan(23), 2, "trailing"),
        (*GPS_1, jan(22), jan(23), 2, "trailing"),
        (*STATIC_2, jan(21), jan(30), 10, "trailing"),
        (*STATIC_3, jan(30), jan(30), 1, "trailing"),
        (*STATIC_4, jan(27), jan(28), 2, "whole"),
        (*DYNAMIC_4, jan(27), jan(28), 2, "whole"),
    ],
    "completeness_rollup": [
        ("batch_type", "early", "static", 2, 15, 3, 3 / 15),
        ("batch_type", "early", "dynamic", 1, 4, 2, 2 / 4),
        ("batch_type", "early", "gps", 1, 4, 2, 2 / 4),
        ("batch_type", "early", "garmin", 1, 4, 1, 1 / 4),
        ("batch_type", "january", "static", 2, 6, 3, 3 / 6),
        ("batch_type", "january", "dynamic", 1, 2, 0, 0.0),
        ("batch_type", "january", "garmin", 1, 4, 1, 1 / 4),
        ("batch", "early", None, 2, 27, 8, 8 / 27),
        ("batch", "january", None, 2, 12, 4, 4 / 12),
        ("type", None, "static", 4, 21, 6, 6 / 21),
        ("type", None, "dynamic", 2, 6, 2, 2 / 6),
        ("type", None, "gps", 1, 4, 2, 2 / 4),
        ("type", None, "garmin", 2, 8, 2, 2 / 8),
        ("all", None, None, 4, 39, 12, 12 / 39),
    ],
    "loan_day_curve": [
        ("static", 1, 4, 2, 2, 0, 0, 2 / 4),
        ("static", 2, 4, 2, 1, 1, 0, 2 / 4),
        ("static", 3, 3, 1, 0, 1, 1, 1 / 3),
        ("static", 4, 3, 1, 0, 2, 0, 1 / 3),
        ("static", 11, 1, 0, 0, 1, 0, 0.0),
    ],
    "full_kit_days": [
        (*KIT_1, 4, 1, 1, 1),
        (*KIT_2, 11, 0, 0, 0),
        (*KIT_3, 4, 0, 0, 0),
        (*KIT_4, 2, 0, 0, 0),
        ("planned", "005", 0, 0, 0, 0),
    ],
    "fleet_daily_delivery": [
        ("air", jan(20), 3, 2, 2 / 3, None, False),
        ("air", jan(22), 3, 0, 0.0, 4 / 6, True),
        ("air", jan(27), 3, 1, 1 / 3, 5 / 15, False),
        ("track", jan(20), 1, 1, 1.0, None, False),
        ("track", jan(22), 1, 0, 0.0, 1.0, True),
    ],
    "device_track_record": [
        ("air", imei(3), 2, 2, 1, 12, 1, 1, 1),
        ("air", imei(1), 2, 2, 5, 3, 0, 0, 2),
        ("air", imei(2), 1, 1, 2, 2, 0, 0, 3),
        ("air", "9", 1, 1, 0, 2, 1, 1, 3),
        ("track", imei(31), 1, 1, 2, 2, 0, 0, 1),
    ],
    "late_filled_days": [(*STATIC_1, jan(23), january_at(25, 7), 2, 1)],
    "empty_file_days": [(*STATIC_3, jan(27), 1, 2)],
    "week_matrix": [
        (*KIT_1, "static", None, "yes", None, "yes", None, None, None, None, 0),
        (*KIT_1, "dynamic", "yes", "yes", None, None, None, None, None, None, 0),
        (*KIT_1, "gps", "yes", "yes", None, None, None, None, None, None, 0),
        (*KIT_1, "garmin", None, "yes", None, None, None, "yes", None, None, 0),
    ],
    "kit_return_curve": [
        ("early", 4, 2, 1, 0, 0.5),
        ("early", 10, 1, 0, 1, 0.5),
        ("january", 2, 2, 1, 0, 0.5),
        ("january", 3, 1, 0, 1, 0.5),
    ],
    "roster_validation": [
        (*KIT_2, "unreadable_return", 1),
        (*KIT_3, "unknown_barcode", 2),
        (*KIT_4, "bad_imei", 1),
        (*KIT_4, "no_email", 1),
        ("january", "006", "unclear_consent", 1),
    ],
    "overlapping_loans": [("air", imei(3), *KIT_2, *KIT_4, jan(27), jan(28), 2)],
    # Device 3 is available: its first loan was never closed, but it was returned from a later one.
    "blocked_bookings": [
        ("planned", "005", "static", imei(1), date(2026, 2, 5), *KIT_3, jan(27))
    ],
    # Device 1 is not flagged: its only post-loan file is on the return date, which is expected.
    "deliveries_after_return": [
        (*DYNAMIC_1, january_at(24, 0), jan(25), jan(26), 2, 2)
    ],
    "inventory_upsert": [
        (
            listing_row(1, jan(21))[0],
            "air",
            imei(1),
            jan(21),
            january_at(21),
            january_at(21),
            64,
        ),
        (
            listing_row(1, jan(28))[0],
            "air",
            imei(1),
            jan(28),
            january_at(28),
            january_at(29),
            9,
        ),
    ],
    "listing_path_audit": [
        (jan(26), "other_root", 1, 2, "elsewhere"),
        (jan(26), "no_imei", 1, 1, "sensors/AIR UNITS/2026/01/26/notes.txt"),
        (jan(26), "undated", 1, 1, f"sensors/AIR UNITS/{imei(9)}.txt"),
        (jan(26), "future_date", 1, 1, listing_row(9, jan(27))[0]),
        (jan(26), "usable", 1, 1, listing_row(2, jan(26))[0]),
    ],
    "upload_bursts": [("air", imei(1), jan(29), 6, 1.0, 1.0, "burst")],
    "unattributed_files": [
        ("air", imei(1), "between_loans", 1, jan(24), jan(24)),
        ("air", imei(2), "after_last", 4, jan(24), jan(28)),
        ("air", imei(9), "never_lent", 1, jan(27), jan(27)),
        ("air", imei(9), "undated", 1, None, None),
        ("track", imei(31), "before_first", 1, jan(19), jan(19)),
    ],
    "imei_typo_matches": [(*DYNAMIC_4, imei(9), 1, 1, 1)],
    "stream_device_days": [
        (*STATIC_1, jan(21), 1, january_at(21)),
        (*STATIC_1, jan(23), 1, january_at(25, 7)),
        *((*DYNAMIC_1, jan(day), 1, january_at(day)) for day in (20, 21)),
        *((*GPS_1, jan(day), 1, january_at(day, day)) for day in (20, 21)),
        (*STATIC_2, jan(20), 1, january_at(21, 6)),
        *(
            (*STATIC_3, jan(day), file_count, january_at(day))
            for day, file_count in ((27, 1), (28, 1), (29, 6))
        ),
    ],
    "stream_paired_days": [
        (*KIT_1, jan(n), january_at(n), january_at(n, n), january_at(n, n))
        for n in (20, 21)
    ],
    "export_file_selection": [
        ("inbox/2026-01-21/DAILIES.json", "DAILIES.json", jan(21), "selected"),
        ("Processed/2026-01-23/dailies.json", "dailies.json", jan(23), "selected"),
        ("unprocessed/2026-01-24/dailies.json", "dailies.json", jan(24), "excluded"),
        (
            "inbox/2025-03-24/dailies.json",
            "dailies.json",
            date(2025, 3, 24),
            "too_early",
        ),
        (
            "inbox/2025-03-25/dailies.json",
            "dailies.json",
            date(2025, 3, 25),
            "selected",
        ),
        (
            "inbox/2026-01-22/sleep_2026-01-01.json",
            "sleep_2026-01-01.json",
            jan(22),
            "other_type",
        ),
        ("2026-02-30/stress.json", "stress.json", None, "undated"),
    ],
    "export_field_drift": [
        ("sleep", "userAccessToken", "string", 1, 0.5, jan(22), jan(22)),
        ("sleep", "startTimeInSeconds", "number", 1, 0.5, jan(22), jan(22)),
        ("sleep", "stages", "array", 1, 0.5, jan(22), jan(22)),
        ("sleep", "stages", "null", 1, 0.5, jan(22), jan(22)),
        ("stress", "userAccessToken", "string", 1, 1.0, None, None),
    ],
    "export_type_coverage": [
        ("001", "sleep", 1, 1, jan(22), jan(22)),
        ("003", "stress", 1, 0, None, None),
        *(
            ("001", export_type, *EMPTY_STATS)
            for export_type in EXPORT_TYPES
            if export_type != "sleep"
        ),
        *(
            ("003", export_type, *EMPTY_STATS)
            for export_type in EXPORT_TYPES
            if export_type != "stress"
        ),
        *(
            (participant, export_type, *EMPTY_STATS)
            for participant in ("002", "004", "005")
            for export_type in EXPORT_TYPES
        ),
    ],
    "summary_arrival_lag": [(jan(1), 0, 1, 0, 1.0, 0.0), (jan(1), 2, 0, 1, 1.0, 1.0)],
    "stream_daily_exports": [
        ("tA", jan(21), midnight_epoch(jan(21)), 10, 1, "DAILIES.json", jan(21)),
        ("tA", jan(21), midnight_epoch(jan(21)), 30, 3, "dailies.json", jan(23)),
    ],
    "wearable_daily_measures": [
        ("001", "tA", "heart_rate", jan(21), 2, 62, 70, 66.0),
        ("001", "tA", "heart_rate", jan(22), 1, 80, 80, 80.0),
        ("001", "tA", "steps", jan(21), 1, 30, 30, 30.0),
        ("001", "tA", "sleep", jan(20), 1, 120, 120, 120.0),
    ],
    "snapshot_diff": [
        ("tA", jan(20), "removed", 1, None),
        ("tA", jan(21), "grown", 1, 2),
        ("tA2", jan(21), "shrunk", 2, 1),
        ("tA2", jan(24), "added", None, 1),
        ("tC", jan(27), "added", None, 20),
        ("tX", jan(21), "added", None, 0),
    ],
    "resent_summaries": [
        ("tA", jan(21), 3, 2, 2, 2, "contained"),
        ("tC", jan(27), 2, 1, 20, 20, "identical"),
        ("tF", jan(21), 2, 2, 1, 1, "conflicting"),
        ("tG", jan(21), 2, 2, 2, 1, "scattered"),
    ],
    "unknown_tokens": [
        (None, "no_token", 1, 1, jan(21), jan(21)),
        ("tF", "not_enrolled", 2, 1, jan(21), jan(21)),
        ("tG", "no_link", 2, 1, jan(21), jan(21)),
        ("tX", "no_account", 1, 1, jan(21), jan(21)),
    ],
    "hourly_counts_per_summary": [
        ("001", "tA", jan(21), 0, 1),
        ("001", "tA", jan(21), 0, 2),
        ("001", "tA", jan(21), 1, 0),
        ("001", "tA2", jan(21), 0, 1),
        ("001", "tA2", jan(25), 0, 1),
        ("003", "tC", jan(27), 0, 20),
    ],
    "daily_sample_totals": [
        ("001", jan(21), 3, 1, 1),
        ("001", jan(25), 1, 1, 1),
        ("003", jan(27), 20, 1, 1),
        *((participant, None, 0, 0, 0) for participant in ("002", "004", "005")),
    ],
    "reported_versus_sampled_days": [
        ("001", "tA2", jan(24), "reported_only", 1, 0),
        ("001", "tA2", jan(25), "sampled_only", 0, 1),
    ],
    "hour_of_day_profile": [
        (2, 0, 1, 1, 1.0, 1, 20.0),
        (3, 0, 2, 2, 1.0, 1, 1.5),
        (7, 0, 1, 1, 1.0, 1, 1.0),
        *(
            (weekday, 1, slots, 0, 0.0, 0, None)
            for weekday, slots in ((2, 1), (3, 2), (7, 1))
        ),
    ],
    "heart_rate_quality": [
        ("tA", jan(21), 2, 1, 0, 60, 300, False, False),
        *(("tA2", jan(day), 1, 0, 0, 70, 70, False, True) for day in (21, 25)),
        ("tC", jan(27), 20, 0, 0, 55, 55, True, False),
        ("tF", jan(21), 1, 0, 1, 61, 61, False, True),
        ("tG", jan(21), 2, 0, 0, 60, 60, False, True),
    ],
}


def _sort_rows(rows) -> list[tuple]:
    rounded = (
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )
    return sorted(rounded, key=repr)


@pytest.mark.parametrize("study", ["worked"])
@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_result(running, study, query):
    filters = RESULT_FILTERS.get(query, {})
    result = running[study, query].result().to_pylist()
    actual = (
        row.values()
        for row in result
        if all(row[column] in filters[column] for column in filters)
    )
    assert _sort_rows(actual) == _sort_rows(EXPECTED[query])
