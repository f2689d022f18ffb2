"""A synthetic study small enough to compute every expected result by hand.

The run time is 30 January at 07:00. Each device cell shows the device number, followed by the
days in January on which it has a file.

====  =======  ===================  ===============  ===============  ===========
kit   batch    loan                 static           dynamic          tracker
====  =======  ===================  ===============  ===============  ===========
001   early    20-23, returned 24   1: 21, 23        2: 20, 21        31: 20, 21
002   early    from 20, not closed  3: 20
003   january  from 27, ongoing     1: 27, 28, 29
004   january  27-28, returned 29   3: none          "9", mistyped
005   planned  from 5 February      1                3
====  =======  ===================  ===============  ===============  ===========

Outside any loan period, device 1 has a file on the 24th, device 2 from the 24th to the 26th and on
the 28th, the tracker on the 19th, and device 9 on the 27th.
"""

from __future__ import annotations

from datetime import date, datetime

from tests.support import (
    daily_record,
    enrolment_row,
    export_row,
    imei,
    january,
    midnight_epoch,
    summary,
    listing_row,
)


def january_at(day: int, hour: int = 12) -> datetime:
    return datetime(2026, 1, day, hour)


_OLDER_SNAPSHOT = {"snapshot_path": "archive/dailies_2026-01-29.csv"}
_PARTIAL_RECORD = daily_record("tA", january(21), {"0": 60}, steps=10)
_FULL_RECORD = daily_record(
    "tA", january(21), {"0": 62, "60": 70, "86400": 80}, steps=30
)
_SLEEP_RECORD = {
    "userAccessToken": "tA",
    "startTimeInSeconds": midnight_epoch(january(21)) - 3600,
}
_SLEEP_STAGES = [{"seconds": 100}, {"seconds": "5"}, {"seconds": 20}]

TABLES = {
    "study_batches": [
        ("early", january(20)),
        ("january", january(27)),
        ("planned", date(2026, 2, 5)),
    ],
    "enrolment": [
        enrolment_row(
            "001",
            "early",
            static_imei=imei(1),
            dynamic_imei=imei(2),
            gps_barcode="G1",
            returned_at="24-01-2026",
        ),
        enrolment_row("002", "early", static_imei=imei(3), returned_at="soon"),
        *[enrolment_row("003", static_imei=imei(1), gps_barcode="G?")] * 2,
        enrolment_row(
            "004",
            static_imei=imei(3),
            dynamic_imei="9",
            returned_at="2026-01-29",
            email="",
        ),
        enrolment_row("005", "planned", static_imei=imei(1), dynamic_imei=imei(3)),
        enrolment_row("006", participates="JA "),
    ],
    "trackers": [("G1", imei(31))],
    "account_links": [("L1", "001"), ("L3", "003"), ("L6", "006")],
    "wearable_accounts": [
        ("L1", "tA"),
        ("L1", "tA2"),
        ("L3", "tC"),
        ("L6", "tF"),
        ("L7", "tG"),
    ],
    "device_listing": [
        *[listing_row(1, january(21))] * 2,
        listing_row(1, january(23), stored_at=january_at(25, 7)),
        listing_row(1, january(24)),
        listing_row(1, january(27), size=0),
        listing_row(1, january(28), size=0),
        listing_row(1, january(28), size=9, stored_at=january_at(29)),
        *(listing_row(1, january(29), str(number)) for number in range(6)),
        *(listing_row(2, january(day)) for day in (20, 21, 24, 25, 26, 28)),
        listing_row(3, january(20), stored_at=january_at(21, 6)),
        listing_row(9, january(27), stored_at=january_at(26)),
        *(
            listing_row(31, january(day), root="TRACK", stored_at=january_at(day, day))
            for day in (19, 20, 21)
        ),
        (f"sensors/AIR UNITS/{imei(9)}.txt", 1, january_at(26)),
        ("sensors/AIR UNITS/2026/01/26/notes.txt", 1, january_at(26)),
        *[("elsewhere", 1, january_at(26))] * 2,
    ],
    "snapshot_rows": [
        summary("tA", january(21), {"0": 60}),
        *[summary("tA", january(21), {"0": 60, "60": 300, "3600": None})] * 2,
        summary("tA2", january(21), {"0": 70}),
        summary("tA2", january(24), {"86400": 70}),
        *[summary("tC", january(27), {str(second): 55 for second in range(20)})] * 2,
        *(summary("tF", january(21), {"0": rate}) for rate in (60, 61)),
        *(summary("tG", january(21), {offset: 60}) for offset in "01"),
        summary("tX", january(21), {}),
        summary(None, january(21), {}),
        summary("tA", january(21), {"0": 60}, **_OLDER_SNAPSHOT),
        summary("tA", january(20), {"0": 60}, **_OLDER_SNAPSHOT),
        summary("tA2", january(21), {"0": 70, "1": 70}, **_OLDER_SNAPSHOT),
        *(
            summary(token, january(21), {"0": 60}, **_OLDER_SNAPSHOT)
            for token in ("tF", "tG")
        ),
    ],
    "export_files": [
        export_row(january(21), [_PARTIAL_RECORD, _PARTIAL_RECORD], "DAILIES"),
        export_row(january(23), [_FULL_RECORD], folder="Processed"),
        export_row(january(24), [_FULL_RECORD], folder="unprocessed"),
        export_row(date(2025, 3, 24), [_FULL_RECORD]),
        export_row(date(2025, 3, 25), "[]"),
        export_row(
            january(22),
            [{**_SLEEP_RECORD, "stages": _SLEEP_STAGES}, {"stages": None}],
            "sleep_2026-01-01",
        ),
        ("2026-02-30/stress.json", january_at(22), '{"userAccessToken":"tC"}[]'),
    ],
}
