"""A small study in which nearly every row is an edge case.

All data is synthetic, including the participants, the tokens and the corrupted text.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, time, timedelta

from tests.support import (
    daily_record,
    enrolment_row,
    export_row,
    imei,
    january,
    summary,
    listing_row,
)

SPRING = date(2025, 3, 30)
AUTUMN = date(2025, 10, 26)
SKEWED_DEVICE = 1


def tables() -> dict[str, list]:
    rng = random.Random(7)
    return {
        "study_batches": [
            ("autumn / ../ 2025", date(2025, 10, 24)),
            ("early", january(12)),
            ("january", january(22)),
            ("planned", date(2026, 2, 19)),
        ],
        "enrolment": _build_enrolment(),
        "wearable_accounts": [
            *[("L1", "tA")] * 3,
            ("L1", "tA2"),
            ("L2", "tB"),
            ("L2", ""),
            ("L3", "tB"),
            ("L4", None),
            ("L5", "tQuiet"),
            ("L9", "tDeclined"),
            ("Lost", "tUnlinked"),
            (None, "tNoLink"),
            ("", "tBlankLink"),
        ],
        "account_links": [
            *[("L1", "001")] * 2,
            *[(f"L{number}", f"00{number}") for number in (2, 3, 4, 5, 9)],
            ("L2", "2"),
            ("Lost", None),
            (None, "006"),
            ("", "007"),
        ],
        "trackers": [
            *[("G1", imei(31))] * 2,
            ("G2", imei(32)),
            ("G2", imei(33)),
            ("G3", None),
            ("G3", ""),
            (None, imei(34)),
            ("", imei(35)),
        ],
        "device_listing": _build_listing(rng),
        "export_files": _build_exports(rng),
        "snapshot_rows": _build_snapshot_rows(rng),
    }


def _build_enrolment() -> list[dict]:
    kit = {"static_imei": imei(1), "static_code": "S1", "dynamic_imei": imei(11)}
    return [
        *[
            enrolment_row(
                "001", **kit, gps_barcode="G1", name='Zoë "Z"; \\', remark="two\nlines"
            )
        ]
        * 2,
        enrolment_row(
            "001",
            **kit,
            gps_barcode="G1",
            email="second@example.org",
            returned_at="25-01-2026",
        ),
        enrolment_row("001", static_imei=imei(2), static_code=" S2 "),
        enrolment_row(
            "001",
            "autumn / ../ 2025",
            **kit,
            gps_barcode="G1",
            returned_at="2025-10-29",
        ),
        enrolment_row(
            "002",
            static_imei=imei(3),
            dynamic_imei=imei(3),
            returned_at=" 26-1-2026 9:30 ",
        ),
        enrolment_row(
            "002",
            "early",
            static_imei=imei(4),
            gps_barcode="G2",
            returned_at="22-01-2026",
        ),
        enrolment_row(
            "003",
            email="",
            static_imei=imei(4),
            gps_barcode="G3",
            returned_at="31-02-2026",
        ),
        enrolment_row(
            "004",
            email=None,
            static_imei="5",
            dynamic_imei="1.00E+12",
            gps_barcode="unknown",
        ),
        enrolment_row(
            "005",
            "early",
            static_imei=imei(3),
            dynamic_imei=imei(12) + " ",
            gps_barcode="G1",
        ),
        enrolment_row("005", static_imei=imei(6), returned_at="2026-01-30 7:00:00"),
        enrolment_row("005", static_imei=imei(6), returned_at="when I can"),
        enrolment_row(
            "006", static_imei=imei(7), dynamic_imei=imei(990), returned_at="28-01-2052"
        ),
        enrolment_row(
            "007", static_imei=imei(2), static_code="", returned_at="28-01-2024"
        ),
        enrolment_row(
            "008",
            "planned",
            static_imei=imei(3),
            dynamic_imei=imei(7),
            gps_barcode="G1",
        ),
        enrolment_row("008", "no such batch", static_imei=imei(1)),
        *(
            enrolment_row("009", participates=answer)
            for answer in ("Nee", "ja", "Ja ", "", None)
        ),
        enrolment_row(None, static_imei=imei(1)),
        enrolment_row("", static_imei=imei(1)),
    ]


def _build_listing(rng: random.Random) -> list[tuple]:
    listing = []
    days = [AUTUMN, *(january(10) + timedelta(n) for n in range(22))]
    for device in (1, 2, 3, 4, 5, 7, 11, 12, 31, 32, 34):
        for day in days:
            for file_index in range(rng.choice([0, 0, 1, 1, 2])):
                delay = timedelta(hours=rng.choice([1, 9, 23, 31, 95, 96, 400, -2]))
                root = "TRACK" if device > 30 else "AIR"
                size = rng.choice([0, 0, 64, None])
                stored_at = datetime.combine(day, time()) + delay
                listing.append(
                    listing_row(device, day, str(file_index), root, size, stored_at)
                )
    for path, _, stored_at in rng.sample(listing, 40):
        reuploaded_at = stored_at + timedelta(days=rng.choice([0, 0, 2, 9]))
        listing.append((path, rng.choice([0, 64, None]), reuploaded_at))
    listing += [
        listing_row(SKEWED_DEVICE, january(24), f"loop{n % 100}") for n in range(120)
    ]
    listing += [listing_row(1, date(2025, 10, day)) for day in (29, 30)]
    air_root = "sensors/AIR UNITS"
    device_imei = imei(3)
    paths = [
        f"{air_root}/2026/01/23",
        f"{air_root}/2026/01/23/{device_imei}.TXT",
        f"{air_root}/2026/01/23/99{device_imei}.txt.bak",
        f"{air_root}/2026/01/23/12.txt/{device_imei}.txt",
        f"{air_root}/2026/02/30/2026/01/23/{device_imei}.txt",
        f"{air_root}/0000/01/23/{device_imei}.txt",
        f"{air_root}/2040/01/23/{imei(7)}.txt",
        f"{air_root}/2000/01/01/{device_imei}.txt",
        f"{air_root}/{imei(6)}.txt",
        f"{air_root}/2026/01/23/{imei(31)}.txt",
        f"{air_root} old/2026/01/23/{device_imei}.txt",
        f"{air_root}/2026/01/24/{'é' * 3000}{device_imei}.txt",
        "",
    ]
    return listing + [(path, 1, datetime(2026, 1, 24, 7, 0, 0, 500)) for path in paths]


def _random_series(rng: random.Random, size: int) -> dict[str, int | None]:
    offsets = rng.sample(range(0, 86_400, 900), size)
    return {str(offset): rng.choice([60, 60, 61, 250, None]) for offset in offsets}


def _build_exports(rng: random.Random) -> list[tuple]:
    files = []
    for file_index in range(24):
        day = january(20 + file_index % 11)
        records = [
            daily_record(
                token,
                day - timedelta(rng.randrange(3)),
                _random_series(rng, 9),
                steps=8,
            )
            for token in rng.choices(["tA", "tA", "tA2", "tB", "tStranger", None], k=3)
        ]
        body = json.dumps(records)[1:-1] + "[]\n" if file_index % 4 == 0 else records
        files.append(
            export_row(
                day, body, f"{rng.choice(['dailies', 'DAILIES'])} {file_index}%+"
            )
        )
    day = january(23)
    valid_record = daily_record(
        "tA", day, {"15": 60, "30": 61}, extra={"b": [1, 2], "a": "x]"}
    )
    reordered_record = {
        **dict(reversed(valid_record.items())),
        "extra": {"a": "x]", "b": [1, 2]},
    }
    mistyped_records = [
        {},
        daily_record("tA", day, None),
        daily_record("tA", day, "{'15': 60}", steps="8000"),
        daily_record("tA", day, [60], steps=8000.5),
        daily_record("tB", day, {"x": 60, "45": 61}),
        daily_record("tB", january(2), {"45": 61.0}),
        daily_record(
            "tB", day, {"45": 61}, startTimeInSeconds="1", calendarDate="2026-1-23"
        ),
        daily_record(
            "tB", AUTUMN, {"7200": 60, "10800": 61, "-1": 62}, userAccessToken="tB"
        ),
        {
            "userAccessToken": 7,
            "UserAccessToken": "tA",
            "file_name": "a",
            "odd.name`": None,
        },
    ]
    malformed_bodies = [
        None,
        "",
        " ",
        "[]",
        "[1]",
        "{}",
        '[{"a":1}',
        '{"a":1}{"a":2}[]',
        "[{}][{}]",
        "oops",
    ]
    return [
        *files,
        export_row(day, [valid_record, valid_record, reordered_record]),
        (
            f"again/{day}/dailies.json",
            datetime(2026, 1, 29, 7),
            json.dumps([valid_record], indent=2),
        ),
        export_row(day, [valid_record], "dailies_copy"),
        export_row(day, mistyped_records, "daily_dailies"),
        export_row(day, [valid_record], folder="unprocessed"),
        export_row(day, [valid_record], folder="Processed"),
        export_row(day, [valid_record], folder="extra_export"),
        export_row(day, [valid_record], "Stress_sleep", "_by hand: a"),
        export_row(date(2025, 3, 24), [valid_record]),
        *(
            export_row(day, body, f"dailies_epoch_{n}")
            for n, body in enumerate(malformed_bodies)
        ),
        (
            "pulseox dailies.json",
            datetime(2026, 1, 1),
            json.dumps([valid_record, valid_record]),
        ),
        (
            "2026-02-30/sleep_2026-01-23.json",
            datetime(2025, 10, 25),
            json.dumps([valid_record]),
        ),
    ]


def _build_snapshot_rows(rng: random.Random) -> list[dict]:
    day = january(23)
    older_snapshot = {"snapshot_path": "archive/dailies_2026-01-26.csv"}
    edge_case_maps = [
        None,
        "nan",
        "",
        "{}",
        " { } ",
        "{'15': None}",
        "{'x': 60}",
        "{'15': 60",
        "{'1': 2,}",
    ]
    return [
        *(summary("tA", day, _random_series(rng, 5)) for _ in range(40)),
        *(
            summary(
                token,
                january(rng.randrange(18, 31)),
                _random_series(rng, rng.randrange(60)),
            )
            for token in ["tA", "tA2", "tB", "tStranger"] * 6
        ),
        *(
            summary("tB", january(15), text, steps="240.0", file_name="None")
            for text in edge_case_maps
        ),
        *[
            summary(
                "tB", january(16), '{"30":61, \'015\' :60,"15":null}', file_date="nan"
            )
        ]
        * 2,
        summary("tB", january(17), {"-1": 60, "86399": 61, "86400": 62, "400000": 63}),
        summary("tA", SPRING, {"3600": 60, "7200": 61, "82800": 62}),
        summary("tA", AUTUMN, {"7200": 60, "10800": 61, "89999": 62}),
        summary("tA2", AUTUMN, {str(n * 1800): 70 for n in range(25)}),
        summary(
            "tQuiet", january(13), {"0": 60, "1801": 60}, calendar_date="2026-02-30"
        ),
        summary("tQuiet", january(14), {"0": 60}, start_epoch="nan"),
        *(
            summary(token, day, {"0": 60})
            for token in (None, "nan", "tDeclined", "tUnlinked", "tNoLink")
        ),
        *(
            summary("tB", january(n), _random_series(rng, 3), **older_snapshot)
            for n in range(13, 20)
        ),
        summary(
            "tA", day, {"1": 60}, snapshot_path="archive/dailies_2026-01-30_retry.csv"
        ),
        summary("tA", day, {"2": 60}, snapshot_path="archive/Dailies_2026-01-31.csv"),
        summary(
            "tA", day, {"3": 60}, snapshot_path="dailies_2026-02-31_2026-03-01.csv"
        ),
    ]
