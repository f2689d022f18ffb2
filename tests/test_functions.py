"""Edge-case tests for the column functions. All corrupted values are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, time

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, map_keys, map_values, transform

from kitwatch.functions import json_records, paths, sample_maps, text, times
from kitwatch.schemas import DATE, LONG, WALL_TIME
from tests.support import ZONE, apply, imei, january, to_local_datetime, midnight_epoch

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def assert_maps_to(spark, function, expected: dict, **options) -> None:
    assert dict(zip(expected, apply(spark, function, expected, **options))) == expected


def test_extract_imei_returns_first_15_digit_match_before_extension(spark):
    device_imei = "001234567890123"
    expected = {
        f"a/{device_imei}.txt": device_imei,
        f"a/99{device_imei}.txt.bak": device_imei,
        f"1.txt/{device_imei}.txt/{imei(5)}.txt": device_imei,
        f"a/{device_imei}.TXT": None,
        f"a/{device_imei[1:]}.txt": None,
        f"a/{'٣' * 15}.txt": None,
    }
    assert_maps_to(spark, paths.extract_imei, expected)


def test_date_extraction_uses_only_first_match_in_path(spark):
    folder_dates = {
        "a/2026/01/23/2026/01/24/x": january(23),
        "a/2026/02/30/2026/01/24/x": None,
        "a/0000/01/23/x": None,
        "a/2026/01/23": None,
    }
    assert_maps_to(spark, paths.extract_folder_date, folder_dates)
    iso_dates = {
        "2026-01-23/a_2026-01-24": january(23),
        "2026-13-01/2026-01-24": None,
        "a": None,
    }
    assert_maps_to(spark, paths.extract_iso_date, iso_dates)


def test_safe_folder_names_are_unique_and_prevent_path_traversal(spark):
    labels = [
        "january_2026",
        "../x",
        "a/b",
        "a b",
        "a_b",
        "..",
        "",
        "x" * 300,
        "x" * 301,
    ]
    names = apply(spark, paths.safe_folder_name, labels)
    assert names[0] == "january_2026"
    assert len(set(names)) == len(labels)
    assert all(
        "/" not in name and name.strip(".") and len(name) <= 100 for name in names
    )


def test_manual_timestamps_parse_day_first_or_iso_format(spark):
    valid = {
        "2026-02-05": datetime(2026, 2, 5),
        "05-02-2026": datetime(2026, 2, 5),
        " 5-2-2026 9:30 ": datetime(2026, 2, 5, 9, 30),
        "2025-03-09 02:30:15": datetime(2025, 3, 9, 2, 30, 15),
    }
    invalid = [
        "31-02-2026",
        "2026-2-5",
        "5/2/2026",
        "5-2-26",
        "5-2-2026 24:00",
        "1-1-0000",
        "",
    ]
    assert_maps_to(
        spark, times.parse_manual_timestamp, {**valid, **dict.fromkeys(invalid)}
    )


def test_parse_count_accepts_integers_with_zero_fraction(spark):
    expected = {"240": 240, "240.0": 240, "007": 7, "9999999999": 9_999_999_999}
    invalid = ["240.5", "-1", "1e3", " 1", "1\n", "12345678901", "nan"]
    assert_maps_to(spark, text.parse_count, {**expected, **dict.fromkeys(invalid)})


def test_local_time_handles_both_dst_transitions(spark):
    days = [date(2025, 3, 30), date(2025, 10, 26), date(1969, 12, 31)]
    epochs = [
        midnight_epoch(day) + seconds
        for day in days
        for seconds in range(-1, 90_001, 1800)
    ]
    assert_maps_to(
        spark,
        lambda e: times.local_time(e, ZONE),
        {e: to_local_datetime(e) for e in epochs},
        kind=LONG,
    )
    dates = {epoch: to_local_datetime(epoch).date() for epoch in epochs}
    assert_maps_to(spark, lambda epoch: times.local_date(epoch, ZONE), dates, kind=LONG)
    assert_maps_to(
        spark,
        lambda d: times.midnight_epoch(d, ZONE),
        {d: midnight_epoch(d) for d in days},
        kind=DATE,
    )


def test_arrival_at_run_start_time_is_deferred_to_next_run(spark):
    expected = {
        datetime(2026, 1, 5, 6, 59, 59): january(5),
        datetime(2026, 1, 5, 7): january(6),
    }
    assert_maps_to(
        spark,
        lambda wall_time: times.first_run_after(wall_time, time(7)),
        expected,
        kind=WALL_TIME,
    )


def test_imei_correction_candidates_cover_single_edits_and_zero_padding(spark):
    def brute_force(raw_imei: str) -> set[str]:
        edits = {
            raw_imei[:pos] + digit + raw_imei[pos + dropped :]
            for pos in range(len(raw_imei) + 1)
            for digit in ["", *"0123456789"]
            for dropped in (0, 1)
        }
        return {
            n for n in edits | {raw_imei.rjust(15, "0")} if len(n) == 15 and n.isdigit()
        }

    raw_imeis = [
        "123456789012345",
        "12345678901234",
        "1234567890123456",
        " 1234 ",
        "1234567O9012345",
    ]
    actual = apply(spark, text.imei_correction_candidates, [*raw_imeis, "1.00E+12"])
    assert [set(candidates) for candidates in actual] == [
        *(brute_force(raw.strip()) for raw in raw_imeis),
        set(),
    ]


def test_one_malformed_entry_invalidates_sample_map(spark):
    valid = [
        "{'15': 60, '30': None}",
        " { \"-1\" : -007 ,\n'2':null } ",
        '{"1":2,"3":4}',
    ]
    invalid = [
        "{'x': 6}",
        "{'1': 6",
        "{'1': 6,}",
        "{1: 6}",
        "{'1': 6.0}",
        "{'1\": 6}",
        "{'1': 6} x",
    ]
    invalid += ["{'1234567890': 6, '1': 6}", "{'1': 6 '2': 6}", "{,}"]
    expected = {None: "missing", " { } ": "empty", **dict.fromkeys(valid, "ok")}
    assert_maps_to(
        spark, sample_maps.map_status, {**expected, **dict.fromkeys(invalid, "bad")}
    )
    assert apply(spark, sample_maps.count_readings, valid) == [1, 1, 2]


def test_large_sample_map_is_fully_validated(spark):
    large_map = str({str(second): 60 for second in range(86_400)})
    assert apply(spark, sample_maps.map_status, [large_map, large_map[:-1]]) == [
        "ok",
        "bad",
    ]


def test_duplicate_offset_keeps_max_reading(spark):
    def parse_readings(column):
        return sample_maps.readings_by_offset(sample_maps.parse_sample_map(column))

    assert_maps_to(
        spark,
        parse_readings,
        {"{'15': 60, '015': 70, '30': None}": {15: 70, 30: None}, "{}": {}},
    )


def _record_texts(body):
    def serialize_value(value):
        entries = json_records.object_entries(value)
        return json_records.restore_number_literals(
            json_records.render_variant(value, entries)
        )

    def serialize_record(fields):
        names = transform(map_keys(fields), json_records.decode_field_name)
        return json_records.build_json_object(
            names, transform(map_values(fields), serialize_value)
        )

    records = json_records.parse_records(json_records.repair_json_array(body))
    return transform(transform(records, json_records.object_entries), serialize_record)


def test_json_body_parsing_is_all_or_nothing(spark):
    counts = {
        ' [{"a":1},{"a":2}]\n': 2,
        '{"a":1},{"a":2}[]\n': 2,
        "[]": 0,
        '{"a":"[]"}]': 1,
    }
    rejected = [
        None,
        "",
        "{}",
        "[1]",
        "[null]",
        "[[]]",
        '["{}"]',
        "[{}][{}]",
        "[{}],[{}]",
        "[{}]x",
    ]
    rejected += [
        '{"a":1}{"a":2}[]',
        '[{"a":1},{"a"',
        "[{'a':1}]",
        '[{"a":NaN}]',
        "[{},]",
        "[{}]]",
    ]
    rejected += [
        "[{1.5:2}]",
        '[{"a":01.5}]',
        '[{"a":1.}]',
        '[{"a":.5}]',
        '[{"a":1-2.5}]',
        "[1.5]",
    ]
    expected = {**counts, **dict.fromkeys(rejected)}
    assert_maps_to(
        spark,
        lambda body: json_records.count_records(json_records.repair_json_array(body)),
        expected,
    )
    assert_maps_to(spark, lambda body: array_size(_record_texts(body)), expected)


_scalars = (
    st.none()
    | st.booleans()
    | st.integers(-(10**45), 10**45)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.sampled_from(["\x01", "\x011.5", '"\x012', "\\u0001"])
    | st.sampled_from([60.0, 0.5, -1.25, 1e22, "60.0", '"[]', "\\"])
    | st.text(max_size=6)
)
_values = st.recursive(
    _scalars,
    lambda v: st.lists(v, max_size=3) | st.dictionaries(st.text(max_size=3), v),
)


@few_examples
@given(st.lists(st.dictionaries(st.text(max_size=4), _values, max_size=4), min_size=10))
def test_json_round_trip_preserves_values_and_normalizes_formatting(spark, records):
    compact = json.dumps(records, ensure_ascii=False)
    malformed = json.dumps(records, indent=1, sort_keys=True)[1:-1] + "[]"
    from_compact, from_malformed = apply(spark, _record_texts, [compact, malformed])
    assert from_compact == from_malformed
    parsed = [json.loads(record) for record in from_compact]
    assert json.dumps(parsed, sort_keys=True) == json.dumps(records, sort_keys=True)
