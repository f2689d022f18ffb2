"""Tests for export file consolidation. All records, including malformed ones, are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace

import pyarrow.parquet as pq

from kitwatch.jobs import consolidation, upserts
from kitwatch.operators import exports, samples
from kitwatch.operators.export_audits import detect_schema_drift
from kitwatch.plans.panel import PANEL_SETTINGS
from kitwatch.schemas import DAILY_SUMMARIES
from tests.support import read_csv_rows, daily_record, export_row, january, rows

DAY, TODAY = january(23), PANEL_SETTINGS.run_date


def test_duplicate_json_keys_keep_last_value_and_types_are_not_coerced(make_study):
    bodies = [
        '[{"steps":1,"steps":2,"timeOffsetHeartRateSamples":{"1":5,"1":6}}]',
        '[{"steps":2,"timeOffsetHeartRateSamples":{"\\u0031":6}}]',
        '[{"steps":2.0},{"steps":"2"},{"steps":null},{}]',
    ]
    files = [export_row(DAY, body, folder=f"copy{n}") for n, body in enumerate(bodies)]
    summaries = exports.daily_summaries(make_study(export_files=files).daily_files)
    assert rows(summaries, "steps", "sample_entries", "samples", "other_fields") == [
        (None, None, None, '{"steps":"2"}'),
        (None, None, None, '{"steps":2.0}'),
        (None, None, None, '{"steps":null}'),
        (None, None, None, "{}"),
        (2, 1, '{"1":6}', '{"steps":2}'),
    ]


def test_csv_snapshot_preserves_all_fields(make_study):
    record = daily_record(
        "tA", DAY, {"15": 60}, note='a;"b"', nested={"list": [1, None]}
    )
    study = make_study(export_files=[export_row(DAY, [record])])
    consolidation.publish_csv_snapshot(study)

    csv_row = dict(
        zip(*read_csv_rows(study.outputs.daily_csv_snapshots("dailies").path(TODAY)))
    )
    samples_field = {exports.SAMPLES_FIELD: json.loads(csv_row["samples"])}
    assert {**json.loads(csv_row["other_fields"]), **samples_field} == record
    assert (csv_row["steps"], csv_row["file_name"]) == ("", "dailies.json")


def test_undated_files_are_included_only_without_start_date(spark, make_study):
    files = [{"file_path": "dailies.json", "body": "[{}]"}]
    study = make_study(export_files=files)
    assert consolidation.consolidate_dailies(study).isEmpty()
    snapshot_df = spark.read.parquet(
        study.outputs.daily_snapshots("dailies").path(TODAY)
    )
    assert snapshot_df.schema == DAILY_SUMMARIES

    study = make_study(replace(PANEL_SETTINGS, start_date=None), export_files=files)
    assert consolidation.consolidate_dailies(study).count() == 1


def test_each_export_type_has_one_column_per_field(make_study):
    files = [
        export_row(DAY, [{"a": 1}, {"A": {"b": [2]}, "file_name": "own"}], "Stress"),
        export_row(DAY, '{"x.y":true}[]', "stress_sleep"),
        export_row(DAY, "[{}][{}]", "sleep"),
    ]
    study = make_study(export_files=files)
    consolidation.consolidate_types(study)

    stress_df = study.outputs.export_snapshots("stress").read(TODAY)
    assert stress_df.columns == [
        "A",
        "a_",
        "file_name_",
        "x.y",
        "file_name",
        "file_date",
    ]
    assert rows(stress_df) == [
        (None, None, None, "true", "stress_sleep.json", DAY),
        (None, "1", None, None, "Stress.json", DAY),
        ('{"b":[2]}', None, "own", None, "Stress.json", DAY),
    ]
    assert study.outputs.export_snapshots("epoch").read(TODAY).isEmpty()
    assert rows(study.outputs.rejected_files("all_types").read(TODAY), "body") == [
        ("[{}][{}]",)
    ]


def test_wide_schema_includes_all_sparse_fields(make_study):
    records = [{f"field{n}": n for n in range(start, 2005, 5)} for start in range(5)]
    settings = replace(PANEL_SETTINGS, export_types=("stress",))
    study = make_study(settings, export_files=[export_row(DAY, records, "stress")])
    consolidation.consolidate_types(study)

    snapshot = pq.read_table(
        study.outputs.export_snapshots("stress").path(TODAY), partitioning=None
    )
    assert snapshot.num_columns == 2005 + len(exports.LINEAGE_COLUMNS)
    assert all(
        snapshot[f"field{n}"].drop_null().to_pylist() == [str(n)] for n in range(2005)
    )


def test_number_literals_are_preserved_and_deduplicated_by_value(make_study):
    equal_groups = [
        ["0.0001", "1e-4", "10.0E-5"],
        ["-0.0", "0.0", "0e9"],
        ["[1.50]", "[15e-1]"],
    ]
    equal_groups += [
        ["60", "60.0", "6e1"],
        ["-1" + "0" * 17, "-1e17"],
        ["1" + "0" * 18, "1e18"],
    ]
    distinct_values = [
        "9007199254740993.0",
        "9007199254740992.0",
        "1" * 45,
        "1" * 44 + "2",
    ]
    distinct_values += ["1e400", '"1e-4"']
    values = [*distinct_values, *(value for group in equal_groups for value in group)]
    body = "[" + ",".join(f'{{"n": {value} }}' for value in values) + "]"
    study = make_study(export_files=[export_row(DAY, body, "dailies_stress")])

    expected = sorted(
        (f'{{"n":{value}}}',)
        for value in [*distinct_values, *(group[0] for group in equal_groups)]
    )
    records = exports.typed_records(study.typed_files)
    assert rows(records, "record") == expected
    assert rows(exports.daily_summaries(study.daily_files), "other_fields") == expected
    type_counts = rows(detect_schema_drift(records), "json_type", "records")
    assert type_counts == [("array", 1), ("number", 10), ("string", 1)]


def test_csv_snapshots_preserve_headers_and_filter_by_type_and_date(make_study):
    body = '[{"a":1e400,"A":{"b":[2.50]},"":"x;\\"y","file_name":"own","on":true,"no":null,"e":""}]'
    files = [
        export_row(DAY, body, "stress_sleep"),
        export_row(january(22), [{"early": 1}], "stress"),
    ]
    settings = replace(PANEL_SETTINGS, start_date=DAY, export_types=("stress", "epoch"))
    study = make_study(settings, export_files=files)
    column_counts = consolidation.publish_csv_exports(study)

    snapshots = {
        n: study.outputs.export_csv_snapshots(n) for n in ("stress", "epoch", "sleep")
    }
    assert read_csv_rows(snapshots["stress"].path(TODAY)) == [
        ["", "A", "a", "e", "no", "on", "file_name", "file_date"],
        [
            'x;"y',
            '{"b":[2.50]}',
            "1e400",
            "",
            "",
            "true",
            "stress_sleep.json",
            "2026-01-23",
        ],
    ]
    assert read_csv_rows(snapshots["epoch"].path(TODAY)) == [["file_name", "file_date"]]
    assert snapshots["sleep"].dates() == []
    assert rows(consolidation.describe_csv_exports(study, column_counts))[1:6] == [
        ("epoch", "file_name", 0, 0, 0, 0, None),
        ("stress", "", 1, 1, 0, 1, 'x;"y'),
        ("stress", "A", 1, 1, 1, 0, None),
        ("stress", "a", 1, 1, 0, 1, "1e400"),
        ("stress", "e", 1, 0, 0, 0, None),
    ]


def test_csv_snapshot_preserves_line_breaks_in_headers_and_values(make_study):
    record = {"a\rb": "x\ry", "c\r\nd": "x\r\ny", "e\n": '\n"\\', "f\r": "\r"}
    settings = replace(PANEL_SETTINGS, export_types=("stress",))
    study = make_study(settings, export_files=[export_row(DAY, [record], "stress")])
    column_stats = consolidation.describe_csv_exports(
        study, consolidation.publish_csv_exports(study)
    )
    lineage = {"file_name": "stress.json", "file_date": str(DAY)}
    assert dict(rows(column_stats, "column_name", "max_value")) == record | lineage


def test_upsert_keeps_most_complete_summary(make_study):
    for day_offset, sample_map in enumerate([{"1": 60}, {"1": 60, "2": 61}, {"3": 62}]):
        file = export_row(
            january(24 + day_offset), [daily_record("tA", DAY, sample_map)]
        )
        study = make_study(export_files=[file])
        upserts.upsert_daily_summaries(study)
    current_df = upserts.get_summaries_table(study).read()
    assert rows(current_df, "file_date", "samples") == [
        (january(25), '{"1":60,"2":61}')
    ]


def test_reading_summaries_without_payload_columns_returns_same_rows(make_study):
    # Synthetic cases: ties broken only by the samples, duplicates, and missing keys and values.
    batches = [
        [],
        [daily_record("tA", DAY, {"1": 60}, steps=5), daily_record("tB", DAY, None)]
        * 2,
        [
            daily_record("tA", DAY, {"1": 61}, steps=5),
            daily_record(None, DAY, {"1": 60}),
            {},
        ],
        [
            daily_record("tA", DAY, {"1": 99}),
            daily_record("tB", DAY, {}, calendarDate="never"),
        ],
    ]
    for records in batches:
        study = make_study(
            export_files=[export_row(DAY, records), export_row(DAY, None, "dailies_2")]
        )
        upserts.upsert_daily_summaries(study)
        table = upserts.get_summaries_table(study)
        assert rows(table.read(without=exports.PAYLOAD_COLUMNS)) == [
            row[:-2] for row in rows(table.read())
        ]
    current_rows = rows(table.read(), "token", "steps", "samples")
    assert current_rows == [("tA", 5, '{"1":61}'), ("tB", None, "null")]


def test_out_of_range_start_time_is_rejected_without_failing_the_run(make_study):
    invalid_starts = [{"startTimeInSeconds": start} for start in (2**63 - 1, -(10**15))]
    records = [
        daily_record("tA", DAY, {"15": 60}, **start) for start in [{}, *invalid_starts]
    ]
    files = make_study(export_files=[export_row(DAY, records)]).daily_files
    summaries = exports.to_summaries(exports.extract_daily_records(files))

    assert rows(samples.get_token_dates(summaries, PANEL_SETTINGS.zone)) == [
        ("tA", DAY)
    ]
    reasons = [
        rows(samples.rejected_summaries(summaries, z), "reason")
        for z in (PANEL_SETTINGS.zone, None)
    ]
    assert reasons == [[("beyond_calendar",)] * 2, [("overflow",)]]


def test_validation_quarantines_rejected_bodies_unchanged(make_study):
    bodies = {
        "sound": "[{}]",
        "mended": "{}[]",
        "cut": ' [{"a":1},\r\n{"é',
        "unread": None,
    }
    study = make_study(
        export_files=[{"file_path": p, "body": body} for p, body in bodies.items()]
    )
    assert rows(consolidation.validate_files(study)) == [
        ("cut", "rejected", 0),
        ("mended", "repaired", 1),
        ("sound", "ok", 1),
        ("unread", "rejected", 0),
    ]
    quarantined = study.outputs.rejected_files("all_files").read(TODAY)
    assert rows(quarantined) == [("cut", bodies["cut"]), ("unread", None)]
