"""Report tests on a study small enough to verify by hand. Participants and tokens are synthetic."""

from __future__ import annotations

import logging
import re
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from kitwatch.jobs import report as jobs
from kitwatch.jobs import wearables
from kitwatch.jobs.morning import run_morning
from kitwatch.jobs.roster import publish_rosters
from kitwatch.operators import report
from kitwatch.plans.panel import PANEL_SETTINGS
from kitwatch.schemas import ROSTER
from tests.support import (
    read_csv_rows,
    daily_record,
    enrolment_row,
    export_row,
    imei,
    january,
    rows,
    summary,
    listing_row,
)

MONDAY_SETTINGS = replace(
    PANEL_SETTINGS, run_time=datetime(2026, 1, 26, 7), sensor_types=("static",)
)
WEARABLE_SERIES = [
    ("tA", january(23), {"15": 60, "30": 61}),
    ("tA", january(23), {"15": 60, "30": 61, "45": 62, "3600": 70}),
    ("tA", january(24), {}),
    ("tA", january(25), {"x": 60}),
    ("tB", january(23), {"86399": 80, "86400": 81}),
    ("tZ", january(23), {"15": 90}),
]
STUDY = {
    "study_batches": [("january", january(22))],
    "enrolment": [
        enrolment_row(
            "001", static_imei=imei(1), static_code="S1", returned_at="25-01-2026"
        ),
        enrolment_row("002", static_imei=imei(2), static_code="S2"),
        enrolment_row("003", static_imei=imei(3), static_code="S3", email=None),
        enrolment_row("004"),
    ],
    "account_links": [("L1", "001"), ("L2", "002"), ("L4", "004")],
    "wearable_accounts": [("L1", "tA"), ("L1", "tA2"), ("L2", "tB"), ("L4", "tD")],
    "device_listing": [
        *(listing_row(1, january(day)) for day in (21, 22, 22, 25)),
        listing_row(1, january(22), "second", stored_at=datetime(2026, 1, 24, 7)),
        listing_row(2, january(26), stored_at=datetime(2026, 1, 26, 1)),
        listing_row(3, january(23)),
        listing_row(9, january(23)),
    ],
    "snapshot_rows": [summary(*series) for series in WEARABLE_SERIES],
    "export_files": [
        export_row(january(25), [daily_record(*series) for series in WEARABLE_SERIES]),
        export_row(january(25), '[{"cut off', "dailies_2"),
    ],
}
MATRIX = [
    [*report.MATRIX_COLUMNS, "2026-01-22", "2026-01-23", "2026-01-24", "2026-01-26"],
    ["001", "", "", "", "1", "garmin", "", "yes", "", ""],
    ["001", "p001@example.org", imei(1), "S1", "2", "static", "yes", "", "", ""],
    ["002", "", "", "", "2", "garmin", "", "yes", "yes", ""],
    ["002", "p002@example.org", imei(2), "S2", "1", "static", "", "", "", "yes"],
    ["003", "", "", "", "0", "garmin", "", "", "", ""],
    ["003", "", imei(3), "S3", "1", "static", "", "yes", "", ""],
    ["004", "", "", "", "0", "garmin", "", "", "", ""],
    ["004", "p004@example.org", "", "", "0", "static", "", "", "", ""],
]


def read_matrix(study, batch="january") -> list[list[str]]:
    return read_csv_rows(f"{study.outputs.reports}/batch={batch}")


def test_report_publishes_matrix_and_rerun_overwrites_only_its_own_batch(make_study):
    study = make_study(MONDAY_SETTINGS, **STUDY)
    jobs.publish_report(study)
    assert read_matrix(study) == MATRIX

    jobs.publish_report(
        make_study(MONDAY_SETTINGS, enrolment=[enrolment_row("009", "later")])
    )
    assert read_matrix(study) == MATRIX
    jobs.publish_report(make_study(MONDAY_SETTINGS, enrolment=[enrolment_row("004")]))
    assert read_matrix(study) == [row[:6] for row in (MATRIX[0], *MATRIX[-2:])]


def test_all_loan_days_adds_columns_for_days_without_data(make_study):
    study = make_study(replace(MONDAY_SETTINGS, all_loan_days=True), **STUDY)
    jobs.publish_report(study)
    assert [row[9] for row in read_matrix(study)] == ["2026-01-25", *[""] * 8]


def test_morning_pipeline_stops_on_stage_failure_and_completes_on_rerun(
    make_study, monkeypatch, caplog
):
    def raise_executor_lost(*_):
        raise OSError("executor lost")

    study = make_study(MONDAY_SETTINGS, **{**STUDY, "snapshot_rows": []})
    outputs = study.outputs
    run_date = MONDAY_SETTINGS.run_date
    with monkeypatch.context() as patch, pytest.raises(OSError, match="executor lost"):
        patch.setattr(wearables, "replace_handoff", raise_executor_lost)
        run_morning(study)
    assert "wearable statistics for 2026-01-26 failed" in caplog.text
    assert not Path(outputs.reports).exists()
    with pytest.raises(FileNotFoundError):
        wearables.read_handoff(study)

    with caplog.at_level(logging.INFO, "kitwatch"):
        run_morning(study)
    assert "report for 2026-01-26 finished" in caplog.text
    with pytest.raises(wearables.StaleHandoffError, match="2026-01-26"):
        wearables.read_handoff(study.with_settings(run_time=PANEL_SETTINGS.run_time))
    assert read_matrix(study) == MATRIX
    assert outputs.daily_snapshots("dailies").read_all().count() == len(WEARABLE_SERIES)
    assert rows(outputs.rejected_files("dailies").read(run_date), "body") == [
        ('[{"cut off',)
    ]
    rejected = rows(outputs.rejected_summaries.read(run_date), "reason", "samples")
    assert rejected == [("bad_map", '{"x":60}')]
    assert sorted(read_csv_rows(outputs.wearable_overview.path(run_date))[1:]) == [
        ["001", "tA", "3", "2026-01-23", "2026-01-25"],
        ["001", "tA2", "0", "2026-01-23", "2026-01-25"],
        ["002", "tB", "1", "2026-01-23", "2026-01-23"],
        ["003", "", "0", "", ""],
        ["004", "tD", "0", "", ""],
    ]
    hourly_rows = rows(outputs.hourly_coverage.read(run_date))
    assert len(hourly_rows) == 3 * 24 + 2
    assert [row for row in hourly_rows if row[-1] != 0] == [
        ("001", "tA", january(23), 0, 3),
        ("001", "tA", january(23), 1, 1),
        ("002", "tB", january(23), 23, 1),
        ("002", "tB", january(24), 0, 1),
        ("003", None, None, None, None),
        ("004", None, None, None, None),
    ]


def test_device_overview_aggregates_file_counts_per_loan_and_days_per_role(make_study):
    study = make_study(
        MONDAY_SETTINGS,
        study_batches=[("early", january(10)), ("january", january(22))],
        enrolment=[
            enrolment_row(
                "001", "early", static_imei=imei(1), returned_at="20-01-2026"
            ),
            enrolment_row(
                "001", "early", static_imei=imei(2), returned_at="20-01-2026"
            ),
            enrolment_row("002", static_imei=imei(1)),
        ],
        device_listing=[
            listing_row(1, january(11)),
            listing_row(1, january(23), root="TRACK"),
        ],
    )
    overview_df = report.build_device_overview(study.assignments, study.deliveries)
    assert rows(
        overview_df, "participant_id", "imei", "total_files_present", "days"
    ) == [
        ("001", imei(1), 1, [january(11)]),
        ("001", imei(2), 0, [january(11)]),
        ("002", imei(1), 0, []),
    ]


def test_unknown_sensor_type_raises(make_study):
    with pytest.raises(ValueError, match="sensor types"):
        jobs.publish_report(
            make_study(replace(PANEL_SETTINGS, sensor_types=("static", "noise")))
        )


def test_backfill_is_point_in_time_and_overwrites_only_its_date_range(
    spark, make_study
):
    study = make_study(MONDAY_SETTINGS, **STUDY)
    counts_df = jobs.backfill_counts(study, january(21), january(25)).filter(
        "participant_id = '001'"
    )
    actual = rows(counts_df, "run_date", "total_files_present", "days_present")
    assert [(run_date.day, *rest) for run_date, *rest in actual] == [
        (22, 0, 0),
        (23, 1, 1),
        (24, 1, 1),
        (25, 2, 1),
    ]

    jobs.backfill_counts(make_study(MONDAY_SETTINGS), january(23), january(24))
    stored_df = spark.read.parquet(study.outputs.file_counts)
    assert rows(stored_df.select("run_date").distinct()) == [
        (january(22),),
        (january(25),),
    ]


def test_roster_rerun_overwrites_only_its_own_batches_even_when_empty(make_study):
    batches = ("kept", "changed", "emptied")
    study = make_study(enrolment=[enrolment_row("001", batch) for batch in batches])
    publish_rosters(study)
    updates = [
        enrolment_row("002", "changed"),
        enrolment_row("001", "emptied", participates="Nee"),
    ]
    publish_rosters(make_study(enrolment=updates))

    rosters = [
        read_csv_rows(f"{study.outputs.rosters}/batch={batch}") for batch in batches
    ]
    assert all(roster[0] == ROSTER.names for roster in rosters)
    assert [[row[1] for row in roster[1:]] for roster in rosters] == [
        ["001"],
        ["002"],
        [],
    ]


def test_report_is_invariant_to_duplicates_row_order_and_partitioning(make_study):
    tables = {
        name: 3 * records[::-1]
        for name, records in STUDY.items()
        if name != "study_batches"
    }
    study = make_study(MONDAY_SETTINGS, **{**STUDY, **tables})
    jobs.publish_report(
        study.with_tables(**{n: study.table(n).repartition(5) for n in tables})
    )
    assert read_matrix(study) == MATRIX


def test_matrix_scan_prunes_partitions_by_batch(make_study, monkeypatch, capsys):
    written_dfs = []
    monkeypatch.setattr(
        jobs, "write_table", lambda matrix_df, *_: written_dfs.append(matrix_df)
    )
    jobs.publish_report(make_study(MONDAY_SETTINGS, **STUDY))
    written_dfs[0].explain("formatted")
    assert re.search(r"PartitionFilters: .*batch#\d+ = \w+", capsys.readouterr().out)


def test_single_file_matrix_is_sorted_without_a_shuffle(
    make_study, monkeypatch, capsys
):
    monkeypatch.setattr(jobs, "write_table", lambda matrix_df, *_: matrix_df.explain())
    jobs.publish_report(make_study(MONDAY_SETTINGS, **STUDY))
    plan = capsys.readouterr().out
    assert "Sort" in plan and "Exchange" not in plan


def test_multi_file_matrix_preserves_row_order(make_study, monkeypatch):
    monkeypatch.setattr(jobs, "_ROWS_PER_FILE", 3)
    study = make_study(MONDAY_SETTINGS, **STUDY)
    jobs.publish_report(study)
    assert len(list(Path(study.outputs.reports).glob("batch=january/part-*"))) == 3
    assert read_matrix(study) == MATRIX
