"""End-to-end CLI tests that process one batch from raw files to its report. All data is synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from kitwatch.cli import main
from tests.support import read_csv_rows, daily_record, imei, january, rows, listing_row

ENROLMENT = f"""\
Studienummer;Deelname;Naam;Email;pakket verstuurd;pakket retour;IMEI statisch;\
Short code statisch;IMEI dynamisch;Short code dynamisch;GPS
001;Ja;Person A;a@example.org;;25-01-2026;{imei(1)};S1;{imei(2)};D1;G1
002;Nee;Person B;b@example.org;;;;;;;
"""
MATRIX = [
    ["001", "a@example.org", imei(2), "D1", "0", "dynamic", "", ""],
    ["001", "", "", "", "1", "garmin", "", "yes"],
    ["001", "a@example.org", imei(31), "G1", "1", "gps", "", "yes"],
    ["001", "a@example.org", imei(1), "S1", "1", "static", "yes", ""],
]


def write_text_files(base_dir: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text)


@pytest.fixture
def run(spark, tmp_path):
    record = json.dumps(daily_record("tA", january(23), {"15": 60}))
    files = {
        "enrolment.csv": ENROLMENT,
        "trackers.csv": f"QR CODE;IMEI\nG1;{imei(31)}\n",
        "account_links.csv": "random_nr;AID\n07;001\n",
        "wearable_accounts.csv": "random_nr;access token\n07;tA\n",
        f"device_listing/{listing_row(1, january(22))[0]}": "reading",
        f"device_listing/{listing_row(31, january(23), root='TRACK')[0]}": "position",
        "export_files/2026-01-24/Dailies.json": f"{record},{record}[]",
    }
    write_text_files(tmp_path / "in", files)
    path_args = ["--input", str(tmp_path / "in"), "--output", str(tmp_path / "out")]
    batch_args = [
        "--batch",
        "january",
        "--send-date",
        "2026-01-22",
        "--run-time",
        "2026-01-26 07:00",
    ]
    return lambda *command: main([*command, *path_args, *batch_args])


def test_morning_command_uses_stored_roster(run, tmp_path):
    write_text_files(
        tmp_path / "in", {f"device_listing/{listing_row(1, january(22))[0]}": ""}
    )
    run("roster")
    write_text_files(tmp_path / "in", {"enrolment.csv": "no longer readable"})
    run("morning", "--table", "roster", str(tmp_path / "out/rosters"))
    assert read_csv_rows(tmp_path / "out/reports/batch=january")[1:] == MATRIX


def test_csv_snapshot_respects_export_types_and_start_date(run, tmp_path):
    snapshot_dir = tmp_path / "out/exports_csv/dailies/snapshot_date=2026-01-26"
    run("csv-snapshot", "--export-types", "dailies")
    assert [line[0] for line in read_csv_rows(snapshot_dir)] == [
        "calendarDate",
        "2026-01-23",
    ]
    run("csv-snapshot", "--export-types", "dailies", "--start-date", "2026-01-25")
    assert read_csv_rows(snapshot_dir) == [["file_name", "file_date"]]


def test_builds_wearable_stats_and_report_from_csv_snapshot(run, tmp_path):
    run("csv-snapshot", "--export-types", "dailies")
    run("csv-wearables")
    run("report", "--sensors-since", "2026-01-22")
    assert read_csv_rows(tmp_path / "out/reports/batch=january")[1:] == MATRIX


def test_search_filters_sensor_files_by_folder_date(run, tmp_path):
    search_args = ["%.txt", "--dates", "folders", "--first", "2026-01-23"]
    run(
        "search",
        str(tmp_path / "in"),
        *search_args,
        "--save",
        str(tmp_path / "found.csv"),
    )
    actual = [line[1:4] for line in read_csv_rows(tmp_path / "found.csv")[1:]]
    assert actual == [[f"_{imei(31)}.txt", "2026-01-23", "8"]]


def test_start_date_does_not_filter_other_measures_in_export_directory(
    spark, run, tmp_path
):
    weight_record = daily_record("tA", january(2), None, weightGrams=70_000)
    write_text_files(
        tmp_path / "in",
        {"export_files/2026-01-02/bodycomposition.json": json.dumps([weight_record])},
    )
    run("measures", "--start-date", "2026-01-25")
    measures_df = spark.read.parquet(str(tmp_path / "out/daily_measures"))
    assert rows(measures_df, "measure") == [("weight",)]


def test_refresh_picks_up_new_files_and_a_corrected_roster(run, tmp_path):
    run("refresh")
    assert read_csv_rows(tmp_path / "out/reports/batch=january")[1:] == MATRIX
    write_text_files(
        tmp_path / "in", {f"device_listing/{listing_row(1, january(23))[0]}": "reading"}
    )
    write_text_files(
        tmp_path / "in", {"enrolment.csv": ENROLMENT.replace(imei(2), imei(1))}
    )
    run("refresh")
    _, dynamic, *_, static = read_csv_rows(tmp_path / "out/reports/batch=january")
    assert static[4:] == ["2", "static", "yes", "yes"]
    assert dynamic[4:] == ["2", "dynamic", "yes", "yes"]


def test_stream_command_exports_stored_results(run, tmp_path):
    run("stream", "hourly_coverage", "--save", str(tmp_path / "hours.csv"))
    assert read_csv_rows(tmp_path / "hours.csv")[1:] == [
        ["001", "tA", "2026-01-23", "0", "1"]
    ]


def test_query_saves_result_without_overwriting_existing_output(run, tmp_path):
    output_path = str(tmp_path / "silent.csv")
    run("query", "silent_devices", "--save", output_path)
    assert read_csv_rows(output_path)[1:] == [
        ["january", "001", "dynamic", imei(2), "never_seen", ""]
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        run("query", "device_loans", "--save", output_path)


def test_lists_every_query_with_its_description(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("completeness_report ") for line in lines)
    assert all(line.endswith(".") for line in lines)
