"""Tests for the outputs written by the text snapshot jobs. All summaries are synthetic."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import udf

from kitwatch import Study
from kitwatch.jobs import wearables as jobs
from kitwatch.jobs.consolidation import publish_csv_exports
from kitwatch.operators import report, wearables
from kitwatch.plans.panel import PANEL_SETTINGS
from kitwatch.runtime import run_concurrently
from kitwatch.schemas import HOURLY_COVERAGE
from kitwatch.sources import history
from tests.support import (
    ZONE,
    read_csv_rows,
    daily_record,
    enrolment_row,
    export_row,
    january,
    midnight_epoch,
    max_intermediate_rows,
    rows,
    summary,
)

DAY = january(23)
WEARER_TABLES = {
    "enrolment": [enrolment_row("001")],
    "account_links": [("L1", "001")],
    "wearable_accounts": [("L1", "tA")],
}


def test_publishes_zero_counts_without_a_dated_snapshot(make_study):
    undated_summary = summary("tA", DAY, {"1": 60}, snapshot_path="dailies_old.csv")
    study = make_study(**WEARER_TABLES, snapshot_rows=[undated_summary])

    assert rows(jobs.publish_overview(study, study.summaries)) == [
        ("001", "tA", 0, None, None)
    ]
    hourly_df = jobs.publish_hourly_coverage(
        study, study.summaries, PANEL_SETTINGS.run_date
    )
    csv_rows = read_csv_rows(
        study.outputs.hourly_coverage.path(PANEL_SETTINGS.run_date)
    )
    assert csv_rows == [HOURLY_COVERAGE.names, ["001", "", "", "", ""]]
    availability_df = report.compute_wearable_availability(
        report.get_sampled_dates(hourly_df)
    )
    assert rows(availability_df) == [("001", "garmin", 0, [])]


@pytest.mark.parametrize("event_is_lost", [False, True])
def test_scans_snapshot_once_and_logs_rejects_by_reason(
    spark, make_study, caplog, monkeypatch, event_is_lost
):
    if event_is_lost:
        monkeypatch.setattr(Observation, "get", {})
    valid = {"1": 60, "2": 61, "3": None}
    truncated = "{'1': 6"
    records = [
        summary("tA", DAY, series) for series in (valid, truncated, truncated, {}, None)
    ]
    records += [summary(None, DAY, valid), summary("tA", DAY, valid, start_epoch="nan")]
    study = make_study(**WEARER_TABLES, snapshot_rows=records)
    rows_read = spark.sparkContext.accumulator(0)
    count_reads = udf(lambda text: rows_read.add(1) or text).asNondeterministic()
    summaries_df = study.summaries.withColumn("samples", count_reads("samples"))
    with caplog.at_level(logging.INFO, "kitwatch"):
        hourly_df = jobs.publish_hourly_coverage(study, summaries_df, DAY)

    assert rows_read.value == len(records)
    assert (
        "the snapshot of 2026-01-23 has 7 summaries with 2 samples; "
        "rejected: 2 bad_map, 1 no_start, 1 no_token, 0 beyond_calendar"
    ) in caplog.messages
    assert rows(hourly_df.filter("measurements > 0")) == [("001", "tA", DAY, 0, 2)]
    assert rows(study.outputs.rejected_summaries.read(DAY), "reason", "samples") == [
        *[("bad_map", truncated)] * 2,
        ("no_start", str(valid)),
        ("no_token", str(valid)),
    ]


def test_overview_scans_summaries_once(spark, make_study):
    records = [summary(token, DAY, None) for token in ("tA", "tA", None)]
    records += [
        summary("tA", january(25), None),
        summary("tB", DAY, None, calendar_date=None),
    ]
    study = make_study(
        enrolment=[enrolment_row(number) for number in ("001", "001", "002", None)],
        account_links=[("L1", "001")],
        wearable_accounts=[("L1", "tA"), ("L1", "tB")],
        snapshot_rows=records,
    )
    rows_read = spark.sparkContext.accumulator(0)
    count_reads = udf(lambda token: rows_read.add(1) or token).asNondeterministic()
    overview_df = jobs.publish_overview(
        study, study.summaries.withColumn("token", count_reads("token"))
    )

    assert rows(overview_df) == [
        ("001", "tA", 2, DAY, january(25)),
        ("001", "tB", 0, DAY, january(25)),
        ("002", None, 0, None, None),
    ]
    assert rows_read.value == len(records)


def test_dated_hourly_coverage_matches_handoff_table_without_rereading_it(
    make_study, monkeypatch
):
    monkeypatch.setattr(
        history, "write_table", write_spy := Mock(wraps=history.write_table)
    )
    study = make_study(
        enrolment=[
            enrolment_row(number) for number in ("001", "001", "002", "003", None)
        ],
        account_links=[("L1", "001"), ("L1", "002"), (None, "003")],
        wearable_accounts=[("L1", "tA"), ("L1", "tA"), ("L1", None)],
        snapshot_rows=[
            summary(t, DAY, s) for t in ("tA", "tA", None) for s in ({"1": 60}, None)
        ],
    )
    handoff_rows = rows(jobs.publish_hourly_coverage(study, study.summaries, DAY))

    dated_output = study.outputs.hourly_coverage
    run_date = PANEL_SETTINGS.run_date
    assert (
        rows(dated_output.read(run_date)) == handoff_rows
        and len(handoff_rows) == 2 * 24 + 1
    )
    [written_df] = [
        call.args[0]
        for call in write_spy.call_args_list
        if call.args[1] == dated_output.path(run_date)
    ]
    assert written_df.inputFiles() == []


def test_statistics_use_latest_csv_snapshot_by_date(spark, make_study):
    def publish_snapshot(day: int, *records: dict) -> None:
        settings = replace(
            PANEL_SETTINGS,
            run_time=datetime(2026, 1, day, 7),
            export_types=("dailies",),
        )
        publish_csv_exports(
            make_study(settings, export_files=[export_row(DAY, list(records))])
        )

    def compute_statistics() -> list[tuple]:
        jobs.publish_csv_statistics(study)
        return rows(jobs.read_statistics(study))

    study = make_study(**WEARER_TABLES)
    empty_stats = [("001", "tA", 0, None, None, 0, 0, 0)]
    assert compute_statistics() == empty_stats
    publish_snapshot(26, {"userAccessToken": "tA"})
    assert compute_statistics() == empty_stats

    extra_fields = {
        "token": "tB",
        "UserAccessToken": "tB",
        "a\r": 'two\nlines; "quoted"',
    }
    resent_records = [
        daily_record("tA", DAY, {"0": 60, str(offset): 61}) | extra_fields
        for offset in (15, 3600)
    ]
    publish_snapshot(29, *resent_records, daily_record("tA", january(24), {"x": 60}))
    publish_snapshot(28, daily_record("tA", january(1), {"0": 60}))
    assert compute_statistics() == [("001", "tA", 2, DAY, january(24), 24, 2, 3)]
    assert rows(study.outputs.rejected_summaries.read(january(29)), "reason") == [
        ("bad_map",)
    ]

    locations = {"snapshot_rows": study.outputs.export_csv_snapshots("dailies").root}
    downstream_study = Study(spark, None, replace(PANEL_SETTINGS, locations=locations))
    assert (
        rows(downstream_study.summaries, "snapshot_path")
        == [("dailies_2026-01-29",)] * 3
    )


def test_statistics_do_not_read_sensor_kit_tables(spark, make_study):
    full_study = make_study(**WEARER_TABLES)
    study = Study(
        spark,
        None,
        full_study.settings,
        **{name: full_study.table(name) for name in WEARER_TABLES},
    )
    jobs.publish_csv_statistics(study)
    assert rows(jobs.read_statistics(study)) == [("001", "tA", 0, None, None, 0, 0, 0)]


def test_concurrent_steps_share_the_same_holders_dataframe(spark, make_study):
    study = make_study(**WEARER_TABLES).settled
    first_df, second_df = run_concurrently(
        spark, lambda: study.holders, lambda: study.settled.holders
    )
    assert first_df is second_df and rows(first_df) == [("001", "tA")]


def test_samples_are_sorted_by_token_and_time_across_files(make_study):
    series = {str(offset): 60 for offset in (900, -30, 86_400, 15)}
    summaries = [
        summary(token, january(day), series) for day in (24, 22, 23) for token in "BA"
    ]
    study = make_study(snapshot_rows=summaries)
    jobs.publish_samples(study)

    part_files = sorted(Path(study.outputs.path("heart_rate_samples")).glob("part-*"))
    stored_rows = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    sort_keys = [(row["token"], row["sample_epoch"]) for row in stored_rows]
    assert len(sort_keys) == 24
    assert sort_keys == sorted(sort_keys)


def test_samples_are_sorted_at_day_granularity(make_study, monkeypatch):
    series = dict.fromkeys(map(str, range(86_340, -1, -60)), 60)
    study = make_study(snapshot_rows=[summary(token, DAY, series) for token in "BA"])
    dfs_by_path, original_write = {}, jobs.write_table

    def write_spy(df, path, *args, **kwargs):
        dfs_by_path[path] = df
        original_write(df, path, *args, **kwargs)

    monkeypatch.setattr(jobs, "write_table", write_spy)
    assert jobs.publish_samples(study).count() == 2880
    samples_df = dfs_by_path[study.outputs.path("heart_rate_samples")]
    assert max_intermediate_rows(samples_df) <= 8
    assert list(map(tuple, samples_df.collect())) == rows(samples_df)


def test_typed_snapshots_store_maps_and_are_partitioned_by_snapshot(spark, make_study):
    older_snapshot = {"snapshot_path": "dailies_2026-01-24.csv"}
    summaries = [
        summary("tA", DAY, {"15": 60, "-30": None}, steps="240.0", **older_snapshot),
        summary("tB", DAY, "{'15': 6", steps="many", **older_snapshot),
        summary("tC", DAY, {}),
    ]
    study = make_study(snapshot_rows=summaries)
    assert jobs.convert_text_snapshots(study).count() == 3

    partition_df = spark.read.parquet(
        study.outputs.path("typed_snapshots/snapshot=dailies_2026-01-24.csv")
    )
    assert rows(
        partition_df, "token", "start_epoch", "steps", "map_status", "samples"
    ) == [
        ("tA", midnight_epoch(DAY), 240, "ok", {15: 60, -30: None}),
        ("tB", midnight_epoch(DAY), None, "bad", None),
    ]


def test_day_coverage_merges_many_tokens_per_participant(make_study):
    tokens = [f"t{number}" for number in range(40)]
    study = make_study(
        **{**WEARER_TABLES, "wearable_accounts": [("L1", token) for token in tokens]},
        snapshot_rows=[
            summary(t, DAY, {"0": 60, str(1800 * n): 60}) for n, t in enumerate(tokens)
        ],
    )
    coverage_df = wearables.compute_day_coverage(study.holders, study.sample_days, ZONE)
    assert rows(coverage_df) == [("001", DAY, 24, 20, 20 / 24, 86_400 - 39 * 1800)]


def test_invalid_measures_are_quarantined_with_reason(make_study):
    start_in_millis = {"startTimeInSeconds": 1000 * midnight_epoch(DAY)}
    weight_record = {"userAccessToken": "tA", "weightGrams": 70_000, **start_in_millis}
    files = [
        export_row(
            DAY, [daily_record("tA", DAY, {"0": 60}, steps=7, **start_in_millis)]
        ),
        export_row(
            DAY, [daily_record("tA", DAY, None, stressByOffset={"x": 1})], "stress"
        ),
        export_row(DAY, [weight_record], "bodycomposition"),
        export_row(DAY, "[{", "sleep_stress"),
    ]
    study = make_study(**WEARER_TABLES, export_files=files)
    assert rows(jobs.publish_measures(study)) == [
        ("001", "tA", "steps", DAY, 1, 7, 7, 7.0)
    ]

    outputs = study.outputs
    run_date = PANEL_SETTINGS.run_date
    assert rows(
        outputs.rejected_readings.read(run_date), "measure", "reason", "samples"
    ) == [
        ("heart_rate", "beyond_calendar", '{"0":60}'),
        ("stress", "bad_map", '{"x":1}'),
        ("weight", "beyond_calendar", "70000"),
    ]
    assert rows(outputs.rejected_files("measures").read(run_date), "body") == [("[{",)]
