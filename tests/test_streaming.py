"""Tests that streaming jobs match their batch SQL despite out-of-order arrival and failures."""

from __future__ import annotations

import random
import uuid
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kitwatch import Study, runtime
from kitwatch.plans import sql
from kitwatch.plans.panel import PANEL_SETTINGS
from kitwatch.schemas import INPUT_TABLES
from kitwatch.sources.store import Folder
from kitwatch.streaming.alerts import InactivityAlerts
from kitwatch.streaming.landing import (
    read_landing_stream,
    read_input_stream,
    replay_archive,
)
from kitwatch.streaming.sensors import DeviceDayCounts, LoanDayCounts, PairedDays
from kitwatch.streaming.timely import TimelyDeviceDays
from kitwatch.streaming.wearables import (
    DailyExports,
    HourlyCoverage,
    SampledDates,
    WearSessions,
)
from tests import awkward_study
from tests.support import (
    create_arrow_table,
    normalize_rows,
    daily_record,
    open_duckdb,
    enrolment_row,
    export_row,
    imei,
    january,
    midnight_epoch,
    rows,
    listing_row,
    write_study,
)


def append_to_landing(job, folder: Path, records: list):
    """Write records to a landing folder and return a streaming DataFrame that reads the folder."""
    schema = INPUT_TABLES[job.reads]
    folder.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(schema, records), folder / f"{uuid.uuid4().hex}.parquet"
    )
    return read_landing_stream(job.spark, str(folder), schema)


@pytest.mark.parametrize(
    ("job_type", "statement", "in_order", "last_table"),
    [
        (DailyExports, "stream_daily_exports", False, "rejected_files"),
        (HourlyCoverage, "stream_hourly_coverage", False, "seen_instants"),
        (WearSessions, "stream_wear_sessions", False, "seen_instants"),
        (LoanDayCounts, "stream_device_days", False, "seen_files"),
        (PairedDays, "stream_paired_days", False, "kit_days"),
        (TimelyDeviceDays, "stream_device_days_bounded_state", True, "set_aside"),
        (InactivityAlerts, "stream_silence_alerts", True, "last_seen"),
    ],
)
def test_output_is_exactly_once_after_crash_between_table_commits(
    spark, folders, tmp_path, monkeypatch, job_type, statement, in_order, last_table
):
    study = Study(spark, folders["awkward"], PANEL_SETTINGS)
    options = {"until": PANEL_SETTINGS.run_time} if job_type is InactivityAlerts else {}
    records = awkward_study.tables()[job_type.reads]
    random.Random(11).shuffle(records)
    if in_order:
        records.sort(key=lambda record: record[2])
    chunk_size = len(records) // 3
    landing_dir = tmp_path / "landing"
    original_create_text = Folder.create_text

    def fail_on_last_table(folder, *args):
        if f"{job.root}/{last_table}/" in folder.qualified:
            raise OSError("machine lost")
        original_create_text(folder, *args)

    job = job_type(study, **options)
    job.catch_up(append_to_landing(job, landing_dir, records[:chunk_size]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine"
    ):
        patch.setattr(Folder, "create_text", fail_on_last_table)
        job.catch_up(
            append_to_landing(job, landing_dir, records[chunk_size : 2 * chunk_size])
        )
    job = job_type(study, **options)
    job.catch_up(append_to_landing(job, landing_dir, records[2 * chunk_size :]))
    if job_type is InactivityAlerts:
        job.advance_clock(PANEL_SETTINGS.run_time)

    expected = (
        open_duckdb(folders["awkward"])
        .sql(sql.build_statement(statement))
        .to_arrow_table()
    )
    assert normalize_rows(
        job.result().select(expected.column_names).toArrow()
    ) == normalize_rows(expected)
    if job.reads == "export_files":
        rejected = rows(job.rejected_files.read(), "file_path")
        assert len(rejected) == len(set(rejected)) == 9


def test_late_sample_merges_two_stored_sessions(make_study, tmp_path):
    job, day = WearSessions(make_study()), january(1)

    def ingest(name: str, samples: dict) -> list[tuple]:
        file = export_row(day, [daily_record("tA", day, samples)], f"dailies_{name}")
        job.catch_up(append_to_landing(job, tmp_path / "landing", [file]))
        return [
            (start - midnight_epoch(day), end - midnight_epoch(day), n)
            for _, start, end, n in rows(job.result())
        ]

    assert ingest("first", {"-1800": 60, "1800": 60}) == [
        (-1800, -1800, 1),
        (1800, 1800, 1),
    ]
    assert ingest("late", {"0": 60, "1800": 61}) == [(-1800, 1800, 3)]


def test_late_sample_writes_delta_only_for_affected_session(
    spark, make_study, tmp_path
):
    job = WearSessions(make_study())
    days = [date(2025, month, 9) for month in (4, 5, 6)]
    records = [
        daily_record(token, day, {"0": 60}) for token in ("tA", "tB") for day in days
    ]
    job.catch_up(
        append_to_landing(job, tmp_path / "in", [export_row(january(1), records)])
    )
    initial_folders = set(job.sessions.folders_in_use())
    late_file = export_row(january(2), [daily_record("tA", days[0], {"60": 60})])
    job.catch_up(append_to_landing(job, tmp_path / "in", [late_file]))

    *existing_folders, new_folder = job.sessions.folders_in_use()
    assert set(existing_folders) == initial_folders
    assert rows(spark.read.parquet(new_folder), "token", "samples") == [
        ("tA", -1),
        ("tA", 2),
    ]
    assert rows(job.result(), "samples") == [(1,)] * 5 + [(2,)]


def test_start_time_in_milliseconds_yields_session_but_no_sampled_date(
    make_study, tmp_path
):
    start_ms = 1000 * midnight_epoch(january(1))
    sessions_job = WearSessions(make_study())
    dates_job = SampledDates(make_study())
    for day, series in ((1, {"0": 60}), (2, {"0": 60, "15": 61})):
        record = daily_record("tA", january(1), series, startTimeInSeconds=start_ms)
        stream = append_to_landing(
            sessions_job, tmp_path / "in", [export_row(january(day), [record])]
        )
        sessions_job.catch_up(stream)
    dates_job.catch_up(stream)

    assert rows(sessions_job.result()) == [("tA", start_ms, start_ms + 15, 2)]
    assert (
        rows(sessions_job.rejected_summaries.read()) == rows(dates_job.result()) == []
    )
    assert (
        rows(dates_job.rejected_summaries.read(), "reason")
        == [("beyond_calendar",)] * 2
    )


def test_record_resent_in_different_numeric_notation_is_deduplicated(
    make_study, tmp_path
):
    job = DailyExports(make_study())
    deliveries = [("0.0001", "9007199254740993.0"), ("1e-4", "9007199254740992.0")]
    for folder, numbers in enumerate(deliveries):
        body = '[{{"n":{}}},{{"n":{}}}]'.format(*numbers)
        job.catch_up(
            append_to_landing(
                job, tmp_path / "in", [export_row(january(1), body, folder=str(folder))]
            )
        )
    actual = [text[5:-1] for (text,) in rows(job.result(), "other_fields")]
    assert actual == ["0.0001", "9007199254740992.0", "9007199254740993.0"]


@pytest.mark.parametrize("spellings", [("60.0", "60"), ("60", "6e1")])
def test_deduplication_prefers_integer_notation_in_any_arrival_order(
    make_study, tmp_path, spellings
):
    job = DailyExports(make_study())
    for folder, steps in enumerate(spellings):
        file = export_row(january(1), f'[{{"steps":{steps}}}]', folder=str(folder))
        job.catch_up(append_to_landing(job, tmp_path / "in", [file]))
    assert rows(job.result(), "steps") == [(60,)]


def test_preferred_notation_replaces_only_records_with_same_file_name(
    make_study, tmp_path
):
    job = DailyExports(make_study())
    for steps, names in (("60.0", "abc"), ("60", "ab")):
        files = [
            export_row(january(1), f'[{{"steps":{steps}}}]', f"dailies_{n}", steps)
            for n in names
        ]
        job.catch_up(append_to_landing(job, tmp_path / "in", files))
    assert rows(job.result(), "file_name", "other_fields") == [
        ("dailies_a.json", '{"steps":60}'),
        ("dailies_b.json", '{"steps":60}'),
        ("dailies_c.json", '{"steps":60.0}'),
    ]


def test_late_file_appends_single_row_to_month_partition(make_study, tmp_path):
    job = DeviceDayCounts(make_study())
    job.catch_up(
        append_to_landing(
            job, tmp_path / "in", [listing_row(1, january(day)) for day in range(1, 31)]
        )
    )
    initial_files = set(Path(job.root, "counts").rglob("*.parquet"))
    job.catch_up(
        append_to_landing(job, tmp_path / "in", [listing_row(1, january(5), "late")])
    )

    [new_file] = set(Path(job.root, "counts").rglob("*.parquet")) - initial_files
    assert pq.read_metadata(new_file).num_rows == 1
    assert rows(job.result(), "files") == [(1,)] * 29 + [(2,)]


@pytest.mark.parametrize("job_type", [TimelyDeviceDays, InactivityAlerts])
def test_micro_batches_clean_up_staging_data(
    make_study, tmp_path, monkeypatch, job_type
):
    study = make_study()
    session = study.spark.newSession()
    isolated_study = Study(session, write_study(tmp_path), study.settings)
    job = job_type(isolated_study)
    staging_dir = tmp_path / "scratch"
    original_shared_folder = runtime.shared_folder
    monkeypatch.setattr(
        runtime,
        "shared_folder",
        lambda s: str(staging_dir) if s is session else original_shared_folder(s),
    )
    for day in (1, 2):
        job.catch_up(
            append_to_landing(job, tmp_path / "in", [listing_row(1, january(day))])
        )
    assert list(staging_dir.rglob("*")) == [staging_dir / "kitwatch"]


def test_duplicate_path_is_stored_once_and_earliest_timestamp_is_kept(
    make_study, tmp_path
):
    job = DeviceDayCounts(make_study())
    for hour in (12, 9):
        record = listing_row(1, january(5), stored_at=datetime(2026, 1, 5, hour))
        job.catch_up(append_to_landing(job, tmp_path / "in", [record]))
    assert rows(job.result()) == [
        ("air", imei(1), january(5), 1, datetime(2026, 1, 5, 9))
    ]
    assert job.seen_files.read().count() == len(job.seen_files.folders_in_use()) == 1


def test_in_order_arrivals_are_counted_from_new_paths_only(make_study, tmp_path):
    job = DeviceDayCounts(make_study())
    job.catch_up(
        append_to_landing(job, tmp_path / "in", [listing_row(1, january(5), "a")])
    )
    job._counts.append = append_spy = Mock(wraps=job._counts.append)
    next_batch = [
        listing_row(1, january(5), name, stored_at=datetime(2026, 1, 6))
        for name in "abb"
    ]
    job.catch_up(append_to_landing(job, tmp_path / "in", next_batch))

    [input_file] = append_spy.call_args.args[0].inputFiles()
    assert job.seen_files.folders_in_use()[-1] in input_file
    assert rows(job.result()) == [
        ("air", imei(1), january(5), 2, datetime(2026, 1, 5, 12))
    ]


def test_duplicate_path_fills_null_first_stored_at(make_study, tmp_path):
    job, (path, size, noon) = DeviceDayCounts(make_study()), listing_row(1, january(5))

    def ingest(*records: tuple) -> list[tuple]:
        job.catch_up(append_to_landing(job, tmp_path / "in", list(records)))
        return rows(job.result(), "files", "first_stored_at")

    assert ingest((None, None, noon), ("", size, noon)) == []
    assert ingest((path, size, None), (path, None, None)) == [(1, None)]
    assert ingest((path, size, noon)) == [(1, noon)]
    assert ingest((path, size, None)) == ingest() == [(1, noon)]


def test_duplicate_path_adds_zero_count_day_for_newly_registered_loan(
    make_study, tmp_path
):
    for enrolment in ([], [enrolment_row("001", static_imei=imei(1))]):
        job = LoanDayCounts(
            make_study(study_batches=[("january", january(22))], enrolment=enrolment)
        )
        job.catch_up(
            append_to_landing(job, tmp_path / "in", [listing_row(1, january(23))])
        )
    assert rows(job.result(), "files", "first_stored_at") == [
        (0, datetime(2026, 1, 23, 12))
    ]


def test_unordered_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    folder = write_study(
        tmp_path, device_listing=[listing_row(1, january(n)) for n in range(30, 0, -1)]
    )
    study = Study(session, folder, replace(PANEL_SETTINGS, batch_bytes=1))
    job = TimelyDeviceDays(study, lateness_days=1, state_partitions=1)
    query = job.start(read_input_stream(study, job.reads, job.in_order))
    query.awaitTermination()

    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert max(metrics.numRowsUpdated for metrics in state_metrics) == 10
    assert "rocksdbPutCount" in state_metrics[0].customMetrics
    assert rows(job.result(), "files") == [(1,)] * 30


def test_state_is_evicted_for_closed_days(make_study, tmp_path):
    job = TimelyDeviceDays(make_study(), lateness_days=1)
    job.catch_up(
        append_to_landing(
            job, tmp_path / "in", [listing_row(1, january(day)) for day in range(1, 21)]
        )
    )
    noon = datetime.combine(january(21), time(12))
    late_records = [
        listing_row(1, january(day), "late", stored_at=noon) for day in (19, 20, 21, 31)
    ]
    query = job.start(append_to_landing(job, tmp_path / "in", late_records))
    query.awaitTermination()

    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    assert rows(job.set_aside.read(), "file_date") == [(january(19),), (january(31),)]
    assert sum(files for (files,) in rows(job.result(), "files")) == 22


def test_catch_up_raises_when_out_of_order_files_are_dropped(make_study, tmp_path):
    job = TimelyDeviceDays(make_study())
    job.catch_up(append_to_landing(job, tmp_path / "in", [listing_row(1, january(20))]))
    with pytest.raises(RuntimeError, match="stored_at order"):
        job.catch_up(
            append_to_landing(job, tmp_path / "in", [listing_row(1, january(2))])
        )


def test_long_running_query_fails_fast_after_dropping_files(make_study, tmp_path):
    job = TimelyDeviceDays(make_study(), state_partitions=1)
    query = job.start(
        append_to_landing(job, tmp_path / "in", [listing_row(1, january(20))]),
        every="0 seconds",
    )
    with pytest.raises(StreamingQueryException, match="stored_at order"):
        for day in (2, 21, 22):
            query.processAllAvailable()
            append_to_landing(job, tmp_path / "waiting", [listing_row(1, january(day))])
            [file] = (tmp_path / "waiting").iterdir()
            file.rename(tmp_path / "in" / file.name)
    query.stop()
    assert rows(job.result(), "file_date") == [(january(20),)]


def test_alert_opens_on_event_time_timeout_and_closes_on_next_file(
    make_study, tmp_path
):
    enrolment = [enrolment_row("001", static_imei=imei(1))]
    job = InactivityAlerts(
        make_study(study_batches=[("january", january(22))], enrolment=enrolment)
    )
    last_seen = datetime(2026, 1, 22, 12)
    alert = ("air", imei(1), last_seen, last_seen + timedelta(hours=36))

    job.catch_up(
        append_to_landing(
            job,
            tmp_path / "in",
            [listing_row(1, january(22)), listing_row(2, january(25))],
        )
    )
    assert rows(job.result()) == [(*alert, None)]
    job.catch_up(append_to_landing(job, tmp_path / "in", [listing_row(1, january(26))]))
    assert rows(job.result()) == [(*alert, datetime(2026, 1, 26, 12))]


def test_replay_emits_each_row_once_in_arrival_order(make_study, tmp_path):
    listing = [listing_row(1, january(day)) for day in (1, 2, *[3] * 20)]
    archive_df = make_study(device_listing=listing).table("device_listing")
    batch_sizes = []
    for stream in replay_archive(archive_df):
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path)
        )
        query.awaitTermination()
    assert batch_sizes == [1, 1, 20]
