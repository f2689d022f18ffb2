"""Read and write tests for CSV, directory trees, dated snapshots and incremental tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from kitwatch import Study
from kitwatch.operators.wearables import summarise_tokens
from kitwatch.plans.panel import PANEL_SETTINGS
from kitwatch.runtime import StagingScope
from kitwatch.schemas import (
    DATE,
    EXPORT_FILES,
    HOURLY_COVERAGE,
    LONG,
    TEXT,
    TRACKERS,
    build_schema,
)
from kitwatch.sources import incremental, trees
from kitwatch.sources.history import SnapshotHistory
from kitwatch.sources.incremental import IncrementalTable
from kitwatch.sources.store import Folder
from kitwatch.sources.tables import MissingColumnsError, read_table, write_table
from tests.support import ZONE, read_csv_rows, create_df, imei, january, rows

COUNTS = build_schema(day=DATE, total=LONG)


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    values = [
        "007",
        " padded ",
        'a "b"; c',
        "back\\",
        '\\"',
        "two\nlines",
        "\n",
        '"',
        "#x",
        "Zoë",
    ]
    values += ["a\r\nb", "a\rb", "nan", "1.00E+12", "\t", "x" * 100_000, "first"]
    schema = build_schema(first=TEXT, second=TEXT)
    path = str(tmp_path / "table")
    records = [(value, value) for value in values] + [("first", "second")]
    write_table(create_df(spark, schema, [*records, ("", None)]), path, "csv")

    assert rows(read_table(spark, path, schema, "csv")) == [
        (None, None),
        *sorted(records),
    ]
    assert sorted(map(tuple, read_csv_rows(path)[1:])) == [("", ""), *sorted(records)]


def test_header_aliases_are_resolved_and_ids_remain_strings(spark, tmp_path):
    path = tmp_path / "trackers.csv"
    path.write_bytes(f"﻿IMEI;note;QR CODE\r\n{imei(31)};;007\r\n".encode())
    assert rows(read_table(spark, str(path), TRACKERS)) == [("007", imei(31))]


def test_integer_columns_accept_decimal_notation(spark, tmp_path):
    path = tmp_path / "hours.csv"
    lines = [
        "Studienummer,userAccessToken,date,hour,measurements",
        "001,tA,2026-01-23,7.0,240.0",
    ]
    path.write_text("\n".join([*lines, "002,,,,"]))
    assert rows(read_table(spark, str(path), HOURLY_COVERAGE)) == [
        ("001", "tA", january(23), 7, 240),
        ("002", None, None, None, None),
    ]


def test_csv_reader_parses_full_int64_range(spark, tmp_path):
    path = tmp_path / "counts.csv"
    valid_values = [-(2**63), -5, 12_345_678_901, 2**63 - 1]
    path.write_text(
        "\n;".join(["day;total", *map(str, valid_values), "-7.00", "1.5", str(2**63)])
    )
    totals = [total for (total,) in rows(read_table(spark, str(path), COUNTS), "total")]
    assert totals == [None, None, *sorted([-7, *valid_values])]


def test_missing_column_is_named_in_error(spark, tmp_path):
    path = tmp_path / "trackers.csv"
    path.write_text("gps_code;other\nG1;x\n")
    with pytest.raises(MissingColumnsError, match="gps_imei"):
        read_table(spark, str(path), TRACKERS)


def test_unknown_or_missing_table_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no table named tracker"):
        Study(spark, None, replace(PANEL_SETTINGS, locations={"tracker": "x"}))
    with pytest.raises(FileNotFoundError, match="trackers"):
        Study(spark, str(tmp_path), PANEL_SETTINGS).table("trackers")


def test_list_tree_is_recursive_and_includes_empty_files(spark, tmp_path):
    sizes = {
        "top.txt": 1,
        "a b/%20+/empty.txt": 0,
        "x/y/z/w/v/é.txt": 3,
        "x/_y/empty too": 0,
    }
    sizes |= {f".x_{imei(1)}.txt": 1, ".hidden/own.crc": 2}
    for name, size in {**sizes, "x/.top.txt.crc": 1}.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)

    listing_df = trees.list_tree(spark, str(tmp_path), ZONE)
    assert dict(rows(listing_df, "file_path", "size_bytes")) == sizes
    assert trees.list_tree(
        spark, str(tmp_path / "a b"), ZONE, name_prefix="top"
    ).isEmpty()
    with pytest.raises(FileNotFoundError):
        trees.list_tree(spark, str(tmp_path / "absent"), ZONE)


def test_tree_round_trip_preserves_content_and_prevents_path_traversal(spark, tmp_path):
    valid = {
        "a/b c/%41+.json": "line one\r\nZoë\n",
        "a/same.gz": "x",
        "same.gz": "x",
        "[*]": " ",
    }
    skipped = {
        "../outside": "x",
        "/absolute": "x",
        "a//b": "x",
        "_a/b": "x",
        "a:b": "x",
        "e": "",
    }
    files = [
        {"file_path": path, "body": body} for path, body in {**valid, **skipped}.items()
    ]
    root = str(tmp_path / "the tree")

    assert trees.write_tree(create_df(spark, EXPORT_FILES, files), root) == len(valid)
    assert dict(rows(trees.read_tree(spark, root, ZONE), "file_path", "body")) == valid
    assert [entry.name for entry in tmp_path.iterdir()] == ["the tree"]


def test_summaries_read_only_latest_csv_snapshot(spark, tmp_path):
    header = "calendarDate;added;userAccessToken;timeOffsetHeartRateSamples"
    (tmp_path / "dailies_2026-01-29.csv").write_text("userAccessToken;steps\ntOld;1\n")
    (tmp_path / "dailies_2026-01-30.csv").write_text(
        f"{header}\n2026-01-23;x;tA;{{'1': 60}}\n"
    )
    (tmp_path / "stress_2026-01-31.csv").write_text("userAccessToken;steps\ntOther;1\n")
    study = Study(
        spark, None, replace(PANEL_SETTINGS, locations={"snapshot_rows": str(tmp_path)})
    )

    assert rows(summarise_tokens(study.summaries)) == [
        ("tA", 1, 1, january(23), january(23))
    ]
    assert len(study.summaries.inputFiles()) == 1
    assert rows(study.table("snapshot_rows"), "token") == [
        ("tA",),
        ("tOld",),
        ("tOther",),
    ]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_rerun_overwrites_only_its_own_snapshot(spark, tmp_path, file_format):
    history = SnapshotHistory(spark, str(tmp_path), COUNTS, file_format)
    assert history.read_latest().collect() == []
    for day in (27, 28):
        history.publish(create_df(spark, COUNTS, [(january(1), day)]), january(day))
    history.publish(create_df(spark, COUNTS, []), january(28))
    (tmp_path / "snapshot_date=2026-01-29").mkdir()

    assert history.dates() == [january(27), january(28)]
    assert rows(history.read_all()) == [(january(1), 27, january(27))]
    assert history.read_latest().collect() == []
    assert rows(history.read_latest(up_to=january(27))) == [(january(1), 27)]


def test_failed_rerun_preserves_previous_snapshot(spark, tmp_path):
    history = SnapshotHistory(spark, str(tmp_path), COUNTS, "csv")
    counts = [(january(1), 1)]
    history.publish(create_df(spark, COUNTS, counts), january(27))
    error_expr = raise_error(lit("executor lost")).cast("bigint")
    with pytest.raises(Exception, match="executor lost"):
        history.publish(
            create_df(spark, COUNTS, counts).withColumn("total", error_expr),
            january(27),
        )

    assert rows(history.read_latest()) == counts
    assert [entry.name for entry in tmp_path.iterdir()] == ["snapshot_date=2026-01-27"]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
@pytest.mark.parametrize(("renames", "visible"), [(0, 1), (1, 1), (2, 2)])
def test_interrupted_swap_leaves_complete_snapshot_and_recovers_on_next_publish(
    spark, tmp_path, monkeypatch, file_format, renames, visible
):
    history = SnapshotHistory(spark, str(tmp_path), COUNTS, file_format)
    original_move = Folder.move
    moves = []

    def publish(day: int, total: int) -> None:
        history.publish(create_df(spark, COUNTS, [(january(1), total)]), january(day))

    def move_or_fail(folder, *names):
        if str(tmp_path) in folder.qualified:
            if len(moves) == renames:
                raise OSError("machine lost")
            moves.append(names)
        original_move(folder, *names)

    publish(26, 0)
    publish(27, 1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(Folder, "move", move_or_fail)
        publish(27, 2)

    assert rows(history.read_latest(), "total") == [(visible,)]
    assert rows(history.read_all(), "total") == [(0,), (visible,)]
    snapshot_df = read_table(spark, history.path(january(27)), COUNTS, file_format)
    assert rows(snapshot_df, "total") == [(visible,)]
    publish(27, 3)
    assert rows(history.read_all(), "total") == [(0,), (3,)]
    assert list((tmp_path / "_held").iterdir()) == []


def test_large_csv_handoff_is_split_across_partitions(spark, tmp_path):
    path = tmp_path / "hours.csv"
    session = spark.newSession()
    path.write_text(
        ";".join(HOURLY_COVERAGE.names) + "\n001;tA;2026-01-23;7;240" * 2000
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    study = Study(
        session, None, replace(PANEL_SETTINGS, locations={"hourly_coverage": str(path)})
    )
    partition_counts = (
        study.table("hourly_coverage").groupBy(spark_partition_id()).count().collect()
    )
    assert (
        len(partition_counts) > 3
        and sum(count for _, count in partition_counts) == 2000
    )


def test_staging_scope_deletes_staged_tables_on_exit(spark):
    with StagingScope(spark) as scope:
        staged_path = scope.stage(spark.range(1)).inputFiles()[0].removeprefix("file:")
        assert Path(staged_path).exists()
    assert not Path(staged_path).exists()


def _merge_counts(counts):
    return counts.groupBy("day").agg(F.sum("total").alias("total"))


def test_append_is_idempotent_and_does_not_rewrite_existing_data(spark, tmp_path):
    table, reader = (
        IncrementalTable(spark, str(tmp_path), COUNTS, "day", fold=_merge_counts)
        for _ in "12"
    )
    march = date(2025, 3, 9)
    table.append(
        create_df(spark, COUNTS, [(march, 1), (january(5), 1), (january(6), 1)]),
        increment=0,
    )
    [initial_folder] = table.folders_in_use()
    for _ in range(2):
        table.append(
            create_df(spark, COUNTS, [(january(5), 2), (None, 4)]), increment=1
        )

    assert rows(reader.read()) == [
        (None, 4),
        (march, 1),
        (january(5), 3),
        (january(6), 1),
    ]
    existing_folder, new_folder = table.folders_in_use()
    assert existing_folder == initial_folder
    assert rows(spark.read.parquet(new_folder), "day", "total") == [
        (None, 4),
        (january(5), 2),
    ]
    assert rows(table.read(since="2026-01-20")) == [
        (None, 4),
        (january(5), 3),
        (january(6), 1),
    ]


@pytest.mark.parametrize(
    ("fold", "totals"), [(None, [0, 1, 2, 3]), (_merge_counts, [6])]
)
def test_deltas_are_compacted(spark, tmp_path, monkeypatch, fold, totals):
    monkeypatch.setattr(incremental, "DELTAS_PER_FOLD", 2)
    table = IncrementalTable(spark, str(tmp_path), COUNTS, by="day", fold=fold)
    folder_counts = []
    for increment in (0, 1, 2, 3, 3):
        table.append(create_df(spark, COUNTS, [(january(5), increment)]), increment)
        folder_counts.append(len(table.folders_in_use()))
    assert [total for (total,) in rows(table.read(), "total")] == totals
    assert folder_counts == [1, 1, 2, 1, 1]


def test_failed_append_preserves_previous_version(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), COUNTS, "day", "day", _merge_counts)
    table.append(create_df(spark, COUNTS, [(january(5), 1)]))
    delta_df = create_df(spark, COUNTS, [(january(5), 2), (january(6), 2)]).repartition(
        2
    )
    error_expr = when(col("day") == january(6), raise_error(lit("executor lost")))

    with pytest.raises(Exception, match="executor lost"):
        table.append(delta_df.withColumn("total", error_expr.otherwise(col("total"))))
    reader = IncrementalTable(spark, str(tmp_path), COUNTS, "day", "day", _merge_counts)
    assert rows(reader.read()) == [(january(5), 1)]


def test_changing_partition_granularity_raises(spark, tmp_path):
    counts_df = create_df(spark, COUNTS, [(january(5), 1)])
    IncrementalTable(spark, str(tmp_path), COUNTS, "day", "month").append(counts_df)
    with pytest.raises(ValueError, match="split by month"):
        IncrementalTable(spark, str(tmp_path), COUNTS, "day", "week").append(counts_df)
