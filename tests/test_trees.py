"""Tests for batch and streaming reads of directory trees. All files are synthetic."""

from __future__ import annotations

import json
import os
import re
import time
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.errors import StreamingQueryException
from pyspark.sql import datasource as pushed

from kitwatch.schemas import EXPORT_FILES
from kitwatch.sources import tree_source, tree_walk, trees
from kitwatch.sources.file_tasks import read_files
from kitwatch.sources.path_filters import PathFilter
from kitwatch.sources.tree_source import TreeReader, TreeStreamReader
from tests.support import ZONE, create_df, january, rows

DATE, PATH = ("file_date",), ("file_path",)
WEEK_FILTERS = [
    pushed.GreaterThanOrEqual(DATE, january(22)),
    pushed.LessThanOrEqual(DATE, january(28)),
]
PATHS_IN_WEEK = [
    "inbox/2026-01-22/daily_2020-01-01.json",
    "inbox/2026-01-28/deep/er/daily.JSON",
    "inbox/loose/x_2026-01-23.json",
    "processed/2026-01-23/a.json",
]
OTHER_PATHS = [
    "inbox/2026-01-21/daily_2026-01-23.json",
    "inbox/2026-01-29/2026-01-23/b.json",
    "inbox/2026-02-30/dailyX2026-01-23.json",
    "undated.json",
]


def write_text_files(root: Path, *paths: str, text: str = "") -> None:
    for path in paths:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(text)


def read(reader, partitions) -> list[str]:
    batches = (batch for partition in partitions for batch in reader.read(partition))
    return sorted(path for batch in batches for path in batch["file_path"].to_pylist())


def search(root: Path, filters: list, **options: str) -> list[str]:
    reader = TreeReader({"path": f"file:{root}", **options})
    assert reader.pushFilters(filters) == []
    return read(reader, reader.partitions())


@pytest.fixture
def listed(monkeypatch) -> list[str]:
    """Record the directories this process lists with ``os.scandir``."""
    directories, scandir = [], os.scandir
    monkeypatch.setattr(
        os, "scandir", lambda path: directories.append(str(path)) or scandir(path)
    )
    return directories


@pytest.fixture
def poll(tmp_path):
    """Return a function that polls for new files, restarting from the last offset on each call."""
    options = {"path": f"file:{tmp_path}/tree", "upload_seconds": "0.1"}
    offsets = [TreeStreamReader(options).initialOffset()]

    def poll_new_files() -> list[str]:
        reader = TreeStreamReader(options)
        offsets.append(json.loads(json.dumps(reader.latestOffset())))
        return read(reader, reader.partitions(*offsets[-2:]))

    poll_new_files.offsets = offsets
    return poll_new_files


@given(st.text("ab%_.", max_size=6), st.text("ab%_.\n", max_size=6))
def test_percent_is_the_only_wildcard_in_name_pattern(pattern, name):
    expected_match = re.fullmatch(
        ".*".join(map(re.escape, pattern.split("%"))), name, re.DOTALL
    )
    assert bool(PathFilter(name_pattern=pattern).describe("folder/", name)) == bool(
        expected_match
    )


def test_date_filter_prunes_directories_outside_range(tmp_path, listed):
    write_text_files(tmp_path, *PATHS_IN_WEEK, *OTHER_PATHS)
    assert search(tmp_path, WEEK_FILTERS) == PATHS_IN_WEEK
    assert set(re.findall(r"2026-\d\d-(\d\d)", " ".join(listed))) == {"22", "23", "28"}


def test_prunes_sensor_directories_by_date_prefix_and_excluded_substring(
    tmp_path, listed
):
    expected = ["AIR/2025/copy/2026/01/24/c.txt", "AIR/2026/01/23/a.txt"]
    skipped = ["AIR/2026/01/29/", "AIRY/2026/01/23/", "AIR/unprocessed/2026/01/23/"]
    write_text_files(
        tmp_path,
        *expected,
        *(f"{folder}b.txt" for folder in skipped),
        "AIR/2026/01/23.txt",
    )
    excluded = pushed.StringContains(PATH, "processed")
    path_filters = [pushed.StringStartsWith(PATH, "AIR/"), pushed.Not(excluded)]

    assert search(tmp_path, WEEK_FILTERS + path_filters, dates="folders") == expected
    assert not re.findall("01/29|AIRY|unprocessed", " ".join(listed))


def test_large_flat_directory_is_sharded_and_read_in_bounded_batches(tmp_path, listed):
    names = [f"day/{number:06}{'_' * 40}.txt" for number in range(24_000)]
    write_text_files(tmp_path, *names)
    reader = TreeReader({"path": f"file:{tmp_path}"})
    partitions = reader.partitions()
    batch_sizes = [
        [len(batch) for batch in reader.read(partition)] for partition in partitions
    ]

    assert read(reader, partitions) == names
    assert (
        max(size for sizes in batch_sizes for size in sizes)
        <= tree_source.FILES_PER_BATCH
    )
    if (tmp_path / "day").stat().st_size > tree_walk.BYTES_PER_SHARD:
        assert max(map(sum, batch_sizes)) < 0.6 * len(names)


def test_listing_is_deferred_to_tasks_above_sampling_limit(tmp_path):
    names = [
        f"devices/{number:05}/file"
        for number in range(tree_walk.MAX_SAMPLED_ENTRIES + 1)
    ]
    write_text_files(tmp_path, *names)
    branches = tree_walk.plan_branches(
        tree_walk.open_tree(f"file:{tmp_path}"), PathFilter()
    )
    assert [branch[:3] for branch in branches] == [
        ("", False, 1),
        ("devices/", True, 64),
    ]
    assert search(tmp_path, []) == names


def test_remote_tree_plans_one_branch_per_date_and_lists_same_files(tmp_path):
    write_text_files(tmp_path, *PATHS_IN_WEEK, *OTHER_PATHS)
    tree = tree_walk.RemoteTree(fs.LocalFileSystem(), f"{tmp_path}/")
    path_filter = PathFilter().narrowed(*WEEK_FILTERS)
    branches = tree_walk.plan_branches(tree, path_filter)
    files = (
        file
        for branch in branches
        for file in tree_walk.list_shard_files(tree, path_filter, branch, 0)
    )

    assert sorted(file.file_path for file in files) == PATHS_IN_WEEK
    assert [branch.folder[-3:-1] for branch in branches if branch.deep] == [
        "22",
        "28",
        "23",
    ]


@pytest.mark.parametrize(
    "condition",
    [
        "file_date BETWEEN '2026-01-22' AND '2026-01-28' AND file_name LIKE '%.json'",
        "file_date IS NULL AND NOT contains(file_path, 'inbox')",
        "file_date NOT IN ('2026-01-22', '2026-01-23') AND file_path LIKE 'inbox/%'",
    ],
)
def test_filters_are_pushed_down_without_changing_results(
    spark, tmp_path, capsys, condition
):
    write_text_files(tmp_path, *PATHS_IN_WEEK, *OTHER_PATHS)
    session = spark.newSession()
    expected = rows(
        trees.list_tree(session, str(tmp_path), ZONE).filter(condition), "file_path"
    )
    result_df = session.read.load(f"file:{tmp_path}", "file_tree", tasks=2).filter(
        condition
    )
    result_df.explain()

    assert "Filter " not in capsys.readouterr().out
    assert rows(result_df, "file_path") == expected != []


def test_search_includes_empty_files_and_handles_no_matches(spark, tmp_path):
    bodies = {
        "a/daily.json": None,
        "a/b/daily": "é",
        "a/b": "a folder",
        "x" * 300: "too long",
    }
    files_df = create_df(
        spark, EXPORT_FILES, [{"file_path": p, "body": b} for p, b in bodies.items()]
    )
    assert trees.write_tree(files_df, str(tmp_path), keep_empty=True) == 2

    result_df = trees.search_tree(spark, str(tmp_path), ZONE, "d%l%")
    assert rows(result_df, "file_path", "size_bytes") == [
        ("a/b/daily", 2),
        ("a/daily.json", 0),
    ]
    assert (
        trees.search_tree(spark, str(tmp_path), ZONE, last=january(1)).collect() == []
    )


def test_restart_relists_only_the_directory_with_a_late_arriving_file(
    tmp_path, poll, listed
):
    daily_paths = [f"2026-01-{day:02}/a.json" for day in range(1, 20)]
    write_text_files(tmp_path / "tree", *daily_paths)
    if (tmp_path / "tree").stat().st_nlink != 2 + len(daily_paths):
        pytest.skip("this file system doesn't count a folder's subfolders")
    time.sleep(0.15)
    assert poll() == daily_paths
    assert poll() == [] and poll.offsets[-1] == poll.offsets[-2]

    write_text_files(tmp_path / "tree", "2026-01-03/late.json")
    os.utime(tmp_path / "tree/2026-01-03/late.json", (0, 0))
    listed.clear()
    assert poll() == ["2026-01-03/late.json"]
    assert re.findall(r"2026-\d\d-\d\d", " ".join(listed)) == ["2026-01-03"]
    assert "json" not in json.dumps(poll.offsets[-1])


def test_stream_detects_old_files_and_directories_moved_into_tree(tmp_path, poll):
    moved_paths = ["2026-01-01/inner/b", "2026-01-01/single", "2026-01-02/c"]
    write_text_files(tmp_path / "outside", *moved_paths)
    write_text_files(tmp_path / "tree", "2026-01-01/a")
    if (tmp_path / "tree").stat().st_nlink != 3:
        pytest.skip("this file system doesn't count a folder's subfolders")
    assert poll() == ["2026-01-01/a"]
    for name in ("2026-01-01/inner", "2026-01-01/single", "2026-01-02"):
        (tmp_path / "outside" / name).rename(tmp_path / "tree" / name)
    assert poll() == moved_paths
    assert poll() == []


def test_remote_stream_emits_each_file_once_after_upload_grace_period(
    tmp_path, poll, monkeypatch
):
    root, times_ns = tmp_path / "tree", [0]
    remote_tree = tree_walk.RemoteTree(fs.LocalFileSystem(), f"{root}/")
    monkeypatch.setattr(tree_source, "open_tree", lambda _: remote_tree)
    fake_clock = SimpleNamespace(time_ns=lambda: times_ns[-1], sleep=lambda _: None)
    monkeypatch.setattr(tree_source, "time", fake_clock)

    def poll_at(now_ms: int, upload_starts_ms: dict[str, int]) -> list[str]:
        write_text_files(root, *upload_starts_ms)
        for path, start_ms in upload_starts_ms.items():
            os.utime(root / path, ns=(start_ms * 10**6,) * 2)
        times_ns.append(now_ms * 10**6)
        return poll()

    assert poll_at(1000, {"2026-01-01/a": 500, "2026-01-01/young": 950}) == [
        "2026-01-01/a"
    ]
    newly_visible_files = {"2026-01-01/slow": 960, "2026-01-02/b": 1040}
    assert poll_at(1070, newly_visible_files) == ["2026-01-01/slow", "2026-01-01/young"]
    late_files = {"2026-01-01/deep/late": 1500, "loose": 1600}
    assert poll_at(2000, late_files) == [
        "2026-01-01/deep/late",
        "2026-01-02/b",
        "loose",
    ]
    assert poll_at(3000, {}) == []


def test_stream_replays_failed_batch_then_processes_new_files(spark, tmp_path):
    batches = []

    def run_stream(should_fail: bool = False) -> None:
        def process_batch(batch_df, batch_id: int) -> None:
            batches.append((batch_id, rows(batch_df, "file_path", "body")))
            if should_fail:
                raise OSError("machine lost")

        stream = trees.stream_tree(
            spark, str(tmp_path / "tree"), ZONE, bodies=True, path_word="a"
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()

    write_text_files(tmp_path / "tree", "x/A", "x/other", text="first")
    with pytest.raises(StreamingQueryException, match="machine lost"):
        run_stream(should_fail=True)
    write_text_files(tmp_path / "tree", "x/_a", text="")
    run_stream()
    assert batches == [*[(0, [("x/A", "first")])] * 2, (1, [("x/_a", "")])]


def test_stream_distributes_files_from_one_directory_across_partitions(spark, tmp_path):
    names = [f"2026-01-23/{number:02}.json" for number in range(60)]
    write_text_files(tmp_path / "tree", *names, text="[]")
    stream = trees.stream_tree(
        spark, str(tmp_path / "tree"), ZONE, bodies=True, tasks=4
    )
    collected = []

    def process_batch(batch_df, _: int) -> None:
        collected.extend(
            rows(batch_df.selectExpr("file_path", "body", "spark_partition_id()"))
        )

    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert [row[:2] for row in collected] == [(name, "[]") for name in names]
    assert (
        max(Counter(partition_id for *_, partition_id in collected).values())
        < len(names) / 2
    )


def test_follows_symlinks_unless_broken_or_cyclic(tmp_path):
    write_text_files(tmp_path, "tree/a/one", "tree/b/two", "outside/three")
    symlinks = {
        "a/to_b": "../b",
        "b/to_a": "../a",
        "more": "../outside",
        "a/same": "one",
    }
    symlinks |= {
        "a/up": "..",
        "a/above": "../..",
        "a/self": "self",
        "a/broken": "absent",
    }
    for name, target in symlinks.items():
        (tmp_path / "tree" / name).symlink_to(target)
    os.mkfifo(tmp_path / "tree/a/pipe")

    symlinked_paths = [
        "a/same",
        "a/to_b/two",
        "b/to_a/one",
        "b/to_a/same",
        "more/three",
    ]
    assert search(tmp_path / "tree", []) == sorted(["a/one", "b/two", *symlinked_paths])


def test_non_utf8_file_name_is_listed_without_affecting_other_files(spark, tmp_path):
    write_text_files(
        tmp_path, "day/café.json", os.fsdecode(b"day/caf\xe9.json"), text="[]"
    )
    result_df = trees.read_tree(spark, str(tmp_path), ZONE)
    assert rows(result_df, "file_name", "size_bytes", "body") == [
        (r"caf\xe9.json", 2, None),
        ("café.json", 2, "[]"),
    ]


def test_missing_file_has_null_body_but_missing_directory_raises(tmp_path):
    def read_bodies(*paths: str) -> list[bytes | None]:
        [batch] = read_files(
            f"file:{tmp_path}", [pa.record_batch({"file_path": list(paths)})]
        )
        return batch["body"].to_pylist()

    write_text_files(tmp_path, "day/here", text="[]")
    assert read_bodies("day/gone", "day/here") == [None, b"[]"]
    with pytest.raises(FileNotFoundError):
        read_bodies("unmounted/file")


def test_partition_count_scales_with_total_file_size(spark, tmp_path, monkeypatch):
    write_text_files(tmp_path, "a", "b", text="x" * 600)
    monkeypatch.setattr(trees, "TASK_BYTES", 100)
    assert trees.read_tree(spark, str(tmp_path), ZONE).rdd.getNumPartitions() == 12
