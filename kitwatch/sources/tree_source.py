"""The ``file_tree`` Spark data source, which lists files recursively in batch or streaming mode.

Options are ``path``, the number of ``tasks``, the ``PathFilter`` options (``dates``,
``name_pattern`` and ``path_word``), and an inclusive start date ``since``. Files are never opened.
Streams also accept ``upload_seconds``, the maximum time from a file's creation to its last write.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator, Mapping
from datetime import date
from itertools import accumulate, islice
from math import inf

import pyarrow as pa
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    Filter,
    GreaterThanOrEqual,
    InputPartition,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from kitwatch.sources.path_filters import PathFilter, is_path_filter
from kitwatch.sources.tree_walk import (
    Branch,
    list_shard_files,
    open_tree,
    plan_branches,
)

FILES_PER_BATCH = 10_000
UPLOAD_SECONDS = 3600

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "file_name": pa.string(),
        "file_date": pa.date32(),
        "size_bytes": pa.int64(),
        "modified_ns": pa.int64(),
    }
)
_FILTER_OPTIONS = ("dates", "name_pattern", "path_word")
# How far the file system's clock may lag behind the clock used to plan a micro-batch.
_CLOCK_SKEW_SECONDS = 0.25


class TreeSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "file_tree"

    def schema(self) -> StructType:
        return from_arrow_schema(_LISTING_SCHEMA)

    def reader(self, schema: StructType) -> TreeReader:
        return TreeReader(self.options)

    def streamReader(self, schema: StructType) -> TreeStreamReader:
        return TreeStreamReader(self.options)


class _PartitionedListing:
    """Assigns branch shards to input partitions and lists their files in bounded Arrow batches."""

    def __init__(self, options: Mapping[str, str]) -> None:
        path_filter = PathFilter(
            **{key: options[key] for key in _FILTER_OPTIONS if key in options}
        )
        if since := options.get("since"):
            path_filter = path_filter.narrowed(
                GreaterThanOrEqual(("file_date",), date.fromisoformat(since))
            )
        self._wanted = path_filter
        self._root = options["path"]
        self._tasks = int(options.get("tasks", 64))

    def _dealt(
        self, scan_ranges: Iterable[tuple[Branch, float, float]]
    ) -> list[InputPartition]:
        """Assign the shards of each ``(branch, start_ns, end_ns)`` to partitions round-robin."""
        shards = [
            (shard, *scan_range)
            for scan_range in scan_ranges
            for shard in range(scan_range[0].shares)
        ]
        num_partitions = max(1, min(self._tasks, len(shards)))
        return [
            InputPartition(shards[index::num_partitions])
            for index in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        tree = open_tree(self._root)
        files = (
            file[: len(_LISTING_SCHEMA)]
            for shard, branch, start_ns, end_ns in partition.value
            for file in list_shard_files(tree, self._wanted, branch, shard)
            if start_ns < file.arrived_ns <= end_ns
        )
        while batch := list(islice(files, FILES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch))), schema=_LISTING_SCHEMA)


class TreeReader(_PartitionedListing, DataSourceReader):
    """Batch reader that pushes down path, name and date filters to prune folders."""

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        self._wanted = self._wanted.narrowed(*filter(is_path_filter, filters))
        return [condition for condition in filters if not is_path_filter(condition)]

    def partitions(self) -> list[InputPartition]:
        branches = plan_branches(open_tree(self._root), self._wanted)
        return self._dealt((branch, -inf, inf) for branch in branches)


class TreeStreamReader(_PartitionedListing, DataSourceStreamReader):
    """Stream reader that emits each file on arrival, regardless of its folder's date.

    An offset holds a timestamp and the tree's branches at that time, so its size does not grow with
    the file count. A micro-batch contains the files that arrived between two offsets, plus all
    files in new branches, since those may have been moved in as a whole. Unchanged branches are not
    listed. A file that is replaced or touched may be emitted again.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        _PartitionedListing.__init__(self, options)
        self._upload_ns = int(
            float(options.get("upload_seconds", UPLOAD_SECONDS)) * 1e9
        )

    def initialOffset(self) -> dict:
        return {"until": 0, "branches": []}

    def latestOffset(self) -> dict:
        tree = open_tree(self._root)
        until_ns = time.time_ns()
        # Wait out the clock skew so that no new file can get a timestamp before until_ns.
        time.sleep(_CLOCK_SKEW_SECONDS)
        branches = plan_branches(tree, self._wanted)
        change_times = [branch.changed_ns for branch in branches]
        if not tree.has_change_times:
            # These stores timestamp a file when its upload starts, but list it only once complete.
            until_ns -= self._upload_ns
        elif None not in change_times:
            # Keep the offset stable while the tree is idle to avoid empty micro-batches.
            until_ns = min(until_ns, max(change_times) + self._upload_ns)
        return {"until": until_ns, "branches": branches}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        known_branches = {
            branch.folder: branch for branch in map(Branch._make, start["branches"])
        }
        unexpanded_folders = {
            b.folder for b in known_branches.values() if b.deep and b.changed_ns is None
        }
        scan_ranges = []
        for branch in map(Branch._make, end["branches"]):
            ancestors = accumulate(
                (f"{name}/" for name in branch.folder.split("/")[:-2]), initial=""
            )
            if branch.folder not in known_branches and unexpanded_folders.isdisjoint(
                ancestors
            ):
                scan_ranges.append((branch, -inf, end["until"]))
            elif (branch.changed_ns or inf) + self._upload_ns > start["until"]:
                scan_ranges.append((branch, start["until"], end["until"]))
        return self._dealt(scan_ranges)
