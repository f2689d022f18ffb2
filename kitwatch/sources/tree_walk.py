"""Split a folder tree into branches and list the files in each branch.

Folder paths are relative to the root and end in a slash; the root itself is the empty string.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from datetime import date
from itertools import accumulate, islice
from pathlib import Path
from typing import NamedTuple

from pyarrow import fs

from kitwatch.sources.file_tasks import open_store
from kitwatch.sources.path_filters import PathFilter

# Planning limits: the total number of branches, and the number of entries sampled per folder.
MAX_BRANCHES = 10_000
MAX_SAMPLED_ENTRIES = 5_000
# A folder is sharded once its directory entries exceed this size, roughly 25,000 names.
BYTES_PER_SHARD = 1 << 20
MAX_SHARDS = 64


class Branch(NamedTuple):
    """A folder to list, recursively if ``deep``, split into ``shares`` shards.

    ``changed_ns`` is when an entry was last added or removed, if the file system reports it.
    """

    folder: str
    deep: bool
    shares: int = 1
    changed_ns: int | None = None


class FileEntry(NamedTuple):
    file_path: str
    file_name: str
    file_date: date | None
    size_bytes: int
    modified_ns: int
    arrived_ns: int


class MountedTree:
    """A local or network mount. Entries are read lazily, and sizes only for matching files.

    A file's arrival time is its ctime, which copy and move tools cannot backdate.
    """

    has_change_times = True

    def __init__(self, base_path: str) -> None:
        self._base = base_path

    def entries(self, folder: str) -> Iterator[tuple[str, bool, os.DirEntry]]:
        with suppress(FileNotFoundError), os.scandir(
            self._base + folder
        ) as dir_entries:
            for entry in dir_entries:
                if entry.is_symlink() and self._is_dead_end(folder, entry):
                    continue
                if entry.is_file() or entry.is_dir():
                    yield entry.name, entry.is_dir(), entry
            return
        # A folder may be deleted during listing, but an unmounted root must fail, not appear empty.
        os.stat(self._base)

    def facts(self, entry: os.DirEntry) -> tuple[int, int, int]:
        stat_result = entry.stat()
        return stat_result.st_size, stat_result.st_mtime_ns, stat_result.st_ctime_ns

    def outline(self, folder: str) -> tuple[Branch, int | None]:
        """Return a folder's non-recursive branch and the subfolder count implied by ``st_nlink``."""
        stat_result = os.stat(self._base + folder)
        num_shards = min(stat_result.st_size // BYTES_PER_SHARD + 1, MAX_SHARDS)
        return (
            Branch(folder, False, num_shards, stat_result.st_ctime_ns),
            stat_result.st_nlink - 2,
        )

    def _is_dead_end(self, folder: str, symlink: os.DirEntry) -> bool:
        """Return whether a symlink is broken or forms a cycle by pointing at or above an ancestor."""
        if not os.path.isdir(symlink):
            return not os.path.exists(symlink)
        target = Path(symlink).resolve()
        ancestors = accumulate(
            folder.split("/")[:-1], Path.joinpath, initial=Path(self._base)
        )
        return any(ancestor.resolve().is_relative_to(target) for ancestor in ancestors)


class RemoteTree:
    """Any other PyArrow file system. Each listing returns a whole folder, including file sizes."""

    has_change_times = False

    def __init__(self, store: fs.FileSystem, base_path: str) -> None:
        self._store, self._base = store, base_path

    def entries(self, folder: str) -> Iterator[tuple[str, bool, fs.FileInfo]]:
        selector = fs.FileSelector(
            (self._base + folder).rstrip("/"), allow_not_found=bool(folder)
        )
        return (
            (e.base_name, not e.is_file, e) for e in self._store.get_file_info(selector)
        )

    def facts(self, entry: fs.FileInfo) -> tuple[int, int, int]:
        return entry.size, entry.mtime_ns, entry.mtime_ns

    def outline(self, folder: str) -> tuple[Branch, int | None]:
        return Branch(folder, False), None


Tree = MountedTree | RemoteTree


def open_tree(root: str) -> Tree:
    store, base_path = open_store(root)
    return (
        MountedTree(base_path)
        if isinstance(store, fs.LocalFileSystem)
        else RemoteTree(store, base_path)
    )


def plan_branches(tree: Tree, path_filter: PathFilter) -> list[Branch]:
    """Plan branches that cover every matching file exactly once, without a full listing.

    Only intermediate folders are listed. A leaf folder is detected by its hard link count, provided
    that its parent's count was accurate. Where link counts are unreliable, planning stops at date
    folders.
    """
    branches, queue = [], deque([("", False)])
    while queue:
        folder, is_nlink_reliable = queue.popleft()
        try:
            branch, num_subfolders = tree.outline(folder)
        except FileNotFoundError:
            if not folder:
                raise
            continue
        limit_reached = len(branches) + len(queue) >= MAX_BRANCHES
        if is_nlink_reliable and num_subfolders == 0:
            branches.append(branch._replace(deep=True))
        elif limit_reached or (path_filter.is_dated(folder) and not is_nlink_reliable):
            branches.append(Branch(folder, True, branch.shares))
        elif (
            len(
                sampled_entries := list(
                    islice(tree.entries(folder), MAX_SAMPLED_ENTRIES + 1)
                )
            )
            > MAX_SAMPLED_ENTRIES
        ):
            branches.append(
                Branch(folder, True, _estimate_shard_count(branch, sampled_entries))
            )
        else:
            subfolders = [
                f"{folder}{name}/"
                for name, is_folder, _ in sampled_entries
                if is_folder
            ]
            queue.extend(
                (sub, num_subfolders == len(subfolders))
                for sub in subfolders
                if path_filter.enters(sub)
            )
            branches.append(branch)
    return sorted(branches)


def _estimate_shard_count(branch: Branch, sampled_entries: list[tuple]) -> int:
    num_subfolders = sum(is_folder for _, is_folder, _ in sampled_entries)
    return max(branch.shares, min(num_subfolders, MAX_SHARDS))


def list_shard_files(
    tree: Tree, path_filter: PathFilter, branch: Branch, share: int
) -> Iterator[FileEntry]:
    """Yield the matching files in one shard of a branch. Entries are hash-partitioned by name."""
    pending_folders = [branch.folder]
    while pending_folders:
        folder = pending_folders.pop()
        is_sharded = folder == branch.folder and branch.shares > 1
        escaped_folder = _escape_non_utf8(folder)
        for name, is_folder, entry in tree.entries(folder):
            if is_sharded and zlib.crc32(os.fsencode(name)) % branch.shares != share:
                continue
            if is_folder:
                if branch.deep and path_filter.enters(f"{folder}{name}/"):
                    pending_folders.append(f"{folder}{name}/")
            elif not _is_checksum_file(name) and (
                path_fields := path_filter.describe(
                    escaped_folder, _escape_non_utf8(name)
                )
            ):
                with suppress(FileNotFoundError):
                    yield FileEntry(*path_fields, *tree.facts(entry))


def _escape_non_utf8(name: str) -> str:
    """Replace any invalid UTF-8 bytes in a file system name with backslash escapes."""
    return name.encode(errors="surrogateescape").decode(errors="backslashreplace")


def _is_checksum_file(name: str) -> bool:
    """Return whether ``name`` is a Hadoop checksum sidecar file."""
    return name.startswith(".") and name.endswith(".crc")
