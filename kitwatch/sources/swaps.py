"""Crash-safe table replacement: a complete version stays readable if a run is interrupted.

The new version is written to a staging directory next to the table. The old version is then moved
to ``HELD`` as a backup, the new one is renamed into place, and the backup is archived under
``REPLACED``. Spark's readers ignore both directories.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from kitwatch.sources.store import Folder

HELD, REPLACED = "_held", "_replaced"


@contextmanager
def replace_table(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path`` when the block exits successfully.

    Any interrupted swap of this table from an earlier run is recovered first.
    """
    parent, name = _split_path(spark, path)
    _recover_swap(spark, parent, name)
    staging_dir = parent.draft("_draft")
    try:
        yield f"{staging_dir.qualified}/table"
        if parent.has(name):
            Folder(spark, f"{parent.qualified}/{HELD}").create()
            parent.move(name, f"{HELD}/{name}")
        parent.move(f"{staging_dir.qualified}/table", name)
    finally:
        _recover_swap(spark, parent, name)
        staging_dir.discard()


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the table's backup in ``HELD`` if only the backup exists.

    Nothing is moved, so readers need no write access and can't interfere with a swap in progress.
    """
    parent, name = _split_path(spark, path)
    use_backup = name and not parent.has(f"./{name}") and parent.has(f"{HELD}/{name}")
    return f"{parent.qualified}/{HELD}/{name}" if use_backup else path


def list_table_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, including tables currently in ``HELD``."""
    return sorted(
        {*Folder(spark, folder).names(), *Folder(spark, f"{folder}/{HELD}").names()}
    )


def _recover_swap(spark: SparkSession, parent: Folder, name: str) -> None:
    """Archive the table's backup if a new version is in place; otherwise restore it."""
    if parent.has(backup_path := f"{HELD}/{name}"):
        if parent.has(name):
            archive_dir = Folder(spark, f"{parent.qualified}/{REPLACED}").draft(
                "version"
            )
            name = f"{archive_dir.qualified}/{name}"
        parent.move(backup_path, name)


def _split_path(spark: SparkSession, path: str) -> tuple[Folder, str]:
    parent_path, _, name = Folder(spark, path).qualified.rpartition("/")
    return Folder(spark, f"{parent_path}/"), name
