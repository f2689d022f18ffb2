"""Batch and streaming I/O for folder trees with many small files.

Spark's built-in file sources collect every path on the driver before reading, and they skip empty
files, which count as deliveries here. Trees are therefore listed and read on the executors.

Rows have ``file_path`` (relative to the root), ``file_name``, ``file_date``, ``size_bytes`` and
``stored_at``. All regular files are included except ``.NAME.crc`` checksum files. Symlinks are
followed unless they are broken or cyclic, and invalid UTF-8 bytes in names are escaped.
Extra keyword arguments are passed as data source options; see ``tree_source``.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from threading import Lock

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exists,
    expr,
    lit,
    octet_length,
    posexplode,
    split,
)

from kitwatch.functions.times import local_time
from kitwatch.runtime import TASK_BYTES, use_active_session, prepare_session, stage
from kitwatch.sources import file_tasks, path_filters, tree_source, tree_walk
from kitwatch.sources.store import Folder

# Pickle these modules by value so that executors don't need this package installed.
for _module in (file_tasks, path_filters, tree_source, tree_walk):
    cloudpickle.register_pickle_by_value(_module)

FILES_PER_TASK = 10_000

# Hadoop rejects colons and empty segments, and its listings hide names that start with . or _
_INVALID_PATH_PATTERN = r":|(?:\A|/)(?:[._/]|\z)"
_MAX_NAME_LENGTH = 255

_registration_lock = Lock()


def list_tree(
    spark: SparkSession,
    root: str,
    zone: str,
    name_prefix: str = "",
    where: Column | str = "true",
    **options: object,
) -> DataFrame:
    """Recursively list the files that satisfy ``where``, without opening them.

    Predicates on path, name and date are pushed down to the listing to prune folders. The result
    is materialized, so the tree is traversed only once however often the DataFrame is used.
    """
    files = _load(spark, spark.read, root, zone, options).filter(where)
    return stage(
        files.filter(col("file_name").startswith(name_prefix)) if name_prefix else files
    )


def search_tree(
    spark: SparkSession,
    root: str,
    zone: str,
    name_pattern: str = "%",
    first: date | None = None,
    last: date | None = None,
    **options: object,
) -> DataFrame:
    """List the files whose entire name matches ``name_pattern``, where ``%`` is a wildcard.

    If ``first`` or ``last`` is given, undated files and files outside that range are excluded.
    """
    file_date = col("file_date")
    in_range = (file_date >= first if first else lit(True)) & (
        file_date <= last if last else True
    )
    return list_tree(
        spark, root, zone, where=in_range, name_pattern=name_pattern, **options
    )


def stream_tree(
    spark: SparkSession, root: str, zone: str, bodies: bool = False, **options: object
) -> DataFrame:
    """Stream files as they arrive. With ``bodies``, add their content as in :func:`with_bodies`.

    New files are skewed towards the latest folder, so paths are repartitioned before reading.
    """
    files = _load(spark, spark.readStream, root, zone, options)
    tasks = options.get("tasks") or spark.sparkContext.defaultParallelism
    return _read_bodies(files, root, int(tasks)) if bodies else files


def read_tree(
    spark: SparkSession, root: str, zone: str, name_prefix: str = ""
) -> DataFrame:
    """Return the ``list_tree`` rows with each file's full content in a UTF-8 ``body`` column."""
    return with_bodies(list_tree(spark, root, zone, name_prefix), root)


def with_bodies(files: DataFrame, root: str) -> DataFrame:
    """Add each file's content to ``list_tree`` rows as ``body``. Filter first to open fewer files.

    A file that no longer exists at its listed path gets a null ``body``, so that it is quarantined.
    If its entire folder is missing, for example because a disk isn't mounted, the read fails.
    """
    num_tasks_expr = (
        f"greatest(count(*) div {FILES_PER_TASK}, sum(size_bytes) div {TASK_BYTES})"
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return _read_bodies(
        files, root, max(parallelism, files.selectExpr(num_tasks_expr).first()[0])
    )


def filter_writable_paths(files: DataFrame) -> DataFrame:
    """Keep the rows whose ``file_path`` can be written as a file under a root folder.

    Drops paths that are hidden, are too long, would escape the root, or are an ancestor folder of
    another path.
    """
    path = col("file_path")
    segments = split("file_path", "/")
    too_long = exists(
        segments, lambda segment: octet_length(segment) > _MAX_NAME_LENGTH
    )
    files = files.filter(~path.rlike(_INVALID_PATH_PATTERN) & ~too_long)
    folders_df = (
        files.select(path, posexplode(segments))
        .selectExpr("substring_index(file_path, '/', pos) AS file_path")
        .distinct()
    )
    return files.join(folders_df, "file_path", "left_anti")


def write_tree(files: DataFrame, root: str, keep_empty: bool = False) -> int:
    """Write each row's ``body`` as a UTF-8 file and return the number of files written.

    Only rows that pass :func:`filter_writable_paths` are written. Rows without content are skipped,
    or written as empty files with ``keep_empty``. Tasks write directly, and retries are idempotent.
    """
    folder = Folder(files.sparkSession, root)
    folder.create()
    write_partition = partial(file_tasks.write_files, folder.qualified)
    files = files.fillna("", ["body"]) if keep_empty else files.filter("body != ''")
    contents_df = filter_writable_paths(files).select(
        "file_path", col("body").cast("binary")
    )
    return contents_df.mapInArrow(write_partition, "file_path string").count()


def _load(
    spark: SparkSession, reader, root: str, zone: str, options: dict
) -> DataFrame:
    """Re-register and load the source, as Spark can't plan two scans of one registration at once."""
    non_null_options = {
        name: value for name, value in options.items() if value is not None
    }
    source = reader.format(tree_source.TreeSource.name())
    source = source.option("tasks", spark.sparkContext.defaultParallelism).options(
        **non_null_options
    )
    # Spark resolves data sources in the thread's active session, not in the reader's session.
    with _registration_lock, use_active_session(spark):
        prepare_session(spark).dataSource.register(tree_source.TreeSource)
        files = source.load(Folder(spark, root).require().qualified)
    stored_at = local_time(expr("modified_ns div 1000000000"), zone)
    return files.withColumn("stored_at", stored_at).drop("modified_ns")


def _read_bodies(files: DataFrame, root: str, tasks: int) -> DataFrame:
    read_partition = partial(
        file_tasks.read_files, Folder(files.sparkSession, root).qualified
    )
    return (
        files.repartition(tasks, "file_path")
        .mapInArrow(read_partition, f"{files.schema.toDDL()}, body binary")
        .withColumn("body", col("body").cast("string"))
    )
