"""Streaming sources for raw file trees and Parquet landing folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.types import StructType

from kitwatch.functions.times import wall_time_literal
from kitwatch.runtime import new_scratch_path
from kitwatch.schemas import INPUT_TABLES
from kitwatch.sources.store import Folder
from kitwatch.sources.trees import stream_tree
from kitwatch.study import Study

# A time-ordered archive yields only a few files per partition. Small row groups let many tasks read
# them without a shuffle, and capping the rows per file lets a micro-batch end at a file boundary.
_LANDING_WRITE_OPTIONS = {"parquet.block.size": 2 << 20, "maxRecordsPerFile": 5_000_000}


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a landing folder or any of its subfolders.

    ``batch_bytes`` splits a backlog into micro-batches of whole files, oldest first.
    """
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **rate_limit
    )
    return reader.parquet(folder)


def read_input_stream(study: Study, name: str, in_order: bool = False) -> DataFrame:
    """Read a study's ``device_listing`` or ``export_files`` as a stream.

    With ``in_order``, new rows are first sorted by ``stored_at`` into a queue folder, so that a
    backlog can be split into time-ordered micro-batches regardless of its file layout.
    """
    spark = study.spark
    batch_bytes = study.settings.batch_bytes
    if not in_order:
        return _source(study, name, batch_bytes)
    queue = study.outputs.path(f"landing/{name}_in_order")
    Folder(spark, f"{queue}/rows").create()
    writer = _source(study, name, None).writeStream.foreachBatch(
        partial(_enqueue, queue)
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{queue}/checkpoint"
    )
    query.awaitTermination()
    return read_landing_stream(spark, f"{queue}/rows", INPUT_TABLES[name], batch_bytes)


def _source(study: Study, name: str, batch_bytes: int | None) -> DataFrame:
    """Stream an input from its Parquet landing folder, or directly from its raw file tree.

    All new files in a tree form one micro-batch. For exports, only the daily files are opened.
    """
    spark = study.spark
    settings = study.settings
    schema = INPUT_TABLES[name]
    root = study.inputs.raw_folder(name)
    if root is None:
        return read_landing_stream(
            spark, study.inputs.locate(name), schema, batch_bytes
        )
    if name == "export_files":
        options = {
            "bodies": True,
            "path_word": settings.daily_type,
            "since": settings.start_date,
        }
    else:
        options = {"dates": "folders", "since": settings.sensors_since}
    options["upload_seconds"] = settings.upload_seconds
    return stream_tree(spark, root, settings.zone, **options).select(schema.names)


def _enqueue(queue: str, rows: DataFrame, increment: int) -> None:
    folder = Folder(rows.sparkSession, queue)
    staging_dir = f"sorted-{uuid.uuid4().hex}"
    if not folder.has(f"rows/{increment}"):
        rows.orderBy("stored_at").write.options(**_LANDING_WRITE_OPTIONS).parquet(
            f"{queue}/{staging_dir}"
        )
        _publish_files(rows.sparkSession, queue, staging_dir, f"rows/{increment}")


def _publish_files(
    spark: SparkSession, root: str, staging_dir: str, landing_dir: str
) -> None:
    """Move staged files to the landing folder, timestamped so a stream reads them in name order."""
    Folder(spark, f"{root}/{staging_dir}").stamp_in_order()
    Folder(spark, root).move(staging_dir, landing_dir)


def replay_archive(
    archive_df: DataFrame,
    batch_bytes: int | None = None,
    in_order: bool = False,
    num_parts: int = 3,
) -> Iterator[DataFrame]:
    """Replay an archive in arrival order, in parts that cover roughly equal numbers of days.

    All parts are written in one pass and then published one at a time. After each, this yields a
    stream of the files landed so far, for a new job to catch up with. With ``in_order``, the
    micro-batches within each part are also time-ordered.
    """
    spark = archive_df.sparkSession
    arrival_date = col("stored_at").cast("date")
    quantiles = [index / num_parts for index in range(num_parts)]
    dates_df = archive_df.select(arrival_date.alias("day")).distinct()
    boundaries = dates_df.select(percentile_approx("day", quantiles)).first()[0] or []
    part_id = sum(
        ((arrival_date > boundary).cast("int") for boundary in boundaries[1:]), lit(0)
    )
    parts_df = archive_df.withColumn("part", part_id)
    if in_order:
        parts_df = parts_df.orderBy("part", "stored_at")
    root = new_scratch_path(spark, "replay")
    parts_df.write.options(**_LANDING_WRITE_OPTIONS).partitionBy("part").parquet(
        f"{root}/waiting"
    )

    Folder(spark, f"{root}/landed").create()
    for index in range(num_parts):
        if Folder(spark, root).has(f"waiting/part={index}"):
            _publish_files(spark, root, f"waiting/part={index}", f"landed/{index}")
        yield read_landing_stream(
            spark, f"{root}/landed", archive_df.schema, batch_bytes
        )


def split_by_arrival(rows: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Split rows by ``stored_at`` into ``len(cutoffs) + 1`` consecutive half-open time ranges."""
    before_cutoffs = [
        col("stored_at") < wall_time_literal(cutoff) for cutoff in cutoffs
    ]
    bounds = zip([lit(False), *before_cutoffs], [*before_cutoffs, lit(True)])
    return [
        rows.filter(~before_start & before_end) for before_start, before_end in bounds
    ]
