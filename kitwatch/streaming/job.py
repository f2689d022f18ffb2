"""Base class for streaming jobs, covering checkpointing, output tables and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kitwatch.sources.incremental import IncrementalTable
from kitwatch.study import Study


class StreamJob(ABC):
    """Merges each micro-batch into tables stored next to the checkpoint in the study's outputs.

    Spark replays a micro-batch if the job stopped before committing it. ``apply`` must therefore be
    idempotent, which it achieves by passing the batch ID, ``increment``, to its tables.

    Attributes:
        name: The job's folder name under ``streams``.
        reads: The name of the input table that the job consumes as a stream.
        in_order: Whether micro-batches must arrive in ``stored_at`` order.
    """

    name: ClassVar[str]
    reads: ClassVar[str]
    in_order: ClassVar[bool] = False

    def __init__(self, study: Study) -> None:
        self.spark = study.spark
        self.settings = study.settings
        self.root = study.outputs.path(f"streams/{self.name}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, increment: int) -> None:
        """Update the job's tables with one micro-batch of the output of ``prepare``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at an interval such as ``1 hour``.

        The roster and run time are fixed when the job is constructed, so a job that uses loans
        must be recreated each day.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Resume from the checkpoint and block until all available data has been processed."""
        self.start(stream).awaitTermination()

    def table(
        self,
        name: str,
        schema: StructType,
        by: str | None = None,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> IncrementalTable:
        """Return one of the job's tables, partitioned by period of the date or time column ``by``."""
        period = self.settings.storage_period
        return IncrementalTable(
            self.spark, f"{self.root}/{name}", schema, by, period, fold
        )
