"""Run configuration. Jobs never read the system clock or environment variables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from kitwatch.schemas import EXPORT_TYPES, SENSOR_TYPES

STORAGE_PERIODS = ("day", "week", "month", "quarter", "year")


@dataclass(frozen=True)
class Settings:
    """Configuration for a single run.

    Attributes:
        run_time: Wall-clock time of the run in ``zone``. Used as the end time of open loans.
        start_date: Ignore exports that are undated or dated before this. None includes all exports.
        training_end: Forecasts are trained on data before this date and predict from it onward.
            None defaults to the run date.
        output_root: Root directory for job output. None uses a new directory under the cluster's
            shared directory, for runs where only the returned result is needed.
        locations: Paths of input tables stored outside the study directory, keyed by table name.
        batch_name: Restricts the run to one batch. An enrolment or roster table without this
            column is assumed to belong to that batch.
        send_date: The date the kits of ``batch_name`` were shipped. Used in place of the
            ``study_batches`` table.
        zone: The participants' time zone, which defines day and hour boundaries for wearable data.
        sensor_types: The roles to monitor: any of ``static``, ``dynamic`` and ``gps``.
        air_root: Upload directory for both types of air sensor.
        track_root: Upload directory for trackers.
        daily_type: Path keyword that identifies daily summaries. Also used to name their snapshots.
        export_types: Path keywords of the export types to consolidate with one column per field.
        all_loan_days: Whether a batch's matrix includes columns for loan days with no data.
        storage_period: Partition granularity of incremental tables. An increment reads only the
            partitions it touches, so ``day`` is recommended for large fleets.
        batch_bytes: Number of backlog bytes a stream processes per micro-batch.
        sensors_since: When listing raw sensor files, skip directories dated before this and
            ignore undated files. None includes all files.
        upload_seconds: Maximum time it takes to write a raw file. A stream over a directory tree
            keeps polling a directory for this long after its last modification.
    """

    run_time: datetime
    start_date: date | None = None
    training_end: date | None = None
    output_root: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    batch_name: str | None = None
    send_date: date | None = None
    zone: str = "Europe/Amsterdam"
    sensor_types: tuple[str, ...] = SENSOR_TYPES
    air_root: str = "sensors/AIR UNITS"
    track_root: str = "sensors/TRACK UNITS"
    daily_type: str = "dailies"
    export_types: tuple[str, ...] = EXPORT_TYPES
    all_loan_days: bool = False
    storage_period: str = "month"
    batch_bytes: int = 4 << 30
    sensors_since: date | None = None
    upload_seconds: float = 3600

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is not None:
            raise ValueError(
                "run_time is wall time in the study's zone and takes no tzinfo"
            )
        if self.send_date is not None and self.batch_name is None:
            raise ValueError("send_date needs the batch_name that it belongs to")
        if not self.export_types or not all(
            name.isidentifier() for name in self.export_types
        ):
            raise ValueError("export_types must be one or more plain words")
        if self.storage_period not in STORAGE_PERIODS:
            raise ValueError(
                f"storage_period must be one of {', '.join(STORAGE_PERIODS)}"
            )

    @property
    def run_date(self) -> date:
        return self.run_time.date()
