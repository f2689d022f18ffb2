"""A study's input tables and the intermediate tables shared by its jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from kitwatch.operators import exports, inventory, loans, roster, samples, snapshots
from kitwatch.operators.delivery import mark_loan_days
from kitwatch.operators.report import get_sampled_dates
from kitwatch.operators.sample_bitmaps import day_profiles, build_sample_bitmaps
from kitwatch.runtime import (
    materialize,
    prepare_session,
    run_concurrently,
    new_scratch_path,
    ensure_scan_parallelism,
)
from kitwatch.settings import Settings
from kitwatch.sources.inputs import Inputs
from kitwatch.sources.outputs import Outputs
from kitwatch.sources.text_snapshots import (
    SnapshotFolder,
    SnapshotTable,
    open_snapshot_folder,
)
from kitwatch.sources.trees import list_tree, with_bodies


class Study:
    """Lazy DataFrames over one study's data; only the tables that a job uses are loaded.

    A table is taken from ``tables`` if provided, and otherwise resolved as described in ``Inputs``.
    A published ``roster`` replaces the enrolment and its lookup tables, and a published
    ``hourly_coverage`` replaces the wearable snapshots that the report would otherwise read.

    Creating a study applies ``runtime.REQUIRED_CONF`` to the Spark session.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        settings: Settings,
        **tables: DataFrame,
    ) -> None:
        self.spark = prepare_session(spark)
        self.outputs = Outputs(
            spark, settings.output_root or new_scratch_path(spark, "outputs")
        )
        self.settings = replace(settings, output_root=self.outputs.root)
        self._folder = folder
        self._given = tables
        self.inputs = Inputs(spark, folder, settings, tables)

    def table(self, name: str) -> DataFrame:
        return self.inputs.table(name)

    def tables(self, *names: str) -> list[DataFrame]:
        """Load several tables concurrently, since each schema check triggers a Spark job."""
        return run_concurrently(
            self.spark, *(partial(self.table, name) for name in names)
        )

    def with_tables(self, **tables: DataFrame) -> Study:
        """Return a copy with input tables added or replaced, sharing the same outputs."""
        return Study(
            self.spark, self._folder, self.settings, **{**self._given, **tables}
        )

    def with_settings(self, **overrides: object) -> Study:
        """Return a copy with the given settings overridden, sharing the same outputs."""
        return Study(
            self.spark, self._folder, replace(self.settings, **overrides), **self._given
        )

    # Participants and their kits

    @cached_property
    def settled(self) -> Study:
        """A copy of this study that materializes its roster once, for jobs that reuse it."""
        return _CachedStudy(self)

    @cached_property
    def account_tokens(self) -> DataFrame:
        return roster.account_tokens(*self.tables("wearable_accounts", "account_links"))

    @cached_property
    def equipment(self) -> DataFrame:
        if self.inputs.is_given("roster"):
            return self.table("roster").drop("token")
        return roster.equipment(*self.tables("enrolment", "study_batches", "trackers"))

    @cached_property
    def roster(self) -> DataFrame:
        if self.inputs.is_given("roster"):
            return self.table("roster")
        return roster.build_roster(self.equipment, self.account_tokens)

    @cached_property
    def holders(self) -> DataFrame:
        """One row per participant and wearable token; the token is null if they have none."""
        if self.inputs.is_given("roster"):
            participant_tokens_df = self.table("roster").select(
                "participant_id", "token"
            )
            return participant_tokens_df.filter("participant_id IS NOT NULL").distinct()
        return roster.join_participant_tokens(
            self.table("enrolment"), self.account_tokens
        )

    @cached_property
    def assignments(self) -> DataFrame:
        return loans.build_device_assignments(
            self.equipment, self.settings.sensor_types
        )

    @cached_property
    def loans(self) -> DataFrame:
        return loans.device_loans(self.assignments, self.settings.run_time)

    # Sensor files

    @cached_property
    def uploads(self) -> DataFrame:
        return inventory.uploads(
            ensure_scan_parallelism(self.table("device_listing")), self.settings
        )

    @cached_property
    def inventory(self) -> DataFrame:
        return inventory.device_inventory(self.table("device_listing"), self.settings)

    @cached_property
    def active_days(self) -> DataFrame:
        return inventory.active_days(self.uploads)

    @cached_property
    def device_days(self) -> DataFrame:
        return inventory.device_days(self.inventory)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.on_loan(self.device_days)

    @cached_property
    def loan_days(self) -> DataFrame:
        return mark_loan_days(self.loans, self.active_days, self.settings.run_date)

    def on_loan(self, df: DataFrame) -> DataFrame:
        """Join files or device days to the loans covering their date, with one row per match."""
        return loans.join_covering_loans(df, self.loans, self.settings.run_date)

    # Wearable exports

    @cached_property
    def daily_files(self) -> DataFrame:
        filter_files = partial(exports.daily_files, settings=self.settings)
        return self.export_files(filter_files, self.settings.start_date)

    @cached_property
    def typed_files(self) -> DataFrame:
        filter_files = partial(exports.typed_files, settings=self.settings)
        return self.export_files(filter_files, self.settings.start_date)

    def export_files(
        self, filter_files: Callable[[DataFrame], DataFrame], since: date | None = None
    ) -> DataFrame:
        """Return the export files that ``filter_files`` selects by path.

        When reading a directory tree, only the selected files are opened, and folders that are
        excluded or dated before ``since`` are pruned from the listing.
        """
        if root := self.inputs.raw_folder("export_files"):
            folder_filter = exports.is_delivery_since(since)
            listing_df = list_tree(
                self.spark, root, self.settings.zone, where=folder_filter
            )
            return with_bodies(filter_files(listing_df), root)
        return ensure_scan_parallelism(filter_files(self.table("export_files")))

    # Text snapshots of daily summaries

    @cached_property
    def snapshots(self) -> SnapshotFolder | SnapshotTable:
        if folder := self.inputs.raw_folder("snapshot_rows"):
            return open_snapshot_folder(self.spark, folder)
        return SnapshotTable(self.table("snapshot_rows"))

    @cached_property
    def newest_snapshot(self) -> snapshots.Snapshot | None:
        return snapshots.newest_snapshot(
            self.snapshots.paths(), self.settings.daily_type
        )

    def summaries_in(self, *selected: snapshots.Snapshot | None) -> DataFrame:
        """Read the given snapshots and cast their columns; None is treated as an empty snapshot."""
        raw_df = self.snapshots.read(
            [snapshot.path for snapshot in selected if snapshot]
        )
        return snapshots.cast_summary_columns(ensure_scan_parallelism(raw_df))

    @cached_property
    def summaries(self) -> DataFrame:
        return self.summaries_in(self.newest_snapshot)

    @cached_property
    def sample_days(self) -> DataFrame:
        return samples.sample_days(self.summaries, self.settings.zone)

    @cached_property
    def day_profiles(self) -> DataFrame:
        return day_profiles(build_sample_bitmaps(self.summaries, self.settings.zone))

    @cached_property
    def wearable_dates(self) -> DataFrame:
        """The local dates on which each participant has a sample from any of their tokens."""
        if self.inputs.is_given("hourly_coverage"):
            return get_sampled_dates(self.table("hourly_coverage"))
        return self.holders.join(
            samples.get_token_dates(self.summaries, self.settings.zone), "token"
        )


class _CachedStudy(Study):
    """Lazily materializes each of a study's roster tables at most once."""

    def __init__(self, study: Study) -> None:
        super().__init__(study.spark, study._folder, study.settings, **study._given)
        self.inputs, self.settled = study.inputs, self
        self._source, self._lock = study, Lock()
        self._parts: dict[str, DataFrame] = {}

    @property
    def equipment(self) -> DataFrame:
        return self._once("equipment")

    @property
    def holders(self) -> DataFrame:
        return self._once("holders")

    def _once(self, name: str) -> DataFrame:
        # Concurrent steps may request the same table at the same time.
        with self._lock:
            if name not in self._parts:
                self._parts[name] = materialize(getattr(self._source, name))
            return self._parts[name]
