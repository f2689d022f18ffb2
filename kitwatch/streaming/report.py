"""Refresh the completeness report incrementally instead of reprocessing the whole archive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kitwatch.jobs.report import publish_matrices
from kitwatch.operators.report import build_completeness_report
from kitwatch.runtime import run_concurrently
from kitwatch.streaming.sensors import DeviceDayCounts
from kitwatch.streaming.wearables import SampledDates
from kitwatch.study import Study


class IncrementalReport:
    """Builds the report as a small batch job over the daily tables maintained by two streams.

    The streams only see data that has arrived. Joining their tables to the roster afterwards adds
    rows for devices with no data, and lets roster corrections apply to earlier files too.
    """

    def __init__(self, study: Study) -> None:
        self._study = study.settled
        self._sensors = DeviceDayCounts(self._study)
        self._wearables = SampledDates(self._study)

    def refresh(self, listing_stream: DataFrame, export_stream: DataFrame) -> DataFrame:
        """Catch up with both streams, republish every batch's matrix and return the report."""
        study = self._study
        run_concurrently(
            study.spark,
            lambda: self._sensors.catch_up(listing_stream),
            lambda: self._wearables.catch_up(export_stream),
        )
        wearable_dates_df = study.holders.join(self._wearables.result(), "token")
        deliveries_df = study.on_loan(self._sensors.result())
        report_df = build_completeness_report(
            study.assignments, deliveries_df, wearable_dates_df
        )
        return publish_matrices(study, report_df)
