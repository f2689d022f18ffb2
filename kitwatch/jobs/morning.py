"""Daily pipeline: consolidate the exports, compute wearable statistics, and publish the report."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from kitwatch.jobs import consolidation, report, wearables
from kitwatch.study import Study

log = logging.getLogger(__name__)


def run_morning(study: Study) -> DataFrame:
    """Run the three stages for the study's run time and return the published report.

    Each stage reads the previous stage's output, and a failure aborts the run, so a report is never
    built from a stale handoff table. A failed run is safe to retry: every stage overwrites its own
    output for the run date, whether that output was complete or partial.
    """
    with _log_stage("consolidation", study):
        consolidation.consolidate_dailies(study)
    with _log_stage("wearable statistics", study):
        wearables.publish_statistics(study)
    with _log_stage("report", study):
        return report.publish_report(study, wearables.read_handoff(study))


@contextmanager
def _log_stage(name: str, study: Study) -> Iterator[None]:
    run_date = study.settings.run_date
    start_time = time.monotonic()
    try:
        yield
    except Exception:
        log.exception(
            "%s for %s failed; the stages after it are not run", name, run_date
        )
        raise
    log.info(
        "%s for %s finished in %.1f s", name, run_date, time.monotonic() - start_time
    )
