"""Tables maintained by incremental upserts instead of rereading the full archive.

Both merges keep a minimum or maximum per key, so they are idempotent and order-independent.
"""

from __future__ import annotations

from kitwatch.operators import exports, inventory
from kitwatch.schemas import DAILY_SUMMARIES, INVENTORY
from kitwatch.sources.incremental import IncrementalTable
from kitwatch.study import Study


def get_inventory_table(study: Study) -> IncrementalTable:
    path = study.outputs.path("inventory")
    period = study.settings.storage_period
    merge_fn = inventory.merge_inventory
    return IncrementalTable(study.spark, path, INVENTORY, "file_date", period, merge_fn)


def upsert_device_listing(study: Study) -> None:
    """Upsert the study's ``device_listing`` into the inventory table, keyed by path."""
    get_inventory_table(study).append(study.inventory)


def get_summaries_table(study: Study) -> IncrementalTable:
    path = study.outputs.path("current_summaries")
    period = study.settings.storage_period
    merge_fn = exports.select_most_complete_summaries
    return IncrementalTable(
        study.spark, path, DAILY_SUMMARIES, "calendar_date", period, merge_fn
    )


def upsert_daily_summaries(study: Study) -> None:
    """Upsert daily summaries from ``export_files``, keeping the most complete version of each."""
    most_complete_df = exports.select_most_complete_summaries(
        exports.extract_daily_records(study.daily_files)
    )
    get_summaries_table(study).append(most_complete_df)
