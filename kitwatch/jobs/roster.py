"""Build the batch rosters that downstream jobs read from the administrative exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kitwatch.functions.paths import safe_folder_name
from kitwatch.operators.roster import find_batches_without_participants
from kitwatch.runtime import materialize, run_concurrently
from kitwatch.schemas import ROSTER
from kitwatch.sources.tables import empty_table, write_partitions, write_table
from kitwatch.study import Study


def publish_rosters(study: Study) -> DataFrame:
    """Overwrite the CSV roster of each batch in the enrolment and return the published rows.

    Other batches are unchanged. To use the rosters, set the ``roster`` location to
    ``outputs.rosters``.
    """
    root = study.outputs.rosters
    batch_col = safe_folder_name(col("batch_name")).alias("batch")
    roster_df, empty_batches = run_concurrently(
        study.spark,
        partial(
            materialize, study.roster.select("*", batch_col).hint("rebalance", "batch")
        ),
        find_batches_without_participants(study.table("enrolment"))
        .select(batch_col)
        .collect,
    )
    write_partitions(roster_df, root, "batch", "csv")
    # Empty batches have no rows to write, so clear their stale partitions explicitly.
    for (folder,) in empty_batches:
        write_table(empty_table(study.spark, ROSTER), f"{root}/batch={folder}", "csv")
    return roster_df.drop("batch")
