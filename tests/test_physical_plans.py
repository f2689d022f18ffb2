"""Tests for the physical plan properties that let the jobs scale to a large archive."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest

from kitwatch import Study
from kitwatch.operators import (
    attribution,
    delivery,
    exports,
    report,
    sessions,
    wearables,
)
from kitwatch.operators.frames import join_with_hash_key
from kitwatch.operators.repeats import (
    select_surviving_row_ids,
    with_row_ids,
    deduplicate,
)
from kitwatch.plans.exports import summary_upsert
from kitwatch.plans.panel import PANEL_SETTINGS
from kitwatch.runtime import shared_folder, ensure_scan_parallelism, stage

TODAY = PANEL_SETTINGS.run_date
OPERATORS = {
    "roster": lambda s: s.roster,
    "file_counts": lambda s: report.count_device_files(s.assignments, s.deliveries),
    "unattributed_files": lambda s: attribution.unattributed_files(
        s.loans, s.device_days, TODAY
    ),
    "overlapping_loans": lambda s: attribution.overlapping_loans(s.loans, TODAY),
    "delivery_gaps": lambda s: delivery.delivery_gaps(s.loan_days),
    "fleet_delivery": lambda s: delivery.fleet_daily_delivery(s.loan_days),
    "daily_summaries": lambda s: exports.daily_summaries(s.daily_files),
    "typed_records": lambda s: exports.typed_records(s.typed_files),
    "holder_hours": lambda s: wearables.holder_hours(s.holders, s.day_profiles),
    "wear_sessions": lambda s: sessions.wear_sessions(s.sample_days),
}


@pytest.fixture(scope="module")
def study(spark, folders):
    """Simulate a large study on a cluster: many input splits and no automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    return Study(session, folders["panel"], PANEL_SETTINGS)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_avoid_broadcasts_single_partitions_and_python_udfs(
    study, plan_of, name
):
    plan = plan_of(OPERATORS[name](study))
    assert (
        re.findall("Broadcast|Cartesian|SinglePartition|Python|InArrow|InPandas", plan)
        == []
    )


def test_counting_files_reads_and_parses_each_path_once(study, plan_of):
    plan = plan_of(report.count_device_files(study.assignments, study.deliveries))
    assert plan.count("ReadSchema: struct<file_path:string>") == 1
    assert plan.count(r"\.txt(?<=") == 1


def test_active_days_shuffles_once_without_file_path_key(study, plan_of):
    [shuffle_keys] = re.findall(
        r"hashpartitioning\((.*?)\)", plan_of(study.active_days)
    )
    assert "file_path" not in shuffle_keys


def test_day_profiles_scan_only_latest_snapshot_and_parse_maps_once(study, plan_of):
    plan = plan_of(study.day_profiles)
    assert f"EqualTo(snapshot_path,{study.newest_snapshot.path})" in plan
    assert plan.count("from_json") == 1


def test_each_export_is_parsed_once(study, plan_of):
    summaries = exports.select_most_complete_summaries(
        exports.extract_daily_records(study.daily_files)
    )
    assert plan_of(summaries).count("from_json") == 1


def test_filtering_null_keys_does_not_cast_fields_twice(study, plan_of):
    summaries = exports.select_most_complete_summaries(
        exports.extract_daily_records(study.daily_files)
    )
    assert len(re.findall(r"try_cast\(fields#\d+ as map", plan_of(summaries))) == 1


def test_reading_upserted_summaries_prunes_payload_columns(spark, folders, plan_of):
    plan = plan_of(summary_upsert(spark, folders["panel"]))
    assert "Aggregate" in plan and not re.findall("samples|other_fields", plan)


def test_deduplication_selects_ids_without_payload_and_filters_without_sorting(
    study, plan_of
):
    staged_df = stage(with_row_ids(exports.parse_dailies(study.daily_files)))
    assert not re.findall(
        "samples|other_fields", plan_of(select_surviving_row_ids(staged_df))
    )
    assert not re.findall("Sort|Aggregate", plan_of(deduplicate(staged_df)))


def test_deduplication_broadcasts_small_id_set_to_avoid_shuffle(
    spark, folders, plan_of
):
    plan = plan_of(
        exports.typed_records(
            Study(spark, folders["panel"], PANEL_SETTINGS).typed_files
        )
    )
    assert "BroadcastHashJoin" in plan and not re.findall(
        "hashpartitioning|from_json", plan
    )


def test_hourly_bitmaps_are_partially_aggregated_before_shuffle(study, plan_of):
    plan = plan_of(study.day_profiles)
    assert "partial_bit_or" in plan and not re.findall(
        "collect_|SortAggregate|ObjectHash", plan
    )


def test_scan_with_enough_splits_is_not_repartitioned(study):
    listing = study.table("device_listing")
    assert ensure_scan_parallelism(listing) is listing


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert shared_folder(spark) == (
        configured_dir or spark.sparkContext.getCheckpointDir()
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_join_to_aggregate_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )

    joined_df = join_with_hash_key(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)


def test_sample_days_use_two_stage_aggregation_to_handle_resend_skew(study, plan_of):
    plan = plan_of(study.sample_days)
    first_keys, second_keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert (first_keys.count("#"), second_keys.count("#")) == (3, 2)
    assert plan.count("partial_collect_set") == 2 and "Join" not in plan
    assert plan.count("ReadSchema") == 1
