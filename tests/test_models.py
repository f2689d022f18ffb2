"""Validate the models against a closed-form solution, held-out days and injected faults."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from itertools import compress, product

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from kitwatch import Study
from kitwatch.models import anomalies, effects, forecasts
from kitwatch.plans import models, sql
from kitwatch.plans.panel import PANEL_SETTINGS
from kitwatch.runtime import materialize, stage
from kitwatch.schemas import LOAN_KEY
from tests.support import open_duckdb, imei, january, rows, listing_row


def loan_histories(folder: str) -> dict[tuple, list[tuple[date, bool]]]:
    """Return the (date, is_present) pairs for each loan, ordered by date."""
    histories = defaultdict(list)
    statuses = (
        open_duckdb(folder).sql(sql.build_statement("loan_day_status")).order("date")
    )
    for *loan, day, _, _, status in statuses.fetchall():
        histories[tuple(loan)].append((day, status == "present"))
    return histories


@pytest.mark.parametrize("study", ["panel", "awkward"])
def test_effects_match_closed_form_ridge_solution(spark, folders, study):
    histories = loan_histories(folders[study])
    loan_entities = [
        {
            ("participant", participant_id),
            ("track" if role == "gps" else "air", device_imei),
        }
        for _, participant_id, role, device_imei in histories
    ]
    entities = sorted(set().union(*loan_entities))
    design = np.array(
        [[entity in pair for entity in entities] for pair in loan_entities], float
    )
    presence_rates = np.array(
        [np.mean([present for _, present in days]) for days in histories.values()]
    )
    normal_matrix = design.T @ design + 3 * np.eye(len(entities))
    expected = presence_rates.mean() + np.linalg.solve(
        normal_matrix, design.T @ (presence_rates - presence_rates.mean())
    )

    actual = rows(models.device_or_holder_effects(spark, folders[study]))
    assert [row[:3] for row in actual] == [
        (*entity, n) for entity, n in zip(entities, design.sum(0))
    ]
    assert [row[3] for row in actual] == pytest.approx(expected, abs=1e-8)


def test_fitting_effects_never_broadcasts(spark, monkeypatch):
    plans = []

    def capture_plan_and_stage(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df)

    monkeypatch.setattr(effects, "stage", capture_plan_and_stage)
    outcomes = spark.range(7).selectExpr(
        "'air' AS family",
        "string(id % 2) AS imei",
        "string(id % 3) AS participant_id",
        "id AS present_days",
        "7 - id AS missing_days",
    )
    assert (
        capture_plan_and_stage(effects.fit_device_and_holder_effects(outcomes)).count()
        == 5
    )
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_missing_day_forecast_beats_previous_day_baseline(spark, data_dir, scale):
    folder = str(data_dir / scale)
    training, held_out = defaultdict(list), {}
    for loan, days in loan_histories(folder).items():
        for (_, prev_present), (day, present) in zip(days, days[1:]):
            if day < PANEL_SETTINGS.training_end:
                training[prev_present].append(not present)
            else:
                held_out[(*loan, day)] = (int(not present), prev_present)
    missing_rates = {
        prev_present: np.mean(missed) for prev_present, missed in training.items()
    }
    baseline_mse = np.mean(
        [
            (missed - missing_rates[prev_present]) ** 2
            for missed, prev_present in held_out.values()
        ]
    )

    actual = rows(models.next_day_silence_model(spark, folder))
    assert [row[:6] for row in actual] == sorted(
        (*key, example[0]) for key, example in held_out.items()
    )
    assert all(0 <= probability <= 1 for *_, probability in actual)
    assert (
        np.mean([(missed - probability) ** 2 for *_, missed, probability in actual])
        <= 0.95 * baseline_mse
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_yield_forecast_beats_mean_baseline(spark, data_dir, scale):
    folder = str(data_dir / scale)
    training, held_out = [], []
    for loan, days in loan_histories(folder).items():
        if len(days) >= 7:
            present = [flag for _, flag in days]
            split = training if days[0][0] < PANEL_SETTINGS.training_end else held_out
            split.append((*loan, sum(present[:3]), sum(present[3:7])))
    training_mean = np.mean([example[-1] for example in training])
    baseline_mse = np.mean([(example[-1] - training_mean) ** 2 for example in held_out])

    actual = rows(models.loan_yield_forecast(spark, folder))
    assert [row[:6] for row in actual] == sorted(held_out)
    assert all(0 <= predicted <= 4 for *_, predicted in actual)
    assert (
        np.mean([(label - predicted) ** 2 for *_, label, predicted in actual])
        <= 0.9 * baseline_mse
    )


@pytest.mark.parametrize(
    ("forecast", "made_before", "prediction"),
    [
        (
            forecasts.predict_next_day_missing,
            "date <= '2026-01-25'",
            ["date", "probability"],
        ),
        (forecasts.predict_loan_yield, "true", ["predicted_days"]),
    ],
)
def test_forecasts_do_not_leak_future_data(
    spark, folders, forecast, made_before, prediction
):
    loan_days = materialize(Study(spark, folders["awkward"], PANEL_SETTINGS).loan_days)
    perturbed_days = loan_days.withColumn(
        "present", expr("present != (date >= '2026-01-25')")
    )
    original, perturbed = (
        rows(forecast(history, january(20)).filter(made_before), *LOAN_KEY, *prediction)
        for history in (loan_days, perturbed_days)
    )
    assert len({row[-1] for row in original}) > 1
    assert [row[-1] for row in original] == pytest.approx(
        [row[-1] for row in perturbed]
    )


@pytest.mark.parametrize("study", ["panel", "awkward"])
def test_wear_pattern_clustering_converges(spark, folders, study):
    profiles = defaultdict(lambda: np.zeros(24))
    hours = open_duckdb(folders[study]).sql(sql.build_statement("hourly_coverage"))
    for *day_key, hour, measurements in hours.filter("date IS NOT NULL").fetchall():
        profiles[tuple(day_key)][hour] = measurements > 0

    actual = rows(models.wear_pattern_clusters(spark, folders[study]))
    assert [row[:4] for row in actual] == sorted(
        (*day_key, p.sum()) for day_key, p in profiles.items()
    )
    points = np.array([profiles[row[:3]] for row in actual])
    clusters, labels = np.unique([row[4] for row in actual], return_inverse=True)
    centroids = np.array(
        [points[labels == label].mean(0) for label in range(len(clusters))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assigned_distances = distances[np.arange(len(actual)), labels]
    assert set(clusters) <= {0, 1, 2, 3}
    assert [row[5] for row in actual] == pytest.approx(assigned_distances, abs=1e-6)
    assert np.mean(assigned_distances <= distances.min(1) + 1e-9) >= 0.98
    assert (
        len(actual) < 500
        or assigned_distances.sum() <= 0.5 * ((points - points.mean(0)) ** 2).sum()
    )


def test_failing_devices_rank_above_healthy_devices_with_isolated_anomalies(make_study):
    rng = random.Random(7)
    faults = {
        1: ("file_count", {"files": 60}),
        2: ("file_size", {"size": 400}),
        3: ("empty_share", {"size": 0}),
        4: ("arrival_time", {"late_share": 1}),
    }

    def make_device_day_rows(
        device: int, day: int, files=None, size=4000, late_share=0.07
    ) -> list[tuple]:
        def random_stored_at() -> datetime:
            days_late = rng.randint(1, 20) * (rng.random() < late_share)
            return datetime.combine(january(day) + timedelta(days_late), time(9))

        names = map(str, range(files or rng.randint(2, 6)))
        return [
            listing_row(
                device, january(day), n, size=size, stored_at=random_stored_at()
            )
            for n in names
        ]

    listing = [listing_row(99, january(1), size=None)]
    for device, day in product(range(1, 81), range(1, 29)):
        failing = device in faults and day >= 12 and day % 5
        isolated_anomaly = faults[device % 4 + 1][1] if day == device % 28 else {}
        listing += 2 * make_device_day_rows(
            device, day, **(faults[device][1] if failing else isolated_anomaly)
        )

    scores = materialize(
        anomalies.compute_anomaly_scores(make_study(device_listing=listing).inventory)
    )
    assert scores.filter("score IS NOT NULL").count() == 80 * 28 + 1
    ranked = anomalies.classify_device_health(scores).orderBy(desc("score")).collect()
    injected_faults = {
        imei(device): fault_type for device, (fault_type, _) in faults.items()
    }
    assert {row.imei: row.fault for row in ranked[:4]} == injected_faults
    assert all(january(12) <= row.first_flagged <= january(21) for row in ranked[:4])
    assert not any(row.is_failing for row in ranked[4:])


def _reference_anomalous_days(
    folder: str, listing_table: str
) -> dict[tuple, dict[date, tuple[int, set[str]]]]:
    """Return the file count and anomalous signals for each device and date."""
    inventory_sql = sql.build_statement("device_inventory").replace(
        "device_listing", listing_table
    )
    days = open_duckdb(folder).sql(f"""
        WITH sizes AS (SELECT file_path, max(size_bytes) AS size FROM {listing_table} GROUP BY ALL),
        days AS (
            SELECT family, imei, file_date, count(*) AS files, max(size) AS largest,
                min(first_stored_at) AS earliest
            FROM ({inventory_sql}) JOIN sizes USING (file_path) WHERE file_date IS NOT NULL GROUP BY ALL
        )
        SELECT family, imei, file_date, files, files > 5 * median(files) OVER kin,
            largest BETWEEN 1 AND median(largest) OVER kin / 5, largest = 0,
            earliest >= file_date + 2
        FROM days WINDOW kin AS (PARTITION BY family)
    """)
    signals = ("file_count", "file_size", "empty_share", "arrival_time")
    days_by_device = defaultdict(dict)
    for family, device_imei, day, files, *anomaly_flags in days.fetchall():
        days_by_device[family, device_imei][day] = files, set(
            compress(signals, anomaly_flags)
        )
    return days_by_device


@pytest.mark.parametrize("study", ["panel", "awkward"])
def test_every_dated_device_day_gets_one_score(spark, folders, study):
    devices = _reference_anomalous_days(folders[study], "device_listing")
    expected = [
        (*key, day, n) for key, days in devices.items() for day, (n, _) in days.items()
    ]
    scores = models.device_anomaly_scores(spark, folders[study]).collect()
    assert sorted((s.family, s.imei, s.file_date, s.files) for s in scores) == sorted(
        expected
    )
    assert all(
        0 <= s.score < np.inf and s.is_anomaly == (s.score > 3.5) for s in scores
    )
    assert sum(s.is_anomaly for s in scores) <= 0.1 * len(scores)


def test_endurance_verdicts_agree_with_rolling_weekly_anomaly_counts(spark, folders):
    devices = _reference_anomalous_days(folders["panel"], "endurance_listing")

    def find_faults(days: dict, min_days: int) -> set[str]:
        weeks = (
            [days[day][1] for day in days if 0 <= (day - start).days < 7]
            for start in days
        )
        counts = (
            Counter(signal for signals in week for signal in signals) for week in weeks
        )
        return {
            signal for week in counts for signal, n in week.items() if n >= min_days
        }

    verdicts = models.endurance_verdicts(spark, folders["panel"]).collect()
    assert sorted(v[:3] for v in verdicts) == sorted(
        (*key, len(d)) for key, d in devices.items()
    )
    failing = {v[:2]: v for v in verdicts if v.is_failing}
    clearly_failing = {
        key for key, days in devices.items() if find_faults(days, min_days=6)
    }
    assert clearly_failing and clearly_failing <= failing.keys()
    for key, verdict in failing.items():
        assert verdict.fault in find_faults(devices[key], min_days=3)
        assert {verdict.first_flagged, verdict.last_flagged} <= devices[key].keys()
