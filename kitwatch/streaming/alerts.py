"""Inactivity alerts for devices on loan that have stopped uploading data."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lead, lit

from kitwatch.functions.times import to_wall_seconds, wall_time_literal
from kitwatch.operators.inventory import uploads
from kitwatch.operators.loans import join_covering_loans
from kitwatch.runtime import StagingScope, materialize, run_concurrently
from kitwatch.schemas import DEVICE_KEY, FLAG, TEXT, WALL_TIME, build_schema
from kitwatch.streaming.job import StreamJob
from kitwatch.study import Study

ALERTS = build_schema(
    family=TEXT,
    imei=TEXT,
    last_seen_at=WALL_TIME,
    alert_at=WALL_TIME,
    resumed_at=WALL_TIME,
)
LAST_SEEN = build_schema(family=TEXT, imei=TEXT, last_seen_at=WALL_TIME, overdue=FLAG)


class InactivityAlerts(StreamJob):
    """Maintains one alert per inactivity gap and sets its ``resumed_at`` when uploads resume.

    The state is one row per device. Event time advances with the latest arrival from any device, so
    an alert doesn't depend on the inactive device itself; ``advance_clock`` covers periods with no
    arrivals. The stream must be ordered by ``stored_at``. Arrivals after ``until`` are ignored.
    """

    name = "silence_alerts"
    reads = "device_listing"
    in_order = True

    def __init__(
        self,
        study: Study,
        silence: timedelta = timedelta(hours=36),
        until: datetime = datetime.max,
    ) -> None:
        if silence < timedelta(seconds=1):
            raise ValueError("silence must be at least a second")
        super().__init__(study)
        self._alerts = self.table(
            "alerts", ALERTS, by="last_seen_at", fold=_close_alerts
        )
        self._last_seen = self.table("last_seen", LAST_SEEN)
        self._loans = materialize(
            study.loans.select(*DEVICE_KEY, "sent_at", "last_day")
        )
        self._seconds = int(silence.total_seconds())
        self._until = until

    def result(self) -> DataFrame:
        return self._alerts.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return uploads(
            stream.filter(col("stored_at") <= wall_time_literal(self._until)),
            self.settings,
        )

    def apply(self, batch_df: DataFrame, increment: int) -> None:
        with StagingScope(self.spark) as staging:
            gaps_df = staging.stage(self._pauses(batch_df))
            # More rows with the latest timestamp may follow, so only earlier alert times are due.
            max_event_time = gaps_df.select(F.max("last_seen_at")).scalar()
            self._store(gaps_df, col("alert_at") < max_event_time, increment)

    def advance_clock(self, now: datetime) -> None:
        """Raise the alerts that are due at ``now``. Call this after catching up to that time."""
        open_gaps_df = self._last_seen.read().withColumn(
            "resumed_at", lit(None).cast(WALL_TIME)
        )
        self._store(
            self._with_alert_time(open_gaps_df),
            col("alert_at") <= wall_time_literal(now),
            None,
        )

    def _pauses(self, batch_df: DataFrame) -> DataFrame:
        """Return the gaps between a device's uploads that exceed the threshold or are still open."""
        # Buckets are as wide as the threshold, so only their first and last arrivals can bound a gap.
        bucket = floor(to_wall_seconds(col("stored_at")) / self._seconds)
        arrivals_df = batch_df.groupBy(*DEVICE_KEY, bucket).agg(
            expr("min(stored_at) AS first_at"), expr("max(stored_at) AS last_seen_at")
        )
        state_df = self._last_seen.read().selectExpr(
            "*", "last_seen_at AS first_at", "last_seen_at AS known_at"
        )
        device_window = Window.partitionBy(*DEVICE_KEY)
        gaps_df = (
            state_df.unionByName(arrivals_df, allowMissingColumns=True)
            .withColumn("settled", F.max("known_at").over(device_window))
            .filter("known_at IS NOT NULL OR settled IS NULL OR last_seen_at > settled")
            .withColumn(
                "resumed_at",
                lead("first_at").over(device_window.orderBy("last_seen_at")),
            )
            .selectExpr(
                *DEVICE_KEY, "last_seen_at", "resumed_at", "overdue IS TRUE AS overdue"
            )
        )
        return self._with_alert_time(gaps_df).filter(
            "resumed_at IS NULL OR resumed_at > alert_at"
        )

    def _with_alert_time(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"last_seen_at + INTERVAL {self._seconds} SECONDS AS alert_at"
        )

    def _store(self, gaps_df: DataFrame, is_due: Column, increment: int | None) -> None:
        gaps_df = gaps_df.withColumn("due", is_due)
        updates_df = gaps_df.filter(
            "resumed_at IS NOT NULL OR (due AND NOT overdue)"
        ).withColumn("alert_date", col("alert_at").cast("date"))
        on_loan_df = join_covering_loans(
            updates_df,
            self._loans,
            self.settings.run_date,
            day="alert_date",
            how="left_semi",
        )
        open_gaps_df = gaps_df.filter("resumed_at IS NULL").withColumn(
            "overdue", expr("overdue OR due")
        )
        _, staged_state = run_concurrently(
            self.spark,
            lambda: self._alerts.append(on_loan_df, increment),
            lambda: self._last_seen.draft(open_gaps_df),
        )
        # Commit the state last, so that a retry computes the same gaps as the first attempt.
        self._last_seen.publish(staged_state, increment, replace=True)


def _close_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*DEVICE_KEY, "last_seen_at", "alert_at").agg(
        expr("min(resumed_at) AS resumed_at")
    )
