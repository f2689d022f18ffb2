"""Streaming jobs over the wearable service's export files."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lit,
    try_add,
    try_subtract,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, StructType

from kitwatch.functions.times import DAY, is_in_date_range
from kitwatch.operators import exports, repeats, samples, wearables
from kitwatch.operators.frames import join_with_hash_key
from kitwatch.operators.sample_bitmaps import (
    BITMAP_SCHEMA,
    day_profiles,
    build_sample_bitmaps,
    merge_bitmaps,
)
from kitwatch.operators.sessions import (
    SESSION_GAP_SECONDS,
    split_days_into_spans,
    merge_spans,
)
from kitwatch.runtime import (
    StagingScope,
    materialize,
    run_concurrently,
    ensure_scan_parallelism,
)
from kitwatch.schemas import (
    DAILY_SUMMARIES,
    DATE,
    HOURLY_COVERAGE,
    LONG,
    REJECTED_FILES,
    REJECTED_SUMMARIES,
    TEXT,
    build_schema,
)
from kitwatch.streaming.job import StreamJob
from kitwatch.study import Study

HASHED_SUMMARIES = StructType(
    [*DAILY_SUMMARIES, *build_schema(digest=BinaryType(), spelling=TEXT)]
)
TOKEN_DATES = build_schema(token=TEXT, date=DATE)
SEEN_BLOCKS = build_schema(token=TEXT, date=DATE, instants=ArrayType(LONG), block=LONG)
SESSIONS = build_schema(
    token=TEXT, first_epoch=LONG, last_epoch=LONG, samples=LONG, end_date=DATE
)


class _ExportJob(StreamJob):
    """Parses daily summary files and records unrecoverable ones in ``rejected_files``."""

    reads = "export_files"

    def __init__(self, study: Study) -> None:
        super().__init__(study)
        self.rejected_files = self.table("rejected_files", REJECTED_FILES)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return exports.daily_files(stream_df, self.settings)

    def apply(self, batch_df: DataFrame, increment: int) -> None:
        with StagingScope(self.spark) as staging:
            parsed_df = staging.stage(
                self._needed(exports.parse_dailies(ensure_scan_parallelism(batch_df)))
            )
            run_concurrently(
                self.spark,
                lambda: self._apply_records(
                    exports.filter_accepted(parsed_df), increment
                ),
                lambda: self.rejected_files.append(
                    exports.rejected_files(parsed_df), increment
                ),
            )

    @abstractmethod
    def _needed(self, parsed_df: DataFrame) -> DataFrame:
        """Project a micro-batch's parsed records to the columns this job needs."""

    @abstractmethod
    def _apply_records(self, records_df: DataFrame, increment: int) -> None:
        """Update the stored tables with a micro-batch's records."""


class DailyExports(_ExportJob):
    """Maintains deduplicated records with their lineage, matching the batch consolidation."""

    name = "daily_exports"

    def __init__(self, study: Study) -> None:
        super().__init__(study)
        self._records = self.table("records", HASHED_SUMMARIES, by="file_date")

    def result(self) -> DataFrame:
        # A record is appended again whenever it arrives with a lower ``spelling``, so deduplicate.
        return repeats.deduplicate_by_min_spelling(self._records.read()).select(
            DAILY_SUMMARIES.names
        )

    def _needed(self, parsed_df: DataFrame) -> DataFrame:
        return repeats.with_row_ids(parsed_df)

    def _apply_records(self, records_df: DataFrame, increment: int) -> None:
        # Match stored records by digest to avoid reading their text again.
        stored_df = self._records.read_dates_of(records_df)
        stored_digests_df = stored_df.selectExpr("digest AS held", "spelling AS best")
        is_redundant = expr("digest = held AND spelling >= best")
        with StagingScope(self.spark) as staging:
            deduplicated_df = repeats.deduplicate(records_df, store=staging.stage)
            new_df = deduplicated_df.join(
                stored_digests_df.hint("shuffle_hash"), is_redundant, "left_anti"
            )
            self._records.append(new_df, increment)


class _SummaryJob(_ExportJob):
    """Processes samples and records summaries with unusable samples in ``rejected_summaries``."""

    needs_dates = True

    def __init__(self, study: Study) -> None:
        super().__init__(study)
        self.rejected_summaries = self.table("rejected_summaries", REJECTED_SUMMARIES)

    def _needed(self, parsed_df: DataFrame) -> DataFrame:
        zone = self.settings.zone if self.needs_dates else None
        return samples.validate_summaries(
            exports.to_summaries(parsed_df), zone, "rejected"
        )

    def _apply_records(self, records_df: DataFrame, increment: int) -> None:
        rejected_df = records_df.filter("reason IS NOT NULL")
        run_concurrently(
            self.spark,
            lambda: self._apply_summaries(records_df, increment),
            lambda: self.rejected_summaries.append(rejected_df, increment),
        )

    @abstractmethod
    def _apply_summaries(self, summaries_df: DataFrame, increment: int) -> None:
        """Update the stored tables with a micro-batch's validated summaries, including duplicates."""


class HourlyCoverage(_SummaryJob):
    """Maintains sample counts per participant, token, local date and hour.

    Days affected by a micro-batch are recomputed from their bitmaps. Counts never decrease, so
    the maximum stored count for an hour is its current value.
    """

    name = "hourly_coverage"

    def __init__(self, study: Study) -> None:
        super().__init__(study)
        self._counts = self.table(
            "counts", HOURLY_COVERAGE, by="date", fold=_merge_max_counts
        )
        self._seen = self.table(
            "seen_instants", BITMAP_SCHEMA, by="date", fold=merge_bitmaps
        )
        self._holders = materialize(study.holders)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _apply_summaries(self, summaries_df: DataFrame, increment: int) -> None:
        new_bitmaps = self._seen.draft(
            build_sample_bitmaps(summaries_df, self.settings.zone)
        )
        stored_df = self._seen.read_unfolded(new_bitmaps.periods)
        affected_df = stored_df.join(new_bitmaps.rows, ["token", "date"], "left_semi")
        profiles_df = day_profiles(
            merge_bitmaps(affected_df.unionByName(new_bitmaps.rows))
        )
        hourly_df = wearables.holder_hours(self._holders, profiles_df)
        self._counts.append(hourly_df.filter("measurements > 0"), increment)
        self._seen.publish(new_bitmaps, increment)


def _merge_max_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("participant_id", "token", "date", "hour").agg(
        expr("max(measurements) AS measurements")
    )


class WearSessions(_SummaryJob):
    """Maintains wear sessions. Late-arriving samples can extend or merge existing sessions.

    Dates are only used for partitioning, so timestamps outside the supported date range still
    produce sessions.
    """

    name = "wear_sessions"
    needs_dates = False

    def __init__(self, study: Study, gap: int = SESSION_GAP_SECONDS) -> None:
        super().__init__(study)
        self.sessions = self.table(
            "sessions", SESSIONS, by="end_date", fold=_merge_session_deltas
        )
        self._seen = self.table("seen_instants", SEEN_BLOCKS, by="date")
        self._gap = gap

    def result(self) -> DataFrame:
        return self.sessions.read().drop("end_date")

    def _apply_summaries(self, summaries_df: DataFrame, increment: int) -> None:
        blocks_df = samples.build_sample_blocks(summaries_df).withColumn(
            "date", _storage_date(col("block"))
        )
        with StagingScope(self.spark) as staging:
            new_blocks = self._seen.draft(self._unseen(staging.stage(blocks_df)))
        if new_blocks.periods:
            # Commit timestamps last, so a retry identifies the same new ones as the first attempt.
            self._apply_days(new_blocks.rows, increment)
            self._seen.publish(new_blocks, increment)

    def _unseen(self, blocks_df: DataFrame) -> DataFrame:
        join_keys = ["token", "block"]
        # A day's stored arrays are disjoint, so the flattened array has at most one entry per second.
        seen_df = (
            self._seen.read_dates_of(blocks_df)
            .join(blocks_df, join_keys, "left_semi")
            .groupBy(join_keys)
            .agg(expr("flatten(collect_list(instants)) AS seen"))
        )
        return (
            blocks_df.join(seen_df, join_keys, "left")
            .withColumn(
                "instants", expr("coalesce(array_except(instants, seen), instants)")
            )
            .filter("size(instants) > 0")
        )

    def _apply_days(self, days_df: DataFrame, increment: int) -> None:
        spans_df = split_days_into_spans(days_df, self._gap)
        bounds_df = spans_df.groupBy("token").agg(
            try_subtract(F.min("first_epoch"), lit(self._gap)).alias("since"),
            try_add(F.max("last_epoch"), lit(self._gap)).alias("until"),
        )
        affected_df = (
            join_with_hash_key(
                self.sessions.read(since=self._first_in_reach(days_df)),
                bounds_df,
                ["token"],
            )
            .filter("(last_epoch < since OR first_epoch > until) IS NOT TRUE")
            .select(spans_df.columns)
        )
        # Retract old sessions by negating their sample counts. Unchanged sessions cancel out.
        deltas_df = (
            merge_spans(affected_df.union(spans_df), self._gap)
            .union(affected_df.withColumn("samples", -col("samples")))
            .withColumn("end_date", _storage_date(expr(f"last_epoch div {DAY}")))
        )
        self.sessions.append(_merge_session_deltas(deltas_df), increment)

    def _first_in_reach(self, days_df: DataFrame) -> str | None:
        """Return a lower bound on the end date of sessions that the new samples could affect.

        Sessions are partitioned by end date, and those that ended more than the session gap before
        all new samples can't change.
        """
        min_end_date = _storage_date(F.min("block") - self._gap // DAY - 1).cast(
            "string"
        )
        return days_df.select(min_end_date).first()[0]


def _storage_date(epoch_day: Column) -> Column:
    return when(
        is_in_date_range(epoch_day * float(DAY), "UTC"),
        date_from_unix_date(epoch_day.cast("int")),
    )


def _merge_session_deltas(sessions: DataFrame) -> DataFrame:
    grouped = sessions.groupBy("token", "first_epoch", "last_epoch", "end_date")
    return grouped.agg(expr("sum(samples) AS samples")).filter("samples != 0")


class SampledDates(_SummaryJob):
    """Maintains the distinct local dates on which each token has a sample."""

    name = "sampled_dates"

    def __init__(self, study: Study) -> None:
        super().__init__(study)
        self._dates = self.table(
            "dates", TOKEN_DATES, by="date", fold=lambda df: df.distinct()
        )

    def result(self) -> DataFrame:
        return self._dates.read()

    def _apply_summaries(self, summaries_df: DataFrame, increment: int) -> None:
        self._dates.append(
            samples.get_token_dates(summaries_df, self.settings.zone), increment
        )
