"""Build the roster of participants with their sensors, tracker and wearable.

Empty strings are treated as null. All other strings are matched exactly, and null keys never match.
Tables are deduplicated before they are joined, so duplicate rows cause no join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    lower,
    trim,
    when,
)

from kitwatch.functions.text import is_imei
from kitwatch.functions.times import parse_manual_timestamp
from kitwatch.operators.frames import join_with_hash_key
from kitwatch.schemas import KIT_KEY, ROSTER

# The value of ``participates`` for invitees who consented.
CONSENT_VALUE = "Ja"


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(
            f"nullif({c}, '') AS {c}" if dtype == "string" else c
            for c, dtype in df.dtypes
        )
    )


def filter_enrolled(enrolment: DataFrame) -> DataFrame:
    return nullify_empty_strings(enrolment.filter(col("participates") == CONSENT_VALUE))


def account_tokens(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct ``participant_id, token`` pairs, joined on the pseudonymous ``link_id``."""
    participant_links = nullify_empty_strings(links).dropna().distinct()
    tokens = nullify_empty_strings(accounts).distinct()
    return (
        participant_links.join(tokens, "link_id")
        .select("participant_id", "token")
        .distinct()
    )


def join_participant_tokens(enrolment: DataFrame, tokens: DataFrame) -> DataFrame:
    """Left-join participants to their ``account_tokens``; the token is null if they have none."""
    participants = (
        filter_enrolled(enrolment).select("participant_id").dropna().distinct()
    )
    return participants.join(tokens, "participant_id", "left")


def equipment(
    enrolment: DataFrame, batches: DataFrame, trackers: DataFrame
) -> DataFrame:
    """Build the roster without tokens, which sensor jobs don't need.

    The batch's send date replaces the manually entered one in the enrolment, which is unreliable.
    """
    send_dates = batches.selectExpr("batch_name", "send_date AS sent_at")
    return (
        filter_enrolled(enrolment)
        .drop("sent_at", "participates", "remark")
        .distinct()
        .join(send_dates, "batch_name", "left")
        .join(
            nullify_empty_strings(trackers).distinct(),
            expr("gps_barcode = gps_code"),
            "left",
        )
        .select([name for name in ROSTER.names if name != "token"])
    )


def build_roster(kits: DataFrame, tokens: DataFrame) -> DataFrame:
    """Join ``equipment`` to ``account_tokens``; multiple tokens or trackers yield multiple rows."""
    return kits.join(tokens, "participant_id", "left").select(ROSTER.names).distinct()


def validate_enrolment(
    enrolment: DataFrame, batches: DataFrame, trackers: DataFrame
) -> DataFrame:
    """Count, per kit and issue, the enrolment rows with errors that would cause data to be missed."""
    tracker_counts = (
        nullify_empty_strings(trackers)
        .groupBy(col("gps_code").alias("gps_barcode"))
        .agg(count_distinct("gps_imei").alias("tracker_count"))
    )
    issue_conditions = {
        "no_participant_id": expr("participant_id IS NULL"),
        "no_email": expr("email IS NULL"),
        "unknown_batch": expr("send_date IS NULL"),
        "bad_imei": ~is_imei(col("static_imei")) | ~is_imei(col("dynamic_imei")),
        "same_imei": expr("static_imei = dynamic_imei"),
        "unknown_barcode": expr(
            "gps_barcode IS NOT NULL AND coalesce(tracker_count, 0) = 0"
        ),
        "ambiguous_barcode": expr("tracker_count > 1"),
        "unreadable_return": expr("returned_at IS NOT NULL AND returned IS NULL"),
        "return_before_send": expr("CAST(returned AS date) < send_date"),
    }
    consent = col("participates")
    issues = when(
        consent == CONSENT_VALUE,
        array(
            *(when(condition, issue) for issue, condition in issue_conditions.items())
        ),
    ).when(lower(trim(consent)) == CONSENT_VALUE.lower(), lit(["unclear_consent"]))
    return (
        nullify_empty_strings(enrolment)
        .join(batches, "batch_name", "left")
        .transform(join_with_hash_key, tracker_counts, ["gps_barcode"], "left")
        .withColumn("returned", parse_manual_timestamp(col("returned_at")))
        .select(*KIT_KEY, explode(issues).alias("issue"))
        .filter("issue IS NOT NULL")
        .groupBy(*KIT_KEY, "issue")
        .agg(count("*").alias("enrolment_rows"))
    )


def find_batches_without_participants(enrolment: DataFrame) -> DataFrame:
    """Return the ``batch_name`` of each batch with no consenting invitees."""
    participant_count = count_if(col("participates") == CONSENT_VALUE).alias(
        "participants"
    )
    batches = (
        nullify_empty_strings(enrolment).groupBy("batch_name").agg(participant_count)
    )
    return batches.filter("participants = 0").select("batch_name")
