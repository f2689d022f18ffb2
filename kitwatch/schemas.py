"""Table schemas, key columns and sensor roles for the study."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
WALL_TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Input tables. IDs are always strings to preserve leading zeros.
STUDY_BATCHES = build_schema(batch_name=TEXT, send_date=DATE)
ENROLMENT = build_schema(
    participant_id=TEXT,
    batch_name=TEXT,
    participates=TEXT,
    name=TEXT,
    email=TEXT,
    sent_at=TEXT,
    returned_at=TEXT,
    static_imei=TEXT,
    static_code=TEXT,
    dynamic_imei=TEXT,
    dynamic_code=TEXT,
    gps_barcode=TEXT,
    remark=TEXT,
)
WEARABLE_ACCOUNTS = build_schema(link_id=TEXT, token=TEXT)
ACCOUNT_LINKS = build_schema(link_id=TEXT, participant_id=TEXT)
TRACKERS = build_schema(gps_code=TEXT, gps_imei=TEXT)
DEVICE_LISTING = build_schema(file_path=TEXT, size_bytes=LONG, stored_at=WALL_TIME)
EXPORT_FILES = build_schema(file_path=TEXT, stored_at=WALL_TIME, body=TEXT)
SNAPSHOT_ROWS = build_schema(
    snapshot_path=TEXT,
    token=TEXT,
    calendar_date=TEXT,
    start_epoch=TEXT,
    steps=TEXT,
    samples=TEXT,
    file_name=TEXT,
    file_date=TEXT,
)

INPUT_TABLES = {
    "study_batches": STUDY_BATCHES,
    "enrolment": ENROLMENT,
    "wearable_accounts": WEARABLE_ACCOUNTS,
    "account_links": ACCOUNT_LINKS,
    "trackers": TRACKERS,
    "device_listing": DEVICE_LISTING,
    "export_files": EXPORT_FILES,
    "snapshot_rows": SNAPSHOT_ROWS,
    "endurance_listing": DEVICE_LISTING,
}

# Intermediate tables, written by one job and read by another.
ROSTER = build_schema(
    batch_name=TEXT,
    participant_id=TEXT,
    name=TEXT,
    email=TEXT,
    sent_at=DATE,
    returned_at=TEXT,
    dynamic_imei=TEXT,
    dynamic_code=TEXT,
    static_imei=TEXT,
    static_code=TEXT,
    gps_code=TEXT,
    gps_imei=TEXT,
    token=TEXT,
)
INVENTORY = build_schema(
    file_path=TEXT,
    family=TEXT,
    imei=TEXT,
    file_date=DATE,
    first_stored_at=WALL_TIME,
    last_stored_at=WALL_TIME,
    size_bytes=LONG,
)
DAILY_SUMMARIES = build_schema(
    token=TEXT,
    calendar_date=DATE,
    start_epoch=LONG,
    steps=LONG,
    sample_entries=INT,
    file_name=TEXT,
    file_date=DATE,
    samples=TEXT,
    other_fields=TEXT,
)
TYPED_SNAPSHOTS = build_schema(
    snapshot_path=TEXT,
    token=TEXT,
    calendar_date=DATE,
    start_epoch=LONG,
    steps=LONG,
    samples=MapType(INT, INT),
    map_status=TEXT,
    readings=INT,
    file_name=TEXT,
    file_date=DATE,
)
WEARABLE_OVERVIEW = build_schema(
    participant_id=TEXT, token=TEXT, days_reported=LONG, min_date=DATE, max_date=DATE
)
HOURLY_COVERAGE = build_schema(
    participant_id=TEXT, token=TEXT, date=DATE, hour=INT, measurements=LONG
)
MATRIX_DESCRIPTION = build_schema(
    batch_name=TEXT, column_name=TEXT, position=INT, filled_cells=LONG, matrix_rows=LONG
)
REJECTED_FILES = build_schema(file_path=TEXT, body=TEXT)
REJECTED_SUMMARIES = build_schema(
    token=TEXT, calendar_date=DATE, file_name=TEXT, reason=TEXT, samples=TEXT
)
REJECTED_READINGS = StructType([*REJECTED_SUMMARIES, StructField("measure", TEXT)])
DAILY_MEASURES = build_schema(
    participant_id=TEXT,
    token=TEXT,
    measure=TEXT,
    date=DATE,
    readings=LONG,
    min_value=LONG,
    max_value=LONG,
    mean_value=DoubleType(),
)

# Composite keys. A kit is the set of devices lent to one participant in one batch, a role is one
# sensor type in a kit, and a loan is one device assigned to a role. A device is identified by its
# IMEI and its family (the directory tree it uploads to).
KIT_KEY = ("batch_name", "participant_id")
ROLE_KEY = (*KIT_KEY, "sensor_type")
LOAN_KEY = (*ROLE_KEY, "imei")
DEVICE_KEY = ("family", "imei")


class SensorRole(NamedTuple):
    """The roster columns that identify a role's device, and the family its files are stored under."""

    imei_column: str
    code_column: str
    family: str


SENSOR_ROLES = {
    "static": SensorRole("static_imei", "static_code", "air"),
    "dynamic": SensorRole("dynamic_imei", "dynamic_code", "air"),
    "gps": SensorRole("gps_imei", "gps_code", "track"),
}
SENSOR_TYPES = tuple(SENSOR_ROLES)

# Path keywords that identify a file's export type.
EXPORT_TYPES = (
    "daily",
    "stress",
    "pulseox",
    "sleep",
    "usermetric",
    "epoch",
    "bodycomposition",
    "respiration",
)

# The sensor_type value used for a participant's wearable in reports.
WEARABLE_TYPE = "garmin"
