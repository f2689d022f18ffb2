"""Default settings for the built-in queries."""

from __future__ import annotations

from datetime import date, datetime

from kitwatch.settings import Settings

PANEL_SETTINGS = Settings(
    run_time=datetime(2026, 1, 30, 7),
    start_date=date(2025, 3, 25),
    training_end=date(2025, 11, 1),
)

# First and last measurement dates of the panel's latest batch.
MEASUREMENT_WEEK = (date(2026, 1, 22), date(2026, 1, 28))

# Arrival-time cutoffs that split the panel's archives into increments for the upsert jobs.
LISTING_CUTOFFS = (datetime(2026, 1, 1), datetime(2026, 1, 26))
EXPORT_CUTOFFS = (datetime(2025, 10, 26), datetime(2026, 1, 26))
