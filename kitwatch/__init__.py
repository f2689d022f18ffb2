"""Data-completeness monitoring for fleets of loaned sensors and wearables, on Apache Spark."""

from kitwatch.settings import Settings
from kitwatch.study import Study

__all__ = ["Settings", "Study"]
