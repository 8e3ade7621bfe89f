"""Column expressions shared by feature and pool jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours (UTC) that split early, middle and late kickoffs.
EARLY_HOUR = 14
LATE_HOUR = 17


def kickoff_flags(kickoff: Column, early_hour: int = EARLY_HOUR, late_hour: int = LATE_HOUR) -> list[Column]:
    """Sunday, Monday-to-Friday, early and late flags of a UTC kickoff time.

    Saturday is neither Sunday nor a weekday; a NULL kickoff gives NULL flags.
    """
    dow = F.dayofweek(kickoff)  # 1 = Sunday ... 7 = Saturday
    hour = F.hour(kickoff)
    return [
        (dow == 1).alias("was_sunday"),
        dow.between(2, 6).alias("was_weekday"),
        (hour < early_hour).alias("was_early"),
        (hour >= late_hour).alias("was_late"),
    ]


def prob_playing(chance: Column) -> Column:
    """Chance of playing as a fraction; an unknown chance means certain."""
    return F.coalesce(chance, F.lit(100)).cast("double") / 100.0
