"""Column expressions for trip durations, calendar features and distances.

All are built-in Spark expressions, so they run inside whole-stage code
generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velora.functions.columns import as_col

EARTH_RADIUS_KM = 6371.0
MICROS_PER_MINUTE = 60_000_000.0


def duration_micros(start="started_at", end="ended_at") -> Column:
    """End minus start in whole microseconds, independent of the session time zone.

    Subtracting two zone-less timestamps gives a day-to-second interval with
    no time-zone conversion; its fields are summed back into microseconds.
    (``timestamp_diff`` would cast both ends through the session time zone
    and gain or lose an hour across a daylight-saving change.)
    """
    iv = as_col(end) - as_col(start)
    return (F.extract(F.lit("DAY"), iv).cast("long") * 86_400_000_000
            + F.extract(F.lit("HOUR"), iv).cast("long") * 3_600_000_000
            + F.extract(F.lit("MINUTE"), iv).cast("long") * 60_000_000
            + (F.extract(F.lit("SECOND"), iv) * 1_000_000).cast("long"))


def duration_minutes(start="started_at", end="ended_at") -> Column:
    """End minus start in fractional minutes, exact to the microsecond."""
    return duration_micros(start, end) / F.lit(MICROS_PER_MINUTE)


def start_hour(ts="started_at") -> Column:
    """Hour of day, 0-23."""
    return F.hour(as_col(ts))


def start_weekday(ts="started_at") -> Column:
    """Day of week with Monday 0 and Sunday 6 (not ``dayofweek``, where Sunday is 1)."""
    return F.weekday(as_col(ts))


def is_weekend(ts="started_at") -> Column:
    return start_weekday(ts) >= 5


def haversine_km(lat1="start_lat", lng1="start_lng", lat2="end_lat", lng2="end_lng",
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere by the haversine formula.

    Null when any coordinate is null. The argument of ``asin`` is clamped to 1
    with ``when`` rather than ``least``, because ``least(1, NULL)`` is 1 and
    would turn a missing coordinate into half the Earth's circumference.
    """
    p1 = F.radians(as_col(lat1))
    p2 = F.radians(as_col(lat2))
    dp = p2 - p1
    dl = F.radians(as_col(lng2)) - F.radians(as_col(lng1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def speed_kmh(distance="distance_km", duration="duration_min") -> Column:
    """Average speed; a diagnostic only, since it contains the target."""
    return F.try_divide(as_col(distance), as_col(duration) / 60.0)


def log_target(duration="duration_min") -> Column:
    """The training target ``log1p(duration)``; null where the duration is -1 or less."""
    d = as_col(duration)
    return F.when(d > -1.0, F.log1p(d))
