"""Model features shared by training, drift checks and scoring.

A narrow projection with no shuffle: it works unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from velora.functions.trips import haversine_km, is_weekend, start_hour, start_weekday
from velora.operators.cleaning import CLEAN_RIDES_SQL


def add_features(df: DataFrame) -> DataFrame:
    """Append hour, weekday (Monday 0), weekend flag and straight-line distance.

    Speed is deliberately not added: it is computed from the duration, which
    is the target.
    """
    return df.withColumns({
        "hour": start_hour("started_at"),
        "weekday": start_weekday("started_at"),
        "is_weekend": is_weekend("started_at"),
        "distance_km": haversine_km("start_lat", "start_lng", "end_lat", "end_lng"),
    })


FEATURE_OUTPUT_COLUMNS = ("ride_id", "started_at", "member_casual", "rideable_type", "duration_min",
                          "hour", "weekday", "is_weekend", "distance_km")

# DuckDB statement of the features over the clean table, for test oracles.
FEATURES_SQL = CLEAN_RIDES_SQL + """,
features_h AS (
  SELECT *, pow(sin((radians(end_lat) - radians(start_lat)) / 2), 2)
           + cos(radians(start_lat)) * cos(radians(end_lat))
             * pow(sin((radians(end_lng) - radians(start_lng)) / 2), 2) AS hav
  FROM clean),
features AS (
  SELECT * EXCLUDE (hav), hour(started_at)::INT AS hour, (isodow(started_at) - 1)::INT AS weekday,
         isodow(started_at) - 1 >= 5 AS is_weekend,
         2 * 6371.0 * asin(sqrt(CASE WHEN hav > 1 THEN 1.0 ELSE hav END)) AS distance_km
  FROM features_h)"""

BUILD_FEATURES_SQL = "WITH " + FEATURES_SQL + """
SELECT ride_id, started_at, member_casual, rideable_type, duration_min, hour, weekday, is_weekend,
       distance_km
FROM features"""
