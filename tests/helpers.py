"""Builders of small trip rows for tests."""

import datetime as dt
import json

from pyspark.sql import types as T

RIDE_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("rideable_type", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_id", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lng", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lng", T.DoubleType()),
    T.StructField("member_casual", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

START = dt.datetime(2026, 7, 10, 8, 0, 0)


def ride(ride_id="R0000001", minutes=10.0, start="A", end="B", start_id="S1", end_id="S2",
         bike="classic_bike", user="member", started=START, start_lat=40.72, start_lng=-74.04,
         end_lat=40.73, end_lng=-74.03, source="landing/f1.csv"):
    ended = None if started is None or minutes is None else started + dt.timedelta(minutes=minutes)
    return (ride_id, bike, started, ended, start, start_id, end, end_id, start_lat, start_lng, end_lat, end_lng,
            user, source)


def rides_df(spark, rows):
    return spark.createDataFrame(rows, RIDE_SCHEMA)


def many_rides(n, seed=0, minutes=None):
    """``n`` trips on a fixed timetable: one every seven minutes, between stations along a line."""
    out = []
    for i in range(n):
        k = i + seed
        hop = 1 + k % 5
        out.append(ride(ride_id=f"R{i:07d}", minutes=minutes if minutes is not None else 2.5 + 3 * hop + k % 4,
                        start=f"Pier {k % 11}", end=f"Pier {k % 11 + hop}", start_id=f"P{k % 11}", end_id=f"P{k % 11 + hop}",
                        bike=("classic_bike", "electric_bike")[k // 2 % 2], user=("member", "casual", "member")[k % 3],
                        started=START + dt.timedelta(minutes=7 * i), start_lat=40.71 + 0.002 * (k % 11), start_lng=-74.05,
                        end_lat=40.71 + 0.002 * (k % 11 + hop), end_lng=-74.05 + 0.001 * hop))
    return out


# A made-up request body that is valid.
GOOD_REQUEST = json.dumps({"started_at": "2026-08-03T11:58:00", "start_lat": 40.71, "start_lng": -74.03, "end_lat": 40.73, "end_lng": -74.05,
                           "member_casual": "member", "rideable_type": "classic_bike"})
