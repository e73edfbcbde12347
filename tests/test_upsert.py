import datetime as dt

from velora.operators.upsert import latest_per_trip, merge_into

ROWS = "ride_id string, started_at timestamp_ntz, ended_at timestamp_ntz, duration_min double, end_station_id string, source_file string"
LISTING = "file_path string, modified_at timestamp_ntz"
T = dt.datetime(2026, 7, 1, 8)


def test_latest_file_wins_then_latest_end_then_station(spark):
    listing = spark.createDataFrame([("f1", dt.datetime(2026, 7, 2)), ("f2", dt.datetime(2026, 7, 3))], LISTING)
    rows = [("a", T, T + dt.timedelta(minutes=9), 9.0, "S1", "f1"), ("a", T, T + dt.timedelta(minutes=5), 5.0, "S2", "f2"),
            ("b", T, T + dt.timedelta(minutes=5), 5.0, "S1", "f1"), ("b", T, T + dt.timedelta(minutes=6), 6.0, "S1", "f1"),
            ("c", T, T + dt.timedelta(minutes=5), 5.0, None, "f1"), ("c", T, T + dt.timedelta(minutes=5), 5.0, "S0", "f1"),
            ("d", T, T + dt.timedelta(minutes=5), 5.0, "S1", "f2"), ("d", T, T + dt.timedelta(minutes=5), 5.0, "S1", "f2")]
    got = {r.ride_id: (r.duration_min, r.end_station_id, r.source_file)
           for r in latest_per_trip(spark.createDataFrame(rows, ROWS), listing).collect()}
    assert got == {"a": (5.0, "S2", "f2"), "b": (6.0, "S1", "f1"), "c": (5.0, "S0", "f1"), "d": (5.0, "S1", "f2")}


def test_merge_is_idempotent_and_order_free(spark):
    listing = spark.createDataFrame([("f1", dt.datetime(2026, 7, 2)), ("f2", dt.datetime(2026, 7, 3))], LISTING)
    f1 = spark.createDataFrame([("a", T, T + dt.timedelta(minutes=9), 9.0, "S1", "f1")], ROWS)
    f2 = spark.createDataFrame([("a", T, T + dt.timedelta(minutes=4), 4.0, "S3", "f2")], ROWS)
    once = merge_into(f1, f2, listing)
    twice = merge_into(once, f2, listing)
    backwards = merge_into(f2, f1, listing)
    assert once.collect() == twice.collect() == backwards.collect()
    assert once.first().duration_min == 4.0
