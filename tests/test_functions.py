import datetime as dt
import math


from velora.functions.columns import round_half_even, round_significant
from velora.functions.trips import duration_minutes, haversine_km, is_weekend, start_weekday


def test_haversine_along_great_circles(spark):
    # A degree on a meridian, a quarter of the equator, and from pole to pole: parts of 2 pi times the radius.
    df = spark.createDataFrame([(10.0, 25.0, 11.0, 25.0), (0.0, -30.0, 0.0, 60.0), (90.0, 0.0, -90.0, 0.0), (5.0, None, 5.0, 5.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    for km, degrees in zip(got, (1, 90, 180)):
        assert abs(km / (math.radians(degrees) * 6371) - 1) < 1e-4
    assert got[3] is None


def test_duration_is_exact_to_the_microsecond(spark):
    df = spark.createDataFrame([(dt.datetime(2027, 12, 31, 23, 59, 59, 999999), dt.datetime(2028, 1, 1, 0, 3, 0, 3))],
                               "s timestamp_ntz, e timestamp_ntz")
    got = df.select(duration_minutes("s", "e")).first()[0]
    assert abs(got - (3 + 4e-6 / 60)) < 1e-12


def test_weekday_monday_zero_and_weekend(spark):
    days = [dt.datetime(2028, 2, 28 + k) if k < 2 else dt.datetime(2028, 3, k - 1) for k in range(7)]  # from a Monday over a leap day
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    rows = df.select(start_weekday("ts"), is_weekend("ts")).collect()
    assert [r[0] for r in rows] == list(range(7))
    assert [r[1] for r in rows] == [False] * 5 + [True] * 2


def test_round_half_even_matches_numpy(spark):
    import numpy as np
    values = [1.015, 2.675, 0.125, -1.005, 12.345]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]
    sig = df.select(round_significant("x", 2)).collect()
    assert sig[0][0] == 1.0


def test_duration_and_calendar_ignore_session_time_zone(spark):
    from velora.functions.trips import start_hour
    rows = [(dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 3, 30))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = df.select(duration_minutes("s", "e"), start_hour("s"), start_weekday("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r[0], r[1], r[2]) == (120.0, 1, 6)


def test_distance_bins_work_out_their_edges_once(spark):
    from velora.operators.explore import log_distance_bins
    rows = [(0.01 * i, float(i % 7)) for i in range(1, 1001)]
    out = log_distance_bins(spark.createDataFrame(rows, "distance_km double, duration_min double"))
    assert "POWER" not in out._jdf.queryExecution().analyzed().toString().upper()
    edges = [0.05 * (10.0 / 0.05) ** (i / 24) for i in range(24)] + [10.0]
    sizes = {b: sum(edges[b] < km <= edges[b + 1] for km, _ in rows) for b in range(24)}
    assert {r.bin: r.n for r in out.collect()} == {b: n for b, n in sizes.items() if n >= 30}
