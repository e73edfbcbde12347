import datetime as dt


from helpers import ride, rides_df
from velora.operators.cleaning import clean_funnel, clean_trips
from velora.operators.features import add_features


def test_limits_of_each_rule(spark):
    rows = [
        ride("whole_day", 1440.0, "Pier 4", "Pier 9"),
        ride("past_a_day", 1440.01, "Pier 4", "Pier 9"),
        ride("loop", 2.0, "Pier 4", "Pier 4"),
        ride("short_loop", 1.99, "Pier 4", "Pier 4"),
        ride("short_hop", 0.2, "Pier 4", "Pier 9"),
        ride("unnamed_end", 12.0, "Pier 4", None),
        ride("end_without_id", 12.0, "Pier 4", "Pier 9", end_id=None),
        ride("end_off_the_map", 12.0, "Pier 4", "Pier 9", end_lng=float("nan")),
        ride("unnamed_start", 0.4, None, "Pier 9"),
        ride("clock_set_back", -6.25, "Pier 4", "Pier 9"),
        ride("no_clock", None, "Pier 4", "Pier 9", started=None),
    ]
    kept = {r["ride_id"]: r["duration_min"] for r in clean_trips(rides_df(spark, rows)).collect()}
    assert kept == {"whole_day": 1440.0, "loop": 2.0, "short_hop": 0.2, "unnamed_start": 0.4, "clock_set_back": -6.25}


def test_names_compare_exactly(spark):
    rows = [ride("case", 1.0, "Pier 4", "PIER 4"), ride("space", 1.0, "Pier 4 ", "Pier 4")]
    assert clean_trips(rides_df(spark, rows)).count() == 2


def test_funnel_charges_first_rule_and_adds_up(spark):
    rows = [ride("a", 5.0), ride("b", 3000.0, "A", "A", end_id=None), ride("c", 3000.0), ride("d", 1.0, "X", "X"),
            ride("e", 9.0), ride("f", None, started=None)]
    f = clean_funnel(rides_df(spark, rows)).first()
    assert (f.rows_in, f.removed_no_destination, f.removed_overlong, f.removed_false_trip, f.rows_out) == (6, 1, 2, 1, 2)
    assert f.rows_in == f.rows_out + f.removed_no_destination + f.removed_overlong + f.removed_false_trip
    assert f.median_after == 7.0 and f.max_after == 9.0 and f.max_before == 3000.0
    assert f.nulls_left == 0


def test_features_of_a_sunday_morning(spark):
    clean = clean_trips(rides_df(spark, [ride(started=dt.datetime(2026, 8, 16, 6, 59, 59))]))
    out = add_features(clean)
    assert set(out.columns) - set(clean.columns) == {"hour", "weekday", "is_weekend", "distance_km"}
    r = out.first()
    assert (r.hour, r.weekday, r.is_weekend) == (6, 6, True)


def test_cleaning_plan_has_no_python_and_pushes_filters(spark, data_dir):
    from velora.plans.cleaning import clean_rides
    plan = clean_rides(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "PushedFilters" in plan and "IsNotNull(end_station_id)" in plan
