import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from helpers import many_rides, rides_df


def sides(spark, ref, cur, col="x"):
    rows = [("reference", float(v)) for v in ref] + [("current", float(v)) for v in cur]
    return spark.createDataFrame(rows, f"side string, {col} double")


def test_history_keeps_earlier_checks(spark, data_dir, work_dir):
    from velora.plans.drift import drift_by_period

    first, again = (drift_by_period(spark, f"{data_dir}/sf0.001", history_dir=work_dir + "/history") for _ in range(2))
    assert first.count() == again.count() > 0
    history = spark.read.parquet(work_dir + "/history")
    assert history.count() == 2 * first.count() and history.select("check_id").distinct().count() == 2


def test_two_tables_are_compared_and_the_history_grows(spark, work_dir):
    from velora.operators.features import add_features
    from velora.operators.cleaning import with_duration
    from velora.plans.drift import compare_trips

    table = lambda minutes, n=1400: add_features(with_duration(rides_df(spark, many_rides(n, minutes=minutes))))
    before, after = table(None), table(25.0)
    compare = lambda a, b: compare_trips(a, b, f"{work_dir}/report", f"{work_dir}/history", month="2026-07").first()
    row = compare(before, after)
    assert (row.month, row.n_reference, row.n_current, row.drifted, row.status) == ("2026-07", 1400, 1400, ["duration_min"], 0)
    assert row.psi_distance_km == row.v_hour == 0 and row.p_flagged == ["duration_min"] and row.drifted_share == 0.167
    few = compare(before, after.limit(20))
    assert (few.status, few.n_current, few.drifted, few.psi_duration_min) == (2, 20, None, None)
    assert spark.read.json(f"{work_dir}/report").count() == 1 and spark.read.parquet(f"{work_dir}/history").count() == 2
