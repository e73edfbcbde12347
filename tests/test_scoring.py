import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from helpers import many_rides, rides_df
from velora.plans import scoring


@pytest.fixture(scope="module")
def baseline_tables(spark, data_dir, tmp_path_factory):
    """Trip tables whose champion is the median baseline; the run and the version are made up for the test."""
    folder = str(tmp_path_factory.mktemp("baseline-champion"))
    for name in ("rides", "ride_requests"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([("run-1", "baseline_median", {"strategy": "median"})], "run_id string, family string, params map<string,string>") \
        .write.parquet(f"{folder}/model_runs.parquet")
    spark.createDataFrame([("durations", "4", "run-1", dt.datetime(2026, 8, 1), ["champion"])],
                          "model_name string, version string, run_id string, created_at timestamp_ntz, aliases array<string>") \
        .write.parquet(f"{folder}/model_versions.parquet")
    return folder


def test_new_trips_under_the_same_path_train_the_champion_again(spark, baseline_tables, work_dir):
    for name in ("ride_requests", "model_runs", "model_versions"):
        spark.read.parquet(f"{baseline_tables}/{name}.parquet").write.parquet(f"{work_dir}/{name}.parquet")
    minutes = []
    for length in (5.0, 20.0):
        rides_df(spark, many_rides(50, minutes=length)).write.mode("overwrite").parquet(f"{work_dir}/rides.parquet")
        minutes.append(scoring.batch_scoring(spark, work_dir, f"{work_dir}/models").first().duration_min)
    assert minutes == [5.0, 20.0]
