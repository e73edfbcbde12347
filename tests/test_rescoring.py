import datetime as dt

from helpers import GOOD_REQUEST, many_rides, rides_df
from velora.plans.rescoring import rescore_requests

NOON = dt.datetime(2026, 8, 3, 12)
# Made-up log rows for the test: request, minutes after noon, outcome, answer, version.
LOG = [("answered", 0, "ok", 4.0, "2"), ("answered", 1, "ok", 9.0, "1"), ("older", 0, "ok", 9.0, "1"), ("older", 2, "ok", 3.0, "1"), ("older", 2, "ok", 6.0, "1"),
       ("older", 3, "error", None, "2"), ("failed", 0, "error", None, "2"), ("failed", 1, "rejected", None, None), ("refused", 0, "rejected", None, None)]


def versions(spark, folder, champion):
    rows = [("durations", v, f"run-{v}", ["champion"] if v == champion else []) for v in ("1", "2")]
    spark.createDataFrame(rows, "model_name string, version string, run_id string, aliases array<string>") \
        .write.mode("overwrite").parquet(f"{folder}/model_versions.parquet")


def test_only_missing_answers_are_scored_and_logged_once(spark, work_dir):
    rides_df(spark, many_rides(50, minutes=5.0)).write.parquet(f"{work_dir}/rides.parquet")
    spark.createDataFrame([(f"run-{v}", "baseline_median", {"strategy": "median"}) for v in (1, 2)], "run_id string, family string, params map<string,string>") \
        .write.parquet(f"{work_dir}/model_runs.parquet")
    requests = [(name, "a", NOON, GOOD_REQUEST) for name in ("answered", "older", "failed", "refused", "new", "new")] + [("in a bad call", "b", NOON, GOOD_REQUEST), ("bad", "b", NOON, "{")]
    spark.createDataFrame(requests, "request_id string, batch_id string, received_at timestamp_ntz, body string").write.parquet(f"{work_dir}/ride_requests.parquet")
    log = [(7, r, NOON + dt.timedelta(minutes=m), o, 0.1, p, "durations", v) for r, m, o, p, v in LOG]
    spark.createDataFrame(log, "call_id long, request_id string, ts timestamp_ntz, outcome string, latency_s double, predicted_min double, "
                               "model_name string, model_version string").write.parquet(f"{work_dir}/prediction_log.parquet")

    def run():
        rows = rescore_requests(spark, work_dir, f"{work_dir}/log", f"{work_dir}/models").collect()
        assert all((r.new_min, r.model_name) == (5.0, "durations") for r in rows)
        return sorted((r.request_id, r.reason, r.old_min, r.model_version) for r in rows)

    versions(spark, work_dir, champion=None)
    assert run() == []
    versions(spark, work_dir, champion="2")
    assert run() == [("failed", "failed", None, "2"), ("new", "never_scored", None, "2"), ("older", "other_version", 6.0, "2"), ("refused", "refused", None, "2")]
    assert run() == []
    # After a rollback the other version answers what it has not answered before.
    versions(spark, work_dir, champion="1")
    assert run() == [(name, "other_version", 5.0, "1") for name in ("failed", "new", "refused")]
    assert spark.read.parquet(f"{work_dir}/log").count() == 7
