"""Scores the accepted requests that the present champion has not answered yet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.operators.requests import REQUEST_FIELDS, validate_batches, validate_requests
from velora.operators.runs import champion_runs
from velora.operators.scoring import score_requests
from velora.plans.scoring import champion_config, champion_model
from velora.session import run_dir, shared_dir
from velora.sources.tables import read_table

SCHEMA = "request_id string, reason string, old_min double, new_min double, model_name string, model_version string"


def due_requests(requests: DataFrame, log: DataFrame, model_name: str, model_version: str) -> DataFrame:
    """One row for each accepted request without an answer of this model version.

    ``reason`` says what the log holds instead, and ``old_min`` is the latest
    answer of another version. Of repeated requests the latest one counts.
    """
    validated = validate_requests(requests)
    calls = validate_batches(validated).filter("accepted").select("batch_id")
    latest = validated.join(calls, "batch_id", "left_semi").groupBy("request_id").agg(
        F.max_by(F.struct("batch_id", *REQUEST_FIELDS), F.struct("received_at", "body")).alias("r"))
    ok = F.col("outcome") == "ok"
    logged = log.groupBy("request_id").agg(
        F.bool_or(ok & (F.col("model_name") == model_name) & (F.col("model_version") == model_version)).alias("answered"),
        F.bool_or(ok).alias("any_ok"), F.bool_or(F.col("outcome") == "error").alias("any_error"),
        F.max_by("predicted_min", F.when(ok, F.struct("ts", "predicted_min"))).alias("old_min"))
    reason = (F.when(F.col("any_ok"), "other_version").when(F.col("any_error"), "failed")
              .when(F.col("any_ok").isNotNull(), "refused").otherwise("never_scored"))
    return latest.join(logged, "request_id", "left").filter(~F.coalesce("answered", F.lit(False))) \
        .select("request_id", "r.*", reason.alias("reason"), "old_min")


def rescore_requests(spark: SparkSession, tables_dir: str, log_dir: str | None = None, models_dir: str | None = None) -> DataFrame:
    """Score what the champion has missed after a promotion, a rollback or an outage.

    New answers are appended to the prediction log in ``log_dir``, by default a
    new folder, which is read together with the log table. So a second run with
    the same folder scores only what has arrived since, or everything again
    once another version is champion; a run that was stopped goes on with the
    requests it had not logged. Without a champion there is nothing to do.
    """
    shared_dir(spark)
    log, log_dir = read_table(spark, tables_dir, "prediction_log"), log_dir or run_dir(spark, "rescored-log")
    if champion_runs(read_table(spark, tables_dir, "model_versions")).isEmpty():
        return spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([], log.schema).write.mode("ignore").parquet(log_dir)
    whole_log = log.unionByName(spark.read.schema(log.schema).parquet(log_dir))
    name, version, *_ = champion_config(spark, tables_dir)
    # The rows must not change when the log grows below.
    due = due_requests(read_table(spark, tables_dir, "ride_requests"), whole_log, name, str(version)).checkpoint()
    if due.isEmpty():
        return spark.createDataFrame([], SCHEMA)
    model, name, version = champion_model(spark, tables_dir, models_dir)
    scored = score_requests(due, model, name, version, keep=["reason", "old_min"]).withColumnRenamed("duration_min", "new_min").checkpoint()
    new = {"call_id": F.lit(uuid.uuid4().int >> 66), "ts": F.localtimestamp(), "outcome": F.lit("ok"), "predicted_min": F.col("new_min")}
    columns = {**{c: F.lit(None) for c in log.columns}, **{c: F.col(c) for c in ("request_id", "model_name", "model_version")}, **new}
    scored.select(*(columns[f.name].cast(f.dataType).alias(f.name) for f in log.schema)).write.mode("append").parquet(log_dir)
    return scored.select("request_id", "reason", "old_min", "new_min", "model_name", "model_version")
