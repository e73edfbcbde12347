"""Compares the requests that clients sent with what the prediction log says of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.operators.requests import validate_batches, validate_requests


def received_requests(requests: DataFrame) -> DataFrame:
    """Rows per request id, and whether one of them came in a call that is valid as a whole."""
    calls = validate_batches(validate_requests(requests)).select("batch_id", "accepted")
    return requests.select("request_id", "batch_id").join(calls, "batch_id", "left").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_received"), F.coalesce(F.bool_or("accepted"), F.lit(False)).alias("acceptable"))


def logged_requests(log: DataFrame) -> DataFrame:
    """Log rows per request id, repeats of a whole row counted once, with their outcomes.

    ``contradictory`` says that one model version gave two different answers.
    """
    answer = F.when(F.col("outcome") == "ok", F.struct("predicted_min"))
    by_model = log.distinct().groupBy("request_id", "model_name", "model_version").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == "ok").alias("ok"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"), (F.min(answer) != F.max(answer)).alias("differs"))
    return by_model.groupBy("request_id").agg(
        F.sum("n").alias("n_logged"), F.sum("ok").alias("ok"), F.sum("rejected").alias("rejected"),
        F.coalesce(F.bool_or("differs"), F.lit(False)).alias("contradictory"))


def audit_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """One row for each request id in either table, with the first verdict that fits:

    ``unknown`` was never received, ``lost`` never logged, ``not_rejected``
    answered although its call was invalid, ``refused`` rejected without cause,
    ``failed`` never answered, ``contradictory`` answered in two ways by one
    model version; anything else is ``correct``.
    """
    both = received_requests(requests).join(logged_requests(log), "request_id", "full")
    verdict = (F.when(F.col("n_received").isNull(), "unknown")
               .when(F.col("n_logged").isNull(), "lost")
               .when(~F.col("acceptable") & (F.col("rejected") < F.col("n_logged")), "not_rejected")
               .when(F.col("acceptable") & (F.col("rejected") == F.col("n_logged")), "refused")
               .when(F.col("acceptable") & (F.col("ok") == 0), "failed")
               .when(F.col("contradictory"), "contradictory")
               .otherwise("correct"))
    none = F.lit(0).cast("bigint")
    return both.select("request_id", F.coalesce("n_received", none).alias("n_received"), F.coalesce("n_logged", none).alias("n_logged"),
                       "acceptable", verdict.alias("verdict"))
