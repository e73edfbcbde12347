"""Validating and scoring requests as they arrive.

A client call is accepted or rejected as a whole, and its requests may come in
several files. So requests wait until no more of their call are expected:
those of open calls are kept from one micro-batch to the next, together with
the verdict on each of them. A complete call is judged and scored once; every
request gets one outcome row and one prediction-log row, and rejected requests
also go to their own sink. Every sink, and the waiting requests, are written
under the micro-batch's epoch with overwrite, so a micro-batch replayed after a
restart replaces its own output instead of adding to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velora.operators.ordered import literal
from velora.operators.requests import validate_batches, validate_requests
from velora.operators.scoring import score_requests
from velora.streaming.sources import read_table_stream

OUTCOME_COLUMNS = ("request_id", "batch_id", "outcome", "errors", "duration_min", "model_version")


def score_calls(validated: DataFrame, model, name: str, version: str) -> DataFrame:
    """Outcome rows for the validated requests of complete calls."""
    verdicts = validate_batches(validated).select("batch_id", "accepted")
    judged = validated.join(verdicts, "batch_id", "left")
    ok = judged.filter(F.col("valid") & F.col("accepted"))
    ok_rows = score_requests(ok, model, name, version, keep=("received_at", "errors")).select(
        "request_id", "batch_id", "received_at", F.lit("ok").alias("outcome"), "errors", "duration_min",
        "model_version")
    rejected = judged.filter(~(F.col("valid") & F.col("accepted"))).select(
        "request_id", "batch_id", "received_at", F.lit("rejected").alias("outcome"), "errors",
        F.lit(None).cast("double").alias("duration_min"), F.lit(None).cast("string").alias("model_version"))
    return ok_rows.unionByName(rejected)


@dataclass(frozen=True)
class Scorer:
    """The scoring job: its output folder, the model, and how long after a call's last request more of it may come."""

    spark: SparkSession
    out_dir: str
    model: object
    name: str
    version: str
    wait: str = "10 minutes"

    def waiting(self, epoch: int) -> DataFrame:
        """Requests of calls that were still open after a micro-batch."""
        return self.spark.read.parquet(f"{self.out_dir}/waiting/epoch={epoch}")

    def take(self, batch: DataFrame, epoch: int) -> None:
        """Judge the calls that are complete after one micro-batch, and keep the others waiting."""
        requests = validate_requests(batch)
        if epoch:
            requests = requests.unionByName(self.waiting(epoch - 1))
        requests = requests.persist()
        latest = requests.agg(F.max("received_at")).first()[0]
        last = requests.groupBy("batch_id").agg(F.max("received_at").alias("_last"))
        still_open = last.filter(F.col("_last") > literal(latest) - F.expr(f"INTERVAL {self.wait}")) if latest else last.limit(0)
        requests.join(still_open, "batch_id", "left_semi").select(*requests.columns) \
            .write.mode("overwrite").parquet(f"{self.out_dir}/waiting/epoch={epoch}")
        self.write(requests.join(still_open, "batch_id", "left_anti"), epoch)
        requests.unpersist()

    def finish(self) -> None:
        """Judge the calls that still wait, as when no more requests will come.

        They are written under the next epoch and go on waiting. So if the
        stream is resumed after all, its next micro-batch replaces this
        judgement by one that knows all requests.
        """
        last = self.spark.read.parquet(f"{self.out_dir}/waiting").agg(F.max("epoch")).first()[0]
        if last is not None:
            self.write(self.waiting(last), last + 1)

    def write(self, requests: DataFrame, epoch: int) -> None:
        """Score the requests of complete calls and write all sinks."""
        score_calls(requests, self.model, self.name, self.version).write.mode("overwrite").parquet(f"{self.out_dir}/outcomes/epoch={epoch}")
        out = self.spark.read.parquet(f"{self.out_dir}/outcomes/epoch={epoch}")
        (out.filter(F.col("outcome") == "rejected").select(*OUTCOME_COLUMNS)
         .write.mode("overwrite").parquet(f"{self.out_dir}/rejected/epoch={epoch}"))
        (out.select(F.xxhash64(F.coalesce("batch_id", "request_id")).alias("call_id"), "request_id",
                    F.col("received_at").alias("ts"), "outcome",
                    F.lit(None).cast("double").alias("latency_s"), F.col("duration_min").alias("predicted_min"),
                    F.when(F.col("outcome") == "ok", F.lit(self.name)).alias("model_name"), "model_version")
         .write.mode("overwrite").parquet(f"{self.out_dir}/prediction_log/epoch={epoch}"))

    def start(self, tables_dir: str, available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
        """Score ``ride_requests``, in the order of arrival, into ``out_dir``."""
        stream = read_table_stream(self.spark, tables_dir, "ride_requests", files_per_trigger)
        writer = stream.writeStream.foreachBatch(self.take).option("checkpointLocation", f"{self.out_dir}/checkpoints/scoring")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def outcomes(self) -> DataFrame:
        """One row for each judged request."""
        return self.spark.read.parquet(f"{self.out_dir}/outcomes").select(*OUTCOME_COLUMNS)
