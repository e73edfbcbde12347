"""Cleaning trip records continuously as files land, under the clean contract.

The cleaning rules are a stateless filter, so the stream is the batch
cleaning applied to each delivery: a Parquet file sink partitioned by start
date, exactly once through its checkpoint and commit log. A second query on
the same source keeps summaries for the contract that add up: broken rules per
landing file, rows per trip id and rows per duration. The whole report comes
from them, so no trip is read a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velora.operators.cleaning import clean_trips
from velora.operators.contracts import clean_trip_contract, report_row
from velora.operators.ordered import exact_quantiles
from velora.plans.cleaning import CLEAN_OUTPUT_COLUMNS
from velora.streaming.sources import read_table_stream


def read_clean_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return clean_trips(read_table_stream(spark, tables_dir, "rides", files_per_trigger)).select(*CLEAN_OUTPUT_COLUMNS)


def triggered(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_cleaning(spark: SparkSession, tables_dir: str, out_dir: str, available_now: bool = True,
                   files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the clean-table sink and the contract summaries under ``out_dir``."""
    clean = read_clean_stream(spark, tables_dir, files_per_trigger).withColumn("start_date", F.to_date("started_at"))
    table = (clean.writeStream.format("parquet").partitionBy("start_date")
             .option("path", f"{out_dir}/clean").option("checkpointLocation", f"{out_dir}/checkpoints/clean"))
    return [triggered(table, available_now), start_contract(spark, tables_dir, out_dir, available_now, files_per_trigger)]


def start_contract(spark: SparkSession, tables_dir: str, out_dir: str, available_now: bool = True,
                   files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the contract summaries under ``out_dir``.

    Each micro-batch writes its own under its epoch with overwrite, so one that
    is replayed after a restart counts no row twice.
    """
    contract = clean_trip_contract()
    broken = [F.count_if(r.broken).alias(f"r{i}") for i, r in enumerate(contract.row_rules)]
    (derived,) = [r for r in contract.table_rules if r.rule == "derived"]

    def summarise(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        for name, summary in (
                ("files", batch.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"), derived.observed.alias("derived"), *broken)),
                ("ids", batch.groupBy("ride_id").agg(F.count(F.lit(1)).alias("n"))),
                ("durations", batch.groupBy("duration_min").agg(F.count(F.lit(1)).alias("n")))):
            summary.write.mode("overwrite").parquet(f"{out_dir}/contract/{name}/epoch={epoch}")
        batch.unpersist()

    return triggered(read_clean_stream(spark, tables_dir, files_per_trigger).writeStream.foreachBatch(summarise)
                     .option("checkpointLocation", f"{out_dir}/checkpoints/contract"), available_now)


def contract_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean contract over everything received: ``(source_file, rule, column, observed, passed)``.

    Rules on rows and on the derived duration are reported for each landing
    file, whatever micro-batches brought its rows; rules on the whole table have
    a null source_file. Each group ends with a row ``('all', '*')`` that counts
    its failing rules.
    """
    contract = clean_trip_contract()
    files, ids, durations = (spark.read.parquet(f"{out_dir}/contract/{name}") for name in ("files", "ids", "durations"))
    rules = {r.rule: r for r in (*contract.table_rules, *contract.frame_rules)}
    per_file = files.groupBy("source_file").agg(F.max("derived").alias("derived"), *[F.sum(f"r{i}").alias(f"r{i}") for i in range(len(contract.row_rules))])
    rows = [report_row(r.rule, r.column, F.col(f"r{i}"), F.col(f"r{i}") == 0) for i, r in enumerate(contract.row_rules)]
    rows.append(report_row("derived", rules["derived"].column, F.col("derived"), rules["derived"].passes(F.col("derived"))))
    repeats = ids.groupBy("ride_id").agg((F.sum("n") - 1).alias("n"))
    report = per_file.select("source_file", F.inline(F.array(*rows)))
    for rule, column, observed in (("unique", "ride_id", repeats.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))),
                                   ("min_rows", "*", files.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))),
                                   ("median_band", "duration_min", exact_quantiles(durations, "duration_min", [0.5], weight="n").toDF("v"))):
        passed = rules[rule].passes(F.col("v")) if rule in rules else F.col("v") == 0
        report = report.unionByName(observed.select(F.lit(None).cast("string").alias("source_file"), F.inline(F.array(report_row(rule, column, F.col("v"), passed)))))
    failing = report.groupBy("source_file").agg(F.count_if(~F.col("passed")).alias("failing")) \
        .select("source_file", F.inline(F.array(report_row("all", "*", F.col("failing"), F.col("failing") == 0))))
    return report.unionByName(failing)


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accumulated clean table written by the stream."""
    return spark.read.parquet(f"{out_dir}/clean")
