"""Keeps a clean trip table up to date with a landing folder.

Only files that are new or changed since their last load are read. A load
writes its clean rows and its quarantined rows first and the manifest last, and
readers take a file's rows only from the load that its newest manifest row
names. So the manifest row is what publishes a file: a load that stops before it
leaves nothing visible, and a changed file's rows replace its earlier ones.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.operators.cleaning import drop_reason, with_duration
from velora.operators.contracts import Contract, broken_rules, clean_trip_contract, evaluate
from velora.operators.ordered import literal
from velora.plans.cleaning import CLEAN_OUTPUT_COLUMNS
from velora.session import run_dir, shared_dir
from velora.sources.landing import conform_headers
from velora.sources.tables import read_rides, read_table

MANIFEST = "file_path string, file_size bigint, modified_at timestamp_ntz, ingested_at timestamp_ntz, rows_read bigint, load string"
COUNTS = ("rows_read", "rows_dropped", "rows_quarantined", "rows_published")
KEY = ["file_path", "file_size", "modified_at"]


def file_actions(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """The listing with what to do about each file: ignored, unchanged, refused, new or changed.

    Files that are empty or still being written are ignored, and files without
    all trip columns are refused. Repeated manifest rows count once.
    """
    loaded = manifest.select(*KEY).distinct().withColumn("_loaded", F.lit(True))
    known = manifest.select("file_path").distinct().withColumn("_known", F.lit(True))
    action = (F.when((F.col("file_size") == 0) | F.col("file_path").endswith(".tmp"), "ignored").when(F.col("_loaded"), "unchanged")
              .when(~F.col("ok"), "refused").when(F.col("_known"), "changed").otherwise("new"))
    return listing.join(loaded, KEY, "left").join(known, "file_path", "left").join(conform_headers(listing).select("file_path", "ok"), "file_path") \
        .select(*KEY, action.alias("action"))


def read_manifest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every file loaded into the table, with the load that brought it."""
    spark.createDataFrame([], MANIFEST).write.mode("ignore").parquet(f"{table_dir}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{table_dir}/manifest")


def published(spark: SparkSession, table_dir: str, part: str = "clean") -> DataFrame:
    """The rows of the clean table, or those in quarantine: each file's newest load."""
    newest = read_manifest(spark, table_dir).groupBy("file_path").agg(F.max_by("load", F.struct("ingested_at", "load")).alias("load"))
    rows = spark.read.parquet(f"{table_dir}/{part}")
    return rows.join(newest.withColumnRenamed("file_path", "source_file"), ["source_file", "load"], "left_semi").select(*rows.columns)


def refresh_table(listing: DataFrame, earlier: DataFrame, trips: DataFrame, table_dir: str) -> DataFrame:
    """Load new and changed files into the table at ``table_dir`` and report on every listed file.

    ``earlier`` is a manifest of files that were taken in before the table was
    begun; ``trips`` has the rows of all files with their source_file. The report
    is ``(file_path, action, rows_read, rows_dropped, rows_quarantined,
    rows_published)``: rows that a cleaning rule drops, rows that break a row
    rule of the clean contract, and the rest. The table's own rules are
    evaluated over the whole table, and written under ``reports``.
    """
    spark = listing.sparkSession
    shared_dir(spark)
    actions = file_actions(listing, earlier.select(*KEY).unionByName(read_manifest(spark, table_dir).select(*KEY))).checkpoint()
    due = actions.where(F.col("action").isin("new", "changed"))
    load, contract = uuid.uuid4().hex, clean_trip_contract()
    counts = spark.createDataFrame([], "source_file string, " + ", ".join(f"{c} bigint" for c in COUNTS))
    if not due.isEmpty():
        rows = trips.join(due.select(F.col("file_path").alias("source_file")), "source_file", "left_semi")
        rows = with_duration(rows).withColumn("dropped", drop_reason().isNotNull()).withColumn("broken", broken_rules(contract.row_rules)).checkpoint()
        kept, whole = ~F.col("dropped"), F.size("broken") == 0
        for part, own in (("clean", rows.where(kept & whole).select(*CLEAN_OUTPUT_COLUMNS)), ("quarantine", rows.where(kept & ~whole).select(*CLEAN_OUTPUT_COLUMNS, "broken"))):
            own.withColumn("load", F.lit(load)).withColumn("start_date", F.to_date("started_at")).write.mode("append").partitionBy("load", "start_date").parquet(f"{table_dir}/{part}")
        counts = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_read"), F.count_if("dropped").alias("rows_dropped"),
                                                 F.count_if(kept & ~whole).alias("rows_quarantined"), F.count_if(kept & whole).alias("rows_published"))
    report = actions.join(counts.withColumnRenamed("source_file", "file_path"), "file_path", "left") \
        .select(*KEY, "action", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS]).checkpoint()
    if not due.isEmpty():
        report.where(F.col("action").isin("new", "changed")).select(*KEY, literal(dt.datetime.now()).alias("ingested_at"), "rows_read", F.lit(load).alias("load")) \
            .coalesce(1).write.mode("append").parquet(f"{table_dir}/manifest")
        table_rules = Contract(row_rules=(), table_rules=contract.table_rules, frame_rules=contract.frame_rules, unique_key=contract.unique_key, summary_row=True)
        evaluate(published(spark, table_dir), table_rules).write.mode("overwrite").parquet(f"{table_dir}/reports/load={load}")
    return report.select("file_path", "action", *COUNTS)


def refresh_clean_table(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the clean trip table at ``table_dir``, by default a new one, up to date with the landing files."""
    return refresh_table(read_table(spark, tables_dir, "ride_files"), read_table(spark, tables_dir, "ingest_manifest"),
                         read_rides(spark, tables_dir), table_dir or f"{run_dir(spark, 'clean-table')}/table")
