"""Contract jobs: reports over the raw and clean trip tables, and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velora.operators.contracts import clean_trip_contract, evaluate, quarantine, raw_trip_contract
from velora.plans.cleaning import clean_rides
from velora.session import run_dir
from velora.sources.tables import read_rides


def contract_raw_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw-trip rule with its observed value and verdict, evaluated together."""
    return evaluate(read_rides(spark, tables_dir), raw_trip_contract())


def contract_clean_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean-trip rule plus an overall verdict on whether the table may be written."""
    return evaluate(clean_rides(spark, tables_dir), clean_trip_contract())


def quarantine_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows breaking any row-level raw rule, with the sorted labels of the rules broken.

    They are set aside with all their columns in a new run folder."""
    out = run_dir(spark, "quarantine")
    bad, _ = quarantine(read_rides(spark, tables_dir), raw_trip_contract())
    bad.write.parquet(out)
    return spark.read.parquet(out).select("ride_id", "started_at", "ended_at", "source_file", "broken")
