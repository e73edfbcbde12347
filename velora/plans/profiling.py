"""Profiling jobs over the raw trip table and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velora.operators import profiling
from velora.plans.cleaning import feature_rides
from velora.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rides")


def profile_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts and the first and last trip start."""
    return profiling.overview(_raw(spark, tables_dir))


def profile_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated trip records by id and by whole row."""
    return profiling.duplicates(_raw(spark, tables_dir))


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and share per column (NaN counts as null), largest first."""
    return profiling.null_counts(_raw(spark, tables_dir))


def profile_null_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each combination of missing destination columns."""
    return profiling.null_patterns(_raw(spark, tables_dir))


def profile_missing_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with any missing destination column, by bike type and by user type."""
    return profiling.missing_by_group(_raw(spark, tables_dir))


def profile_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the feature table."""
    return profiling.describe(feature_rides(spark, tables_dir))


def profile_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw duration percentiles, to spot impossible and extreme values."""
    return profiling.duration_percentiles(_raw(spark, tables_dir))


def profile_suspicious(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw durations below 0 or 1 minute and above 60 or 1,440 minutes."""
    return profiling.suspicious_durations(_raw(spark, tables_dir))


def profile_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-station trips and how many of them are false trips."""
    return profiling.round_trips(_raw(spark, tables_dir))


def profile_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and median distance of the feature table, as the training flow logs them."""
    return profiling.feature_profile(feature_rides(spark, tables_dir))
