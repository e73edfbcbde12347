"""Exploratory-statistics jobs over the clean and feature tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.operators import explore
from velora.operators.profiling import PERCENTILE_LEVELS, raw_duration
from velora.operators.quantiles import approx_percentiles
from velora.plans.cleaning import clean_rides, feature_rides
from velora.preset import SEED
from velora.sources.tables import read_table

ANALYSIS_PERIOD = (dt.date(2026, 6, 1), dt.date(2026, 7, 31))
SAMPLE_SIZE = 5000


def eda_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean duration in 60 one-minute bins, with the share of longer trips."""
    return explore.duration_histogram(clean_rides(spark, tables_dir))


def eda_histogram_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``log1p`` of clean duration in 60 equal bins from its minimum to its maximum."""
    return explore.log_duration_histogram(clean_rides(spark, tables_dir))


def eda_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample skewness and excess kurtosis, raw and on ``log1p``, and the share under 20 minutes."""
    return explore.duration_shape(clean_rides(spark, tables_dir))


def eda_group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration summaries and trip shares by user type and by bike type."""
    return explore.group_stats(clean_rides(spark, tables_dir))


def eda_pivot_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median duration, user type by bike type."""
    return explore.pivot_median(clean_rides(spark, tables_dir), "duration_min")


def eda_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot percentiles of duration per user and bike type."""
    return explore.box_stats(clean_rides(spark, tables_dir))


def eda_chart_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbers behind the report's charts by hour, weekday, and user and bike type, with their display labels."""
    return explore.chart_tables(feature_rides(spark, tables_dir))


def eda_speed_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median speed by bike type (a diagnostic, never a model input)."""
    return explore.speed_by_type(feature_rides(spark, tables_dir))


def eda_pivot_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median straight-line distance, user type by bike type, over trips that moved."""
    moved = feature_rides(spark, tables_dir).filter(F.col("distance_km") > 0)
    return explore.pivot_median(moved, "distance_km")


def eda_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and median duration by start hour."""
    return explore.hourly(feature_rides(spark, tables_dir))


def eda_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median duration by weekday, by weekend flag and overall."""
    return explore.weekday_summary(feature_rides(spark, tables_dir))


def eda_weekday_normalized(spark: SparkSession, tables_dir: str,
                           period: tuple[dt.date, dt.date] = ANALYSIS_PERIOD) -> DataFrame:
    """Trips per weekday divided by the number of such days in the period."""
    return explore.weekday_per_day(feature_rides(spark, tables_dir), *period)


def eda_distance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and p95 distance and the trips with zero distance."""
    return explore.distance_summary(feature_rides(spark, tables_dir))


def eda_pearson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of duration and distance, raw and after ``log1p``."""
    return explore.pearson_raw_and_log(feature_rides(spark, tables_dir))


def eda_spearman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman correlation of duration and distance with average ranks for ties."""
    return explore.spearman(feature_rides(spark, tables_dir))


def eda_corr_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson and Spearman among duration, distance, hour and weekday (lower triangle)."""
    return explore.correlation_matrix(feature_rides(spark, tables_dir))


def eda_sample(spark: SparkSession, tables_dir: str, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """A repeatable sample of exactly ``n`` moving trips for plotting."""
    cols = ("ride_id", "started_at", "duration_min", "distance_km", "member_casual", "rideable_type")
    moved = feature_rides(spark, tables_dir).filter(F.col("distance_km") > 0).select(*cols)
    return explore.repeatable_sample(moved, n, seed)


def eda_log_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median duration in 24 log-spaced distance bins with at least 30 trips."""
    return explore.log_distance_bins(feature_rides(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch median and p95 of clean duration per user and bike type, for
    inputs whose groups are too large for exact percentiles."""
    return explore.approx_group_quantiles(clean_rides(spark, tables_dir))


def approx_profile_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch percentiles of raw duration at the profiling levels (rank error
    at most ``N / accuracy``)."""
    raw = raw_duration(read_table(spark, tables_dir, "rides"))
    row = raw.agg(approx_percentiles("duration_min", [p / 100.0 for p in PERCENTILE_LEVELS], accuracy).alias("_v"))
    levels = F.array(*[F.lit(float(p)) for p in PERCENTILE_LEVELS])
    return row.select(F.inline(F.arrays_zip(levels.alias("pct"), F.col("_v").alias("value"))))
