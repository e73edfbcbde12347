"""Jobs that turn the raw trip table into the clean and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velora.operators.cleaning import clean_funnel, clean_trips
from velora.operators.features import FEATURE_OUTPUT_COLUMNS, add_features
from velora.operators.stations import catalogue
from velora.sources.tables import read_rides

CLEAN_OUTPUT_COLUMNS = (
    "ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id",
    "end_station_name", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng",
    "member_casual", "source_file", "duration_min",
)


def clean_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trips with their duration, as the cleaning rules define them."""
    return clean_trips(read_rides(spark, tables_dir)).select(*CLEAN_OUTPUT_COLUMNS)


def feature_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with every feature column appended (all columns kept)."""
    return add_features(clean_rides(spark, tables_dir))


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with the model features, narrowed to the published columns."""
    return feature_rides(spark, tables_dir).select(*FEATURE_OUTPUT_COLUMNS)


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by each cleaning rule and duration summaries before and after."""
    return clean_funnel(read_rides(spark, tables_dir))


def station_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stations of all trips, with their spellings, position and period of use."""
    return catalogue(read_rides(spark, tables_dir))
