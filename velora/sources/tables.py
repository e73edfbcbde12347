"""Readers for the trip tables stored as Parquet, one dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst pushes later filters and projections into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_fingerprint(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A text that changes when a file of the table is added, removed or rewritten; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(tables_dir, name))
    row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column.

    Spark orders NaN above every number and does not treat it as missing, so
    the trip rules, which count NaN as missing, see it as NULL instead.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip records with NaN coordinates read as NULL."""
    return nan_as_null(read_table(spark, tables_dir, "rides"))
