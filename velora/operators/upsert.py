"""Keeping one current record per trip when files deliver trips again.

Files are applied in the order of their modification time, then path: a
later file's record replaces the stored one. Within one file, exact repeats
collapse and distinct records of one trip keep the latest end (then the
greatest end station, nulls last). The winner per trip is a ``max_by`` over
an ordering key -- an aggregation with a map-side combine, so even a trip id
repeated across a third of all rows is reduced in every task before the
shuffle. Applying a file twice, or in several runs, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPSERT_COLUMNS = ("ride_id", "started_at", "ended_at", "duration_min", "end_station_id", "source_file")


def latest_per_trip(rows: DataFrame, listing: DataFrame, columns=UPSERT_COLUMNS) -> DataFrame:
    """One row per ``ride_id``: the record of the latest delivery.

    ``rows`` carry ``source_file``; ``listing`` gives each file's
    ``modified_at``. Rows of unlisted files order before all listed ones.
    """
    files = listing.select(F.col("file_path").alias("source_file"), F.col("modified_at").alias("_file_time"))
    keyed = rows.join(files, "source_file", "left")
    order = F.struct(F.col("_file_time"), F.col("source_file"), F.col("ended_at"), F.col("end_station_id"),
                     F.col("started_at"), F.col("duration_min"))
    record = F.struct(*[F.col(c) for c in columns])
    best = keyed.groupBy("ride_id").agg(F.max_by(record, order).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in columns])


def merge_into(current: DataFrame, delivered: DataFrame, listing: DataFrame) -> DataFrame:
    """The table after merging ``delivered`` rows into ``current`` by trip id, with all columns of ``current``."""
    columns = current.columns
    return latest_per_trip(current.select(*columns).unionByName(delivered.select(*columns)), listing, columns)


def _oracle():
    from velora.operators.cleaning import CLEAN_RIDES_SQL
    return "WITH " + CLEAN_RIDES_SQL + """,
j AS (SELECT c.*, f.modified_at AS ft FROM clean c LEFT JOIN ride_files f ON f.file_path = c.source_file),
r AS (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ft DESC NULLS LAST, source_file DESC,
             ended_at DESC NULLS LAST, end_station_id DESC NULLS LAST, started_at DESC NULLS LAST,
             duration_min DESC NULLS LAST) AS _r FROM j)
SELECT ride_id, started_at, ended_at, duration_min, end_station_id, source_file FROM r WHERE _r = 1"""


# DuckDB statement of the merge, for test oracles: the latest delivery per trip.
UPSERT_CLEAN_RIDES_SQL = _oracle()
