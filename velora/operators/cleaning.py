"""Rule-based cleaning of raw trips and the account of what each rule removed.

The rules run in a fixed order and a row is charged to the first rule that
fires: no known destination, then an overlong or unknown duration, then a
false trip (back at the start station within two minutes). Nothing else is
removed: repeats, short and negative trips stay for the contracts to report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velora.functions.trips import duration_minutes
from velora.operators.ordered import exact_quantiles
from velora.sources.tables import nan_as_null
from velora.preset import DESTINATION_COLUMNS, FALSE_TRIP_MINUTES, MAX_TRIP_MINUTES

NO_DESTINATION = "no_destination"
OVERLONG = "overlong"
FALSE_TRIP = "false_trip"
RULE_ORDER = (NO_DESTINATION, OVERLONG, FALSE_TRIP)


def with_duration(df: DataFrame, out: str = "duration_min") -> DataFrame:
    return df.withColumn(out, duration_minutes("started_at", "ended_at"))


def missing_destination(cols=DESTINATION_COLUMNS) -> Column:
    """Any destination column NULL; NaN is turned into NULL before the rules run."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def overlong(duration: str = "duration_min", limit: float = MAX_TRIP_MINUTES) -> Column:
    d = F.col(duration)
    return d.isNull() | (d > limit)


def false_trip(duration: str = "duration_min", limit: float = FALSE_TRIP_MINUTES) -> Column:
    """Same start and end station name, exact text, under the limit.

    A null name never equals anything, so such rows are kept.
    """
    same = F.coalesce(F.col("start_station_name") == F.col("end_station_name"), F.lit(False))
    return same & (F.col(duration) < limit)


def drop_reason(duration: str = "duration_min") -> Column:
    """The first cleaning rule a row breaks, or NULL when the row is kept."""
    return (F.when(missing_destination(), F.lit(NO_DESTINATION))
            .when(overlong(duration), F.lit(OVERLONG))
            .when(false_trip(duration), F.lit(FALSE_TRIP)))


def clean_trips(raw: DataFrame) -> DataFrame:
    """Raw trips in, kept trips out with ``duration_min`` appended.

    A single filter: Catalyst fuses the three rules and pushes the null checks
    on the destination columns into the Parquet scan. A row is kept exactly
    when ``drop_reason()`` is NULL.
    """
    df = with_duration(nan_as_null(raw))
    # Plain conjunctions rather than the CASE chain of drop_reason(), so the
    # null checks on the text destination columns reach the Parquet scan.
    kept = ~missing_destination() & ~overlong() & ~false_trip()
    return df.filter(kept)


def clean_funnel(raw: DataFrame) -> DataFrame:
    """One row accounting for every removed row, with duration summaries.

    Counts and maxima come from one aggregation over the raw rows; the exact
    medians and p95 come from range-split running totals (no task holds every
    duration), attached as scalar subqueries.
    """
    df = with_duration(nan_as_null(raw)).withColumn("_reason", drop_reason())
    kept = F.col("_reason").isNull()
    out_cols = [c for c in df.columns if c != "_reason"]
    null_cells = reduce(lambda a, b: a + b,
                        [F.when(kept & F.col(c).isNull(), 1).otherwise(0) for c in out_cols])
    after = F.when(kept, F.col("duration_min"))
    before = exact_quantiles(df, "duration_min", [0.5]).select(F.struct("q0").alias("s")).scalar()
    after_q = exact_quantiles(df.filter(kept), "duration_min", [0.5, 0.95]) \
        .select(F.struct("q0", "q1").alias("s")).scalar()
    row = df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("_reason") == NO_DESTINATION).alias("removed_no_destination"),
        F.count_if(F.col("_reason") == OVERLONG).alias("removed_overlong"),
        F.count_if(F.col("_reason") == FALSE_TRIP).alias("removed_false_trip"),
        F.count_if(kept).alias("rows_out"),
        F.sum(null_cells).cast("bigint").alias("nulls_left"),
        F.max("duration_min").alias("max_before"),
        F.max(after).alias("max_after"),
    ).select("*", before.getField("q0").alias("median_before"), after_q.getField("q0").alias("median_after"),
             after_q.getField("q1").alias("p95_after"))
    return row.select(
        "rows_in", "removed_no_destination", "removed_overlong", "removed_false_trip", "rows_out",
        F.try_divide(F.col("rows_out").cast("double"), F.col("rows_in")).alias("share_kept"),
        F.coalesce(F.col("nulls_left"), F.lit(0).cast("bigint")).alias("nulls_left"),
        "median_before", "max_before", "median_after", "p95_after", "max_after",
    )


# DuckDB statements of the same rules, used as test oracles. ``rides`` is the
# raw table; NaN coordinates are read as NULL first.
RIDES_NORMALIZED_SQL = """
rides_n AS (
  SELECT ride_id, rideable_type, started_at, ended_at,
         start_station_name, start_station_id, end_station_name, end_station_id,
         CASE WHEN NOT isnan(start_lat) THEN start_lat END AS start_lat,
         CASE WHEN NOT isnan(start_lng) THEN start_lng END AS start_lng,
         CASE WHEN NOT isnan(end_lat) THEN end_lat END AS end_lat,
         CASE WHEN NOT isnan(end_lng) THEN end_lng END AS end_lng,
         member_casual, source_file,
         date_diff('microsecond', started_at, ended_at) / 60000000.0 AS duration_min
  FROM rides)"""

CLEAN_RIDES_SQL = RIDES_NORMALIZED_SQL + """,
rides_r AS (
  SELECT *, CASE
      WHEN end_station_id IS NULL OR end_station_name IS NULL OR end_lat IS NULL OR end_lng IS NULL
        THEN 'no_destination'
      WHEN duration_min IS NULL OR duration_min > 1440 THEN 'overlong'
      WHEN coalesce(start_station_name = end_station_name, false) AND duration_min < 2 THEN 'false_trip'
    END AS reason
  FROM rides_n),
clean AS (
  SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
         end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng,
         member_casual, source_file, duration_min
  FROM rides_r WHERE reason IS NULL)"""

CLEAN_FUNNEL_SQL = "WITH " + CLEAN_RIDES_SQL + """
SELECT count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE reason = 'no_destination')::BIGINT AS removed_no_destination,
       count(*) FILTER (WHERE reason = 'overlong')::BIGINT AS removed_overlong,
       count(*) FILTER (WHERE reason = 'false_trip')::BIGINT AS removed_false_trip,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS rows_out,
       (count(*) FILTER (WHERE reason IS NULL))::DOUBLE / count(*) AS share_kept,
       coalesce(sum(CASE WHEN reason IS NULL THEN
           (ride_id IS NULL)::INT + (rideable_type IS NULL)::INT + (started_at IS NULL)::INT
         + (ended_at IS NULL)::INT + (start_station_name IS NULL)::INT + (start_station_id IS NULL)::INT
         + (end_station_name IS NULL)::INT + (end_station_id IS NULL)::INT + (start_lat IS NULL)::INT
         + (start_lng IS NULL)::INT + (end_lat IS NULL)::INT + (end_lng IS NULL)::INT
         + (member_casual IS NULL)::INT + (source_file IS NULL)::INT + (duration_min IS NULL)::INT
         ELSE 0 END), 0)::BIGINT AS nulls_left,
       quantile_cont(duration_min, 0.5) AS median_before,
       max(duration_min) AS max_before,
       quantile_cont(duration_min, 0.5) FILTER (WHERE reason IS NULL) AS median_after,
       quantile_cont(duration_min, 0.95) FILTER (WHERE reason IS NULL) AS p95_after,
       max(duration_min) FILTER (WHERE reason IS NULL) AS max_after
FROM rides_r"""

CLEAN_AND_PUBLISH_SQL = "WITH " + CLEAN_RIDES_SQL + "\nSELECT * FROM clean"

STREAM_CLEAN_RIDES_SQL = ("WITH " + CLEAN_RIDES_SQL
                          + "\nSELECT ride_id, started_at, ended_at, source_file, duration_min FROM clean")
