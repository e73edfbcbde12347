"""The list of stations, built from the trips that start or end at them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velora.operators.cleaning import CLEAN_RIDES_SQL, drop_reason, with_duration
from velora.operators.ordered import with_quantiles
from velora.preset import FALSE_TRIP_MINUTES
from velora.sources.tables import nan_as_null


def station_uses(raw: DataFrame) -> DataFrame:
    """Two rows for each trip: its start and its end, as uses of a station.

    ``hidden`` marks the start of a trip that cleaning keeps although it ends
    within the false-trip limit at the station it came from: its two names are
    spelled differently.
    """
    trips = with_duration(nan_as_null(raw))
    hidden = (drop_reason().isNull() & (F.col("start_station_id") == F.col("end_station_id"))
              & (F.col("duration_min") < FALSE_TRIP_MINUTES))

    def use(side: str, time: str, false_trip: Column) -> Column:
        return F.struct(F.col(f"{side}_station_id").alias("station_id"), F.col(f"{side}_station_name").alias("name"),
                        F.col(f"{side}_lat").alias("lat"), F.col(f"{side}_lng").alias("lng"), F.col(time).alias("used_at"),
                        F.lit(side == "start").alias("is_start"), F.coalesce(false_trip, F.lit(False)).alias("hidden"))

    return trips.select(F.inline(F.array(use("start", "started_at", hidden), use("end", "ended_at", F.lit(False))))) \
        .filter(F.col("station_id").isNotNull())


def catalogue(raw: DataFrame) -> DataFrame:
    """One row for each station id: its usual name, every spelling, the median
    position, how often and how long it has been used, and its hidden false trips.

    Uses are counted for each spelling first, so a busy station costs one row
    per spelling and task in the second grouping.
    """
    uses = station_uses(raw)
    spellings = uses.groupBy("station_id", "name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_start").alias("n_starts"), F.count_if("hidden").alias("hidden"),
        F.min("used_at").alias("first_used"), F.max("used_at").alias("last_used"))
    named = F.col("name").isNotNull()
    stations = spellings.groupBy("station_id").agg(
        F.min_by("name", F.when(named, F.struct(-F.col("n"), "name"))).alias("name"),
        F.sort_array(F.collect_list("name")).alias("names"),
        F.sum("n_starts").alias("n_starts"), F.sum(F.col("n") - F.col("n_starts")).alias("n_ends"),
        F.min("first_used").alias("first_used"), F.max("last_used").alias("last_used"), F.sum("hidden").alias("hidden_false_trips"))
    placed = uses.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    for side in ("lat", "lng"):
        stations = with_quantiles(stations, placed, side, {side: 0.5}, ["station_id"])
    return stations.select("station_id", "name", "names", "lat", "lng", "n_starts", "n_ends", "first_used", "last_used",
                           "hidden_false_trips")


# DuckDB statement of the station list, for tests.
STATION_CATALOGUE_SQL = "WITH " + CLEAN_RIDES_SQL + """,
uses AS (
  SELECT start_station_id AS station_id, start_station_name AS name, start_lat AS lat, start_lng AS lng,
         started_at AS used_at, true AS is_start FROM rides_n
  UNION ALL SELECT end_station_id, end_station_name, end_lat, end_lng, ended_at, false FROM rides_n),
spelled AS (SELECT station_id, name, count(*) AS n FROM uses WHERE name IS NOT NULL GROUP BY ALL),
named AS (SELECT station_id, first(name ORDER BY n DESC, name) AS name, list(name ORDER BY name) AS names
          FROM spelled GROUP BY station_id),
hidden AS (SELECT start_station_id AS station_id, count(*) AS n FROM clean
           WHERE start_station_id = end_station_id AND duration_min < 2 GROUP BY ALL)
SELECT u.station_id, any_value(d.name) AS name, coalesce(any_value(d.names), []) AS names,
       quantile_cont(lat, 0.5) FILTER (WHERE lng IS NOT NULL) AS lat,
       quantile_cont(lng, 0.5) FILTER (WHERE lat IS NOT NULL) AS lng,
       count(*) FILTER (WHERE is_start) AS n_starts, count(*) FILTER (WHERE NOT is_start) AS n_ends,
       min(used_at) AS first_used, max(used_at) AS last_used, coalesce(any_value(h.n), 0) AS hidden_false_trips
FROM uses u LEFT JOIN named d USING (station_id) LEFT JOIN hidden h USING (station_id)
WHERE u.station_id IS NOT NULL GROUP BY u.station_id"""
