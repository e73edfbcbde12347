"""Exploratory statistics of clean trips: histograms, group summaries,
correlations, a repeatable sample and distance bins.

Grouped statistics are single aggregations with a map-side combine. Bounds
that depend on the data (histogram range, log-spaced edges) are scalar
subqueries, computed once and broadcast as literals to the binning stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velora.functions.columns import as_col, bucket_of
from velora.functions.trips import speed_kmh
from velora.operators.ordered import exact_quantiles, mid_ranks, with_quantiles
from velora.operators.profiling import by_dimensions
from velora.operators.cleaning import CLEAN_RIDES_SQL
from velora.operators.features import FEATURES_SQL
from velora.operators.quantiles import approx_percentiles
from velora.preset import BIKE_LABELS, USER_LABELS, WEEKDAY_LABELS
from velora.session import shared_dir

BIKE_TYPES = ("classic_bike", "electric_bike", "docked_bike")


def fill_bins(counts: DataFrame, n_bins: int, bin_col: str = "bin", n_col: str = "n") -> DataFrame:
    """Expand sparse ``(bin, n)`` counts to every bin 0..n_bins-1, empty ones as 0.

    The counts are small (one row per bin), so they are packed into one map
    and looked up for each bin of ``sequence(0, n_bins - 1)``. Counts under
    other keys (such as rows outside the range) are summed into ``_all`` and
    kept in ``_m`` for the caller.
    """
    packed = counts.agg(F.map_from_entries(F.collect_list(F.struct(F.col(bin_col), F.col(n_col)))).alias("_m"),
                        F.coalesce(F.sum(n_col), F.lit(0)).alias("_all"))
    return packed.select(F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias(bin_col), "_m", "_all") \
        .withColumn(n_col, F.coalesce(F.element_at("_m", F.col(bin_col)), F.lit(0)).cast("bigint"))


def duration_histogram(clean: DataFrame, n_bins: int = 60, width: float = 1.0) -> DataFrame:
    """Counts in ``n_bins`` bins of ``width`` minutes from 0; the last bin also
    holds its upper edge. Trips below 0 or above the range are left out, and
    those above are reported as a share of all trips."""
    d = F.col("duration_min")
    top = n_bins * width
    below, above = -1, n_bins
    b = (F.when(d < 0, F.lit(below)).when(d > top, F.lit(above))
         .when(d == top, F.lit(n_bins - 1)).otherwise(F.floor(d / width).cast("int")))
    counts = clean.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    full = fill_bins(counts, n_bins)
    share = F.try_divide(F.coalesce(F.element_at("_m", F.lit(above)), F.lit(0)).cast("double"), F.col("_all"))
    return full.select((F.col("bin") * width).cast("double").alias("bin_start"), "n",
                       share.alias("excluded_share"))


def log_duration_histogram(clean: DataFrame, n_bins: int = 60) -> DataFrame:
    """Equal-width bins of ``log1p(duration)`` from its minimum to its maximum;
    a single bin when they are equal."""
    x = clean.filter(F.col("duration_min") > -1).select(F.log1p("duration_min").alias("x"))
    bounds = x.select(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = (hi - lo) / n_bins
    b = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - lo) / width).cast("int"), F.lit(n_bins - 1)))
    counts = x.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    full = fill_bins(counts, n_bins).filter((hi != lo) | (F.col("bin") == 0))
    i = F.col("bin")
    return full.filter(lo.isNotNull()).select(
        i.alias("bin"),
        F.when(hi == lo, lo).otherwise(lo + i * width).alias("lo"),
        F.when(hi == lo, hi).otherwise(lo + (i + 1) * width).alias("hi"),
        "n")


def sample_skew_kurtosis(x: Column) -> tuple[Column, Column]:
    """Adjusted Fisher-Pearson skewness G1 and excess kurtosis G2 (the pandas
    and DuckDB estimators) from Spark's population g1 and g2."""
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    g2 = F.kurtosis(x)
    skew = F.when(n > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return skew, kurt


def duration_shape(clean: DataFrame) -> DataFrame:
    d = F.col("duration_min")
    logd = F.when(d > -1, F.log1p(d))
    rs, rk = sample_skew_kurtosis(d)
    ls, lk = sample_skew_kurtosis(logd)
    row = clean.agg(rs.alias("rs"), rk.alias("rk"), ls.alias("ls"), lk.alias("lk"),
                    F.count(d).alias("rn"), F.count_if(d < 20).alias("ru"),
                    F.count(logd).alias("ln"), F.count_if((d > -1) & (d < 20)).alias("lu"))
    rows = F.array(
        F.struct(F.lit("raw").alias("scale"), F.col("rs").alias("skewness"), F.col("rk").alias("kurtosis"),
                 F.try_divide(F.col("ru").cast("double"), F.col("rn")).alias("share_under_20")),
        F.struct(F.lit("log").alias("scale"), F.col("ls").alias("skewness"), F.col("lk").alias("kurtosis"),
                 F.try_divide(F.col("lu").cast("double"), F.col("ln")).alias("share_under_20")))
    return row.select(F.inline(rows))


def group_stats(clean: DataFrame, dims=("member_casual", "rideable_type")) -> DataFrame:
    """Count, median, mean, p95 and share of trips per value of each dimension.

    Each group is a large share of all trips, so the exact median and p95
    come from range-split running totals rather than a per-group merge in one
    task; counts and means are one aggregation with a map-side combine.
    """
    d = F.col("duration_min")
    long = by_dimensions(clean.select(*dims, "duration_min"), dims)
    keys = ["dimension", "value"]
    counts = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(d).alias("mean"))
    stats = with_quantiles(counts, long, "duration_min", {"median": 0.5, "p95": 0.95}, keys)
    # The grouped result is small: one row per dimension value.
    per_dim = Window.partitionBy("dimension")
    return stats.select("dimension", "value", "n", "median", "mean", "p95",
                        (F.col("n") / F.sum("n").over(per_dim)).alias("share"))


def pivot_median(df: DataFrame, value: str, row: str = "member_casual", col: str = "rideable_type",
                 col_values=BIKE_TYPES) -> DataFrame:
    """Median of ``value`` with one row per ``row`` value and one column per
    listed ``col`` value; the values are given, so the pivot needs no extra pass."""
    medians = exact_quantiles(df, value, [0.5], by=[row, col])
    return medians.groupBy(row).pivot(col, list(col_values)).agg(F.first("q0"))


def box_stats(clean: DataFrame, keys=("member_casual", "rideable_type")) -> DataFrame:
    """Exact 5th, 25th, 50th, 75th and 95th percentiles of duration per group,
    from range-split running totals (no task holds a whole group)."""
    keys = list(keys)
    counts = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return with_quantiles(counts, clean, "duration_min", {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}, keys)


def chart_tables(features: DataFrame) -> DataFrame:
    """Trips and median duration for each bar of the report's charts, with its label.

    ``(chart, series, label, position, n, median_min)`` for the charts hour,
    weekday, and user_bike. Codes without a label form one group, so that every
    chart accounts for all trips.
    """
    def labelled(column: str, labels: dict) -> Column:
        pairs = [F.lit(x) for pair in labels.items() for x in pair]
        return F.try_element_at(F.create_map(*pairs), F.col(column))

    users, text = F.array(*[F.lit(x) for x in USER_LABELS]), F.lit(None).cast("string")
    user = F.when(F.col("member_casual").isin(*USER_LABELS), F.array_position(users, F.col("member_casual")) - 1)
    bars = F.array(*[F.struct(F.lit(chart).alias("chart"), series.alias("series"), label.alias("label"), position.cast("int").alias("position")) for chart, series, label, position in (
        ("hour", text, F.col("hour").cast("string"), F.col("hour")),
        ("weekday", text, F.get(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), F.col("weekday")), F.col("weekday")),
        ("user_bike", labelled("rideable_type", BIKE_LABELS), labelled("member_casual", USER_LABELS), user))])
    long, keys = features.select("duration_min", F.inline(bars)), ["chart", "series", "label", "position"]
    counts = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return with_quantiles(counts, long, "duration_min", {"median_min": 0.5}, keys)


def speed_by_type(features: DataFrame) -> DataFrame:
    df = features.filter((F.col("distance_km") > 0) & (F.col("duration_min") > 0)).withColumn("speed_kmh", speed_kmh())
    counts = df.groupBy("rideable_type").agg(F.count(F.lit(1)).alias("n"))
    return with_quantiles(counts, df, "speed_kmh", {"median_speed_kmh": 0.5}, ["rideable_type"])


def hourly(features: DataFrame) -> DataFrame:
    counts = features.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    return with_quantiles(counts, features, "duration_min", {"median": 0.5}, ["hour"])


def weekday_summary(features: DataFrame) -> DataFrame:
    """Per weekday, per weekend flag, and overall: each trip counts once at each level."""
    def level(name: str, *keys: str) -> Column:
        return F.struct(F.lit(name).alias("level"), *[(F.col(k) if k in keys else F.lit(None).cast(features.schema[k].dataType)).alias(k)
                                                      for k in ("is_weekend", "weekday")])

    levels = F.array(level("weekday", "is_weekend", "weekday"), level("weekend", "is_weekend"), level("all"))
    long = features.select("duration_min", F.inline(levels))
    keys = ["level", "is_weekend", "weekday"]
    counts = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return with_quantiles(counts, long, "duration_min", {"median": 0.5}, keys)


def weekday_per_day(features: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Trips per weekday over how many times that weekday occurs in the period."""
    spark = features.sparkSession
    in_period = features.filter(F.to_date("started_at").between(F.lit(first_day), F.lit(last_day)))
    counts = in_period.groupBy("weekday").agg(F.count(F.lit(1)).alias("n"))
    calendar = (spark.range(1)
                .select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
                .groupBy(F.weekday("day").alias("weekday")).agg(F.count(F.lit(1)).cast("int").alias("days")))
    return (calendar.join(counts, "weekday", "left")
            .select("weekday", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "days",
                    (F.coalesce("n", F.lit(0)) / F.col("days")).alias("per_day")))


def distance_summary(features: DataFrame) -> DataFrame:
    df = features.filter(F.col("distance_km").isNotNull())
    counts = df.agg(F.count_if(F.col("distance_km") == 0).alias("zero_n"), F.count(F.lit(1)).alias("_n"))
    return with_quantiles(counts, df, "distance_km", {"median_km": 0.5, "p95_km": 0.95}) \
        .select("median_km", "p95_km", "zero_n", F.try_divide(F.col("zero_n").cast("double"), F.col("_n")).alias("zero_share"))


def pearson(x, y) -> Column:
    """Sample Pearson correlation; null when either column is constant."""
    x, y = as_col(x).cast("double"), as_col(y).cast("double")
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def pearson_raw_and_log(features: DataFrame) -> DataFrame:
    df = features.filter((F.col("distance_km") > 0) & (F.col("duration_min") > -1))
    row = df.agg(F.count(F.lit(1)).alias("n"), pearson("duration_min", "distance_km").alias("raw"),
                 pearson(F.log1p("duration_min"), F.log1p("distance_km")).alias("log"))
    return row.select(F.inline(F.array(
        F.struct(F.lit("raw").alias("scale"), F.col("n"), F.col("raw").alias("r")),
        F.struct(F.lit("log").alias("scale"), F.col("n"), F.col("log").alias("r")))))


def with_ranks(df: DataFrame, cols) -> DataFrame:
    """Append ``<col>_rank`` average ranks; each rank table is joined back on the value.

    Hours and weekdays have 24 and 7 values, each a large share of all rows:
    their rank tables are broadcast, so no task gets all rows of one value.
    """
    out = df
    for c in cols:
        ranks = mid_ranks(df, c, f"{c}_rank")
        out = out.join(F.broadcast(ranks) if c in ("hour", "weekday") else ranks, c, "left")
    return out


def spearman(features: DataFrame) -> DataFrame:
    df = features.filter(F.col("distance_km") > 0).select("duration_min", "distance_km")
    ranked = with_ranks(df, ["duration_min", "distance_km"])
    return ranked.agg(F.count(F.lit(1)).alias("n"),
                      pearson("duration_min_rank", "distance_km_rank").alias("rho"))


CORR_COLUMNS = ("duration_min", "distance_km", "hour", "weekday")


def correlation_matrix(features: DataFrame, cols=CORR_COLUMNS) -> DataFrame:
    """Pearson and Spearman for each pair (a, b) with b before a, in one aggregation."""
    df = features.filter(F.col("distance_km") > 0).select(*cols)
    ranked = with_ranks(df, cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[:i]]
    aggs = []
    for j, (a, b) in enumerate(pairs):
        aggs += [pearson(a, b).alias(f"_p{j}"), pearson(f"{a}_rank", f"{b}_rank").alias(f"_s{j}")]
    row = ranked.agg(*aggs)
    structs = []
    for method, prefix in (("pearson", "_p"), ("spearman", "_s")):
        for j, (a, b) in enumerate(pairs):
            structs.append(F.struct(F.lit(method).alias("method"), F.lit(a).alias("a"), F.lit(b).alias("b"),
                                    F.col(f"{prefix}{j}").alias("r")))
    return row.select(F.inline(F.array(*structs)))


def repeatable_sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same for the same
    input and seed whatever the partitioning.

    Each row's random key is a hash of the seed and the row's content, and the
    ``n`` smallest keys win. Spark runs this as a top-k: each task keeps at
    most ``n`` rows before the final merge. Identical rows share a key; which
    of them is taken makes no difference to the result.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    order = [key] + [F.col(c).asc_nulls_first() for c in df.columns]
    return df.orderBy(*order).limit(n)


def log_distance_bins(features: DataFrame, n_bins: int = 24, start_km: float = 0.05,
                      min_rows: int = 30) -> DataFrame:
    """Median duration in log-spaced distance bins from ``start_km`` to the
    largest distance; bins are right-closed and kept with ``min_rows`` or more.

    Edge i is ``start_km * (top / start_km) ** (i / n_bins)``, the last edge is
    the largest distance itself. The edges are computed once, with the largest
    distance, and reach the rows as literals.
    """
    df = features.filter(F.col("distance_km") > 0)
    top = F.col("top")
    powers = [F.lit(start_km) * F.pow(top / F.lit(start_km), F.lit(i) / F.lit(n_bins)) for i in range(n_bins)]
    edges = df.agg(F.max("distance_km").alias("top")).select(F.array(*powers, top)).first()[0]
    if edges[-1] is None:
        return df.sparkSession.createDataFrame([], "bin int, midpoint double, n bigint, median double")
    shared_dir(df.sparkSession)
    # Filtered by distance, not by bin: a filter on the bin would work out the distance again for every edge.
    cells = features.filter(F.col("distance_km") > start_km) \
        .select((bucket_of("distance_km", edges, strict=True) - 1).alias("bin"), "duration_min") \
        .groupBy("bin", "duration_min").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    counts = cells.groupBy("bin").agg(F.sum("rows").alias("n")).filter(F.col("n") >= min_rows)
    i, edge = F.col("bin"), F.array(*[F.lit(e) for e in edges])
    medians = exact_quantiles(cells, "duration_min", [0.5], ["bin"], weight="rows")
    return counts.join(medians, "bin", "left").select(
        i.cast("int").alias("bin"), ((F.get(edge, i) + F.get(edge, i + 1)) / 2).alias("midpoint"), "n", F.col("q0").alias("median"))


def approx_group_quantiles(clean: DataFrame, keys=("member_casual", "rideable_type"),
                           qs=(0.5, 0.95), accuracy: int = 10_000) -> DataFrame:
    """Exact counts and sketch quantiles per group; memory per group is bounded
    by the accuracy (rank error at most n / accuracy)."""
    return (clean.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), approx_percentiles("duration_min", qs, accuracy).alias("_q"))
            .select(*keys, "n", *[F.col("_q")[i].alias(f"p{int(round(q * 100)):02d}") for i, q in enumerate(qs)]))


# DuckDB statements of the exploratory statistics, used as test oracles.
EDA_HISTOGRAM_SQL = "WITH " + CLEAN_RIDES_SQL + """,
h AS (SELECT CASE WHEN duration_min < 0 THEN -1 WHEN duration_min > 60 THEN 60
                  WHEN duration_min = 60 THEN 59 ELSE floor(duration_min)::INT END AS bin FROM clean)
SELECT b.range::DOUBLE AS bin_start, count(h.bin)::BIGINT AS n,
       (SELECT (count(*) FILTER (WHERE bin = 60))::DOUBLE / count(*) FROM h) AS excluded_share
FROM range(60) b LEFT JOIN h ON h.bin = b.range GROUP BY b.range"""

EDA_HISTOGRAM_LOG_SQL = "WITH " + CLEAN_RIDES_SQL + """,
x AS (SELECT ln(1 + duration_min) AS x FROM clean WHERE duration_min > -1),
bnd AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 60 AS w FROM x),
h AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / w)::INT, 59) END AS bin FROM x, bnd)
SELECT b.range::INT AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + b.range * w END AS lo,
       CASE WHEN hi = lo THEN hi ELSE lo + (b.range + 1) * w END AS hi,
       (SELECT count(*) FROM h WHERE h.bin = b.range)::BIGINT AS n
FROM range(60) b, bnd WHERE bnd.lo IS NOT NULL AND (hi <> lo OR b.range = 0)"""

EDA_SHAPE_SQL = "WITH " + CLEAN_RIDES_SQL + """
SELECT 'raw' AS scale, skewness(duration_min) AS skewness, kurtosis(duration_min) AS kurtosis,
       (count(*) FILTER (WHERE duration_min < 20))::DOUBLE / count(*) AS share_under_20 FROM clean
UNION ALL
SELECT 'log', skewness(ln(1 + duration_min)), kurtosis(ln(1 + duration_min)),
       (count(*) FILTER (WHERE duration_min < 20))::DOUBLE / count(*) FROM clean WHERE duration_min > -1"""

EDA_GROUP_STATS_SQL = "WITH " + CLEAN_RIDES_SQL + """,
g AS (
  SELECT 'member_casual' AS dimension, member_casual AS value, count(*)::BIGINT AS n,
         quantile_cont(duration_min, 0.5) AS median, avg(duration_min) AS mean,
         quantile_cont(duration_min, 0.95) AS p95 FROM clean GROUP BY member_casual
  UNION ALL
  SELECT 'rideable_type', rideable_type, count(*)::BIGINT, quantile_cont(duration_min, 0.5),
         avg(duration_min), quantile_cont(duration_min, 0.95) FROM clean GROUP BY rideable_type)
SELECT *, n / (SELECT count(*) FROM clean) AS share FROM g"""

_PIVOT_SQL = """
SELECT member_casual,
       quantile_cont({v}, 0.5) FILTER (WHERE rideable_type = 'classic_bike') AS classic_bike,
       quantile_cont({v}, 0.5) FILTER (WHERE rideable_type = 'electric_bike') AS electric_bike,
       quantile_cont({v}, 0.5) FILTER (WHERE rideable_type = 'docked_bike') AS docked_bike
FROM {src} GROUP BY member_casual"""

EDA_PIVOT_DURATION_SQL = "WITH " + CLEAN_RIDES_SQL + _PIVOT_SQL.format(v="duration_min", src="clean")

EDA_BOX_STATS_SQL = "WITH " + CLEAN_RIDES_SQL + """
SELECT member_casual, rideable_type, count(*)::BIGINT AS n,
       quantile_cont(duration_min, 0.05) AS p05, quantile_cont(duration_min, 0.25) AS p25,
       quantile_cont(duration_min, 0.5) AS p50, quantile_cont(duration_min, 0.75) AS p75,
       quantile_cont(duration_min, 0.95) AS p95
FROM clean GROUP BY ALL"""

EDA_SPEED_BY_TYPE_SQL = "WITH " + FEATURES_SQL + """
SELECT rideable_type, count(*)::BIGINT AS n,
       quantile_cont(distance_km / (duration_min / 60), 0.5) AS median_speed_kmh
FROM features WHERE distance_km > 0 AND duration_min > 0 GROUP BY rideable_type"""

EDA_PIVOT_DISTANCE_SQL = ("WITH " + FEATURES_SQL + ", pos AS (SELECT * FROM features WHERE distance_km > 0)"
                          + _PIVOT_SQL.format(v="distance_km", src="pos"))

EDA_HOURLY_SQL = "WITH " + FEATURES_SQL + """
SELECT hour, count(*)::BIGINT AS n, quantile_cont(duration_min, 0.5) AS median FROM features GROUP BY hour"""

EDA_WEEKDAY_SQL = "WITH " + FEATURES_SQL + """
SELECT 'weekday' AS level, any_value(is_weekend) AS is_weekend, weekday, count(*)::BIGINT AS n,
       quantile_cont(duration_min, 0.5) AS median FROM features GROUP BY weekday
UNION ALL
SELECT 'weekend', is_weekend, NULL, count(*)::BIGINT, quantile_cont(duration_min, 0.5)
FROM features GROUP BY is_weekend
UNION ALL
SELECT 'all', NULL, NULL, count(*)::BIGINT, quantile_cont(duration_min, 0.5) FROM features"""

EDA_WEEKDAY_NORMALIZED_SQL = "WITH " + FEATURES_SQL + """,
cal AS (SELECT (isodow(d) - 1)::INT AS weekday, count(*)::INT AS days
        FROM (SELECT unnest(generate_series(DATE '2026-06-01', DATE '2026-07-31', INTERVAL 1 DAY)) AS d)
        GROUP BY 1),
n AS (SELECT weekday, count(*) AS n FROM features
      WHERE started_at::DATE BETWEEN DATE '2026-06-01' AND DATE '2026-07-31' GROUP BY weekday)
SELECT cal.weekday, coalesce(n.n, 0)::BIGINT AS n, cal.days, coalesce(n.n, 0) / cal.days AS per_day
FROM cal LEFT JOIN n USING (weekday)"""

EDA_DISTANCE_SUMMARY_SQL = "WITH " + FEATURES_SQL + """
SELECT quantile_cont(distance_km, 0.5) AS median_km, quantile_cont(distance_km, 0.95) AS p95_km,
       (count(*) FILTER (WHERE distance_km = 0))::BIGINT AS zero_n,
       (count(*) FILTER (WHERE distance_km = 0))::DOUBLE / count(*) AS zero_share
FROM features WHERE distance_km IS NOT NULL"""

_PEARSON = "covar_samp({a}, {b}) / nullif(stddev_samp({a}) * stddev_samp({b}), 0)"

EDA_PEARSON_SQL = "WITH " + FEATURES_SQL + """,
p AS (SELECT * FROM features WHERE distance_km > 0 AND duration_min > -1)
SELECT 'raw' AS scale, count(*)::BIGINT AS n, """ + _PEARSON.format(a="duration_min", b="distance_km") + """ AS r FROM p
UNION ALL
SELECT 'log', count(*)::BIGINT, """ + _PEARSON.format(a="ln(1 + duration_min)", b="ln(1 + distance_km)") + " FROM p"

_RANKED_SQL = "WITH " + FEATURES_SQL + """,
p AS (SELECT * FROM features WHERE distance_km > 0),
ranked AS (
  SELECT duration_min, distance_km, hour, weekday,
         rank() OVER (ORDER BY duration_min) + (count(*) OVER (PARTITION BY duration_min) - 1) / 2.0 AS duration_min_rank,
         rank() OVER (ORDER BY distance_km) + (count(*) OVER (PARTITION BY distance_km) - 1) / 2.0 AS distance_km_rank,
         rank() OVER (ORDER BY hour) + (count(*) OVER (PARTITION BY hour) - 1) / 2.0 AS hour_rank,
         rank() OVER (ORDER BY weekday) + (count(*) OVER (PARTITION BY weekday) - 1) / 2.0 AS weekday_rank
  FROM p)"""

EDA_SPEARMAN_SQL = _RANKED_SQL + """
SELECT count(*)::BIGINT AS n, """ + _PEARSON.format(a="duration_min_rank", b="distance_km_rank") + " AS rho FROM ranked"

_CORR_PAIRS = [(a, b) for i, a in enumerate(CORR_COLUMNS) for b in CORR_COLUMNS[:i]]

EDA_CORR_MATRIX_SQL = _RANKED_SQL + "\n" + "\nUNION ALL\n".join(
    [f"SELECT 'pearson' AS method, '{a}' AS a, '{b}' AS b, "
     + _PEARSON.format(a=f"{a}::DOUBLE", b=f"{b}::DOUBLE") + " AS r FROM ranked" for a, b in _CORR_PAIRS]
    + [f"SELECT 'spearman', '{a}', '{b}', " + _PEARSON.format(a=f"{a}_rank", b=f"{b}_rank") + " FROM ranked"
       for a, b in _CORR_PAIRS])

EDA_LOG_BINS_SQL = "WITH " + FEATURES_SQL + """,
p AS (SELECT distance_km, duration_min FROM features WHERE distance_km > 0),
t AS (SELECT max(distance_km) AS top FROM p),
e AS (SELECT range AS i, CASE WHEN range >= 24 THEN top ELSE 0.05 * pow(top / 0.05, range / 24.0) END AS edge
      FROM range(25), t),
b AS (SELECT (SELECT count(*) FROM e WHERE e.i < 24 AND e.edge < p.distance_km) - 1 AS bin, duration_min FROM p)
SELECT bin::INT AS bin, (e0.edge + e1.edge) / 2 AS midpoint, count(*)::BIGINT AS n,
       quantile_cont(duration_min, 0.5) AS median
FROM b JOIN e e0 ON e0.i = b.bin JOIN e e1 ON e1.i = b.bin + 1
WHERE bin >= 0 GROUP BY bin, e0.edge, e1.edge HAVING count(*) >= 30"""

EDA_CHART_TABLES_SQL = "WITH " + FEATURES_SQL + """
, bars AS (
  SELECT 'hour' AS chart, CAST(NULL AS VARCHAR) AS series, CAST(hour AS VARCHAR) AS label, hour AS position, duration_min FROM features
  UNION ALL
  SELECT 'weekday', NULL, ['lun', 'mar', 'mié', 'jue', 'vie', 'sáb', 'dom'][weekday + 1], weekday, duration_min FROM features
  UNION ALL
  SELECT 'user_bike', CASE rideable_type WHEN 'classic_bike' THEN 'clásica' WHEN 'electric_bike' THEN 'eléctrica' END,
         CASE member_casual WHEN 'member' THEN 'miembro' WHEN 'casual' THEN 'casual' END,
         CASE member_casual WHEN 'member' THEN 0 WHEN 'casual' THEN 1 END, duration_min FROM features)
SELECT chart, series, label, position, count(*) AS n, quantile_cont(duration_min, 0.5) AS median_min
FROM bars GROUP BY ALL"""
