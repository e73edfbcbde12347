"""Global order without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. These helpers instead cut the ordered values into ranges whose edges
come from an approximate quantile sketch, total each range, and run the
window inside each range; the running offset of each range comes from the
small table of range totals. The answer is exact whatever the edges are:
the edges only decide how the work is split.
"""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from velora.functions.columns import bucket_of

# Target number of distinct values per range, with one weight; a range is sorted
# and held by one task, so with more weights it has fewer values.
VALUES_PER_RANGE = 500_000
MAX_RANGES = 1024
# Quantiles: up to so many rows are sorted at once; more are first counted in so many ranges.
SORTED_AT_ONCE = 250_000
QUANTILE_RANGES = 1000


def range_count(n_values: int, per_range: int = VALUES_PER_RANGE, max_ranges: int = MAX_RANGES) -> int:
    return int(max(1, min(max_ranges, -(-n_values // per_range))))


def values_per_range(n_weights: int) -> int:
    """Values whose rows take as much memory as ``VALUES_PER_RANGE`` do with one weight.

    A row has each weight and its running sum, next to about six other fields.
    """
    return VALUES_PER_RANGE * 8 // (2 * n_weights + 6)


def with_range(df: DataFrame, value: str, edges: list) -> DataFrame:
    """Add ``_range``, the index of the range holding ``value``: the number of edges ``<= value``."""
    from pyspark.ml.feature import Bucketizer  # here, as Python workers load this module too and have no use for it

    if isinstance(df.schema[value].dataType, NumericType):
        splits = [-math.inf, *[float(e) for e in edges if math.isfinite(e)], math.inf]
        if len(splits) > 2:  # a search in the sorted edges, whose cost hardly grows with their number
            return Bucketizer(splits=splits, inputCol=value, outputCol="_range", handleInvalid="keep").transform(df).withColumn("_range", F.col("_range").cast("int"))
    return df.withColumn("_range", bucket_of(value, edges))


def range_edges(df: DataFrame, value: str, n_ranges: int) -> list:
    """Inner edges splitting ``value`` into about ``n_ranges`` equal ranges,
    from a bounded sketch (one small row reaches the driver)."""
    if n_ranges <= 1:
        return []
    fractions = [i / n_ranges for i in range(1, n_ranges)]
    row = df.agg(F.percentile_approx(value, fractions, 10_000).alias("e")).first()
    return sorted(set(e for e in (row["e"] or []) if e is not None))


def running_totals(df: DataFrame, value: str, weights, by=(), n_ranges: int | None = None) -> DataFrame:
    """Add running sums of the weight columns in ``value`` order within ``by``.

    ``df`` holds one row per distinct ``(by, value)``, nulls excluded by the
    caller. Output columns ``cum_<w>`` include the row itself; ``all_<w>`` are
    the totals of the group.
    """
    weights, by = list(weights), list(by)
    if n_ranges is None:
        n_ranges = range_count(df.count(), values_per_range(len(weights)))
    edges = range_edges(df, value, n_ranges)
    if not edges:  # few enough values for one sorted range
        upto = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        return df.select("*", *[F.sum(w).over(upto).alias(f"cum_{w}") for w in weights],
                         *[F.sum(w).over(Window.partitionBy(*by)).alias(f"all_{w}") for w in weights])
    ranged = with_range(df, value, edges)
    # As many tasks as ranges, so that none sorts more of them when there are more.
    dealt = ranged.repartition(len(edges) + 1, *by, "_range")
    totals = ranged.groupBy(*by, "_range").agg(*[F.sum(w).alias(f"_tot_{w}") for w in weights])
    # One row per (group, range): this window runs over a small table.
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Two arrays instead of columns for each weight, joined after the sort, keep the sorted rows narrow.
    offsets = totals.select(*by, "_range", F.array(*[F.coalesce(F.sum(f"_tot_{w}").over(before), F.lit(0)) for w in weights]).alias("_off"),
                            F.array(*[F.sum(f"_tot_{w}").over(Window.partitionBy(*by)) for w in weights]).alias("_all"))
    inside = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    out = dealt.select("*", *[F.sum(w).over(inside).alias(f"_in_{w}") for w in weights]).join(offsets, [*by, "_range"])
    return out.select(*df.columns, *[(F.col("_off")[i] + F.col(f"_in_{w}")).alias(f"cum_{w}") for i, w in enumerate(weights)],
                      *[F.col("_all")[i].alias(f"all_{w}") for i, w in enumerate(weights)])


def mid_ranks(df: DataFrame, value: str, out: str) -> DataFrame:
    """Average ranks (1-based, ties share the mean of their ranks) of ``value``.

    Returns one row per distinct non-null value: ``(value, out)``; join it back
    on ``value`` to rank the rows.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, value, ["_n"])
    return ranked.select(value, (F.col("cum__n") - F.col("_n") + (F.col("_n") + 1) / 2.0).alias(out))


def split_position(n: int, test_share: float) -> int:
    """Rows before the cut: ``floor(n * (1 - test_share))`` in exact arithmetic."""
    return int((Fraction(n) * (1 - Fraction(str(test_share)))) // 1)


def kth_key(counts: DataFrame, value: str, k: int, n_distinct: int):
    """The ``value`` at 0-based row position ``k`` and the number of rows with
    a smaller value, from ``counts`` of rows per distinct value (``_n``)."""
    ranked = running_totals(counts, value, ["_n"], n_ranges=range_count(n_distinct))
    row = (ranked.filter((F.col("cum__n") - F.col("_n") <= k) & (F.col("cum__n") > k))
           .select(value, (F.col("cum__n") - F.col("_n")).alias("_before")).first())
    return (row[value], row["_before"]) if row else (None, None)


def literal(value) -> Column:
    """A literal that keeps zone-less timestamps zone-less."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)


def temporal_split(df: DataFrame, test_share: float = 0.2,
                   order=("started_at", "ride_id", "ended_at", "source_file")) -> DataFrame:
    """Label the first ``floor(n * (1 - test_share))`` rows in ``order`` as
    ``train`` and the rest ``test``; ``cut_time`` is the earliest test start.

    Only the cut needs global order: rows per distinct start time are counted
    and the start time holding the cut position is found by running totals
    over ranges. Rows before or after it are labelled by a filter; only the
    rows sharing that start time are ordered by the remaining keys.
    """
    first, rest = order[0], list(order[1:])
    counts = df.groupBy(first).agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("d")).first()
    n = int(sizes["n"] or 0)
    if n == 0:
        return df.withColumn("side", F.lit(None).cast("string")).withColumn("cut_time", F.col(first))
    k = split_position(n, test_share)
    cut, before = kth_key(counts, first, k, int(sizes["d"]))
    take = k - before
    key, cut = F.col(first), literal(cut)
    tie_order = Window.partitionBy(first).orderBy(*[F.col(c).asc_nulls_first() for c in rest])
    ties = (df.filter(key == cut)
            .withColumn("side", F.when(F.row_number().over(tie_order) <= take, "train").otherwise("test")))
    labelled = (df.filter(key < cut).withColumn("side", F.lit("train"))
                .unionByName(df.filter(key > cut).withColumn("side", F.lit("test")))
                .unionByName(ties))
    return labelled.withColumn("cut_time", cut)


def exact_quantiles(df: DataFrame, value: str, qs, by=(), weight: str | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics,
    one row per group of ``by`` with columns ``q0, q1, ...`` for ``qs``. A row
    stands for as many values as its ``weight`` says, for one without it.

    A quantile sketch cuts the values into ranges and the rows of each range are
    counted. That tells which few ranges hold the target ranks, and only their
    values are put in order, so neither a whole column nor most of its values are
    shuffled. The result is exact whatever the sketch says. NULL and NaN values are
    ignored. Without ``by`` there is always one row, of NULLs for an empty input.
    """
    keys = list(by)
    # A struct is never NULL itself, so groups with NULL keys join like any other.
    group = [F.struct(*keys).alias("_g")] if keys else []
    by = ["_g"] if keys else []
    rows = F.col(weight) if weight else F.lit(1)
    vals = df.select(*group, F.col(value).cast("double").alias("_v"), rows.alias("_w")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    first = F.col("cum__n") - F.col("_n")
    levels = [float(q) for q in qs]
    places = [(F.col("all__n") - 1).cast("double") * q for q in levels]
    holds = [(first <= rank) & (rank < F.col("cum__n")) for place in places for rank in (F.floor(place), F.ceil(place))]
    fractions = [i / QUANTILE_RANGES for i in range(1, QUANTILE_RANGES)]
    sketch = vals.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", fractions, 10_000).alias("edges")).first()
    if sketch["n"] <= SORTED_AT_ONCE:
        cum = running_totals(vals.groupBy(*by, "_v").agg(F.sum("_w").alias("_n")), "_v", ["_n"], by=by, n_ranges=1)
    else:
        ranged = with_range(vals, "_v", sorted(set(sketch["edges"])))
        totals = ranged.groupBy(*by, "_range").agg(F.sum("_w").alias("_n"))
        # One row per (group, range): this window runs over a small table.
        found = running_totals(totals, "_range", ["_n"], by=by, n_ranges=1).where(F.exists(F.array(*holds), lambda x: x)) \
            .select(*by, "_range", first.alias("_before"), F.col("all__n").alias("_all"))
        counts = ranged.join(found, [*by, "_range"]).groupBy(*by, "_range", "_before", "_all", "_v").agg(F.sum("_w").alias("_n"))
        inside = Window.partitionBy(*by, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        cum = counts.select(*by, "_v", "_n", (F.col("_before") + F.sum("_n").over(inside)).alias("cum__n"), F.col("_all").alias("all__n"))
    # The target values are picked inside the aggregation (no filter), which
    # keeps the conditions out of Catalyst's constraint inference.
    flags, picks, out = [], [], []
    for i, place in enumerate(places):
        flags += [holds[2 * i].alias(f"_l{i}"), holds[2 * i + 1].alias(f"_h{i}"), (place - F.floor(place)).alias(f"_f{i}")]
        picks += [F.max(F.when(F.col(f"_l{i}"), F.col("_v"))).alias(f"_lo{i}"),
                  F.max(F.when(F.col(f"_h{i}"), F.col("_v"))).alias(f"_hi{i}"), F.max(f"_f{i}").alias(f"_fr{i}")]
        out.append((F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_fr{i}")).alias(f"q{i}"))
    return (cum.select(*by, "_v", *flags).groupBy(*by).agg(*picks)
            .select(*[F.col("_g").getField(k).alias(k) for k in keys], *out))


def with_quantiles(stats: DataFrame, df: DataFrame, value: str, levels: dict, by=()) -> DataFrame:
    """``stats``, one row per group of ``by``, with exact quantiles of ``value``
    in ``df`` added; ``levels`` maps each new column to its level."""
    keys, names = list(by), list(levels)
    found = exact_quantiles(df, value, levels.values(), keys)
    named = [F.col(f"q{i}").alias(name) for i, name in enumerate(names)]
    if not keys:
        row = found.select(F.struct(*named)).scalar()
        return stats.select("*", *[row.getField(name).alias(name) for name in names])
    return (stats.withColumn("_g", F.struct(*keys))
            .join(found.select(F.struct(*keys).alias("_g"), *named), "_g", "left").drop("_g"))
