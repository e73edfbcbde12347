"""Drift jobs: statistics and verdicts between the train and test sides of the
temporal split, the drift check with its JSON report and history, and the
daily drift history against a fixed reference month."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velora.operators import drift
from velora.operators.ordered import temporal_split
from velora.plans.cleaning import feature_rides
from velora.preset import (
    ALERT_SHARE, CRAMERS_V_FLOOR, DRIFT_CATEGORICAL, DRIFT_NUMERIC, MIN_ROWS, NULL_BASELINE_FACTOR,
    PSI_FLOOR, TEST_SHARE,
)
from velora.session import run_dir, shared_dir

SPLIT_COLUMNS = ("ride_id", "started_at", "ended_at", "side", "cut_time")
REFERENCE_MONTH = (dt.date(2026, 6, 1), dt.date(2026, 6, 30))
MONTHLY_SCHEMA = ("month string, reference_month string, n_reference bigint, n_current bigint, "
                  + ", ".join(f"{c} double" for c in (*(f"psi_{c}" for c in DRIFT_NUMERIC), *(f"v_{c}" for c in DRIFT_CATEGORICAL)))
                  + ", p_flagged array<string>, drifted array<string>, drifted_share double, status int")
CURRENT_MONTH = (dt.date(2026, 7, 1), dt.date(2026, 7, 31))


def split_features(spark: SparkSession, tables_dir: str, test_share: float = TEST_SHARE) -> DataFrame:
    """Feature rows labelled ``train``/``test`` by the time-ordered split.

    Checkpointed in the shared folder: the split and every statistic that
    follows read the same materialised rows, and lineage stops here.
    """
    shared_dir(spark)
    return temporal_split(feature_rides(spark, tables_dir), test_share).checkpoint()


def split_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-ordered 80/20 split of the feature table, with the cut time."""
    return split_features(spark, tables_dir).select(*SPLIT_COLUMNS)


def drift_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train rows as the reference side and test rows as the current side."""
    split = split_features(spark, tables_dir)
    return split.withColumn("side", F.when(F.col("side") == "train", drift.REFERENCE).otherwise(drift.CURRENT))


def _numeric_long(sides: DataFrame):
    long = drift.numeric_long(sides, DRIFT_NUMERIC, keep=["side"])
    ref = long.filter(F.col("side") == drift.REFERENCE).select("column", "value")
    cur = long.filter(F.col("side") == drift.CURRENT).select("column", "value")
    return long, ref, cur


def drift_psi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI of distance and duration, test side against train side, on train deciles."""
    _, ref, cur = _numeric_long(drift_sides(spark, tables_dir))
    return drift.psi(ref, cur).select("column", "n_reference", "n_current", "psi")


def drift_jensen_shannon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jensen-Shannon divergence of distance and duration between the sides."""
    long, _, _ = _numeric_long(drift_sides(spark, tables_dir))
    return drift.jensen_shannon(long)


def drift_ks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and asymptotic p-value."""
    long, _, _ = _numeric_long(drift_sides(spark, tables_dir))
    return drift.kolmogorov_smirnov(long).select("column", "ks", "p_value")


def drift_ks_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KS test of distance and duration for each start station, exact where a station has few trips."""
    long = drift.numeric_long(drift_sides(spark, tables_dir), DRIFT_NUMERIC, keep=["start_station_id", "side"])
    return drift.grouped_kolmogorov_smirnov(long, ["start_station_id"])


def drift_null_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI and KS between random halves of the train side, with the PSI threshold they lead to."""
    sides = drift_sides(spark, tables_dir)
    return drift.null_distribution(sides.filter(F.col("side") == drift.REFERENCE).drop("side"), DRIFT_NUMERIC)


def drift_cramers_v(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cramér's V and chi-square p-value of side against each categorical input."""
    sides = drift_sides(spark, tables_dir)
    long = drift.categorical_long(sides, DRIFT_CATEGORICAL, keep=["side"])
    ref = long.filter(F.col("side") == drift.REFERENCE).select("column", "category")
    cur = long.filter(F.col("side") == drift.CURRENT).select("column", "category")
    return drift.cramers_v(ref, cur).select("column", "k", "v", "p_value")


def drift_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric drift verdicts with the calibrated PSI threshold."""
    return drift.numeric_verdicts(drift_sides(spark, tables_dir), DRIFT_NUMERIC).select(
        "column", "psi", "null_psi_p99", "threshold", "drifted", "ks", "ks_p_value", "js",
        "median_reference", "median_current", "p_flag")


def drift_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical drift verdicts: Cramér's V against the 0.10 floor."""
    return drift.categorical_verdicts(drift_sides(spark, tables_dir), DRIFT_CATEGORICAL).select(
        "column", "v", "threshold", "drifted", "p_value", "p_flag")


def drift_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column drift verdicts and the overall status (0, 1, or 2 when not evaluable)."""
    return drift.drift_report(drift_sides(spark, tables_dir), DRIFT_NUMERIC, DRIFT_CATEGORICAL)


def run_drift_check(spark: SparkSession, tables_dir: str, report_dir: str, history_dir: str) -> tuple[DataFrame, int]:
    """The drift check as a job: write the report as JSON, append one history
    row set, and return the report with its status.

    The report is checkpointed so the JSON, the history and the returned
    frame all hold the same rows.
    """
    report = drift_check_report(spark, tables_dir).checkpoint()
    report.coalesce(1).write.mode("overwrite").json(report_dir)
    checked_at = dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")
    (report.select(F.lit(checked_at).cast("timestamp_ntz").alias("checked_at"), "*")
     .write.mode("append").parquet(history_dir))
    status = report.agg(F.max("status")).first()[0]
    return report, int(status if status is not None else 0)


def drift_check(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Drift check with its JSON report in a new run folder; its rows are added
    to the history, by default the one kept in the shared folder."""
    history = history_dir or f"{shared_dir(spark)}/velora-history/drift-checks"
    report, _ = run_drift_check(spark, tables_dir, f"{run_dir(spark, 'drift-check')}/report", history)
    return report


def compare_sides(sides: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """One row for two labelled samples of trips with features: sizes, PSI and
    Cramér's V of every column, columns that p-values flag, columns that drift,
    their share, and the status (2 with under ``min_rows`` rows on a side)."""
    sizes = sides.agg(*[F.count_if(F.col("side") == side).alias(f"n_{side}") for side in (drift.REFERENCE, drift.CURRENT)])
    names = [*[f"psi_{c}" for c in DRIFT_NUMERIC], *[f"v_{c}" for c in DRIFT_CATEGORICAL]]
    first = sizes.first()
    if min(first) < min_rows:
        return sizes.select("*", *[F.lit(None).cast("double").alias(n) for n in names], *[F.lit(None).cast("array<string>").alias(n) for n in ("p_flagged", "drifted")],
                            F.lit(None).cast("double").alias("drifted_share"), F.lit(2).alias("status"))
    verdicts = drift.numeric_verdicts(sides, DRIFT_NUMERIC).select(F.concat(F.lit("psi_"), "column").alias("name"), "column", F.col("psi").alias("value"), "p_flag", "drifted") \
        .unionByName(drift.categorical_verdicts(sides, DRIFT_CATEGORICAL).select(F.concat(F.lit("v_"), "column").alias("name"), "column", F.col("v").alias("value"), "p_flag", "drifted"))
    listed = lambda flag: F.array_sort(F.collect_list(F.when(F.col(flag), F.col("column"))))
    share = F.count_if("drifted") / len(names)
    return verdicts.agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in names], listed("p_flag").alias("p_flagged"), listed("drifted").alias("drifted"),
                        F.round(share, 3).alias("drifted_share"), F.when(share >= ALERT_SHARE, 1).otherwise(0).alias("status")) \
        .select(F.lit(first[0]).cast("bigint").alias("n_reference"), F.lit(first[1]).cast("bigint").alias("n_current"), "*")


def compare_trips(reference: DataFrame, current: DataFrame, report_dir: str, history_dir: str, **names: str) -> DataFrame:
    """Drift check between any two tables of trips with features.

    ``names`` are text columns that say what is compared. The one row of the
    result is written as JSON to ``report_dir`` and added to the history.
    """
    sides = reference.withColumn("side", F.lit(drift.REFERENCE)).unionByName(current.withColumn("side", F.lit(drift.CURRENT)))
    row = compare_sides(sides).select(*[F.lit(v).alias(k) for k, v in names.items()], "*").checkpoint()
    row.coalesce(1).write.mode("overwrite").json(report_dir)
    checked_at = F.lit(dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")).cast("timestamp_ntz")
    row.select(checked_at.alias("checked_at"), "*").write.mode("append").parquet(history_dir)
    return row


def monthly_drift_check(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Each delivered month of trips against the latest month before it, one row per month.

    The month is the folder that a trip's file was delivered in. Every check is
    written as JSON and added to the history, by default the one in the shared folder.
    """
    shared_dir(spark)
    trips = feature_rides(spark, tables_dir).withColumn("month", F.regexp_extract("source_file", r"(?:^|/)(\d{4}-\d{2})/", 1)).checkpoint()
    months = [r.month for r in trips.where("month <> ''").select("month").distinct().orderBy("month").collect()]
    out, history = run_dir(spark, "monthly-drift"), history_dir or f"{shared_dir(spark)}/velora-history/monthly-drift"
    checks = [compare_trips(trips.where(F.col("month") == before), trips.where(F.col("month") == month), f"{out}/{month}", history, month=month, reference_month=before)
              for before, month in zip(months, months[1:])]
    return reduce(DataFrame.unionByName, checks) if checks else spark.createDataFrame([], MONTHLY_SCHEMA)


def drift_by_period(spark: SparkSession, tables_dir: str, reference=REFERENCE_MONTH,
                    current=CURRENT_MONTH, min_rows: int = MIN_ROWS, history_dir: str | None = None) -> DataFrame:
    """Each day of the current month against the fixed reference month, per column.

    The rows are added to the history of such checks, by default the one kept
    in the shared folder, and returned from there.

    PSI and Cramér's V are computed for every day in one grouped plan; a day
    (or the reference) under ``min_rows`` rows gets status 2 and no statistic.
    """
    features = feature_rides(spark, tables_dir).withColumn("day", F.to_date("started_at"))
    ref_rows = features.filter(F.col("day").between(F.lit(reference[0]), F.lit(reference[1])))
    cur_rows = features.filter(F.col("day").between(F.lit(current[0]), F.lit(current[1])))
    num_ref = drift.numeric_long(ref_rows, DRIFT_NUMERIC).select("column", "value")
    num_cur = drift.numeric_long(cur_rows, DRIFT_NUMERIC, keep=["day"])
    psi = drift.psi(num_ref, num_cur, by=["day"])
    baseline = drift.null_baseline(ref_rows.drop("day"), DRIFT_NUMERIC)
    threshold = F.greatest(F.lit(PSI_FLOOR), F.lit(NULL_BASELINE_FACTOR) * F.coalesce("null_psi_p99", F.lit(0.0)))
    numeric = psi.join(F.broadcast(baseline), "column", "left").select(
        "day", "column", F.col("psi").alias("_stat"), (F.col("psi") >= threshold).alias("_drifted"))
    cat_ref = drift.categorical_long(ref_rows, DRIFT_CATEGORICAL).select("column", "category")
    cat_cur = drift.categorical_long(cur_rows, DRIFT_CATEGORICAL, keep=["day"])
    categorical = drift.cramers_v(cat_ref, cat_cur, by=["day"]).select(
        "day", "column", F.col("v").alias("_stat"), (F.col("v") >= CRAMERS_V_FLOOR).alias("_drifted"))
    stats = numeric.unionByName(categorical)
    days = cur_rows.groupBy("day").agg(F.count(F.lit(1)).alias("n_current"))
    n_ref = ref_rows.select(F.count(F.lit(1))).scalar()
    names = F.array(*[F.lit(c) for c in (*DRIFT_NUMERIC, *DRIFT_CATEGORICAL)])
    grid = days.select("day", "n_current", F.explode(names).alias("column"))
    rows = grid.join(stats, ["day", "column"], "left")
    evaluable = (F.col("n_current") >= min_rows) & (n_ref >= min_rows)
    # One row per (day, column): the per-day window runs over a small table.
    share = F.avg(F.col("_drifted").cast("double")).over(Window.partitionBy("day"))
    status = F.when(~evaluable, F.lit(2)).when(share >= ALERT_SHARE, F.lit(1)).otherwise(F.lit(0))
    report = rows.select(
        "day", "column", "n_current",
        F.when(evaluable, F.round("_stat", 5)).alias("statistic"),
        F.when(evaluable, F.col("_drifted")).alias("drifted"),
        status.alias("status"))
    history, check = history_dir or f"{shared_dir(spark)}/velora-history/drift-by-period", uuid.uuid4().hex
    checked_at = F.lit(dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")).cast("timestamp_ntz")
    report.select(F.lit(check).alias("check_id"), checked_at.alias("checked_at"), "*").write.mode("append").parquet(history)
    return spark.read.parquet(history).filter(F.col("check_id") == check).select(*report.columns)
