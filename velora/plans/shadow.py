"""Scores the newest trips with several registered model versions side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.operators import models
from velora.plans.cleaning import feature_rides
from velora.plans.scoring import saved_or_fitted, trial_from_params
from velora.session import shared_dir
from velora.sources.tables import read_table, table_fingerprint

KEYS = ("model_name", "model_version", "day")
COLUMNS = (*KEYS, "is_champion", "family", "n", "mae_min", "median_ae_min", "bias_min", "baseline_mae_min")


def shadow_versions(spark: SparkSession, tables_dir: str) -> list:
    """The versions that carry the champion or the candidate alias, with their runs; a handful of rows."""
    versions = read_table(spark, tables_dir, "model_versions").groupBy("model_name", "version", "run_id") \
        .agg(F.bool_or(F.array_contains("aliases", "champion")).alias("is_champion"),
             F.bool_or(F.arrays_overlap("aliases", F.array(F.lit("champion"), F.lit("candidate")))).alias("in_use"))
    runs = read_table(spark, tables_dir, "model_runs").select("run_id", "family", "params", "cut_time")
    return versions.filter("in_use").join(runs, "run_id").orderBy("model_name", F.col("version").try_cast("int"), "version").collect()


def shadow_evaluation(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Errors of the champion and the candidate for each day, on the same trips.

    Each version learns from the trips that began before its own cut time. All
    are scored on the trips from the latest of these times on, next to the
    median of what each has learned from. Fitted models are kept under
    ``models_dir``, by default in the shared folder, for as long as the trips
    stay the same. Trips without a full set of model inputs, or without a
    duration to learn, are left out. No alias is moved.
    """
    folder = models_dir or f"{shared_dir(spark)}/velora-models/shadow"
    shared_dir(spark)
    versions = shadow_versions(spark, tables_dir)
    schema = ("model_name string, model_version string, day date, is_champion boolean, family string, n bigint, mae_min double, "
              "median_ae_min double, bias_min double, baseline_mae_min double")
    if not versions:
        return spark.createDataFrame([], schema)
    trips, features = table_fingerprint(spark, tables_dir, "rides"), feature_rides(spark, tables_dir)
    holdouts = {}

    def fitted(key: str, cut, trial: models.Trial):
        def fit():
            if cut not in holdouts:
                side = F.when(F.col("started_at") < F.lit(cut), "train").otherwise("test")
                holdouts[cut] = models.prepare_holdout(features.withColumn("side", side).withColumn("cut_time", F.lit(cut)))
            return models.run_grid(holdouts[cut], [trial], parallelism=1)[0][1]

        return saved_or_fitted(spark, folder, key, trips, trial.family, fit)

    newest = max(v.cut_time for v in versions)
    scored = models.model_rows(models.with_label(features.filter(F.col("started_at") >= F.lit(newest))))
    kept = [*dict.fromkeys([*models.NUMERIC_FEATURES, *models.CATEGORICAL_FEATURES]), "started_at", "duration_min"]
    scored = scored.select(*kept)
    answers = []
    for i, v in enumerate(versions):
        median = fitted(f"median before {v.cut_time}", v.cut_time, models.Trial(0, models.BASELINE, {"strategy": "median"}))
        model = fitted(v.run_id, v.cut_time, trial_from_params(v.family, dict(v.params or {})))
        for name, one in ((f"own_{i}", model), (f"median_{i}", median)):
            scored = one.transform(scored).select(*kept, F.col(models.PREDICTION).alias(name))
            kept.append(name)
        answers.append(F.struct(F.lit(v.model_name).alias("model_name"), F.lit(v.version).alias("model_version"), F.lit(v.is_champion).alias("is_champion"),
                                F.lit(v.family).alias("family"), F.col(f"own_{i}").alias(models.PREDICTION), F.col(f"median_{i}").alias("median_log")))
    rows = scored.select(F.to_date("started_at").alias("day"), "duration_min", F.inline(F.array(*answers))).checkpoint()
    by = [*KEYS, "is_champion", "family"]
    baseline = rows.groupBy(*KEYS).agg(F.avg(F.abs(F.expm1("median_log") - F.col("duration_min"))).alias("baseline_mae_min"))
    return models.holdout_metrics(rows, by=by).join(baseline, list(KEYS)).select(*COLUMNS)
