"""Batch scoring of trip requests with the champion model, which is fitted once and then loaded."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.operators import models
from velora.operators.requests import validate_requests
from velora.operators.runs import champion_runs
from velora.operators.scoring import score_requests
from velora.plans.models import holdout
from velora.session import shared_dir
from velora.sources.tables import read_table, table_fingerprint

SAVED_SCHEMA = "run_id string, trips string, path string"


def champion_config(spark: SparkSession, tables_dir: str):
    """Name, version, run, family and parameters of the run behind the champion version.

    The registry and the runs table are small; one joined row is read.
    """
    versions = read_table(spark, tables_dir, "model_versions")
    runs = read_table(spark, tables_dir, "model_runs")
    row = (champion_runs(versions).join(runs.select("run_id", "family", "params"), "run_id")
           .orderBy(F.col("version").cast("int").desc()).first())
    if row is None:
        raise LookupError("no model version carries the champion alias")
    return row["model_name"], row["version"], row["run_id"], row["family"], dict(row["params"] or {})


def trial_from_params(family: str, params: dict) -> models.Trial:
    if family == models.RIDGE:
        return models.Trial(0, family, {"alpha": float(params["alpha"])})
    if family == models.BOOSTING:
        return models.Trial(0, family, {"max_iter": int(params["max_iter"]),
                                        "learning_rate": float(params["learning_rate"])})
    return models.Trial(0, models.BASELINE, {"strategy": "median"})


def saved_or_fitted(spark: SparkSession, folder: str, key: str, trips: str, family: str, fit):
    """The model saved under ``key`` for the trips as they are now, or a newly fitted one.

    A new model is listed as saved only after all of it is written, so a run
    stopped in between leaves nothing half-read.
    """
    spark.createDataFrame([], SAVED_SCHEMA).write.mode("ignore").parquet(f"{folder}/saved")
    saved = spark.read.schema(SAVED_SCHEMA).parquet(f"{folder}/saved")
    found = saved.filter((F.col("run_id") == key) & (F.col("trips") == trips)).first()
    if found:
        load = models.BoostedModel.load if family == models.BOOSTING else lambda _, path: PipelineModel.load(path)
        return load(spark, found["path"])
    model = fit()
    path = f"{folder}/{uuid.uuid4().hex}"
    if family == models.BOOSTING:
        model.save(spark, path)
    else:
        model.save(path)
    spark.createDataFrame([(key, trips, path)], SAVED_SCHEMA).write.mode("append").parquet(f"{folder}/saved")
    return model


def champion_model(spark: SparkSession, tables_dir: str, models_dir: str | None = None):
    """The champion's model with its name and version.

    The first call for a champion run and the trips as they are now fits its
    configuration on the train side and saves it under ``models_dir`` (by
    default in the shared folder); later calls load it.
    """
    name, version, run_id, family, params = champion_config(spark, tables_dir)
    folder = models_dir or f"{shared_dir(spark)}/velora-models"

    def fit():
        return models.run_grid(holdout(spark, tables_dir), [trial_from_params(family, params)], parallelism=1)[0][1]

    return saved_or_fitted(spark, folder, run_id, table_fingerprint(spark, tables_dir, "rides"), family, fit), name, version


def batch_scoring(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Predicted minutes and distance for every valid request, by the champion model."""
    model, name, version = champion_model(spark, tables_dir, models_dir)
    valid = validate_requests(read_table(spark, tables_dir, "ride_requests")).filter(F.col("valid"))
    return score_requests(valid, model, name, version)
