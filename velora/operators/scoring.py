"""Scoring trip requests with a fitted duration model.

Scoring is a narrow projection (features, model, ``expm1``) with no shuffle,
so the same function serves a table of requests and each micro-batch of a
stream. Boosted models add one broadcast lookup of cell predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.functions.columns import round_half_even
from velora.operators.features import add_features
from velora.operators.models import PREDICTION

SCORE_COLUMNS = ("request_id", "batch_id", "duration_min", "distance_km", "model_name", "model_version")


def score_requests(valid: DataFrame, model, model_name: str, model_version: str, keep=()) -> DataFrame:
    """Predicted minutes and straight-line distance for validated requests.

    ``valid`` has the typed request fields. Minutes are ``expm1`` of the log
    prediction rounded half to even to 2 decimals, distance to 3; the model
    version is carried as text. Columns in ``keep`` are passed through.
    """
    feats = add_features(valid)
    scored = model.transform(feats)
    return scored.select(
        "request_id", "batch_id", *keep,
        round_half_even(F.expm1(F.col(PREDICTION)), 2).alias("duration_min"),
        round_half_even("distance_km", 3).alias("distance_km"),
        F.lit(model_name).alias("model_name"), F.lit(str(model_version)).alias("model_version"))
