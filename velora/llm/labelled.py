"""Samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int, usable: Column | None = None) -> DataFrame:
    """Columns text and label (0 or 1) for at most ``rows_per_class`` labelled ids of each class.

    Ids are taken in the order of a hash, so the sample is the same on every run.
    ``usable`` is a condition on the labels' rows. Null labels are left out, and
    an id labelled both ways counts as 1.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    of = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for value in (0, 1)]
    # Two longs for each row of the bounded sample.
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(of[0].union(of[1])), "doc_id").select("text", "label")
