"""Scores the quality of documents from statistics of their words and lines.

Random Fourier features of the standardised statistics approximate a Gaussian
kernel. Ridge regression on them needs only sums over the labelled sample, which
tasks add up, and isotonic regression turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from velora.llm.batches import append, other_fields, slices, strings, texts, words
from velora.llm.labelled import labelled_sample
from velora.session import run_dir

SYMBOLS = frozenset("#*$%&|<>{}[]=_~^\\/@+")
STATISTICS = ("log_words", "word_length", "symbols", "no_letters", "repeats", "echoes", "distinct", "stops", "commas", "digits", "capitals", "lines", "repeated_lines")


def word_figures(word: str) -> tuple[int, ...]:
    """Characters, symbols, and whether there are no letters; closing mark, comma; digits; capital."""
    if word.isalpha():
        return len(word), 0, 0, 0, 0, 0, word[0].isupper()
    return (len(word), sum(c in SYMBOLS for c in word), not any(map(str.isalpha, word)), word[-1] in ".!?", word[-1] == ",",
            sum(map(str.isdigit, word)), word[0].isupper())


def statistics(text: pa.Array) -> np.ndarray:
    """A row of figures for each text, in the order of ``STATISTICS``; zeros for a text without words."""
    codes, vocabulary, counts = words(text)
    docs = np.repeat(np.arange(len(counts)), counts)
    n = np.maximum(counts, 1)
    of_words = np.array([word_figures(w) for w in vocabulary], float).reshape(-1, 7)
    length, symbols, bare, stops, commas, digits, capitals = (np.bincount(docs, column[codes], len(counts)) for column in of_words.T)

    def same(step: int) -> np.ndarray:
        equal = (codes[step:] == codes[:-step]) & (docs[step:] == docs[:-step])
        return np.bincount(docs[step:][equal], minlength=len(counts)) / n

    distinct = np.bincount(np.unique(docs * max(len(vocabulary), 1) + codes) // max(len(vocabulary), 1), minlength=len(counts))
    lines = [[line for line in x.split("\n") if line] for x in strings(text)]
    line_counts = np.array([len(x) for x in lines], float)
    new_lines = np.array([len(set(x)) for x in lines], float)
    characters = np.maximum(length, 1)
    return np.stack([np.log1p(counts), length / n, symbols / characters, bare / n, same(1), same(2), distinct / n ** 0.9, stops / n, commas / n,
                     digits / characters, capitals / n, np.log1p(n / np.maximum(line_counts, 1)), 1 - new_lines / np.maximum(line_counts, 1)], axis=1)


@dataclass
class QualityModel:
    """Scales of the statistics, directions and shifts of the features, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    chances: np.ndarray

    def features(self, figures: np.ndarray) -> np.ndarray:
        """Random Fourier features with a constant column."""
        waves = np.cos(np.clip((figures - self.mean) / self.scale, -6, 6) @ self.directions + self.shifts)
        return np.column_stack([waves * np.sqrt(2 / len(self.shifts)), np.ones(len(figures))])

    def score(self, figures: np.ndarray) -> np.ndarray:
        """Calibrated chance of label 1."""
        return np.interp(self.features(figures) @ self.weights, self.bounds, self.chances)


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows_per_class: int = 8000,
                features: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit on at most ``rows_per_class`` labelled documents of each class.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality; ``usable`` is a
    condition on the rows of ``labels``. ``width`` is the kernel's width in
    standard deviations. Nine tenths of the sample fit the ridge, the rest the calibration.
    """
    folder = run_dir(docs.sparkSession, "quality-sample")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(list(statistics(texts(part, "text"))), pa.list_(pa.float64())), part.column(1)], names=["figures", "label"])

    labelled_sample(docs, labels, "quality", rows_per_class, usable).mapInArrow(measure, "figures array<double>, label int") \
        .withColumn("part", F.pmod(F.xxhash64("figures"), F.lit(10))).write.parquet(folder)
    sample = docs.sparkSession.read.parquet(folder).coalesce(8)
    scales = sample.select(*(f(F.col("figures")[k]) for k in range(len(STATISTICS)) for f in (F.mean, F.stddev_pop))).first()
    values = np.array([x or 0 for x in scales], float).reshape(-1, 2)
    random = np.random.default_rng(seed)
    model = QualityModel(values[:, 0], np.where(values[:, 1] > 1e-9, values[:, 1], 1), random.normal(size=(len(STATISTICS), features)) / width,
                         random.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            if batch.num_rows:
                x = model.features(np.stack(batch.column(0).to_numpy(zero_copy_only=False)))
                total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    sums = sum(np.frombuffer(row.total).reshape(features + 1, -1) for row in sample.where("part > 0").select("figures", "label").mapInArrow(add_up, "total binary").collect())
    if np.ndim(sums) == 0 or not sums[-1, -2]:
        return model
    penalty = ridge * sums[-1, -2] * np.diag([*np.ones(features), 0])
    model.weights = np.linalg.lstsq(sums[:, :-1] + penalty, sums[:, -1], rcond=None)[0]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(model.features(np.stack(batch.column(0).to_numpy(zero_copy_only=False))) @ model.weights), batch.column(1).cast(pa.float64())], names=["features", "label"])

    scored = sample.where("part = 0").select("figures", "label").mapInArrow(predict, "features double, label double")
    if scored.isEmpty():
        model.chances = model.bounds
        return model
    steps = IsotonicRegression().fit(scored)
    model.bounds, model.chances = steps.boundaries.toArray(), steps.predictions.toArray()
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """The rows with a column quality, from 0 to 1; an existing column of this name is replaced.

    Texts that are null, empty or without words get the score of zero statistics.
    """
    kept = other_fields(docs, "quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            yield append(part, quality=model.score(statistics(texts(part, text_column))))

    return docs.select(*(f.name for f in kept)).mapInArrow(run, StructType([*kept, StructField("quality", DoubleType())]))
