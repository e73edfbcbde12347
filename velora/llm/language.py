"""Names the language of texts by the nearest of several centroids per language.

A text is a vector of its letter pairs, triples and fours (word edges included),
weighted by logarithmic count and rarity and scaled to length one. The vectors of
each language's sample are clustered, so that short texts, lists or dialects get
centroids of their own. A text farther from its centroid than nearly all texts
that formed it is marked as out of reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from velora.llm.batches import append, other_fields, slices, texts
from velora.session import run_dir

GRAM_LETTERS = (2, 3, 4)
BUCKETS = 1 << 14
SLICE_BYTES = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point: is it a letter?"""
    return np.fromiter((chr(x).isalpha() for x in range(0x110000)), bool, 0x110000)


def grams(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, gram bucket and count for each gram bucket of each text, by text."""
    lowered = pc.utf8_lower(text)
    points = np.frombuffer("".join(f" {x} " for x in lowered.to_pylist()).encode("utf-32-le", "surrogatepass"), "<u4")
    owners = np.repeat(np.arange(len(text)), pc.utf8_length(lowered).to_numpy(zero_copy_only=False) + 2)
    points = np.where(letters()[points], points, 0)
    kept = points > 0
    kept[1:] |= points[:-1] > 0  # one mark behind each word, none for further characters between words
    kept[:-1] |= points[1:] > 0  # and one before it
    points, owners = points[kept].astype(np.uint64), owners[kept]
    keys = [np.zeros(0, np.int64)]
    for n in GRAM_LETTERS:
        size = max(len(points) - n + 1, 0)
        mixed = np.full(size, n, np.uint64)
        for k in range(n):
            mixed = (mixed ^ points[k:k + size]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        inside = owners[:size] == owners[n - 1:]
        keys.append(owners[:size][inside] * BUCKETS + (mixed[inside] % np.uint64(BUCKETS)).astype(np.int64))
    keys = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] // BUCKETS, keys[first] % BUCKETS, np.diff(first, append=len(keys))


@dataclass
class LanguageModel:
    """Rarity of each gram bucket; unit centroids with their languages and the least cosine of a text within reach."""

    rarity: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    reach: np.ndarray

    def nearest(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each text (-1 without letters) and the cosine between them."""
        owners, buckets, counts = grams(text)
        weights = (1 + np.log(counts)) * self.rarity[buckets]
        length = np.sqrt(np.bincount(owners, weights ** 2, len(text)))
        best, cosine = np.full(len(text), -1), np.zeros(len(text))
        for k, centroid in enumerate(self.centroids):
            near = np.bincount(owners, weights * centroid[buckets], len(text)) / np.maximum(length, 1e-12)
            better = (length > 0) & ((near > cosine) | (best < 0))
            best[better], cosine[better] = k, near[better]
        return best, np.clip(cosine, 0, 1)


def labelled_texts(docs: DataFrame, usable: Column | None, texts_per_language: int) -> DataFrame:
    """Columns text and lang: at most ``texts_per_language`` distinct usable texts of each language, the same on every run."""
    known = docs.where(F.col("lang").isNotNull())
    if usable is not None:
        known = known.where(usable)
    share = F.least(F.lit(1.0), 1.2 * texts_per_language / F.col("count"))
    # One row for each language, of which the model itself keeps far more; so texts are drawn before any of them is shuffled.
    drawn = known.withColumn("draw", F.xxhash64("text")).join(F.broadcast(known.groupBy("lang").count()), "lang") \
        .where((F.pmod("draw", F.lit(1 << 30)) < share * (1 << 30)) & F.col("text").rlike(r"\p{L}")) \
        .select("lang", "draw", "text").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return drawn.withColumn("rank", rank).where(F.col("rank") <= texts_per_language).select("text", "lang")


def fit_language(docs: DataFrame, usable: Column | None = None, texts_per_language: int = 1000, clusters: int = 4) -> LanguageModel:
    """Learn ``clusters`` centroids for each value of lang from at most ``texts_per_language`` texts.

    ``docs`` has text and lang; ``usable`` is a condition on its rows. Rows with a
    null lang or a text without letters are left out.
    """
    folder = run_dir(docs.sparkSession, "language-sample")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            owners, buckets, counts = grams(texts(part, "text"))
            offsets = pa.array(np.searchsorted(owners, np.arange(part.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, t)) for x, t in ((buckets, pa.int32()), (1 + np.log(counts), pa.float64()))]
            yield pa.RecordBatch.from_arrays([part.column(1), *lists], names=["lang", "buckets", "weights"])

    labelled_texts(docs, usable, texts_per_language) \
        .mapInArrow(measure, "lang string, buckets array<int>, weights array<double>").write.parquet(folder)
    sample = docs.sparkSession.read.parquet(folder)
    size, seen = sample.count(), np.zeros(BUCKETS)
    for row in sample.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        seen[row.bucket] = row["count"]
    rarity = np.log((1 + size) / (1 + seen)) + 0.1

    def cluster(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("buckets", key=lambda x: x.map(len), kind="stable")
        rows = np.zeros((len(own), BUCKETS), np.float32)
        for row, buckets, weights in zip(rows, own["buckets"], own["weights"]):
            row[buckets] = weights * rarity[buckets]
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        # Start with texts of different lengths, then move the centroids to the middle of their texts.
        centroids = rows[np.linspace(0, len(rows) - 1, min(clusters, len(rows))).astype(int)]
        for _ in range(10):
            nearest = (rows @ centroids.T).argmax(axis=1)
            centroids = np.stack([rows[nearest == k].sum(axis=0) for k in np.unique(nearest)])
            centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        cosines = rows @ centroids.T
        nearest = cosines.argmax(axis=1)
        used = np.unique(nearest)
        return pd.DataFrame({"lang": own["lang"].iloc[0], "centroid": [centroids[k].tobytes() for k in used],
                             "reach": [float(np.quantile(cosines[nearest == k, k], 0.01)) for k in used]})

    found = sample.groupBy("lang").applyInPandas(cluster, "lang string, centroid binary, reach double").orderBy("lang", "centroid").collect()
    return LanguageModel(rarity, np.array([np.frombuffer(row.centroid, np.float32) for row in found]).reshape(-1, BUCKETS),
                         np.array([row.lang for row in found], object), np.array([row.reach for row in found]))


def name_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The rows with lang_pred, similarity and within_reach.

    ``lang_pred`` is the language of the nearest centroid, ``similarity`` the
    cosine to it. ``within_reach`` is false where 99 % of the centroid's own texts
    are nearer, as for an unknown language. Texts that are null or have no letter
    get ``und``, 0 and false, and so does every text if no language was learned.
    Existing columns of these names are replaced.
    """
    rest = other_fields(docs, "lang_pred", "similarity", "within_reach")
    added = _parse_datatype_string("lang_pred string, similarity double, within_reach boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column, SLICE_BYTES):
            best, cosine = model.nearest(texts(part, text_column))
            names = np.append(model.languages, UNKNOWN)[best]  # -1 takes the last
            yield append(part, lang_pred=pa.array(names, pa.string()), similarity=cosine,
                         within_reach=(best >= 0) & (cosine >= np.append(model.reach, 0)[best]))

    return docs.select(*(f.name for f in rest)).mapInArrow(run, StructType([*rest, *added]))
