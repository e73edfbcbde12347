"""Connected components of large graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.session import shared_dir


def least_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of some links with the least node that they lead to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(ends, 2)
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[left], least[right])
        before = least.copy()
        np.minimum.at(least, least[left], low)
        np.minimum.at(least, least[right], low)
        while not np.array_equal(least, least[least]):
            least = least[least]
        if np.array_equal(before, least):
            return nodes, nodes[least]


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace one task's links by a link from each node to the least one it is connected to."""
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        a, b = np.concatenate([a, batch.column(0).to_numpy()]), np.concatenate([b, batch.column(1).to_numpy()])
        if len(a) > 1 << 20:
            a, b = least_reachable(a, b)
            a, b = a[a != b], b[a != b]
    if len(a):
        a, b = least_reachable(a, b)
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root: the least node of its component, for every node of the links (a, b).

    Each task first contracts its own links. Then every node points its larger
    neighbours, and next its smaller ones, to the least node among them, until
    nothing changes; the rounds grow with the logarithm of the longest path.
    """
    shared_dir(links.sparkSession)
    links = links.mapInArrow(contract, "a long, b long").distinct().checkpoint()
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        # Every link now runs from a node to a smaller one.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        links = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")) \
            .where("a <> b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
