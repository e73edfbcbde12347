"""Helpers for functions that work on Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

# Text handled at once inside a task; a longer document is handled alone.
SLICE_BYTES = 4 << 20


def texts(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The text column with null read as the empty text."""
    return pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into consecutive parts of about ``limit`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(texts(batch, column)).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // limit
        edges = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *edges], [*edges, batch.num_rows]):
            yield batch.slice(start, end - start)
    # Python workers live on; what they keep unused is missing elsewhere.
    pa.default_memory_pool().release_unused()


def strings(values: pa.Array) -> list[str]:
    """The values as Python strings; several times as fast as ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def words(text: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Words between white space: a code for each word, the distinct words, and words per text."""
    lists = pc.ascii_split_whitespace(text)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.dictionary_encode(lists.flatten())
    codes = flat.indices.to_numpy(zero_copy_only=False)
    vocabulary = strings(flat.dictionary)
    if "" in vocabulary:  # white space at an end of a text gives an empty word
        empty = vocabulary.index("")
        filled = codes != empty
        counts = np.bincount(np.repeat(np.arange(len(counts)), counts)[filled], minlength=len(counts))
        codes = codes[filled]
        codes = codes - (codes > empty)
        del vocabulary[empty]
    return codes, vocabulary, counts


def append(batch: pa.RecordBatch, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """The batch with further columns; a column of the same name is replaced."""
    arrays = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
    arrays |= {name: x if isinstance(x, pa.Array) else pa.array(x) for name, x in columns.items()}
    return pa.RecordBatch.from_arrays(list(arrays.values()), names=list(arrays))


def other_fields(docs: DataFrame, *added: str) -> list[StructField]:
    """The fields of ``docs`` apart from those named like an added column; like Spark, names are compared without case."""
    names = {name.lower() for name in added}
    return [field for field in docs.schema if field.name.lower() not in names]
