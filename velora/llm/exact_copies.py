"""Exact copies of texts, found by sorting.

Rows are put in order of their normalised bytes, where copies become
neighbours and are compared in full. The order looks at the first bytes and then
at a digest of the whole text, so that the sampled splitters that deal rows to
tasks stay short. Each stored partition first merges its own copies: one text
reaches the global sort at most once from each partition, however often it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from velora.llm.batches import append, texts
from velora.session import run_dir

HEAD_BYTES = 32
# Sort columns added to the rows; the names clash with no sensible column.
HEAD, DIGEST = "_text_head", "_text_digest"


def with_order(docs: DataFrame, text_column: str) -> DataFrame:
    """The rows with the first bytes and the SHA-256 digest of their text, both after lower-casing A-Z."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lowered = pc.ascii_lower(texts(batch, text_column)).cast(pa.binary())
            digests = pa.array([hashlib.sha256(x.as_buffer()).digest() for x in lowered], pa.binary())
            yield append(batch, **{HEAD: pc.binary_slice(lowered, 0, HEAD_BYTES), DIGEST: digests})

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(HEAD, BinaryType()), StructField(DIGEST, BinaryType())]))


def starts_group(batch: pa.RecordBatch, last: pa.RecordBatch | None, text_column: str) -> np.ndarray:
    """For rows in order: does a row's normalised text differ from that of the row before it?

    ``last`` holds the row before the batch.
    """
    if last is not None:
        batch = pa.concat_batches([last, batch])
    content, digests = texts(batch, text_column), batch.column(DIGEST)
    new = np.ones(batch.num_rows, bool)
    same = pc.equal(digests[1:], digests[:-1]).to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(same).tolist():
        new[i + 1] = content[i].as_buffer().to_pybytes().lower() != content[i + 1].as_buffer().to_pybytes().lower()
    return new if last is None else new[1:]


def best_first(id_column: str, keep: str) -> list[str | Column]:
    """The sort that puts copies together and the row to keep before its copies."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    column = F.col(id_column)
    return [HEAD, DIGEST, column.asc_nulls_last() if keep == "smallest" else column.desc_nulls_last()]


def name_leaders(text_column: str, keep_texts: bool):
    """A function over sorted batches that adds ``leader``: the row number of the first copy of a text.

    With ``keep_texts``, leaders keep their text and other rows lose it; without, no row keeps it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, leader = None, -1
        for batch in batches:
            if not batch.num_rows:
                continue
            new = starts_group(batch, last, text_column)
            last = batch.slice(batch.num_rows - 1)
            at = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            leaders = np.where(at >= 0, batch.column("row").to_numpy()[at], leader)
            leader = int(leaders[-1])
            kept = pc.if_else(pa.array(new & keep_texts), texts(batch, text_column), None)
            yield append(batch, **{text_column: kept, "leader": leaders})

    return run


def group_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """Columns doc_id, keep_id, group_size, kept and text_sha256 for every row.

    Texts are equal if they are identical after lower-casing A-Z; null counts as
    empty. ``keep`` says whether the row with the ``smallest`` or ``largest`` id
    of a group stays; a null id stays only where there is no other. Of repeated
    rows with that id, exactly one has ``kept`` true.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "exact-copies")
    order = best_first("doc_id", keep)
    numbered = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                           F.monotonically_increasing_id().alias("row"))
    schema = f"doc_id long, text string, row long, {HEAD} binary, {DIGEST} binary, leader long"
    with_order(numbered, "text").sortWithinPartitions(*order).mapInArrow(name_leaders("text", True), schema) \
        .write.option("compression", "zstd").parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    leaders = rows.where("row = leader").drop("leader")
    leaders.repartitionByRange(HEAD, DIGEST).sortWithinPartitions(*order).mapInArrow(name_leaders("text", False), schema) \
        .select(F.col("row").alias("leader"), F.col("leader").alias("keeper")).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    sizes = groups.join(rows.groupBy("leader").count(), "leader").groupBy("keeper").agg(F.sum("count").alias("group_size"))
    names = leaders.select(F.col("row").alias("keeper"), F.col("doc_id").alias("keep_id"))
    return rows.drop("text").join(groups.join(sizes, "keeper").join(names, "keeper"), "leader").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keeper")).alias("kept"),
        F.lower(F.hex(DIGEST)).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay when one row of each group of equal texts is kept.

    The groups are those of ``group_copies``, but rows travel with all their
    columns, so nothing is joined afterwards.
    """
    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(starts_group(batch, last, text_column)))
                last = batch.slice(batch.num_rows - 1)

    folder, order = run_dir(docs.sparkSession, "exact-copies"), best_first(id_column, keep)
    rows = with_order(docs, text_column)
    # Stored, as the search for splitters and the sort both read it.
    rows.sortWithinPartitions(*order).mapInArrow(firsts, rows.schema).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(rows.schema).parquet(folder).repartitionByRange(HEAD, DIGEST) \
        .sortWithinPartitions(*order).mapInArrow(firsts, rows.schema).drop(HEAD, DIGEST)
