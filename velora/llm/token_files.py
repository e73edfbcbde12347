"""Token ids of a corpus as compact binary files in document order.

Each file holds, after a 64-byte text header ``VTOK1 documents ids data-bytes``:

* the document ids (8-byte little-endian integers) and a byte each that is 1 where the id is null,
* the number of token ids of each document (8-byte integers),
* control bytes, each with the byte lengths (less one) of four ids, two bits each, lowest first,
* the data: for each id the 1 to 4 low bytes of its frequency rank.

Frequent ids have small ranks and so take one byte. The folder ``ranks`` beside
the files lists the id of every rank. Spark's text writer commits the files, so
a lost or repeated task leaves no partial file; it adds one line feed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.llm.batches import slices, texts
from velora.llm.encoding import encoder

HEADER_BYTES = 64
# Ids in one file, and so in one task's memory.
IDS_PER_FILE = 8_000_000
# Byte lengths of the four ids that each control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def pack_ids(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of the given ranks."""
    ranks = ranks.astype("<u4")
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = size - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack_ids(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ranks behind control and data bytes, by table lookup."""
    size = LENGTHS[control].ravel()[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < size[:, None]] = data
    return out.view("<u4").ravel()


def id_lists(ids: np.ndarray, edges: np.ndarray, kind: str = "<u4") -> pa.Array:
    """A binary value of little-endian integers for each stretch of ids between two edges."""
    places = (edges * np.dtype(kind).itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(places), pa.py_buffer(ids.astype(kind))])


def all_ids(batch: pa.RecordBatch, column: str = "ids", width: str = "id_bytes") -> np.ndarray:
    """The ids of all documents of a batch, one after another."""
    kind = f"<u{batch.column(width)[0].as_py()}"
    return np.frombuffer(b"".join(batch.column(column).to_numpy(zero_copy_only=False)), kind)


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Columns doc_id, ids, n_tokens and id_bytes of each document.

    ``ids`` are little-endian unsigned integers of ``id_bytes`` bytes: two if the
    vocabulary allows, else four. A null text counts as empty; ``end_id`` ends every document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            known = encoder(tokenizer_path)
            width = 2 if max(known.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
            ids, counts = known.encode(texts(part, "text"), end_id)
            lists = id_lists(ids, np.concatenate([[0], np.cumsum(counts)]), f"<u{width}")
            yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(counts), pa.array([width] * len(counts), pa.int32())],
                                             names=["doc_id", "ids", "n_tokens", "id_bytes"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")) \
        .mapInArrow(run, "doc_id long, ids binary, n_tokens long, id_bytes int")


def rank_by_frequency(encoded: DataFrame) -> np.ndarray:
    """All token ids that occur, the most frequent first (ties: smallest id first).

    The result has at most as many entries as the tokenizer's vocabulary.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                own = np.bincount(all_ids(batch), minlength=len(total))
                own[:len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    rows = encoded.select("ids", "id_bytes").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return rows.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.uint32)


def write_token_files(encoded: DataFrame, folder: str) -> None:
    """Write encoded documents as token files, in ascending document id order (null first).

    ``encoded`` is read several times, so it should be a stored table.
    """
    ids = rank_by_frequency(encoded)
    spark = encoded.sparkSession
    spark.createDataFrame(pa.table({"rank": np.arange(len(ids)), "id": ids.astype(np.int64)})) \
        .coalesce(1).write.parquet(f"{folder}/ranks")
    ranks = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    ranks[ids] = np.arange(len(ids))
    total = encoded.agg(F.sum("n_tokens")).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, missing, counts, control, data, left = [], [], [], [], [], np.zeros(0, np.uint32)
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_ids.append(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"))
            missing.append(batch.column(0).is_null().to_numpy(zero_copy_only=False).astype(np.uint8))
            counts.append(batch.column(2).to_numpy().astype("<i8"))
            own = np.concatenate([left, ranks[all_ids(batch)]])
            whole = len(own) // 4 * 4  # four ids share a control byte
            for out, more in zip((control, data), pack_ids(own[:whole])):
                out.append(more)
            left = own[whole:]
        if not counts:
            return
        for out, more in zip((control, data), pack_ids(left)):
            out.append(more)
        n = np.concatenate(counts)
        size = sum(map(len, data))
        header = f"VTOK1 {len(n)} {n.sum()} {size} ".encode().ljust(HEADER_BYTES)
        yield pa.RecordBatch.from_arrays([pa.array([b"".join([header, *(x.tobytes() for x in (*doc_ids, *missing, n)), *control, *data])], pa.binary())], names=["value"])

    encoded.select("doc_id", "ids", "n_tokens", "id_bytes").repartitionByRange(max(1, -(-total // IDS_PER_FILE)), "doc_id") \
        .sortWithinPartitions("doc_id", "ids").mapInArrow(pack, "value binary") \
        .select(F.col("value").cast("string")).write.text(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Columns doc_id, start, n_tokens and ids of every document in the token files of ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    table = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()["id"].to_numpy(np.uint32)
    files = spark.read.format("binaryFile").load(f"{folder}/files").select(
        F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("file"), "content")
    head = F.split(F.substring("content", 1, HEADER_BYTES).cast("string"), " ")
    # One number for each file of millions of ids.
    sizes = files.select("file", F.get(head, F.lit(2)).cast("long").alias("size")).toPandas().sort_values("file")
    before = dict(zip(sizes["file"], sizes["size"].cumsum() - sizes["size"]))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = content.as_buffer()
                n, n_ids, size = map(int, raw[:HEADER_BYTES].to_pybytes().split()[1:4])
                places = np.cumsum([HEADER_BYTES, 8 * n, n, 8 * n, -(-n_ids // 4)]).tolist()
                doc_ids = pa.array(np.frombuffer(raw, "<i8", n, places[0]), mask=np.frombuffer(raw, np.bool_, n, places[1]))
                counts = np.frombuffer(raw, "<i8", n, places[2])
                ids = table[unpack_ids(np.frombuffer(raw, np.uint8, -(-n_ids // 4), places[3]), np.frombuffer(raw, np.uint8, size, places[4]), n_ids)]
                edges = np.concatenate([[0], np.cumsum(counts)])
                for at in range(0, n, 1000):
                    own = edges[at:at + 1001]
                    yield pa.RecordBatch.from_arrays([
                        doc_ids.slice(at, 1000), pa.array(own[:-1] + before[number]), pa.array(np.diff(own)),
                        id_lists(ids[own[0]:own[-1]], own - own[0])], names=["doc_id", "start", "n_tokens", "ids"])

    return files.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
