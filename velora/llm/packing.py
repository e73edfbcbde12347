"""Packs documents into training sequences of fixed length.

Token ids of consecutive documents form one stream. Sequences are windows over
this stream, and dynamic programming picks the cuts: each window costs its
padding, and each cut a penalty that is zero after a document, small after a
sentence and larger elsewhere. The best start of a window that ends at a given
place is the least entry of a monotone queue, so the work is linear.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.llm.batches import slices, texts
from velora.llm.encoding import encoder
from velora.llm.token_files import id_lists

SENTENCE_CUT, PLAIN_CUT = 2, 12
# Within a sentence a cut is possible after this many ids.
PLAIN_STEP = 16


def cut_places(ids: np.ndarray, end_id: int, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Possible cuts as counts of ids before them, and the penalty of each."""
    n = len(ids)
    penalty = np.full(n + 1, 1 << 30)
    penalty[::PLAIN_STEP] = PLAIN_CUT
    penalty[1:][sentence_ends[ids]] = SENTENCE_CUT
    penalty[1:][ids == end_id] = 0
    penalty[[0, n]] = 0
    places = np.flatnonzero(penalty < 1 << 30)
    return places, penalty[places]


def best_cuts(places: np.ndarray, penalty: np.ndarray, length: int) -> np.ndarray:
    """The cuts, first and last place included, with the least padding and penalties.

    Neighbouring places are at most ``length`` apart. A window of n ids has
    ``length - n`` padding.
    """
    places, penalty = places.tolist(), penalty.tolist()
    cost, back = [0] * len(places), [0] * len(places)
    queue = deque([(0, 0, 0)])  # rising cost, with place and number
    for j in range(1, len(places)):
        here = places[j]
        while queue[0][1] < here - length:
            queue.popleft()
        least, _, back[j] = queue[0]
        cost[j] = least + length - here + penalty[j]
        own = cost[j] + here
        while queue and queue[-1][0] >= own:
            queue.pop()
        queue.append((own, here, j))
    cuts, j = [len(places) - 1], len(places) - 1
    while j:
        j = back[j]
        cuts.append(j)
    return np.array([places[j] for j in reversed(cuts)])


def split_rest(start: int, end: int, length: int) -> list[int]:
    """Cuts of a last, short window into powers of two, which need no padding, if that costs less."""
    powers = [1 << k for k in range((end - start).bit_length() - 1, -1, -1) if (end - start) >> k & 1]
    if PLAIN_CUT * (len(powers) - 1) >= length - (end - start):
        return [end]
    return (start + np.cumsum(powers)).tolist()


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 1024,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each piece of a document in a packed sequence.

    Columns: doc_id, start (ids of the document before the piece), length, ids
    (little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset
    (place of the piece in its sequence). Documents keep their order; each one
    ends with ``end_id``. A null text counts as empty. Every stored partition is
    packed by itself in stretches of a few megabytes, so no rows move.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_path)
        size = max(known.tokenizer.get_vocab_size(), end_id + 1)
        sentence_ends = np.zeros(size, bool)
        for token, i in known.tokenizer.get_vocab().items():
            sentence_ends[i] = token.removesuffix("</w>")[-1:] in tuple(".!?\nĊ")
        sequence = TaskContext.get().partitionId() << 33
        for part in slices(batches, "text"):
            ids, counts = known.encode(texts(part, "text"), end_id)
            cuts = best_cuts(*cut_places(ids, end_id, sentence_ends), length)
            rest = int(cuts[-2]) if len(cuts) > 1 else 0
            cuts = np.concatenate([cuts[:-1], split_rest(rest, len(ids), length)]).astype(np.int64)
            ends = np.cumsum(counts)
            edges = np.union1d(cuts, ends)
            starts = edges[:-1]
            doc = np.searchsorted(ends, starts, "right")
            window = np.searchsorted(cuts, starts, "right") - 1
            for at in range(0, len(starts), 10_000):
                own, of = slice(at, at + 10_000), doc[at:at + 10_000]
                between = edges[at:at + 10_001]
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(of)), pa.array(starts[own] - (ends - counts)[of]), pa.array(np.diff(between)),
                    id_lists(ids[between[0]:between[-1]], between - between[0]), pa.array(counts[of]),
                    pa.array(sequence + window[own]), pa.array(starts[own] - cuts[window[own]]),
                ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts) - 1

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
