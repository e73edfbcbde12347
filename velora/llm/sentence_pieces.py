"""SentencePiece encoding and decoding of texts of any length.

A byte-pair model allows one way to cut a text: a sequence of pieces in which
every two neighbours stay apart when they are merged by themselves. A Viterbi
pass therefore keeps, for each place, the one piece that can end there. It
remembers places no further back than the longest piece, and hands out ids as
soon as the paths from all of them meet in one boundary.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.llm.batches import slices, texts
from velora.llm.encoding import CACHE_PIECES, PieceEncoder
from velora.llm.token_files import id_lists

SPACE = "▁"


class SentencePieces(PieceEncoder):
    """Encodes and decodes with the pieces of a byte-pair ``.model`` file with byte fallback."""

    lead = " "

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in numbers]
        self.scores = {self.pieces[i]: model.get_score(i) for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.ids = {p: i for i, p in enumerate(self.pieces) if p in self.scores}
        self.byte_ids = {int(self.pieces[i][3:-1], 16): i for i in numbers if model.is_byte(i)}
        self.contents = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        self.marks = frozenset(mark for mark in ".," if mark in self.ids and not any(a.isalpha() and b == mark for p in self.scores for a, b in zip(p, p[1:])))
        self.folded = None
        self.longest = max(map(len, self.scores))
        # Length of the longest piece with the same three last characters; others have two at most.
        self.reach = {p[-3:]: len(p) for p in sorted(self.scores, key=len) if len(p) > 2}
        self.known, self.older, self.neighbours = {}, {}, {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text: the best-scored pair of neighbours is merged until none is left."""
        own = list(text)
        while True:
            best = max(((self.scores[a + b], -k) for k, (a, b) in enumerate(zip(own, own[1:])) if a + b in self.scores), default=None)
            if best is None:
                return own
            k = -best[1]
            own[k:k + 2] = [own[k] + own[k + 1]]

    def follows(self, before: str, piece: str) -> bool:
        """Do the two pieces stay as they are when they stand side by side?"""
        key = (before, piece)
        if key not in self.neighbours:
            if len(self.neighbours) > CACHE_PIECES:
                self.neighbours.clear()
            self.neighbours[key] = self.merged(before + piece) == [x for x in key if x]
        return self.neighbours[key]

    def cut(self, text: str) -> Iterator[str]:
        """The pieces of a text, in which spaces are written as in the model's pieces."""
        scores, reach, neighbours = self.scores, self.reach, self.neighbours
        last = {0: ""}  # the piece that ends at each place
        done, length = 0, len(text)
        for end in range(1, length + 1):
            for start in range(max(done, end - reach.get(text[end - 3:end], 2)), end):
                piece = text[start:end]
                if piece in scores or end - start == 1:
                    stay = neighbours.get((last[start], piece))
                    if stay or stay is None and self.follows(last[start], piece):
                        last[end] = piece
                        break
            if end == length or end % self.longest == 0:
                paths = {end} if end == length else set(range(max(done, end - self.longest + 1), end + 1))
                while len(paths) > 1:
                    latest = max(paths)
                    paths.remove(latest)
                    paths.add(latest - len(last[latest]))
                meeting = place = paths.pop()
                found = []
                while place > done:
                    found.append(last[place])
                    place -= len(last[place])
                yield from reversed(found)
                if end < length:
                    for place in range(done, meeting):
                        del last[place]
                    done = meeting

    def learn(self, pieces: set[str]) -> None:
        """Encode stretches of text that are not known yet."""
        for text in pieces:
            if text in self.known:
                continue
            if text not in self.older:
                own = array("I")
                for piece in self.cut(text.replace(" ", SPACE)):
                    own.extend([self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()])
                self.older[text] = own.tobytes()
            self.known[text] = self.older[text]

    def encode(self, text: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text."""
        return super().encode(pc.replace_substring(text, SPACE, " "), end_id)

    def decode(self, ids: np.ndarray) -> str:
        """The text behind ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join([self.contents[i] for i in ids.tolist()]).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def sentence_pieces(path: str) -> SentencePieces:
    """One model for each Python worker, kept from task to task."""
    return SentencePieces(path)


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns doc_id, ids (little-endian unsigned 32-bit integers) and n_pieces of every row; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            ids, counts = sentence_pieces(model_path).encode(texts(part, "text"))
            yield pa.RecordBatch.from_arrays([part.column(0), id_lists(ids, np.concatenate([[0], np.cumsum(counts)])), pa.array(counts)], names=["doc_id", "ids", "n_pieces"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")) \
        .mapInArrow(run, "doc_id long, ids binary, n_pieces long")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """The rows of ``encode_pieces`` with the text that their ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sentence_pieces(model_path).decode(np.frombuffer(x.as_buffer(), "<u4")) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=["doc_id", "ids", "n_pieces", "text"])

    return encoded.select("doc_id", "ids", "n_pieces").mapInArrow(run, "doc_id long, ids binary, n_pieces long, text string")
