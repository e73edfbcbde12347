"""Token ids of many texts, with the ids of frequent text pieces kept at hand.

Texts are cut before single spaces, where byte-level and word-level BPE never
join characters, so encoding the distinct pieces once gives the ids of the
whole text at a fraction of the work.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from velora.llm.batches import strings

# Pieces remembered by one Python worker (about 200 bytes each): new ones, and as many from before.
CACHE_PIECES = 350_000
# No character, or white space at the end.
SPACE_END = r"(?:^|[\s\x0b\x1c-\x1f\x{85}\p{Z}])$"
PIECE_START = re.compile(r"(?<=\S)(?= )")
# A normalizer of these steps only puts ASCII text in lower case; white space is dropped later anyway.
FOLDING = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]


# Pieces that keep their tokens between two joints, and how many of them are encoded as one text.
JOINABLE = re.compile(r" ?[^\s\x01]+\Z")
JOINED_PIECES = 2000


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` file.

    As in the library, a special token's string in a text becomes that token.
    Such texts are encoded whole; in pieces of other texts no string is special.
    """

    # Put before every text that is not empty.
    lead = ""
    # After a letter, these are always tokens of their own.
    marks = frozenset(".,")
    folded, special = None, ""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers

        self.whole = Tokenizer.from_file(path)
        self.special = "|".join(re.escape(t.content) for t in self.whole.get_added_tokens_decoder().values())
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        if (json.loads(self.tokenizer.to_str())["normalizer"] or {}).get("normalizers") == FOLDING:
            self.folded = Tokenizer.from_file(path)
            self.folded.encode_special_tokens = True
            self.folded.normalizer = normalizers.Sequence([])
        # What stands between pieces that are encoded together: always one token of its own.
        self.joint = " \x01 " if self.folded else "\n"
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that are not known yet."""
        new = []
        for p in pieces:
            if p not in self.known:
                if p in self.older:
                    self.known[p] = self.older[p]
                else:
                    new.append(p)
        plain = [p for p in new if self.folded and p.isascii()]
        for tokenizer, own in ((self.folded, plain), (self.tokenizer, [p for p in new if not (self.folded and p.isascii())])):
            if own:
                self.encode_pieces(tokenizer, own)

    def encode_pieces(self, tokenizer, pieces: list[str]) -> None:
        """Encode pieces, many at once as one text, which takes a third of the time."""
        joinable, single = [], []
        for p in pieces:
            (joinable if JOINABLE.match(p) else single).append(p)
        parts = [joinable[i:i + JOINED_PIECES] for i in range(0, len(joinable), JOINED_PIECES)]
        (joint,) = tokenizer.encode(self.joint, add_special_tokens=False).ids
        for part, encoded in zip(parts, tokenizer.encode_batch_fast([self.joint.join(part) for part in parts], add_special_tokens=False)):
            ids = np.array(encoded.ids, np.uint32)
            joints, raw = np.flatnonzero(ids == joint), ids.tobytes()
            if len(joints) != len(part) - 1:
                raise ValueError("a joint of pieces is not a token of its own")
            self.known.update((p, raw[a:b]) for p, a, b in zip(part, [0, *(4 * joints + 4).tolist()], [*(4 * joints).tolist(), len(raw)]))
        for start in range(0, len(single), 10_000):
            part = single[start:start + 10_000]
            self.known.update((p, array("I", e.ids).tobytes()) for p, e in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)))

    def ids_of(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as unsigned 32-bit integers."""
        if len(self.known) > CACHE_PIECES:
            self.known, self.older = {}, self.known
        cores = list(pieces)
        marked = []
        if self.marks:
            ends_so = pc.match_substring_regex(pa.array(pieces, pa.string()), rf"\p{{L}}[{''.join(self.marks)}]$")
            marked = np.flatnonzero(ends_so.to_numpy(zero_copy_only=False)).tolist()
        for i in marked:
            cores[i] = cores[i][:-1]
        self.learn({*cores, *self.marks})
        ids = [*map(self.known.__getitem__, cores)]
        for i in marked:
            ids[i] += self.known[pieces[i][-1]]
        return ids

    def encode(self, text: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text.

        ``end_id`` is added after every text.
        """
        n, wholes = len(text), {}
        if self.special:
            for i in pc.indices_nonzero(pc.match_substring_regex(text, self.special)).to_pylist():
                wholes[i] = array("I", self.whole.encode(text[i].as_py(), add_special_tokens=False).ids).tobytes()
        if self.folded:
            text = pc.ascii_lower(text)  # as the normalizer does; the fewer distinct pieces, the better
        lists = pc.split_pattern(text, " ")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = pc.dictionary_encode(lists.flatten())
        codes = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        pieces = strings(flat.dictionary)
        first = np.cumsum(counts) - counts
        heads = [self.lead + pieces[c] for c in codes[first]]
        # A space after white space may belong to the token before it: cut those texts elsewhere.
        loose = pc.match_substring_regex(flat.dictionary, SPACE_END).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(n), counts)
        rest = np.union1d(owner[loose[codes]], [*wholes]).astype(int).tolist()
        codes[first] = len(pieces) + np.arange(n)
        keys = [" " + p for p in pieces] + heads
        if rest:
            parts = np.split(codes, first[1:])
            for i in rest:
                if i not in wholes:
                    whole = text[i].as_py()
                    own = PIECE_START.split(self.lead + whole if whole else "")
                    parts[i] = np.arange(len(keys), len(keys) + len(own))
                    keys += own
            for k, i in enumerate(wholes):
                parts[i] = np.array([len(keys) + k])
            codes = np.concatenate(parts)
            counts = np.fromiter(map(len, parts), np.int64, n)
        if end_id is not None:
            codes = np.insert(codes, np.cumsum(counts), len(keys) + len(wholes))
            counts = counts + 1
        ids = self.ids_of(keys) + [*wholes.values()]
        if end_id is not None:
            ids.append(array("I", [end_id]).tobytes())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        store = np.frombuffer(b"".join(ids), np.uint32)
        taken = sizes[codes]
        ends = np.cumsum(taken)
        out = store[np.repeat(starts[codes] - ends + taken, taken) + np.arange(ends[-1] if len(ends) else 0)]
        edges = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return out, np.diff(edges)


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each file and Python worker, kept from task to task."""
    return PieceEncoder(path)
