"""Near copies of texts, found by SimHash fingerprints a few bits apart.

A fingerprint has a bit for each bit position that is set in more than half of
the hashes of the text's word shingles. Two fingerprints within three bits agree
on at least one of four 16-bit blocks. Of the other 48 bits, two words of 23 bits
hold at most three errors together, so one of them holds at most one. The binary
Golay code decodes every 23-bit word to the one codeword within three bits; words
one bit apart share a codeword among those of a word and of its 23 neighbours.
Block and codeword together are the keys under which fingerprints meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.llm.batches import slices, texts
from velora.llm.components import connected_components
from velora.session import run_dir

HASH_SEED = 42
# The constants of XXH64.
PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the [23, 12, 7] Golay code.
GOLAY_POLYNOMIAL = 0b101011100011
MAX_BITS = 3


def rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def short_hashes(ahead: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """XXH64 of pieces of one length below 32 bytes; ``ahead`` has the eight bytes that begin at each place of the text."""
    h = np.full(len(starts), np.uint64((HASH_SEED + int(PRIMES[4]) + length) % (1 << 64)))
    done = length // 8 * 8
    for k in range(0, done, 8):
        h ^= rotated(ahead[starts + k] * PRIMES[1], 31) * PRIMES[0]
        h = rotated(h, 27) * PRIMES[0] + PRIMES[3]
    if length & 4:
        h ^= (ahead[starts + done] & np.uint64(0xFFFFFFFF)) * PRIMES[0]
        h = rotated(h, 23) * PRIMES[1] + PRIMES[2]
        done += 4
    for k in range(done, length):
        h ^= (ahead[starts + k] & np.uint64(0xFF)) * PRIMES[4]
        h = rotated(h, 11) * PRIMES[0]
    h = (h ^ h >> np.uint64(33)) * PRIMES[1]
    h = (h ^ h >> np.uint64(29)) * PRIMES[2]
    return h ^ h >> np.uint64(32)


def piece_hashes(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """XXH64 of pieces of a text. Short pieces, nearly all shingles, are hashed together by length, long ones one by one."""
    hashes, capped = np.empty(len(starts), "<u8"), np.minimum(lengths, 32).astype(np.uint8)
    order = np.argsort(capped, kind="stable")
    cuts = np.cumsum(np.bincount(capped, minlength=33))
    ahead = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
    for length in range(1, 32):
        own = order[cuts[length - 1]:cuts[length]]
        if len(own):
            hashes[own] = short_hashes(ahead, starts[own], length)
    own = order[cuts[31]:]
    hashes[own] = [xxhash.xxh64_intdigest(text[s:s + n], HASH_SEED) for s, n in zip(starts[own].tolist(), lengths[own].tolist())]
    return hashes


def simhashes(contents: list[bytes], shingle_words: int) -> np.ndarray:
    """SimHash of each text in UTF-8: A-Z lower-cased, shingles of words, XXH64 of each."""
    split = [x.lower().split() for x in contents]
    n_words = np.fromiter(map(len, split), np.int64, len(split))
    text = b"".join(b" ".join(words) + b" " for words in split if words)
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
    width = np.minimum(shingle_words, n_words)
    n = np.where(n_words > 0, n_words - width + 1, 0)
    edges = np.concatenate([[0], np.cumsum(n)])
    # The number of each shingle's first word among the words of all texts.
    first = np.arange(edges[-1]) + np.repeat(np.cumsum(n_words) - n_words - edges[:-1], n)
    starts = np.concatenate([[0], ends + 1])[first]
    hashes = piece_hashes(text, starts, ends[first + np.repeat(width, n) - 1] - starts).view(np.uint8).reshape(-1, 8)
    counts = np.zeros((len(split), 64), np.int64)
    for i, (begin, end) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        for at in range(begin, end, 255):  # so many ones fit into a byte
            counts[i] += np.unpackbits(hashes[at:min(at + 255, end)], axis=1, bitorder="little").sum(axis=0, dtype=np.uint8)
    return np.packbits(counts * 2 > n[:, None], axis=1, bitorder="little").view("<i8").ravel()


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text."""
    return int(simhashes([text], shingle_words)[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """Columns doc_id and fingerprint (a long) of every row; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = simhashes([x.as_buffer().to_pybytes() for x in texts(batch, "text")], shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")) \
        .mapInArrow(run, "doc_id long, fingerprint long")


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the code's polynomial."""
    rest = words.copy()
    for k in range(22, 10, -1):
        rest ^= np.where(rest >> k & 1, GOLAY_POLYNOMIAL << (k - 11), 0)
    return rest


@lru_cache(maxsize=1)
def decoder() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error bits of a word, and the bits by which the codewords near it differ from it."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    nearest = np.zeros(2048, np.int64)
    nearest[syndrome(errors)] = errors
    one_off = np.array([0, *(1 << b for b in range(23))])
    near = one_off ^ nearest[syndrome(errors[:, None] ^ one_off)]
    by = np.zeros((2048, 24), np.int64)
    by[syndrome(errors)] = near
    return nearest, by


def meeting_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the given fingerprints, and the number of the fingerprint each belongs to."""
    _, near = decoder()
    keys, owners = [], []
    whole = prints.view(np.uint64)
    for block in range(4):
        exact = (whole >> np.uint64(16 * block) & np.uint64(0xFFFF)).astype(np.int64)
        low = whole & np.uint64((1 << 16 * block) - 1)
        high = (whole >> np.uint64(16 * block) >> np.uint64(16)) << np.uint64(16 * block)
        rest = (low | high).astype(np.int64)
        for half in range(2):
            word = rest >> 23 * half & (1 << 23) - 1
            found = np.sort((word[:, None] ^ near[syndrome(word)]) >> 11, axis=1)  # 12 bits name a codeword
            new = np.ones(found.shape, bool)
            new[:, 1:] = found[:, 1:] != found[:, :-1]
            row, _ = np.nonzero(new)
            keys.append((np.int64(2 * block + half) << 28) | exact[row] << 12 | found[new])
            owners.append(row)
    return np.concatenate(keys), np.concatenate(owners)


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all given fingerprints that are connected by steps of at most ``max_bits`` bits.

    A sweep: each fingerprint reached takes its neighbours out of those still
    unreached, so a dense group costs little more than its size.
    """
    links, left = [], prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            near = np.bitwise_count(left ^ here) <= max_bits
            if near.any():
                found = left[near]
                links += [(int(here), int(x)) for x in found]
                reached += found.tolist()
                left = left[~near]
    return links


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns a and b: links that connect distinct fingerprints within ``max_bits`` bits.

    Fingerprints that are connected by steps of ``max_bits`` (3 at most) are
    connected by these links too, though not every close pair has its own link.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError("fingerprints can differ by 0 to 3 bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for at in range(0, len(own), 5000):
                keys, owners = meeting_keys(own[at:at + 5000])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[at:at + 5000][owners])], names=["key", "fingerprint"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_keys, rest = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in (*batches, None):
            if batch is None:  # the last key is complete only at the end
                keys, prints, whole = rest_keys, rest, len(rest)
            else:
                keys = np.concatenate([rest_keys, batch.column(0).to_numpy()])
                prints = np.concatenate([rest, batch.column(1).to_numpy()])
                whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            edges = np.concatenate([[0], np.flatnonzero(np.diff(keys[:whole])) + 1, [whole]])
            sizes = np.diff(edges)
            pairs = edges[:-1][sizes == 2]
            pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits] if len(pairs) else pairs
            links = [np.stack([prints[pairs], prints[pairs + 1]], 1)] if len(pairs) else []
            for k in np.flatnonzero(sizes > 2):
                if found := spanning_links(prints[edges[k]:edges[k + 1]], max_bits):
                    links.append(np.array(found, np.int64))
            if links:
                a, b = np.concatenate(links).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
            rest_keys, rest = keys[whole:], prints[whole:]

    return prints.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long") \
        .repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a long, b long")


def group_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns doc_id, fingerprint (a long) and component_id for every row.

    Rows link if their fingerprints differ in at most ``max_bits`` bits; the
    component is named by the smallest doc_id that links lead to (null only if
    all are null). Texts without words have the fingerprint zero and link like any other.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-copies")
    fingerprints(docs, id_column, text_column, shingle_words).write.parquet(f"{folder}/prints")
    rows = spark.read.parquet(f"{folder}/prints")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    roots = connected_components(link_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(roots, "fingerprint")
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    linked = named.join(least, "root").select("fingerprint", "component_id")
    components = distinct.join(linked, "fingerprint", "left") \
        .select("fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return rows.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, text_column: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with one row, the first stored, of each group of near copies."""
    folder, row = run_dir(docs.sparkSession, "near-copies-rows"), "_stored_row"
    docs.withColumn(row, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    groups = group_near_copies(rows, row, text_column, shingle_words, max_bits)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(row))
    return rows.join(others, row, "left_anti").select(*docs.columns)
