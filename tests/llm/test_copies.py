import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from velora.llm.components import connected_components
from velora.llm.exact_copies import drop_copies, group_copies
from velora.llm.simhash import drop_near_copies, fingerprint, group_near_copies, link_fingerprints, meeting_keys, piece_hashes, simhashes, spanning_links


def lowered(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_match_a_dictionary_of_texts(odd_documents, keep):
    groups = defaultdict(list)
    for r in odd_documents.collect():
        groups[lowered(r.text)].append(r.doc_id)
    best = {"smallest": min, "largest": max}[keep]
    expected = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        expected += [(str(i), str(best(known) if known else None), len(ids), hashlib.sha256(text).hexdigest()) for i in ids]
    rows = group_copies(odd_documents, keep=keep).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in rows) == sorted(expected)
    kept = [r for r in rows if r.kept]
    assert all(r.doc_id == r.keep_id for r in kept)
    assert len(kept) == len(groups) == len({r.text_sha256 for r in kept})


def test_dropping_copies_keeps_whole_rows(odd_documents, no_documents):
    left = drop_copies(odd_documents)
    assert left.schema == odd_documents.schema
    rows = left.collect()
    assert len(rows) == len({lowered(r.text) for r in odd_documents.collect()}) == len({lowered(r.text) for r in rows})
    assert group_copies(no_documents).count() == drop_copies(no_documents).count() == 0


def test_texts_with_a_long_common_start_stay_apart(spark):
    start = "the same first line of every document " * 50
    docs = spark.createDataFrame([(i, start + str(i % 40)) for i in range(400)], "doc_id long, text string").repartition(7)
    rows = group_copies(docs).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in rows} == {(i, i % 40, 10) for i in range(400)}


def plain_fingerprint(text):
    own = lowered(text).split()
    if not own:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(own[i:i + 3]), 42) for i in range(max(1, len(own) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(odd_documents):
    for r in odd_documents.collect():
        assert fingerprint((r.text or "").encode(), 3) % (1 << 64) == plain_fingerprint(r.text)


def close_values(rng, n, centres, most):
    """Fingerprints up to ``most`` random bits away from a few centres."""
    found = set()
    for _ in range(n):
        x = rng.choice(centres)
        for b in rng.sample(range(64), rng.randint(0, most)):
            x ^= 1 << b
        found.add(x)
    return np.array(sorted(found), np.uint64).view(np.int64)


def brute_components(values, most):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ x) <= most):
            a, b = sorted((find(int(j)), find(i)))
            root[b] = a
    return [find(i) for i in range(len(values))]


def test_texts_are_hashed_together_as_one_by_one():
    # Made-up pieces of every length up to 70 bytes, among them bytes above 127.
    text = bytes((7 * i * i + 3 * i) % 256 for i in range(4000))
    starts, lengths = np.arange(0, 3500, 7), np.arange(500) % 70 + 1
    assert piece_hashes(text, starts, lengths).tolist() == [xxhash.xxh64_intdigest(text[s:s + n], 42) for s, n in zip(starts, lengths)]
    contents = ["One  two\tthree four", "", "\n \x0b", "Über den Dächern " * 300, "x", "a b", "y" * 90 + " z w"]
    together = simhashes([x.encode() for x in contents], 3)
    assert [x % (1 << 64) for x in together.tolist()] == [plain_fingerprint(x) for x in contents]
    assert len(simhashes([], 3)) == 0


def test_fingerprints_three_bits_apart_always_share_a_key():
    rng = random.Random(2)
    first = np.array([rng.getrandbits(64) for _ in range(3000)], np.uint64)
    other = first.copy()
    for i in range(len(other)):
        for b in rng.sample(range(64), i % 4):
            other[i] ^= np.uint64(1 << b)
    sets = []
    for values in (first, other):
        keys, owners = meeting_keys(values.view(np.int64))
        own = defaultdict(set)
        for k, o in zip(keys.tolist(), owners.tolist()):
            own[o].add(k)
        sets.append(own)
    assert all(sets[0][i] & sets[1][i] for i in range(len(first)))


def test_links_join_just_what_is_close(spark):
    rng = random.Random(4)
    values = close_values(rng, 1500, [rng.getrandbits(64) for _ in range(40)], 5)
    expected = brute_components(values, 3)
    links = link_fingerprints(spark.createDataFrame([(int(x),) for x in values], "fingerprint long").repartition(6))
    assert links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 3).count() == 0
    roots = {r.node: r.root for r in connected_components(links).collect()}
    groups = defaultdict(set)
    for x, e in zip(values.tolist(), expected):
        groups[e].add(roots.get(x, x))
    assert all(len(g) == 1 for g in groups.values())
    assert len(set().union(*groups.values())) == len(groups)
    assert len(spanning_links(values, 3)) == len(values) - len(groups)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1300)]
    random.Random(1).shuffle(path)
    links = spark.createDataFrame(path + star + path[:9], "a long, b long").repartition(9)
    rows = connected_components(links).collect()
    assert len(rows) == 301 + 300
    assert all(r.root == (100 if r.node < 1000 else 1000) for r in rows)
    assert connected_components(links.limit(0)).count() == 0


def test_near_copies_match_a_brute_force_search(odd_documents, no_documents):
    rows = group_near_copies(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    values = np.array(sorted({r.fingerprint for r in rows}), np.int64)
    root = dict(zip(values.tolist(), brute_components(values, 3)))
    least = {}
    for r in rows:
        if r.doc_id is not None:
            least[root[r.fingerprint]] = min(r.doc_id, least.get(root[r.fingerprint], r.doc_id))
    assert all(r.component_id == least.get(root[r.fingerprint]) for r in rows)
    left = drop_near_copies(odd_documents)
    assert left.schema == odd_documents.schema
    assert left.count() == len(set(root.values()))
    assert group_near_copies(no_documents).count() == drop_near_copies(no_documents).count() == 0
