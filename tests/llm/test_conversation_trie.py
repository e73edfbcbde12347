import hashlib
import random
from collections import defaultdict

import pytest

from velora.llm.conversation_trie import build_trie

COLUMNS = "conv_id long, turn long, role string, text string, Depth string"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The same nodes from a plain dictionary of all beginnings."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        return [node] + [x for child in children[node] for x in below(child)]

    rows = set()
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below(node) if x)
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                  sum(not children[x] for x in below(node)), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found_nodes(frame) -> set[tuple]:
    rows = frame.collect()
    assert len({(r.conv_id, r.depth) for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("block_turns", [1, 7, 2_000_000])
def test_nodes_equal_a_plain_count(spark, block_turns):
    # Made-up chats: many begin alike, a third are the same, one is long.
    rng = random.Random(block_turns)
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hello there", "ok", "", "one two  three"]))
    conversations = {i: [say() for _ in range(rng.randint(0, 5))] for i in range(120)}
    conversations |= {i: [("user", "good morning"), ("assistant", "hi")] for i in range(200, 260)}
    conversations[-5] = [("user", "good morning"), *(say() for _ in range(90))]
    turns = [(i, k, role, text, None) for i, own in conversations.items() for k, (role, text) in enumerate(own)]
    rng.shuffle(turns)
    ids = spark.createDataFrame([(i, "other") for i in conversations], "conv_id long, text string")
    found = build_trie(spark.createDataFrame(turns, COLUMNS), ids, block_turns)
    assert found_nodes(found) == expected_nodes(conversations)


def test_null_turns_come_first_and_null_words_are_empty(spark):
    # Made-up chats with nulls in every column.
    turns = [(1, 2, "user", "last", None), (1, None, "user", "first", None), (2, 5, "user", "first", None), (2, 6, None, None, None),
             (3, 0, "user", "first", None), (3, 1, "", "", None), (None, 0, "user", "nobody's", None)]
    found = build_trie(spark.createDataFrame(turns, COLUMNS))
    first = ("user", "first")
    assert found_nodes(found) == expected_nodes({1: [first, ("user", "last")], 2: [first, ("", "")], 3: [first, ("", "")]})


def test_no_conversations_give_no_nodes(spark):
    assert build_trie(spark.createDataFrame([], COLUMNS)).count() == 0
