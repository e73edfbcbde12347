"""The tree of shared beginnings of conversations.

Conversations are put in the order of their turns, where those that begin alike
are neighbours, and are cut into blocks. A block is peeled from its greatest
depth upwards: at each depth the conversations that end there join the nodes left
from below, neighbours with the same beginning merge into a node, and its last
turn is stripped. Only the nodes above a block's first and last conversation can
go on in another block. They are few, whatever the number of conversations that
share them, and one task peels them again over all blocks.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.session import run_dir

HASH_BYTES = 16
FIGURES = dict.fromkeys(("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"), pa.int64()) | {"ends_sha256": pa.string()}
SEAM = pa.schema(FIGURES | {"node": pa.binary(), "parent": pa.binary()})
NODE = pa.schema({f.name: f.type for f in SEAM} | {"parent_conv_id": pa.int64(), "words": pa.int64(), "block": pa.int64(), "ends": pa.binary()})


def columns(schema: pa.Schema) -> str:
    """The columns of an Arrow schema as Spark names them."""
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else f.type}" for f in schema)


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: conv_id, the hashes of its turns in a row, and the words of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("hash"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    if conversations is not None:
        hashed = hashed.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    listed = F.sort_array(F.collect_list(F.when(F.col("hash").isNotNull(), F.struct("turn", "hash", "words"))))
    return hashed.groupBy("conv_id").agg(listed.alias("turns")) \
        .select("conv_id", F.array_join(F.transform("turns.hash", F.hex), "").alias("path"), F.col("turns.words").alias("words")) \
        .withColumn("path", F.unhex("path"))


def shared_turns(hashes: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """How many turns each conversation has in common with the next one; ``hashes`` has a row for each turn of each conversation."""
    offsets, shared = np.cumsum(depths) - depths, np.minimum(depths[:-1], depths[1:])
    pair = np.repeat(np.arange(len(shared)), shared)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    differ = (hashes[offsets[pair] + turn] != hashes[offsets[pair + 1] + turn]).any(axis=1)
    np.minimum.at(shared, pair[differ], turn[differ])
    return shared


def beginnings(path: bytes) -> list[bytes]:
    """A name for each beginning of a conversation, from no turn to all of them."""
    digest = hashlib.md5()
    names = [digest.digest()]
    for at in range(0, len(path), HASH_BYTES):
        digest.update(path[at:at + HASH_BYTES])
        names.append(digest.copy().digest())
    return names


def id_list(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def peel(block: pa.Table, number: int) -> Iterator[dict]:
    """Columns of the nodes at each depth of a sorted block, from the greatest depth to the root.

    Nodes with a ``node`` name lie above the first or last conversation and count
    this block's share only; their figures leave out children that have a name too.
    """
    ids = block.column("conv_id").to_numpy()
    paths = block.column("path")
    depths = pc.binary_length(paths).to_numpy().astype(np.int64) // HASH_BYTES
    words = block.column("words").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    offsets = np.cumsum(depths) - depths
    hashes = np.frombuffer(b"".join(x.as_buffer() for x in paths), "<u8").reshape(-1, HASH_BYTES // 8)
    shared = np.append(shared_turns(hashes, depths), -1)
    names = beginnings(paths[0].as_py()), beginnings(paths[-1].as_py())
    by_depth = np.argsort(depths, kind="stable")
    level_ends = np.searchsorted(depths[by_depth], np.arange(depths.max() + 2))
    none = np.zeros(0, np.int64)
    # What is left from below: first and last conversation, members, least member, and the figures to add to the parent.
    nodes = dict.fromkeys(("first", "last", "n", "least", "leaves", "saved"), none) | {"named": none.astype(bool)}
    below = None
    for depth in range(int(depths.max()), -1, -1):
        ended = by_depth[level_ends[depth]:level_ends[depth + 1]]
        one = np.ones(len(ended), np.int64)
        joined = {"first": ended, "last": ended, "n": one, "least": ids[ended], "leaves": 0 * one, "saved": 0 * one, "named": one < 0}
        joined = {k: np.concatenate([nodes[k], joined[k]]) for k in nodes}
        is_child = np.arange(len(joined["n"])) < len(nodes["n"])
        order = np.argsort(joined["first"], kind="stable")
        joined, is_child = {k: v[order] for k, v in joined.items()}, is_child[order]
        before = joined["last"][:-1]
        new = np.append(True, (joined["first"][1:] != before + 1) | (shared[before] < depth))
        start, group = np.flatnonzero(new), np.cumsum(new) - 1
        own = is_child & ~joined["named"]
        children, leaves, saved = (np.add.reduceat(x * own, start) for x in (np.ones_like(group), joined["leaves"], joined["saved"]))
        n, least = np.add.reduceat(joined["n"], start), np.minimum.reduceat(joined["least"], start)
        first, last = joined["first"][start], np.maximum.reduceat(joined["last"], start)
        ends = np.add.reduceat(~is_child, start)
        spoken = words[offsets[first] + depth - 1].astype(np.int64) if depth else 0 * n
        is_first, is_last = first == 0, last == len(ids) - 1
        named = is_first | is_last
        name = [names[0][depth] if a else names[1][depth] if b else None for a, b in zip(is_first, is_last)]
        if below is not None:
            parent = group[is_child][np.argsort(order[is_child])]
            below["parent_conv_id"] = pa.array(least[parent], mask=named[parent])
            below["parent"] = pa.array([name[k] for k in parent], pa.binary())
            yield below
        leaves = np.where(named, leaves, np.maximum(leaves, 1))
        saved = np.where(named, saved, saved + (n - 1) * spoken)
        # Conversations that end at a node come first in it, by their numbers.
        lists = [id_list(ids[a:a + k]) if k else b"" for a, k in zip(first.tolist(), ends.tolist())]
        below = {"conv_id": least, "depth": np.full(len(n), depth), "n_convs": n, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
                 "ends_sha256": pa.array([None if k else hashlib.sha256(x).hexdigest() for k, x in zip(named, lists)], pa.string()),
                 "node": pa.array(name, pa.binary()), "words": spoken, "block": np.full(len(n), number),
                 "ends": pa.array([x if k else None for k, x in zip(named, lists)], pa.binary())}
        nodes = {"first": first, "last": last, "n": n, "least": least, "leaves": leaves, "saved": saved, "named": named}
    yield below | {"parent_conv_id": pa.array([None], pa.int64()), "parent": pa.array([None], pa.binary())}


def join_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the named nodes of all blocks; rows come by falling depth, then node and block."""
    passed_up = defaultdict(lambda: np.zeros(3, np.int64))  # children, leaves and saved tokens for nodes nearer the root
    node, done = None, []

    def finish() -> None:
        children, leaves, saved = node["sums"] + passed_up.pop(node["node"], 0)
        leaves, saved = max(leaves, 1), saved + (node["n_convs"] - 1) * node["words"]
        passed_up[node["parent"]] += (1, leaves, saved)
        done.append({"conv_id": node["conv_id"], "depth": node["depth"], "n_convs": node["n_convs"], "n_children": children, "n_leaves": leaves,
                     "saved_tokens": saved, "ends_sha256": node["digest"].hexdigest(), "node": node["node"], "parent": node["parent"]})

    def flush() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_pylist(done, SEAM)
        done.clear()
        return rows

    for batch in batches:
        for row in batch.to_pylist():
            if node is None or row["node"] != node["node"]:
                if node:
                    finish()
                node = row | {"sums": np.zeros(3, np.int64), "n_convs": 0, "digest": hashlib.sha256(), "filled": False}
            node["n_convs"] += row["n_convs"]
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            node["sums"] += (row["n_children"], row["n_leaves"], row["saved_tokens"])
            if row["ends"]:
                node["digest"].update(b"," * node["filled"] + row["ends"])
                node["filled"] = True
        yield flush()
    if node:
        finish()
        yield flush()


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 2_000_000) -> DataFrame:
    """One row for each distinct beginning of conversations, from the root without turns on.

    ``turns`` has conv_id, turn, role and text. Turns go by ``turn``, null first,
    and by a hash where that is equal; a null role or text counts as empty, and
    turns without a conv_id are left out. Ids in ``conversations`` take part even
    without turns. All turns of one conversation, 20 bytes each, have to fit in a task.

    A node is named by its smallest conversation conv_id and its depth, and has
    parent_conv_id (null for the root), n_convs (conversations that begin so),
    n_children, n_leaves (nodes without children from here down, itself
    included), saved_tokens (words that need not be stored again from here down
    if each node is stored once) and ends_sha256 (SHA-256 of the ids of
    conversations that end here, ascending and joined by commas). Without
    conversations there is no node.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "conversation-trie")
    turn_paths(turns, conversations).write.parquet(f"{folder}/paths")

    def peel_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, number = [], 0, 0
        for batch in (*batches, None):
            if waiting and (batch is None or size >= block_turns):
                for level in peel(pa.Table.from_batches(waiting), number):
                    yield pa.RecordBatch.from_arrays([pa.array(level[f.name], f.type) for f in NODE], schema=NODE)
                waiting, size, number = [], 0, number + 1
            if batch is not None and batch.num_rows:
                waiting.append(batch)
                size += len(batch.column("words").flatten()) + batch.num_rows

    order = ["path", "conv_id"]
    spark.read.parquet(f"{folder}/paths").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(peel_blocks, columns(NODE)) \
        .withColumn("block", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("block")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    # At most two paths for each block, so one task can take them all.
    nodes.where("node is not null").drop("parent_conv_id").repartition(1).sortWithinPartitions(F.desc("depth"), "node", "block") \
        .mapInArrow(join_seams, columns(SEAM)).write.parquet(f"{folder}/seams")
    seams = spark.read.parquet(f"{folder}/seams")
    parents = seams.select(F.col("node").alias("parent"), F.col("conv_id").alias("seam_conv_id"))
    return nodes.where("node is null").select(*seams.columns, "parent_conv_id").unionByName(seams.withColumn("parent_conv_id", F.lit(None).cast("long"))) \
        .join(parents, "parent", "left") \
        .select("conv_id", "depth", F.coalesce("parent_conv_id", "seam_conv_id").alias("parent_conv_id"),
                "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
