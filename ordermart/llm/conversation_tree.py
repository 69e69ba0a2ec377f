"""The tree of shared beginnings of conversations, and what it saves to store each only once.

Conversations are sorted by their turns and cut into shards.  A shard's tree is
one opening and one closing parenthesis for each node, in depth-first order.
The close that belongs to an opening is found through minima of the nesting
depth over ever larger blocks; it ends the node's subtree.  What lies between
is counted by differences of running sums: conversations, leaves, savings.

Only the first and the last conversation of a shard can share nodes with
another shard.  These two spines leave the shard with what hangs on them, and
one small tree merges them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import stored
from ordermart.llm.text_hash import mixed

#: Nodes in a shard; two spines for so many go into the merging task.
SHARD_NODES = 1 << 17
NO_ENDS = hashlib.sha256().hexdigest()
FAR = np.iinfo(np.int64).max
#: What each node brings along; sums but for the smallest conv_id.
OWN = ["ends", "conv", "children", "leaves", "saved"]
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
SPINE = ["keys", "sizes", *OWN]
FIELDS = ", ".join([*[f"{c} long" for c in NODE], "ends_sha256 string, node long, parent long", *[f"{c} array<long>" for c in SPINE], "hashes array<string>"])
ARROW = pa.schema(
    [(c, pa.int64()) for c in NODE] + [("ends_sha256", pa.string()), ("node", pa.int64()), ("parent", pa.int64())]
    + [(c, pa.list_(pa.int64())) for c in SPINE] + [("hashes", pa.list_(pa.string()))]
)


def closes(bits: np.ndarray) -> np.ndarray:
    """For each opening parenthesis (1) the position of its close (0)."""
    depth = np.cumsum(2 * bits.astype(np.int64) - 1)
    minima = [depth]
    while len(minima[-1]) > 1:
        if len(minima[-1]) % 2:
            minima[-1] = np.append(minima[-1], FAR)
        minima.append(np.minimum(minima[-1][::2], minima[-1][1::2]))
    opens = np.flatnonzero(bits)
    goal, at, height = depth[opens] - 1, opens + 1, np.full(len(opens), -1)
    for k, low in enumerate(minima):
        # An even block is covered by the next larger one; an odd one is looked at here.
        here = np.flatnonzero((height < 0) & ((at % 2 == 1) | (len(low) == 1)))
        found = here[low[at[here]] <= goal[here]]
        height[found] = k
        up = height < 0
        at[up] = (at[up] + 1) // 2
    for k in range(len(minima) - 2, -1, -1):
        down = np.flatnonzero(height > k)
        left = 2 * at[down]
        at[down] = left + (minima[k][left] > goal[down])
    return at


class Tree:
    """A tree built from paths in sorted order."""

    def __init__(self):
        self.bits, self.stack, self.path = bytearray(), [], []
        self.columns = {c: [] for c in ("depth", "key", "size", "up", *OWN)}
        self.hashes: dict[int, str] = {}
        self.first: list[int] = []
        self._open(0, 0)

    def _open(self, key: int, size: int) -> None:
        values = [len(self.stack), key, size, self.stack[-1] if self.stack else -1, 0, FAR, 0, 0, 0]
        self.stack.append(len(self.columns["key"]))
        self.bits.append(1)
        for c, v in zip(self.columns, values):
            self.columns[c].append(v)

    def walk(self, keys: list[int], sizes: list[int]) -> list[int]:
        """Go to the node of ``keys``, adding what is new; returns the nodes from the root to it."""
        same = next((k for k, (a, b) in enumerate(zip(self.path, keys)) if a != b), min(len(self.path), len(keys)))
        self.bits.extend(bytes(len(self.stack) - 1 - same))
        del self.stack[same + 1 :]
        for key, size in zip(keys[same:], sizes[same:]):
            self._open(key, size)
        self.path = keys
        self.first = self.first or list(self.stack)
        return self.stack

    def finished(self, whole: bool) -> pa.RecordBatch:
        """The tree's nodes.  Unless it is ``whole``, the first and last path come as spines instead."""
        last = list(self.stack)
        bits = np.frombuffer(bytes(self.bits) + bytes(len(last)), np.uint8)
        c = {name: np.array(values, np.int64) for name, values in self.columns.items()}
        opens, end = np.flatnonzero(bits), np.cumsum(bits, dtype=np.int64)[closes(bits)]
        start, child = np.arange(len(opens)), np.arange(1, len(opens))
        spine = np.zeros(len(opens), bool)
        if not whole:
            spine[[*self.first, *last]] = True

        def below(values: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(values))
            return sums[end] - sums[start]

        convs = below(c["ends"])
        leaf = (bits[opens + 1] == 0) & (c["children"] == 0)
        leaves = below(c["leaves"] + (leaf & ~spine))
        saved = below(c["saved"] + np.where(spine, 0, (convs - 1) * c["size"]))
        children = c["children"] + np.bincount(c["up"][child], minlength=len(opens))
        least, ups = c["conv"].tolist(), c["up"].tolist()
        for i in range(len(least) - 1, 0, -1):
            least[ups[i]] = min(least[ups[i]], least[i])
        c["conv"] = np.array(least, np.int64)
        # A spine node's name follows from the turns that lead to it, so that shards agree on it.
        names = np.zeros(len(opens), np.uint64)
        for i in np.flatnonzero(spine | whole)[1:]:
            names[i] = mixed(names[ups[i], None] * np.uint64(3) + c["key"][i, None].view(np.uint64))[0]
        names = names.view(np.int64)
        keep = np.flatnonzero(~spine)
        up = c["up"][keep]
        on_spine = spine[up] & (up >= 0)
        parent = pa.array(c["conv"][up], mask=on_spine | (up < 0))
        nodes = [pa.array(c["conv"][keep]), pa.array(c["depth"][keep]), parent, *[pa.array(v[keep]) for v in (convs, children, leaves, saved)]]
        nodes += [pa.array([self.hashes.get(i, NO_ENDS) for i in keep.tolist()]), pa.array(names[keep], mask=np.full(len(keep), not whole)), pa.array(names[up], mask=~on_spine)]
        rows = pa.RecordBatch.from_arrays([*nodes, *[pa.nulls(len(keep), pa.list_(pa.int64()))] * len(SPINE), pa.nulls(len(keep), pa.list_(pa.string()))], schema=ARROW)
        if whole:
            return rows
        # What hangs on a spine node beside other spine nodes.
        own = {"ends": convs.copy(), "conv": c["conv"], "children": children.copy(), "leaves": leaves.copy(), "saved": saved.copy()}
        inner = np.flatnonzero(spine)[1:]
        for name, all_of in (("ends", convs), ("leaves", leaves), ("saved", saved), ("children", np.ones_like(convs))):
            np.subtract.at(own[name], c["up"][inner], all_of[inner])
        spines = []
        for path, seen in ((last, set()), (self.first, set(last))):
            values = [[int(v) if i not in seen or name == "conv" else 0 for i, v in zip(path, own[name][path])] for name in OWN]
            spines.append([None] * 10 + [c["key"][path[1:]].tolist(), c["size"][path[1:]].tolist(), *values, ["" if i in seen else self.hashes.get(i, "") for i in path]])
        ends = pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*spines), ARROW)], schema=ARROW)
        return pa.Table.from_batches([rows, ends]).combine_chunks().to_batches()[0]


def shard_trees(batches: Iterator[pa.RecordBatch], shard_nodes: int) -> Iterator[pa.RecordBatch]:
    """Build trees of about ``shard_nodes`` nodes from rows (keys, sizes, conv_id) in this order."""
    tree, ids = None, hashlib.sha256()
    for batch in batches:
        for keys, sizes, conv in zip(*[batch.column(c).to_pylist() for c in ("keys", "sizes", "conv_id")]):
            if tree is not None and keys == tree.path:
                ids.update(f",{conv}".encode())
            else:
                if tree is not None:
                    tree.hashes[tree.stack[-1]] = ids.hexdigest()
                    if len(tree.columns["key"]) >= shard_nodes:
                        yield tree.finished(whole=False)
                        tree = None
                tree = tree or Tree()
                tree.columns["conv"][tree.walk(keys, sizes)[-1]] = conv
                ids = hashlib.sha256(str(conv).encode())
            tree.columns["ends"][tree.stack[-1]] += 1
    if tree is not None:
        tree.hashes[tree.stack[-1]] = ids.hexdigest()
        yield tree.finished(whole=False)


def spine_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spines of all shards, in order of their keys, into one tree."""
    tree = None
    for batch in batches:
        for row in batch.to_pylist():
            tree = tree or Tree()
            for at, node in enumerate(tree.walk(row["keys"], row["sizes"])):
                for name in OWN:
                    column = tree.columns[name]
                    column[node] = min(column[node], row[name][at]) if name == "conv" else column[node] + row[name][at]
                if row["hashes"][at]:
                    tree.hashes[node] = row["hashes"][at]
    if tree is not None:
        yield tree.finished(whole=True)


def turn_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, keys, sizes): for each conversation a hash and the text's bytes for each of its turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, F.length(role), text).alias("key"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("t"))
    rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType)))
    paths = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    return paths.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.size").alias("sizes"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame, shard_nodes: int = SHARD_NODES) -> DataFrame:
    """One row for each distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text; a null turn comes first, a null
    role or text counts as empty, and equal turn numbers are put in a fixed
    order.  ``conversations`` lists the conv_ids, so that one without turns
    counts too.  Rows with a null conv_id are left out; without conversations
    there is no tree.  A node is named by the smallest conv_id that begins
    with it and its depth.
    """
    paths = turn_paths(turns, conversations)
    ordered = paths.repartitionByRange("keys").sortWithinPartitions("keys", "conv_id")
    found = stored(ordered.mapInArrow(partial(shard_trees, shard_nodes=shard_nodes), FIELDS), "shard-trees")
    spines = found.filter("keys is not null").repartition(1).sortWithinPartitions("keys")
    top = stored(spines.mapInArrow(spine_tree, FIELDS), "spine-tree")
    named = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = found.filter("keys is null").join(named, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return top.select(*NODE, "ends_sha256").union(inner.select(*NODE, "ends_sha256"))
