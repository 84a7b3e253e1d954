"""Find what conversations have in common at their start: a tree of all their beginnings.

Each different sequence of first turns is a node; its members are the conversations
that start with it.  Training on the tree instead of the conversations saves the
words of every shared turn but once.

Spark sorts the conversations by their turns and deals them out in ranges.  A
task reads its range in slices of bounded size, numbers the different turns of a
slice and puts them into a matrix, one row per conversation, padded with zeros.
In the sorted matrix a node starts where any column up to its depth changes, so
each depth is added up with a few array operations.

Only nodes on the path of a slice's first or last conversation can go on in
another slice.  They are put together by key.  Those that did go on get the sums
of their subtrees in rounds, each of which doubles the depth that is covered.

Defined results for odd rows: null roles and texts count as empty; a conversation
without turns is a member of the root only; turns without a conversation id belong
to none and are left out; repeated turns are turns of their own.  A conversation's
turns meet in one task, as they make up one record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgrid.operators.materialize import materialize

#: Cells of the largest matrix, but for a single conversation with more turns
SLICE_CELLS = 1 << 21
#: Turns that are worth a range of their own
RANGE_TURNS = 1 << 14
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SUMS = ["n_children", "n_leaves", "saved_tokens"]
_NODES = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, words long, "
          "n_children long, n_leaves long, saved_tokens long, inner_children long, inner_leaves long, inner_saved long, "
          "ends_sha256 string, ends string, place long")
_NAMES = [field.split()[0] for field in _NODES.split(", ")]


def collect_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: the roles and texts of each conversation in order, from ``turns(conv_id, turn, role, text)``."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _keys(path: bytes) -> list[bytes]:
    """A key for each beginning of a path, the empty one included."""
    state, keys = hashlib.md5(), [hashlib.md5().digest()]
    for i in range(0, len(path), 16):
        state.update(path[i:i + 16])
        keys.append(state.digest())
    return keys


def _sum_by(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    total = np.zeros(n, np.int64)
    np.add.at(total, groups, values)
    return total


def _slice_nodes(conv: np.ndarray, sizes: np.ndarray, paths: pa.Array, words: np.ndarray, place: int) -> Iterator[pa.RecordBatch]:
    """All nodes of a slice, deepest first; ``place`` orders the slices."""
    digests = np.frombuffer(b"".join(paths.to_pylist()), ">u8").reshape(-1, 2).astype(np.uint64)
    order = np.lexsort((digests[:, 1], digests[:, 0]))
    different = np.concatenate([np.ones(min(1, len(order)), bool), (digests[order[1:]] != digests[order[:-1]]).any(axis=1)])
    ids = np.empty(len(order), np.int32)
    ids[order] = np.cumsum(different)

    depths = int(sizes.max())
    filled = np.arange(depths) < sizes[:, None]
    turns, counts = np.zeros((2, len(conv), depths), np.int32)
    turns[filled], counts[filled] = ids, words
    order = np.lexsort((conv, *turns.T[::-1]))
    conv, sizes, turns, counts = conv[order], sizes[order], turns[order], counts[order]
    starts = np.ones((len(conv), depths), bool)
    np.logical_or.accumulate(turns[1:] != turns[:-1], axis=1, out=starts[1:])
    edge_keys = _keys(paths[int(order[0])].as_py()), _keys(paths[int(order[-1])].as_py())

    below = None  # nodes one level deeper
    for depth in range(depths, -1, -1):
        members = np.flatnonzero(sizes >= depth)
        begins = starts[members, depth - 1] if depth else np.arange(len(members)) == 0
        first = np.flatnonzero(begins)
        heads, n = members[first], len(first)
        level = {"depth": np.full(n, depth), "conv_id": np.minimum.reduceat(conv[members], first), "n_convs": np.diff(np.append(first, len(members))),
                 "words": counts[heads, depth - 1] if depth else np.zeros(n), "place": np.full(n, place)}
        keys = [None] * n
        for end, at in ((0, 0), (-1, n - 1)):
            if sizes[end] >= depth:
                keys[at] = edge_keys[end][depth]
        if below:
            node = np.zeros(len(conv), np.int64)
            node[members] = np.cumsum(begins) - 1
            parent = node[below["heads"]]
            yield _record(below, keys, level["conv_id"], parent)
            inner = np.array([key is None for key in below["key"]])
            kids = {"n_children": np.ones(len(parent), np.int64), "n_leaves": below["n_leaves"], "saved_tokens": below["saved_tokens"]}
            for name, part in zip(_SUMS, ("inner_children", "inner_leaves", "inner_saved"), strict=True):
                level[name], level[part] = _sum_by(parent, kids[name], n), _sum_by(parent[inner], kids[name][inner], n)
        else:
            level |= {name: np.zeros(n, np.int64) for name in (*_SUMS, "inner_children", "inner_leaves", "inner_saved")}
        level["n_leaves"][level["n_children"] == 0] = 1
        level["saved_tokens"] += (level["n_convs"] - 1) * level["words"].astype(np.int64)
        ended = np.add.reduceat(sizes[members] == depth, first, dtype=np.int64)
        level["ends"] = [",".join(map(str, conv[a:a + k].tolist())) for a, k in zip(heads.tolist(), ended.tolist(), strict=True)]
        below = level | {"key": keys, "heads": heads}
    yield _record(below, [None], np.zeros(1), None)


def _record(level: dict, parent_keys: list, parent_convs: np.ndarray, parent: np.ndarray | None) -> pa.RecordBatch:
    """Rows of one level; nodes that may go on in other slices have a key, the others a finished hash."""
    n = len(level["key"])
    inner = np.array([key is None for key in level["key"]])
    columns = dict(level)
    above = [parent_keys[p] for p in parent.tolist()] if parent is not None else [None] * n
    columns["parent_key"] = above
    columns["parent_conv_id"] = pa.array(parent_convs[parent] if parent is not None else np.zeros(n, np.int64), pa.int64(), mask=np.array([key is not None for key in above]) | (parent is None))
    columns["ends_sha256"] = [hashlib.sha256(ids.encode()).hexdigest() if done else None for ids, done in zip(level["ends"], inner, strict=True)]
    columns["ends"] = [None if done else ids for ids, done in zip(level["ends"], inner, strict=True)]
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    kinds = [types[field.split()[1]] for field in _NODES.split(", ")]
    return pa.record_batch([columns[name] if isinstance(columns[name], pa.Array) else pa.array(columns[name], kind) for name, kind in zip(_NAMES, kinds, strict=True)], names=_NAMES)


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = pc.list_value_length(batch.column("words")).to_numpy().astype(np.int64)
        start = 0
        while start < len(sizes):
            cells = np.maximum.accumulate(sizes[start:]) * np.arange(1, len(sizes) - start + 1)
            stop = start + max(1, int(np.searchsorted(cells, SLICE_CELLS, "right")))
            part = batch.slice(start, stop - start)
            yield from _slice_nodes(part.column("conv_id").to_numpy(), sizes[start:stop], part.column("path"), part.column("words").flatten().to_numpy(), place)
            start, place = stop, place + 1


def _joined_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of a node one part after the other, without putting them together."""
    last, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if key != last:
                done.append((last, state.hexdigest()))
                last, state = key, hashlib.sha256(ends.encode())
            else:
                state.update(b"," + ends.encode())
        yield pa.record_batch([pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.binary(), pa.string()))], names=["key", "ends_sha256"])
    yield pa.record_batch([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])


def _subtree_sums(shared: DataFrame, deepest: int) -> DataFrame:
    """``key, n_leaves, saved_tokens`` summed over each node's subtree; each round doubles the depth covered."""
    nodes, covered = shared.select("key", F.col("parent_key").alias("up"), "n_leaves", "saved_tokens"), 1
    while covered <= deepest:
        nodes = materialize(nodes, "subtree_sums")
        passed = nodes.where("up is not null").groupBy(F.col("up").alias("key")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        further = nodes.select(F.col("key").alias("up"), F.col("up").alias("next"))
        nodes = nodes.join(passed, "key", "left").join(further, "up", "left").select(
            "key", F.col("next").alias("up"), (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"))
        covered *= 2
    return nodes.select("key", "n_leaves", "saved_tokens")


def _put_together(parts: DataFrame) -> DataFrame:
    """Finish the nodes that have a key: add up their parts from all slices, then the parts' subtrees."""
    added = ["n_convs", *_SUMS, "inner_children", "inner_leaves", "inner_saved"]
    whole = materialize(parts.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_parts"), F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.max("words").alias("words"), *[F.sum(c).alias(c) for c in added]), "edge_nodes")
    single = F.col("n_parts") == 1
    kids = whole.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(
        F.count(F.lit(1)).alias("more_children"), *[F.coalesce(F.sum(F.when(single, F.col(c))), F.lit(0)).alias(f"more_{c}") for c in _SUMS[1:]])
    children = F.col("inner_children") + F.coalesce("more_children", F.lit(0))
    shared = materialize(whole.where(~single).join(kids, "key", "left").select(
        "key", "parent_key", "depth", children.alias("n_children"),
        F.when(children == 0, 1).otherwise(F.col("inner_leaves") + F.coalesce("more_n_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("inner_saved") + F.coalesce("more_saved_tokens", F.lit(0)) + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "shared_nodes")
    deepest = shared.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    sums = shared.select("key", "n_children").join(_subtree_sums(shared, deepest), "key").union(whole.where(single).select("key", *_SUMS))
    ends = parts.where("ends <> ''").select("key", "place", "ends").repartition("key").sortWithinPartitions("key", "place")
    hashes = ends.mapInArrow(_joined_hashes, "key binary, ends_sha256 string").where("key is not null")
    return whole.drop(*_SUMS).join(sums, "key").join(hashes, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per node of the tree of ``conversations(conv_id, turns array<struct<role, text>>)``.

    ``conv_id`` is the smallest member and names the node together with ``depth``;
    ``n_convs`` counts members, ``n_children`` the next different turns, ``n_leaves``
    the ends of the subtree and ``saved_tokens`` the words that its shared turns save.
    ``ends_sha256`` tells which members have no further turn: the hash of their
    sorted ids, joined by commas.
    """
    role, text = (lambda t, name=name: F.coalesce(t[name], F.lit("")) for name in ("role", "text"))
    digest = F.transform("turns", lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    paths = materialize(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(digest, "")).alias("path"),
        F.transform("turns", lambda t: F.regexp_count(text(t), F.lit(WORD_PATTERN))).alias("words")), "turn_paths")
    turns = paths.agg(F.coalesce(F.sum(F.size("words") + 1), F.lit(0))).first()[0]
    ranges = min(int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + turns // RANGE_TURNS)
    dealt = paths.repartitionByRange(ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = materialize(dealt.mapInArrow(_range_nodes, _NODES), "slice_nodes")
    edges = materialize(_put_together(nodes.where("key is not null")), "put_together")
    columns = ["depth", "parent_conv_id", "n_convs", *_SUMS, "ends_sha256"]
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("edge_conv_id"))
    found = nodes.where("key is null").select("conv_id", "parent_key", *columns).unionByName(
        edges.withColumn("parent_conv_id", F.lit(None).cast("long")).select("conv_id", "parent_key", *columns))
    return found.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "edge_conv_id").alias("parent_conv_id"), *columns[2:])
