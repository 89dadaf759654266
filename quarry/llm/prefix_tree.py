"""The prefix tree of a corpus of conversations: what shared openings hold and save.

Every distinct sequence of opening turns is a node. Turns are named by digests, so texts
stay where they are; a conversation travels as 20 bytes a turn. Conversations are sorted by
their turns, then by id, and dealt to shards by range: copies of one conversation, or all
that open with one turn, spread over as many shards as their number needs.

Each shard numbers its turns by a sorted dictionary and grows a ternary search tree over
the numbers, inserting medians first so that it stays balanced. One pass from the last node
to the first adds up members, leaves and savings. Only nodes on a shard's first or last
path can reach into its neighbours; what the shards hold of such a node is merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import stored

DIGEST_BYTES = 16
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends string")
# home: the first shard that holds the node, if several do; parent_home: that of its parent.
_PART = f"shard int, home int, parent_home int, {_NODE}"


class TurnTree:
    """A ternary search tree over turn numbers. Nodes are numbered as they come, parents first.

    Node 0 is the root. ``inner[i]`` is the middle of the search tree over the next turns of
    node i; ``lower`` and ``higher`` lead on from there.
    """

    def __init__(self) -> None:
        self.turn, self.parent, self.depth, self.chars = [-1], [-1], [0], [0]
        self.inner, self.lower, self.higher = [0], [0], [0]

    def insert(self, turns: list[int], chars: list[int]) -> int:
        """Add a sequence of turns with their lengths; return the node it ends at."""
        node = 0
        for turn, length in zip(turns, chars):
            links, at = self.inner, node
            while links[at]:
                at = links[at]
                if turn == self.turn[at]:
                    break
                links = self.lower if turn < self.turn[at] else self.higher
            else:
                links[at] = len(self.turn)
                at = links[at]
                self.turn.append(turn)
                self.parent.append(node)
                self.depth.append(self.depth[node] + 1)
                self.chars.append(length)
                for side in (self.inner, self.lower, self.higher):
                    side.append(0)
            node = at
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = [node]
        while node:
            node = self.parent[node]
            found.append(node)
        return found[::-1]


def medians_first(n: int) -> list[int]:
    """0 to n - 1, the middle of every stretch before the rest of it."""
    order, open_stretches = [], [(0, n)]
    for low, high in open_stretches:
        if low < high:
            middle = (low + high) // 2
            order.append(middle)
            open_stretches += [(low, middle), (middle + 1, high)]
    return order


def _shard_nodes(shard: int, rows: pa.Table, before: list[int], through: list[int]) -> pa.Table:
    """The nodes of one shard.

    ``before[i]`` turns open both the first path of shard i and the last one of the shard
    before; ``through[i]`` turns open all paths of shard i.
    """
    paths, chars, convs = (rows.column(c).to_pylist() for c in ("path", "chars", "conv_id"))
    starts = [i for i in range(len(paths)) if i == 0 or paths[i] != paths[i - 1]]
    ends_at = dict(zip(starts, [*starts[1:], len(paths)]))
    digests = np.frombuffer(b"".join(paths[i] for i in starts), f"S{DIGEST_BYTES}")
    numbers = np.unique(digests, return_inverse=True)[1].tolist()
    offsets = np.cumsum([0] + [len(paths[i]) // DIGEST_BYTES for i in starts]).tolist()

    tree, end_of, members = TurnTree(), {}, {}
    for k in medians_first(len(starts)):
        start = starts[k]
        end_of[k] = tree.insert(numbers[offsets[k]:offsets[k + 1]], chars[start])
        members[end_of[k]] = convs[start:ends_at[start]]
    after = before[shard + 1] if shard + 1 < len(before) else -1
    continued = set(tree.path(end_of[0])[:before[shard] + 1])
    unfinished = set(tree.path(end_of[len(starts) - 1])[:after + 1])

    size = len(tree.turn)
    n_convs, least = [0] * size, [None] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        own = members.get(node, ())
        n_convs[node] += len(own)
        if own and (least[node] is None or own[0] < least[node]):
            least[node] = own[0]
        # A node that the next shard goes on with is a leaf there, if anywhere.
        leaves[node] += not tree.inner[node] and node not in unfinished
        # The one copy that has to be kept counts in the first shard with the node.
        saved[node] += (n_convs[node] - (node not in continued)) * tree.chars[node]
        if node:
            up = tree.parent[node]
            n_convs[up] += n_convs[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
            children[up] += node not in continued
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    homes = []
    for node in range(size):
        home = shard if node in continued or node in unfinished else None
        if node in continued:
            while before[home] >= tree.depth[node]:
                home -= 1
                if through[home] < tree.depth[node]:
                    break
        homes.append(home)
    ends = [",".join(map(str, members.get(node, ()))) for node in range(size)]
    return pa.table({
        "shard": pa.array([shard] * size, pa.int32()), "home": pa.array(homes, pa.int32()),
        "parent_home": pa.array([None] + [homes[p] for p in tree.parent[1:]], pa.int32()),
        "conv_id": pa.array(least, pa.int64()), "depth": pa.array(tree.depth, pa.int64()),
        "parent_conv_id": pa.array([None] + [least[p] for p in tree.parent[1:]], pa.int64()),
        "n_convs": pa.array(n_convs, pa.int64()), "n_children": pa.array(children, pa.int64()),
        "n_leaves": pa.array(leaves, pa.int64()), "saved_tokens": pa.array(saved, pa.int64()),
        "ends": [e if h is not None else hashlib.sha256(e.encode()).hexdigest()
                 for e, h in zip(ends, homes)]})


def _merge_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each shared node, which come in the order of their shards.

    Lists of members are hashed as they pass, so none is held whole.
    """
    node, digest, filled, schema = None, None, False, None

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends": digest.hexdigest()}], schema=schema)

    for batch in batches:
        schema = batch.schema
        for i in range(batch.num_rows):
            part = batch.slice(i, 1).to_pylist()[0]
            if node is None or (node["home"], node["depth"]) != (part["home"], part["depth"]):
                if node is not None:
                    yield closed()
                node, digest, filled = part, hashlib.sha256(), False
            else:
                node |= {c: node[c] + part[c] for c in _SUMS}
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
            if part["ends"]:
                digest.update(("," * filled + part["ends"]).encode())
                filled = True
    if node is not None:
        yield closed()


def _shared_turns(first: bytes, last_before: bytes | None) -> int:
    """How many turns open both paths; -1 if there is no path before."""
    if last_before is None:
        return -1
    n = min(len(first), len(last_before)) // DIGEST_BYTES
    same = (np.frombuffer(first, f"S{DIGEST_BYTES}", n) == np.frombuffer(last_before, f"S{DIGEST_BYTES}", n)
            if n else np.ones(0, bool))
    return int(np.argmin(np.r_[same, False]))


def _sorted_shards(turns: DataFrame, ids: DataFrame | None, shards: int | None) -> DataFrame:
    """(shard, path, chars, conv_id): every conversation, sorted by its turns, in range shards."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    name = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.struct("turn", role.alias("role"), name.alias("name"), F.char_length(text).alias("chars")).alias("t"))
    if ids is not None:
        rows = rows.unionByName(ids.where(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long")), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    whole = whole.select(F.expr("unhex(array_join(transform(t, x -> hex(x.name)), ''))").alias("path"),
                         F.col("t.chars").alias("chars"), "conv_id")
    key = ["path", "conv_id"]
    dealt = whole.repartitionByRange(shards, *key) if shards else whole.repartitionByRange(*key)
    # The checkpoint keeps every shard as it is, so that both passes below see the same ones.
    return dealt.sortWithinPartitions(*key).select(F.spark_partition_id().alias("shard"), "*").checkpoint()


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row per distinct sequence of opening turns of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text. A conversation's turns follow each other by
    ``turn``, null first; equal ones by role, then by a digest of the text. A null role or text
    is empty, a repeated row is a turn of its own, and rows without conv_id are left out.
    ``ids`` may name conversations (conv_id) that have no turns. Other columns are ignored.

    Returns conv_id (the smallest that opens so), depth (how many turns), parent_conv_id
    (conv_id of the sequence without its last turn), n_convs (how many open so), n_children,
    n_leaves (sequences below, or this one, that none goes on from), saved_tokens (code points
    that need not be kept twice, here and below) and ends_sha256 (SHA-256 of the sorted,
    comma-joined ids of conversations that end here). No conversations give no rows.

    A task holds one shard, and a whole conversation as 20 bytes a turn.
    """
    sorted_rows = _sorted_shards(turns, ids, shards)
    edges = (sorted_rows.groupBy("shard")
             .agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .withColumn("last_before", F.lag("last").over(Window.orderBy("shard"))))
    shared = F.udf(_shared_turns, "int", useArrow=False)
    # Two numbers for each shard.
    bounds = edges.select("shard", shared("first", "last_before").alias("before"),
                          shared("first", "last").alias("through")).orderBy("shard").collect()
    place = {b.shard: i for i, b in enumerate(bounds)}
    before, through = [b.before for b in bounds], [b.through for b in bounds]

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            rows = pa.Table.from_batches(held)
            yield from _shard_nodes(place[rows.column("shard")[0].as_py()], rows, before,
                                    through).to_batches()

    parts = stored(sorted_rows.mapInArrow(grow, _PART), "prefix_nodes")
    merged = stored(parts.where("home IS NOT NULL").repartition("home", "depth")
                    .sortWithinPartitions("home", "depth", "shard").mapInArrow(_merge_shared, _PART), "shared_nodes")
    parents = merged.select(F.col("home").alias("parent_home"), (F.col("depth") + 1).alias("depth"),
                            F.col("conv_id").alias("merged_parent"))
    nodes = parts.where("home IS NULL").unionByName(merged)
    below_shared = (nodes.where("parent_home IS NOT NULL").join(parents, ["parent_home", "depth"])
                    .withColumn("parent_conv_id", F.col("merged_parent")))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, F.col("ends").alias("ends_sha256")]
    return nodes.where("parent_home IS NULL").select(columns).unionByName(below_shared.select(columns))
