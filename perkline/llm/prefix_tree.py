"""The tree of conversation beginnings: which first turns are shared, and what storing them once saves.

Every turn (role and text) has an id of fixed width, a digest, so a conversation
is a byte string and its beginnings are the prefixes that end between two ids.
Tasks collect conversations in adaptive radix trees of bounded size.  A tree
reports one row for each beginning in it, however many conversations share it,
and Spark adds up the rows of all trees.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkline.llm.storage import stored

ID_BYTES = 16
ROOT = bytes(ID_BYTES)
# Turns in a tree before it is reported and a new one begun (some 50 MB).
TREE_TURNS = 100_000
# Conversation ids are joined to text in blocks of this many, then hashed block by block.
ENDS_BITS = 16


class Node:
    """A node of an adaptive radix tree with the bytes that lead to it.

    The layout of its branches grows with their number: up to 16 are searched,
    up to 48 are found through a table of 256 positions, more have a slot each.
    """

    __slots__ = ("prefix", "sizes", "count", "first", "ends", "bytes", "nodes")

    def __init__(self, prefix: bytes, sizes: list[int]):
        self.prefix, self.sizes = prefix, sizes
        self.count, self.first, self.ends = 0, None, []
        self.bytes, self.nodes = bytearray(), []

    def branch(self, byte: int) -> Node | None:
        if len(self.nodes) <= 16:
            at = self.bytes.find(byte)
            return self.nodes[at] if at >= 0 else None
        if len(self.nodes) <= 48:
            at = self.bytes[byte]
            return self.nodes[at - 1] if at else None
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> None:
        """Set a branch, in the next larger layout if this one is full."""
        if len(self.nodes) <= 16:
            at = self.bytes.find(byte)
            if at >= 0:
                self.nodes[at] = node
                return
            self.bytes.append(byte)
            self.nodes.append(node)
            if len(self.nodes) == 17:
                table = bytearray(256)
                for at, b in enumerate(self.bytes, 1):
                    table[b] = at
                self.bytes = table
        elif len(self.nodes) <= 48:
            if self.bytes[byte]:
                self.nodes[self.bytes[byte] - 1] = node
            elif len(self.nodes) < 48:
                self.nodes.append(node)
                self.bytes[byte] = len(self.nodes)
            else:
                self.nodes = [self.nodes[at - 1] if at else None for at in self.bytes]
                self.nodes[byte] = node
        else:
            self.nodes[byte] = node


class PrefixTree:
    """Conversations by their turn ids, with compressed paths."""

    def __init__(self):
        self.root = Node(b"", [])
        self.turns = 0

    def add(self, ids: bytes, sizes: list[int], conversation: int) -> None:
        """Insert a conversation; ``sizes`` has a number for each of its turns."""
        self.turns += len(sizes) + 1
        node, at = self.root, 0
        while True:
            node.count += 1
            node.first = conversation if node.first is None else min(node.first, conversation)
            if at == len(ids):
                node.ends.append(conversation)
                return
            below = node.branch(ids[at])
            if below is None:
                below = Node(ids[at:], sizes[at // ID_BYTES:])
                node.put(ids[at], below)
            elif not ids.startswith(below.prefix, at):
                below = self._split(below, at, len(os.path.commonprefix([below.prefix, ids[at:at + len(below.prefix)]])))
                node.put(ids[at], below)
            at += len(below.prefix)
            node = below

    @staticmethod
    def _split(node: Node, start: int, shared: int) -> Node:
        """A new node for the first ``shared`` bytes of a node's path, above the rest."""
        turns = (start + shared) // ID_BYTES - start // ID_BYTES
        upper = Node(node.prefix[:shared], node.sizes[:turns])
        upper.count, upper.first = node.count, node.first
        node.prefix, node.sizes = node.prefix[shared:], node.sizes[turns:]
        upper.put(node.prefix[0], node)
        return upper

    def beginnings(self) -> list[list]:
        """One row for each prefix of whole turns, parents first.

        Rows are ``[row of the parent, key, depth, size, count, first, ends]``;
        the key is a digest chained over the turn ids.
        """
        rows = [[-1, ROOT, 0, 0, self.root.count, self.root.first, self.root.ends]]
        waiting = [(child, 0, b"") for child in self.root.nodes if child]
        while waiting:
            node, row, rest = waiting.pop()
            path = rest + node.prefix
            for k, size in enumerate(node.sizes):
                key = hashlib.blake2b(rows[row][1] + path[k * ID_BYTES:(k + 1) * ID_BYTES], digest_size=ID_BYTES)
                rows.append([row, key.digest(), rows[row][2] + 1, size, node.count, node.first, []])
                row = len(rows) - 1
            if node.ends:
                rows[row][6] = node.ends
            rest = path[len(node.sizes) * ID_BYTES:]
            waiting += [(child, row, rest) for child in node.nodes if child]
        return rows


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, list[int], int, bool]]:
    """Each conversation of rows ``conv_id, id, size, owned, leaf``: its turns, and what its rows without id say."""
    last, ids, sizes, owned, leaf = None, [], [], 0, False
    for batch in batches:
        for conversation, turn, size, own, end in zip(*[c.to_pylist() for c in batch.columns]):
            if conversation != last:
                if last is not None:
                    yield last, b"".join(ids), sizes, owned, leaf
                last, ids, sizes, owned, leaf = conversation, [], [], 0, False
            if turn is None:
                owned, leaf = owned + (own or 0), leaf or bool(end)
            else:
                ids.append(turn)
                sizes.append(size)
    if last is not None:
        yield last, b"".join(ids), sizes, owned, leaf


_PARTIAL = ("key binary, parent binary, depth long, n long, first long, inner boolean, "
            "n_children long, n_leaves long, saved long, ends array<long>")


def _report(tree: PrefixTree, owned: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """A tree's rows, each with sums over what is below it in this tree.

    ``owned`` says from which depth on a conversation is the smallest one of its
    beginnings, in all trees together, and the depth of its end if nothing
    follows there.  Exactly one tree sees a beginning in its smallest
    conversation, and counts it as a child, as a leaf and as stored.
    """
    rows = tree.beginnings()
    inner, children, leaves, saved = [False] * len(rows), [0] * len(rows), [0] * len(rows), [0] * len(rows)
    for i in range(len(rows) - 1, -1, -1):
        parent, _, depth, size, count, first, _ = rows[i]
        start, leaf = owned.get(first, (depth + 1, -1))
        own = start <= depth
        leaves[i] += own and leaf == depth
        saved[i] += size * (count - own)
        if parent >= 0:
            inner[parent] = True
            children[parent] += own
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
    parents = [rows[r[0]][1] if r[0] >= 0 else None for r in rows]
    columns = [[r[1] for r in rows], parents, [r[2] for r in rows], [r[4] for r in rows], [r[5] for r in rows],
               inner, children, leaves, saved, [r[6] for r in rows]]
    kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(),
             pa.int64(), pa.list_(pa.int64())]
    names = [part.split()[0] for part in _PARTIAL.split(", ")]
    yield from pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names).to_batches(max_chunksize=10_000)


def _trees(turns: DataFrame) -> DataFrame:
    """Rows of all trees over ``conv_id, place, id, size, owned, leaf``."""
    def build(batches):
        tree, owned = PrefixTree(), {}
        for conversation, ids, sizes, own, leaf in _conversations(batches):
            tree.add(ids, sizes, conversation)
            if own:
                owned[conversation] = (len(sizes) - own + 1, len(sizes) if leaf else -1)
            if tree.turns > TREE_TURNS:
                yield from _report(tree, owned)
                tree, owned = PrefixTree(), {}
        if tree.turns:
            yield from _report(tree, owned)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "id")
    return ordered.select("conv_id", "id", "size", "owned", "leaf").mapInArrow(build, _PARTIAL)


def _digest_of_ends(ends: DataFrame) -> DataFrame:
    """``key, ends_sha256`` over the ids of ``key, conv_id``, ascending and comma-joined.

    Ids are joined in blocks of bounded size, and one task then hashes the
    blocks of a key one after another, so it never holds them all.
    """
    def digest(batches):
        last, state = None, None
        for batch in batches:
            keys, found = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != last:
                    if last is not None:
                        keys.append(last)
                        found.append(state.hexdigest())
                    last, state = key, hashlib.sha256(text.encode())
                else:
                    state.update(b"," + text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(found, pa.string())],
                                             names=["key", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])],
                                             names=["key", "ends_sha256"])

    blocks = ends.groupBy("key", F.shiftright("conv_id", ENDS_BITS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return blocks.repartition("key").sortWithinPartitions("key", "block").select("key", "ids").mapInArrow(
        digest, "key binary, ends_sha256 string")


def _with_parents(nodes: DataFrame, partial: DataFrame) -> DataFrame:
    """Add the smallest conversation of each node's parent as ``parent_conv_id``.

    Beginnings with more than a thousandth of all nodes as children, fewer than
    a thousand, are broadcast, so that no task gets all children of one.
    """
    many = partial.count() / 1000
    parents = partial.groupBy(F.col("key").alias("parent")).agg(
        F.min("first").alias("above"), F.sum("n_children").alias("children"))
    crowded = parents.where(F.col("children") > many).select("parent", F.col("above").alias("crowded"))
    nodes = nodes.join(F.broadcast(crowded), "parent", "left")
    # Nodes that have found their parent look themselves up, which spreads them.
    sought = F.when(F.col("crowded").isNull() & F.col("parent").isNotNull(), F.col("parent")).otherwise(F.col("key"))
    found = nodes.withColumn("sought", sought).join(
        parents.select(F.col("parent").alias("sought"), "above"), "sought", "left")
    return found.withColumn("parent_conv_id", F.when(
        F.col("parent").isNotNull(), F.coalesce("crowded", "above")))


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, ID_BYTES)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id`` (an integer), ``turn`` (anything that orders, null
    first; equal ones are ordered by a digest), ``role`` and ``text``, null being
    empty.  ``conversations`` names more ``conv_id``, for those without turns.
    Rows without ``conv_id`` belong to no conversation and are not looked at,
    nor are other columns.  Without conversations there are no rows.

    Returns ``conv_id`` (the smallest conversation beginning so), ``depth``
    (turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (in
    the subtree), ``saved_tokens`` (characters that need not be stored again in
    the subtree) and ``ends_sha256`` over the ids of conversations that end here.
    A task holds the turn ids of one conversation at a time, never its texts.
    """
    unknown = [F.lit(None).cast("long").alias("owned"), F.lit(None).cast("boolean").alias("leaf")]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("place"),
                        turn_id(F.col("role"), F.col("text")).alias("id"),
                        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"), *unknown)
    no_turn = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("place", "id", "size")]
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), *no_turn, *unknown))
    rows = stored(rows.where(F.col("conv_id").isNotNull()), "turn-ids")

    # The smallest conversation of a beginning is also that of every longer one it has.
    smallest = _trees(rows).groupBy("key").agg(F.min("first").alias("conv_id"), F.max("inner").alias("inner"))
    owned = smallest.groupBy("conv_id").agg(F.count(F.lit(1)).alias("owned"), (~F.min("inner")).alias("leaf"))
    partial = stored(_trees(rows.unionByName(owned.select("conv_id", *no_turn, "owned", "leaf"))), "beginnings")

    nodes = partial.groupBy("key").agg(
        F.min("first").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        *[F.sum(c).alias(name) for c, name in (("n", "n_convs"), ("n_children", "n_children"),
                                               ("n_leaves", "n_leaves"), ("saved", "saved_tokens"))])
    ends = _digest_of_ends(partial.select("key", F.explode("ends").alias("conv_id")))
    return _with_parents(nodes, partial).join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
