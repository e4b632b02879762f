"""A Merkle manifest of a data set: one root over all rows, and a witness for each.

Rows are leaves.  The leaves of each group form a tree in ascending order: every
16 consecutive nodes are hashed into their parent until one node, the group's
subroot, remains.  The subroots form the tree of the root in the same way.
A row's witness lists the siblings on its way to the root, so anyone who holds
the root can check that row alone.

Each task appends leaves to an open tree of one aligned block (4,096 leaves).
Whenever a run of siblings is complete, the witnesses of the rows below it grow
by that run.  Block roots are appended to the blocks above them in turn, and
what is learned there extends the witnesses of whole blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkline.llm.storage import stored
from perkline.operators.ranks import with_positions

ARITY = 16
BLOCK_LEVELS = 3
BLOCK = ARITY**BLOCK_LEVELS
DIGEST_CHARS = 64
WITNESS = "array<struct<place: int, siblings: string>>"
# Rows of finished witnesses passed on at a time; each is some kilobytes.
ROWS_OUT = 512


def leaf_digest(*values: Column) -> Column:
    """SHA-256 in hex over values: ``-`` for null, else the length in bytes, ``:`` and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts
    ]), 256)


class OpenTree:
    """Takes digests in order; completes each run of siblings as soon as it is full."""

    def __init__(self):
        self.runs: list[list[tuple[str, list[list]]]] = [[]]

    def append(self, digest: str, witnesses: list[list], level: int = 0) -> None:
        """Add a node; ``witnesses`` are the lists to extend for the leaves below it."""
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append((digest, witnesses))
        if len(self.runs[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        below = []
        for place, (_, witnesses) in enumerate(run):
            step = (place, "".join(digests[:place] + digests[place + 1:]))
            for witness in witnesses:
                witness.append(step)
            below += witnesses
        self.append(hashlib.sha256("".join(digests).encode()).hexdigest(), below, level + 1)

    def close(self, levels: int | None = None) -> str:
        """Complete open runs until one node remains, or for exactly ``levels`` levels; returns the top."""
        level = 0
        while level < (len(self.runs) if levels is None else levels):
            more = len(self.runs[level]) > 1 or any(self.runs[level + 1:])
            if self.runs[level] and (more or levels is not None):
                self._complete(level)
            level += 1
        return next(run[0][0] for run in self.runs if run)


def _grow(block: int, digests: list[str], witnesses: list[list]) -> str:
    tree = OpenTree()
    for digest, witness in zip(digests, witnesses, strict=True):
        tree.append(digest, [witness])
    # A group's first block is either full or the only one, so it ends at one node anyway.
    return tree.close(BLOCK_LEVELS if block else None)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The consecutive rows of each block; the first two columns name the group and the block."""
    held, last = [], None
    for batch in batches:
        start = 0
        for i, key in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
            if key != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, key
        if start < batch.num_rows:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Each block's rows together in one task and in order."""
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "position")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """One node for each block of ``tree, position, digest``, numbered by block."""
    def roots(batches):
        for rows in _blocks(batches):
            block, digests = rows["block"][0].as_py(), rows["digest"].to_pylist()
            top = _grow(block, digests, [[] for _ in digests])
            yield pa.RecordBatch.from_pydict({"tree": rows["tree"][:1].combine_chunks(), "position": [block],
                                              "digest": [top]})

    blocks = nodes.select("tree", F.expr(f"position div {BLOCK}").alias("block"), "position", "digest")
    return stored(_in_blocks(blocks).mapInArrow(roots, "tree string, position long, digest string"), "block-roots")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the block roots above them, up to one node for each tree."""
    levels = [nodes, _block_roots(nodes)]
    while not levels[-1].where("position > 0").isEmpty():
        levels.append(_block_roots(levels[-1]))
    return levels


def _with_witnesses(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Witnesses of all nodes, given those of the blocks they are in.

    ``above`` has ``tree, position`` (the block), ``witness, subroot, root``;
    its rows lead their blocks through the shuffle, one for each.
    """
    def extend(batches):
        for rows in _blocks(batches):
            head, rows = rows.slice(0, 1).to_pylist()[0], rows.slice(1)
            higher = [(step["place"], step["siblings"]) for step in head["witness"]]
            digests = rows["digest"].to_pylist()
            witnesses = [[] for _ in digests]
            _grow(head["block"], digests, witnesses)
            for start in range(0, len(digests), ROWS_OUT):
                part = rows.slice(start, ROWS_OUT).combine_chunks()
                found = [w + higher for w in witnesses[start:start + ROWS_OUT]]
                ends, steps = [0], []
                for witness in found:
                    steps += witness
                    ends.append(len(steps))
                pairs = pa.StructArray.from_arrays(
                    [pa.array([p for p, _ in steps], pa.int32()), pa.array([s for _, s in steps], pa.string())],
                    names=["place", "siblings"])
                columns = {name: part[name].combine_chunks() for name in ("tree", "position", "digest", "item")}
                yield pa.RecordBatch.from_pydict(columns | {
                    "witness": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs),
                    "subroot": pa.array([head["subroot"]] * len(found), pa.string()),
                    "root": pa.array([head["root"]] * len(found), pa.string())})

    item = nodes.schema["item"].dataType
    heads = above.select("tree", F.col("position").alias("block"), F.lit(-1).cast("long").alias("position"),
                         F.lit(None).cast("string").alias("digest"), F.lit(None).cast(item).alias("item"),
                         "witness", "subroot", "root")
    rows = nodes.select("tree", F.expr(f"position div {BLOCK}").alias("block"), "position", "digest", "item",
                        *[F.lit(None).cast(heads.schema[c].dataType).alias(c) for c in ("witness", "subroot", "root")])
    return _in_blocks(heads.unionByName(rows)).mapInArrow(
        extend, f"tree string, position long, digest string, item {item.simpleString()}, witness {WITNESS}, "
                "subroot string, root string")


def merkle_manifest(rows: DataFrame, leaf: Column, group: str, order: str, *keep: Column | str) -> DataFrame:
    """Leaf, witness, subroot and root of every row: ``item, leaf, witness, subroot, root``.

    ``leaf`` gives a row's digest (see ``leaf_digest``).  The rows of a ``group``
    value, null included, make one tree in ascending ``order``, nulls first and
    equal values by digest; groups follow each other the same way, by the bytes
    of their text.  Repeated rows are leaves of their own.  ``item`` is a struct
    of the columns ``keep``; no other column is looked at, so names cannot clash.
    An empty table has an empty manifest.  Texts are read once and never shuffled.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("place"), leaf.alias("digest"),
                         F.struct(*keep).alias("item"))
    # Stored first, since sorting by ranges looks at its input twice.
    leaves = stored(leaves, "leaves")
    groups = _levels(with_positions(leaves, ["place", "digest"], ["tree"]).drop("place"))

    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest")
    whole = _levels(with_positions(subroots, ["item"]))
    nothing = F.array().cast(WITNESS).alias("witness")
    above = whole[-1].select("tree", "position", nothing, F.lit(None).cast("string").alias("subroot"),
                             F.col("digest").alias("root"))
    for nodes in whole[-2::-1]:
        above = _with_witnesses(nodes if "item" in nodes.columns else nodes.withColumn("item", F.lit("")), above)
    above = above.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("position"), "witness",
                         F.col("digest").alias("subroot"), "root")
    for nodes in groups[-2::-1]:
        above = _with_witnesses(nodes if "item" in nodes.columns else nodes.withColumn("item", F.lit("")), above)
    return above.select("item", F.col("digest").alias("leaf"), "witness", "subroot", "root")


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to; it differs from the true one if the row was changed."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(
        F.substring(step["siblings"], F.lit(1), step["place"] * DIGEST_CHARS), node,
        F.substring(step["siblings"], step["place"] * DIGEST_CHARS + 1, F.length(step["siblings"]))), 256))
