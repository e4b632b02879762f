"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.pieces import library_ids, text_groups
from perkline.llm.storage import stored
from perkline.sources.tables import read_table

CAPACITY = 1024
# Pieces packed together by one task.  What a group leaves unfilled is at most
# a few sequences, so groups of this size come close to packing all at once.
GROUP_PIECES = 16_384


class Packing:
    """Bins of pieces, improved by moving and exchanging pieces between bins."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.capacity = capacity
        self.length = lengths.tolist()
        self.bins: list[list[int]] = []
        self.fill: list[int] = []
        by_room: dict[int, list[int]] = defaultdict(list)
        for i in np.argsort(-lengths, kind="stable").tolist():
            # Best fit: the bin with the least room that takes the piece.
            n = self.length[i]
            room = next((r for r in range(n, capacity) if by_room[r]), None)
            if room is None:
                room = capacity
                self.bins.append([])
                self.fill.append(0)
                b = len(self.bins) - 1
            else:
                b = by_room[room].pop()
            self.bins[b].append(i)
            self.fill[b] += n
            by_room[room - n].append(b)

    def _index(self) -> None:
        """Pieces of underfull bins by length, as (piece, bin)."""
        self.at: dict[int, dict[int, int]] = defaultdict(dict)
        for b, fill in enumerate(self.fill):
            if fill < self.capacity:
                for i in self.bins[b]:
                    self.at[self.length[i]][i] = b

    def _find(self, least: int, most: int, b: int) -> tuple[int, int] | None:
        """The longest piece of ``least`` to ``most`` in a bin that is no fuller than ``b``."""
        for n in range(most, least - 1, -1):
            for i, c in self.at[n].items() if n in self.at else ():
                if c != b and self.fill[c] <= self.fill[b]:
                    return i, c
        return None

    def _offers(self, b: int) -> Iterator[list[int]]:
        """Single pieces of a bin, then pairs; of equally long ones, one stands for all.

        The lengths add up to the capacity at most, so few of them differ.
        """
        alike: dict[int, list[int]] = defaultdict(list)
        for i in self.bins[b]:
            alike[self.length[i]].append(i)
        for same in alike.values():
            yield same[:1]
        for one, other in combinations(alike.values(), 2):
            yield [one[0], other[0]]
        yield from (same[:2] for same in alike.values() if len(same) > 1)

    def _trade(self, b: int, out: list[int], c: int, back: int) -> None:
        """``b`` gives ``out`` to ``c`` for the longer piece ``back``."""
        for i in out:
            self.bins[b].remove(i)
            self.bins[c].append(i)
            self.at[self.length[i]][i] = c
        self.bins[c].remove(back)
        self.bins[b].append(back)
        self.at[self.length[back]][back] = b
        gain = self.length[back] - sum(self.length[i] for i in out)
        self.fill[b] += gain
        self.fill[c] -= gain

    def improve(self) -> None:
        """Trade until no trade is left that raises the sum of squared fills.

        Each trade makes a bin fuller at the cost of one that was no fuller,
        which raises that sum; it is bounded, so the search ends.  Bins that
        give away all they have disappear.
        """
        self._index()
        changed = True
        while changed:
            changed = False
            order = [b for b, fill in enumerate(self.fill) if 0 < fill < self.capacity]
            for b in sorted(order, key=self.fill.__getitem__, reverse=True):
                while 0 < self.fill[b] < self.capacity:
                    room = self.capacity - self.fill[b]
                    found = self._find(1, room, b)
                    best = (self.length[found[0]], [], found) if found else (0, [], None)
                    for out in self._offers(b):
                        if best[0] == room:
                            break
                        size = sum(self.length[i] for i in out)
                        found = self._find(size + best[0] + 1, min(size + room, self.capacity), b)
                        if found:
                            best = (self.length[found[0]] - size, out, found)
                    if best[2] is None:
                        break
                    self._trade(b, best[1], best[2][1], best[2][0])
                    changed = True
                if self.fill[b] == self.capacity:
                    for i in self.bins[b]:
                        self.at[self.length[i]].pop(i)


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset there of each piece; lengths are 1 to ``capacity``."""
    packing = Packing(lengths, capacity)
    packing.improve()
    number, offset = np.zeros(len(lengths), dtype="int64"), np.zeros(len(lengths), dtype="int64")
    for b, items in enumerate(packing.bins):
        at = 0
        for i in items:
            number[i], offset[i] = b, at
            at += packing.length[i]
    return number, offset


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids, ids_crc32``.

    A document is the ids of its text and ``end_id``.  A longer one is cut so
    that all pieces but the first are full.
    """
    def cut(batches):
        encoder = library_ids(vocabulary)
        end = np.array([end_id], dtype="<u4")
        for keys, texts in text_groups(batches):
            which, piece, start, length, ids = [], [], [], [], []
            for k, found in enumerate(encoder.of(texts)):
                found = np.concatenate([found, end])
                first = len(found) % capacity or capacity
                cuts = [0, *range(first, len(found) + 1, capacity)]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    which.append(k), piece.append(n), start.append(a), length.append(b - a)
                    ids.append(found[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(which)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(map(zlib.crc32, ids), pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids", "ids_crc32"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece in a sequence: adds ``sequence_id`` and ``offset``.

    ``pieces`` has a ``length`` of 1 to ``capacity`` in each row and no column
    of the two names added.  Full pieces are sequences of their own.  The others
    are dealt evenly into groups of bounded size, whatever their ids, and each
    group is packed by local search.  An empty table gives an empty result.
    """
    pieces = stored(pieces, "pieces")
    whole = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < capacity)
    groups = -(-rest.count() // GROUP_PIECES) or 1

    def place(group: pd.DataFrame) -> pd.DataFrame:
        number, offset = pack(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group.pop("pack_group") * 2**32 + number, offset=offset)

    packed = (
        rest.withColumn("pack_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
        .groupBy("pack_group").applyInPandas(place, whole.schema)
    )
    return whole.unionByName(packed)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document's tokens stand in the packed sequences, one row per piece.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    A null or empty text is one piece holding ``end_id``.  Repeated rows and null
    ids are documents of their own; other columns are not looked at.
    """
    return pack_pieces(token_pieces(docs, vocabulary, end_id, capacity, id_col, text_col).drop("ids"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
