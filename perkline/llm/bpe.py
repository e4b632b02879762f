"""BPE encoding by merge ranks, and decoding."""

from __future__ import annotations

import functools
import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.pieces import PieceIds, Splitter, text_groups
from perkline.sources.tables import read_table


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    bytes with a visible Latin-1 character stand for themselves, the others follow from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class Merger:
    """Applies the merges of a vocabulary to one piece.

    The piece is a doubly linked list of symbols.  A priority queue holds the
    neighbouring pairs that have a merge, lowest rank first and leftmost among
    equals.  A merge changes the neighbours' pairs; their old entries stay in
    the queue and are skipped when they surface.
    """

    def __init__(self, model: dict):
        vocab = model["vocab"]
        self.symbols = byte_symbols()
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ids = vocab
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}

    def encode(self, piece: str) -> list[int]:
        names = [self.symbols[b] for b in piece.encode("utf-8", "surrogatepass")]
        if not names:
            return []
        names[-1] += self.suffix
        ids = [self.ids[n] for n in names]
        n, merges = len(ids), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []
        for i in range(n - 1):
            found = merges.get((ids[i], ids[i + 1]))
            if found:
                queue.append((found[0], i, found[1]))
        heapq.heapify(queue)
        while queue:
            rank, i, merged = heapq.heappop(queue)
            j = after[i]
            # Stale: the symbol is gone, or it or its neighbour has changed since.
            if ids[i] < 0 or j >= n or merges.get((ids[i], ids[j]), (-1,))[0] != rank:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                found = merges.get((merged, ids[k]))
                if found:
                    heapq.heappush(queue, (found[0], i, found[1]))
            h = before[i]
            if h >= 0:
                found = merges.get((ids[h], merged))
                if found:
                    heapq.heappush(queue, (found[0], h, found[1]))
        return [x for x in ids if x >= 0]


class Codec:
    """Encodes and decodes with one vocabulary file."""

    def __init__(self, path: str):
        splitter = Splitter(path)
        merger = Merger(splitter.model)
        self._ids = PieceIds(splitter, lambda pieces: (
            (p, np.array(merger.encode(p), dtype="<u4").tobytes()) for p in pieces))
        strings = {i: s for s, i in splitter.model["vocab"].items()} | {i: s for s, i in splitter.added.items()}
        self.strings = [strings.get(i, "") for i in range(max(strings) + 1)]
        # Without a decoder in the file, tokens are separated by one space.
        self.byte_level = not splitter.lowercase
        self._bytes = {s: b for b, s in enumerate(byte_symbols())}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        return self._ids.of(texts)

    def decode(self, ids: np.ndarray) -> str:
        names = map(self.strings.__getitem__, ids.tolist())
        if not self.byte_level:
            return " ".join(names)
        return bytes(self._bytes[c] for c in "".join(names)).decode("utf-8", "replace")


@functools.cache
def codec(path: str) -> Codec:
    """One codec for each worker process."""
    return Codec(path)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the text they decode to: ``id_col, ids, decoded``.

    ``vocabulary`` is a ``tokenizers`` JSON file that every executor can read.
    A null or empty text has no ids and decodes to the empty string.  Repeated
    rows and null ids are kept; other columns are not looked at.
    """

    def encode(batches):
        c = codec(vocabulary)
        for keys, texts in text_groups(batches):
            ids = c.encode(texts)
            ends = np.cumsum([0, *map(len, ids)], dtype="int32")
            flat = pa.array(np.concatenate(ids).astype("int32"))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(map(c.decode, ids), pa.string())],
                names=[id_col, "ids", "decoded"])

    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(encode, f"`{id_col}` {kind}, ids array<int>, decoded string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens, and digests of the ids and of the decoded text, for each document."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"),
                           os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
