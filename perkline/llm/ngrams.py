"""Character n-grams: counting them with Spark, and looking up their probabilities."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.llm.pieces import text_groups

ORDER = 4
START, END, FAR = 0x20, 0x0A, 0xFFFF
# N-grams that make up less than this share of the corpus are left to shorter ones,
# so a model has at most five million entries, however large the corpus is.
LEAST_SHARE = 2e-7
# Characters beyond U+FFFF share one symbol and are taken as equally likely.
LOG10_FAR = -np.log10(2**20)


def suffix(grams: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` characters of n-grams, 16 bits each in an unsigned number."""
    return grams & np.uint64(2 ** (16 * n) - 1)


def grams_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of texts in a row: one for each character and one for each text's end.

    Also how many each text has, and how many of its characters are beyond U+FFFF.
    """
    lead = ORDER - 1
    joined = "".join([chr(START) * lead + text + chr(END) for text in texts])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    lengths = np.fromiter(map(len, texts), dtype="int64", count=len(texts)) + 1
    starts = np.cumsum(lengths + lead) - lengths - lead
    far = np.add.reduceat((points >= FAR).astype("int64"), starts)
    symbols = np.minimum(points, FAR).astype("uint64")
    grams = symbols.copy()
    for k in range(1, ORDER):
        grams[k:] |= symbols[:-k] << np.uint64(16 * k)
    own = np.ones(len(grams), dtype=bool)
    for k in range(lead):
        own[starts + k] = False
    return grams[own], lengths, far


def count_grams(docs: DataFrame, spell: Callable[[str | None], str], text_col: str = "text") -> DataFrame:
    """Counts of all character n-grams of the texts as ``gram long, n long``; ``spell`` gives the characters to count."""
    def merged(parts):
        grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(place, np.concatenate([n for _, n in parts]), len(grams)).astype("int64")

    def count(batches):
        parts, waiting = [(np.empty(0, "uint64"), np.empty(0, "int64"))], 0
        for _, texts in text_groups(batches, 256):
            parts.append(np.unique(grams_of([spell(t) for t in texts])[0], return_counts=True))
            waiting += len(parts[-1][0])
            if waiting > max(1_000_000, len(parts[0][0])):
                parts, waiting = [merged(parts)], 0
        known, total = merged(parts)
        yield pa.RecordBatch.from_arrays([pa.array(known.view("int64")), pa.array(total)], names=["gram", "n"])

    texts = docs.select(F.lit(0), F.col(text_col).cast("string"))
    return texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def entries_of(texts: list[str], keys: np.ndarray, log10_p: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Log10 probability of each text's n-grams among the sorted ``keys``, how many n-grams it has, and those not there."""
    every, lengths, far = grams_of(texts)
    grams, place = np.unique(every, return_inverse=True)
    at, found = BackoffModel.look(keys, grams)
    value = np.zeros(len(grams))
    value[found] = log10_p[at[found]]
    ends = np.cumsum(lengths)
    rest = np.flatnonzero(~found[place])
    offsets = pa.array(np.searchsorted(rest, [0, *ends]), pa.int32())
    return (np.add.reduceat(value[place], ends - lengths) + LOG10_FAR * far, lengths,
            pa.ListArray.from_arrays(offsets, pa.array(every[rest].view("int64"))))


class BackoffModel:
    """Probabilities of characters after up to three others, in sorted arrays.

    ``levels[k]`` has n-grams of ``k + 1`` characters with the log10 probability
    of their last one, and contexts of ``k`` characters with the log10 share
    they leave to the level below.  ``floor`` is the log10 probability of a
    character never seen.  ``rare``, if given, is a table of n-grams too rare for
    the arrays; it stays behind when the model goes to a task.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], floor: float,
                 rare: DataFrame | None = None):
        self.levels, self.floor, self.rare = levels, floor, rare

    def __getstate__(self) -> dict:
        return {**self.__dict__, "rare": None}

    @staticmethod
    def look(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the wanted numbers are in sorted keys, and which are there."""
        if not len(keys):
            return np.zeros(len(wanted), "int64"), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of the last character of each n-gram."""
        out, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for n in range(ORDER, 0, -1):
            keys, value, contexts, share = self.levels[n - 1]
            wanted = suffix(grams[open_], n)
            at, found = self.look(keys, wanted)
            out[open_[found]] += value[at[found]]
            open_, wanted = open_[~found], wanted[~found]
            at, found = self.look(contexts, wanted >> np.uint64(16))
            out[open_[found]] += share[at[found]]
        out[open_] += self.floor
        return out

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each text with its end, and the number of characters that takes."""
        grams, lengths, far = grams_of(texts)
        grams, place = np.unique(grams, return_inverse=True)
        sums = np.add.reduceat(self.log10(grams)[place], np.cumsum(lengths) - lengths)
        return sums + LOG10_FAR * far, lengths
