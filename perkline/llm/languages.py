"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  The vector of an n-gram is the
product of its letters' vectors, each rotated by its place in the n-gram.  A
text is the sum of its n-grams' vectors, a language the sum of its texts', and
the cosine between the two says how well they fit.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.pieces import text_groups
from perkline.sources.tables import read_table

DIMENSIONS, N_GRAM = 1024, 3
UNKNOWN = "und"
# Vectors kept per worker before the store is emptied and filled again.
MAX_STORED_NGRAMS = 30_000

_not_letters = re.compile(r"[\W\d_]+")


def letters_of(text: str | None) -> str:
    """The letters of a text in lower case, with one space for all else between them."""
    letters = _not_letters.sub(" ", (text or "").lower())
    if not letters.replace(" ", "").isalpha():  # fractions, Roman numerals and the like
        letters = " ".join("".join(c if c.isalpha() else " " for c in letters).split())
    return letters.strip()


@functools.lru_cache(100_000)
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype="int8") * 2 - 1


class Profiles:
    """Vectors of texts; those of n-grams are made once per worker."""

    def __init__(self):
        self.row: dict[int, int] = {}
        self.vectors = np.empty((1024, DIMENSIONS), dtype="int8")

    def _rows(self, codes: np.ndarray) -> np.ndarray:
        """Rows of ``vectors`` for n-grams given as letters' code points, 21 bits each."""
        if len(self.row) + len(codes) > MAX_STORED_NGRAMS:
            self.row.clear()
        for code in codes.tolist():
            if code not in self.row:
                bound = np.ones(DIMENSIONS, dtype="int8")
                for place in range(N_GRAM):
                    bound = bound * np.roll(_letter((code >> 21 * place) & 0x1FFFFF), place)
                n = self.row[code] = len(self.row)
                if n >= len(self.vectors):
                    self.vectors = np.concatenate([self.vectors, np.empty_like(self.vectors)])
                self.vectors[n] = bound
        return np.fromiter(map(self.row.__getitem__, codes.tolist()), dtype="int64", count=len(codes))

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of texts, each of length 1, and which texts have a letter; the others' vectors are 0."""
        found = []
        for text in texts:
            letters = letters_of(text)
            points = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype("int64")
            grams = points[:-2] | points[1:-1] << 21 | points[2:] << 42 if letters else points[:0]
            found.append(np.unique(grams, return_counts=True))
        codes, column = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
        row = np.repeat(np.arange(len(texts)), [len(f[0]) for f in found])
        counts = np.zeros((len(texts), len(codes)), dtype="float32")
        counts[row, column] = np.concatenate([f[1] for f in found])
        total = np.zeros((len(texts), DIMENSIONS), dtype="float32")
        for start in range(0, len(codes), 8192):
            part = slice(start, start + 8192)
            rows = self._rows(codes[part])
            total += counts[:, part] @ self.vectors[rows].astype("float32")
        length = np.linalg.norm(total, axis=1, keepdims=True)
        return total / np.where(length > 0, length, 1), np.array([len(f[0]) > 0 for f in found], dtype=bool)


@functools.cache
def profiles() -> Profiles:
    return Profiles()


def language_prototypes(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """One vector for each language: the sum over all its texts; rows without language or letters don't count."""
    def add(batches):
        sums: dict[str, np.ndarray] = {}
        for langs, texts in text_groups(batches):
            vectors, langs = profiles().of(texts)[0], np.array(langs.to_pylist())
            for lang in set(langs.tolist()):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype="float64")
        rows = [(lang, i, x) for lang, total in sums.items() for i, x in enumerate(total.tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.int32(), pa.float64()))],
            names=["lang", "i", "x"])

    labelled = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    summed = labelled.mapInArrow(add, "lang string, i int, x double").groupBy("lang", "i").agg(F.sum("x").alias("x"))
    found: dict[str, np.ndarray] = {}
    for row in summed.collect():  # DIMENSIONS rows for each language
        found.setdefault(row.lang, np.zeros(DIMENSIONS))[row.i] = row.x
    return {lang: v / (np.linalg.norm(v) or 1.0) for lang, v in sorted(found.items())}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], key_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Nearest language of every text: ``key_col, lang_pred, score``.

    ``score`` is the cosine with that language, at least 0.  Texts that are null
    or without a letter, and all texts if no language was learned, get ``und``
    and 0.  ``key_col`` may be of any type and is passed on as it is.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype="float32").reshape(len(names), DIMENSIONS)

    def predict(batches):
        for keys, texts in text_groups(batches):
            vectors, lettered = profiles().of(texts)
            known = lettered & bool(names)
            cosine = vectors @ matrix.T if names else np.zeros((len(texts), 1))
            best = cosine.argmax(axis=1)
            score = np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0).astype("float64")
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([names[k] if ok else UNKNOWN for k, ok in zip(best, known)], pa.string()),
                 pa.array(score)], names=[key_col, "lang_pred", "score"])

    source = docs.select(F.col(key_col), F.col(text_col).cast("string").alias("text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(predict, f"`{key_col}` {kind}, lang_pred string, score double")


def held_out(doc_id, folds: int, fold: int):
    """Whether a document belongs to the fold kept out of learning, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    prototypes = language_prototypes(docs.where(~held_out(F.col("doc_id"), 4, 2)))
    return identify_languages(docs, prototypes).select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")
