"""Document fingerprints that survive small edits (I-Match with several lexicons).

Words found in very many documents say nothing about a text, and words found in
few are often noise.  The words between them form the lexicon.  A fingerprint
holds one hash for each of several random parts of the lexicon: the hash of the
document's distinct terms in that part, sorted.  An edit changes only the
hashes whose part holds an edited term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Lexicon terms stand in this share of the documents.  As each document adds its
# distinct terms once, there are at most (mean distinct terms) / 0.005 of them,
# however many documents there are.
LEAST_SHARE, MOST_SHARE = 0.005, 0.1
# Random parts of the lexicon: one term in so many. Small parts keep long texts
# comparable after edits, large parts tell short texts apart.
PARTS = [8] * 4 + [32] * 8 + [128] * 12


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text, lower-cased and without ASCII punctuation."""
    words = F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, text_col: str = "text") -> list[int]:
    """Hashes of the terms within the band of document frequency, counted over all documents.

    In small tables a term of a single document is never too frequent.
    """
    n = docs.count()
    found = (
        docs.select(F.explode(terms(F.col(text_col))).alias("term")).groupBy("term").count()
        .where((F.col("count") >= LEAST_SHARE * n) & (F.col("count") <= max(1.0, MOST_SHARE * n)))
    )
    return sorted(row.term for row in found.select("term").collect())


def add_fingerprint(df: DataFrame, text_col: str, out: str, kept_terms: list[int]) -> DataFrame:
    """Add the fingerprint of a text column as an array of hex strings.

    The first covers all terms of the text; each other one covers a part of the
    lexicon and is empty if the text has no term there.  Texts with equal words
    have equal fingerprints; a null text counts as an empty one.
    """
    every, inside = f"{out}_every", f"{out}_inside"
    listed = ", ".join(map(str, kept_terms)) or "NULL"
    short = lambda hashes: F.substring(F.lpad(F.hex(F.xxhash64(hashes)), 16, "0"), 9, 8)

    def part(number: int, one_in: int) -> Column:
        own = F.filter(inside, lambda t: F.pmod(F.xxhash64(t, F.lit(number)), F.lit(one_in)) == 0)
        return F.transform(F.array(own), lambda x: F.when(F.size(x) > 0, short(x)).otherwise(""))[0]

    return (
        df.withColumn(every, F.array_sort(terms(F.coalesce(F.col(text_col), F.lit("")))))
        .withColumn(inside, F.expr(f"filter({every}, t -> t IN ({listed}))"))
        .withColumn(out, F.array(short(F.col(every)), *[part(k, n) for k, n in enumerate(PARTS)]))
        .drop(every, inside)
    )


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes, 0 to 1, over those that are not empty on both sides."""
    pairs = F.filter(F.arrays_zip(one.alias("a"), other.alias("b")), lambda p: (p["a"] != "") | (p["b"] != ""))
    return F.size(F.filter(pairs, lambda p: p["a"] == p["b"])) / F.size(pairs)
