"""Secrets in texts: known formats, and strings too random to be words.

Everything here is a column expression, so a scan is one pass over the table
without any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.sources.tables import read_table

# Known formats: kind, pattern, the group whose length counts, its least length.
FORMATS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]

WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Candidates: whole runs of the alphabet of at least a window, with a letter and a digit.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{20})(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])"
             r"[A-Za-z0-9+/_=-]++")
# Character class of a candidate and the entropy in bits from which a window of it counts as random.
CLASSES = [(r"^[0-9a-fA-F-]+$", 3.0), (r".", 3.7)]
# Random-looking strings that are no secrets: UUIDs, placeholders of documentation, alphabets and digit rows.
ALLOWED = [
    r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$",
    r"(?i)example|placeholder|changeme|your[_-]",
    r"(?i)abcdefgh|0123456789|1234567890",
]

_SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, keep) -> Column:
    """Places of a pattern's matches, leftmost first, for which ``keep(part, match)`` holds.

    The text between matches and the matches add up to each match's place.
    """
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
                         between.alias("before"))
    none = F.array().cast(f"array<{_SPAN}>")

    def add(acc: Column, m: Column) -> Column:
        start = acc["at"] + F.length(m["before"])
        end = start + F.length(m["whole"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(keep(m["part"], m["whole"]), F.concat(acc["found"], F.array(span)))
                        .otherwise(acc["found"]).alias("found"))

    found = F.aggregate(F.filter(parts, lambda m: m["whole"].isNotNull()),
                        F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda acc: acc["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row.

    Sliding by one character changes two counts: that of the character that
    enters and that of the one that leaves.  The sum of n * log2(n) over the
    counts follows from the change, so no window is counted anew.  0 for
    strings shorter than a window.
    """
    codes = F.transform(F.split(string, ""), lambda c: F.position(c, F.lit(ALPHABET)))
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])

    def step(acc: Column, place: Column) -> Column:
        enter, leave = place["enter"], F.coalesce(place["leave"], F.lit(0))
        slot = lambda n: F.get(weight, n)
        n_in, n_out = F.get(acc["counts"], enter), F.get(acc["counts"], leave)
        total = (
            F.when(enter == leave, acc["total"])
            .when(leave == 0, acc["total"] + slot(n_in + 1) - slot(n_in))
            .otherwise(acc["total"] + slot(n_in + 1) - slot(n_in) + slot(n_out - 1) - slot(n_out))
        )
        change = lambda n, i: n + F.when(i == enter, 1).otherwise(0) - F.when((i == leave) & (leave > 0), 1).otherwise(0)
        full = place["i"] >= window - 1
        entropy = F.when(full, F.lit(math.log2(window)) - total / window).otherwise(F.lit(0.0))
        return F.struct(F.transform(acc["counts"], change).alias("counts"), total.alias("total"),
                        F.greatest(acc["best"], entropy).alias("best"))

    places = F.transform(codes, lambda c, i: F.struct(
        i.alias("i"), c.alias("enter"), F.when(i >= window, F.get(codes, i - window)).alias("leave")))
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0.0).alias("best"))
    return F.aggregate(places, start, step, lambda acc: acc["best"])


def _random(candidate: Column, allowed: list[str]) -> Column:
    level = F.lit(None).cast("double")
    for pattern, threshold in reversed(CLASSES):
        level = F.when(candidate.rlike(pattern), F.lit(threshold)).otherwise(level)
    listed = F.lit(False)
    for pattern in allowed:
        listed = listed | candidate.rlike(pattern)
    return ~listed & (highest_entropy(candidate) >= level)


def secret_spans(text: Column, allowed: list[str] | None = None) -> Column:
    """Secrets of a text as sorted ``array<struct<start, rank, kind, end>>``, in code points, end exclusive.

    Kinds are those of ``FORMATS`` and ``entropy``: strings with a window of
    high entropy for their character class that no pattern of ``allowed``
    matches and no known format overlaps.  A null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    known = F.concat(*[
        _spans(text, kind, rank, pattern, group, lambda part, _, least=least: F.length(part) >= least)
        for rank, (kind, pattern, group, least) in enumerate(FORMATS)
    ])
    allowed = ALLOWED if allowed is None else allowed
    random = _spans(text, "entropy", len(FORMATS), CANDIDATE, 0, lambda _, whole: _random(whole, allowed))
    new = F.filter(random, lambda r: ~F.exists(known, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return F.array_sort(F.concat(known, new))


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each secret, or run of overlapping secrets, replaced by ``mark``; null stays null."""
    def cut(acc: Column, s: Column) -> Column:
        piece = F.concat(F.substring(text, acc["end"] + 1, s["start"] - acc["end"]), F.lit(mark))
        return F.struct(F.greatest(acc["end"], s["end"]).alias("end"),
                        F.when((s["start"] >= acc["end"]), F.concat(acc["parts"], F.array(piece)))
                        .otherwise(acc["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(spans, start, cut, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(text, acc["end"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["rank"] < len(FORMATS))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
                        count("entropy"))
