"""Quality rules: repetition and length counts, and a perplexity band for each language."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.ngrams import LEAST_SHARE, ORDER, BackoffModel, count_grams, entries_of
from perkline.llm.pieces import text_groups
from perkline.llm.storage import stored
from perkline.operators.joins import broadcast_if_small
from perkline.sources.tables import read_table

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
# A document is rejected if its log10 perplexity lies this many times the width of the
# middle half of its language's documents outside that half; the width counts as 0.005 at least.
# A mean over fewer characters varies more, by the root of their number, so texts shorter
# than their language's median have that much more room.
BAND_WIDTHS, LEAST_WIDTH = 3.0, 0.005

_word = re.compile(r"[^\x20\x09-\x0D]+")


def _spelled(text: str | None) -> str:
    return " ".join(_word.findall((text or "").lower()))


def _discounts(level: DataFrame) -> list[float]:
    """What is taken from counts of one, two and more, by how many n-grams have counts of one to four."""
    seen = dict(level.where("n <= 4").groupBy("n").count().collect())
    seen = [max(1, seen.get(k, 0)) for k in range(1, 5)]
    y = seen[0] / (seen[0] + 2 * seen[1])
    return np.clip([k - (k + 1) * y * seen[k] / seen[k - 1] for k in (1, 2, 3)], 0.1, [0.9, 1.8, 2.7]).tolist()


def kneser_ney(counts: DataFrame, least_share: float = LEAST_SHARE) -> BackoffModel:
    """Interpolated modified Kneser-Ney model from counts of all n-grams (``gram, n``).

    Shorter n-grams count the distinct characters seen before them.  Every n-gram
    gets its probability in a table, from the whole tables of all orders.  Those
    of at least ``least_share`` of the corpus are in the model's arrays; ``rare``
    has the others of the longest order as ``gram, log10_p``.  For characters
    never seen after a context, the arrays have what its frequent n-grams leave.
    """
    level = stored(counts.select("gram", "n", F.col("n").alias("times")), "order-grams")
    limit = least_share * (level.agg(F.sum("times")).first()[0] or 0)
    tables = [level]
    for n in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(2 ** (16 * n) - 1).alias("gram")
        tables.append(stored(tables[-1].groupBy(shorter).agg(
            F.count(F.lit(1)).alias("n"), F.sum("times").alias("times")), "order-grams"))
    levels, floor, priced = [], -np.log10(2**16), None
    for n, table in enumerate(reversed(tables), start=1):
        one, two, more = _discounts(table)
        cut = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        table = table.withColumns({"context": F.shiftrightunsigned("gram", 16), "cut": cut})
        given = stored(table.groupBy("context").agg(
            F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("share"),
            F.sum("times").alias("context_times")), "contexts")
        if priced is None:
            table = table.withColumn("below", F.lit(float(10.0**floor)))
        else:
            shorter = F.col("gram").bitwiseAND(2 ** (16 * (n - 1)) - 1)
            table = table.withColumn("shorter", shorter).join(
                priced.select(F.col("gram").alias("shorter"), F.col("p").alias("below")), "shorter")
        p = (F.col("n") - F.col("cut")) / F.col("total") + F.col("share") * F.col("below")
        priced = stored(table.join(given, "context").select("gram", "times", "below", p.alias("p")), "priced-grams")
        left = given.where(F.col("context_times") >= limit).select("context", "share").toArrow()
        contexts = left["context"].to_numpy().view("uint64")
        order = np.argsort(contexts)
        contexts, share = contexts[order], left["share"].to_numpy()[order]
        rows = priced.where(F.col("times") >= limit).select("gram", "below", "p").toArrow()
        keys = rows["gram"].to_numpy().view("uint64")
        order = np.argsort(keys)
        keys, below, p = keys[order], rows["below"].to_numpy()[order], rows["p"].to_numpy()[order]
        # A frequent n-gram has a frequent context.
        place = np.searchsorted(contexts, keys >> np.uint64(16))
        # What is left for characters without an entry, over what the shorter context gives them.
        spare = 1 - np.bincount(place, p, len(contexts))
        spare = spare / np.maximum(1e-9, 1 - np.bincount(place, below, len(contexts)))
        levels.append((keys, np.log10(p), contexts, np.log10(np.maximum(spare, share))))
    rare = priced.where(F.col("times") < limit).select("gram", F.log10("p").alias("log10_p"))
    return BackoffModel(levels, floor, rare)


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows of eight."""
    text = text or ""
    words = _word.findall(text)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    runs = len(words) - WINDOW + 1
    if runs > 1:
        number: dict[str, int] = {}
        codes = np.array([number.setdefault(w, len(number)) for w in words], dtype="uint64")
        windows = np.zeros(runs, dtype="uint64")
        for k in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + runs]
            windows ^= windows >> np.uint64(29)
        _, place, n = np.unique(windows, return_inverse=True, return_counts=True)
        twice = (n[place] > 1).astype("int64")
        change = np.zeros(len(words) + 1, dtype="int64")
        change[:runs] += twice
        change[WINDOW:] -= twice
        repeated = int((np.cumsum(change) > 0).sum())
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated)


def judge_quality(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts, perplexity and verdict for every document.

    Returns the key (of any type), ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, log10_perplexity, base_failed, kept``.  A null
    text has no words and fails.  The model and the bands are made from all
    documents given; those without a language form a group of their own.  Frequent
    n-grams are looked up where the text is read, rare ones by a join.
    """
    source = docs.select(F.col(key_col), F.col(text_col).cast("string").alias("text"),
                         F.col(lang_col).cast("string").alias("lang"))
    model = kneser_ney(count_grams(source, _spelled))
    grams, log10_p = model.levels[-1][:2]
    kind = source.schema[0].dataType.simpleString()

    def measure(batches):
        for batch in batches:
            langs = batch.column(2)
            at = 0
            for keys, texts in text_groups([batch.select([0, 1])], 128):
                scores, lengths, rest = entries_of([_spelled(t) for t in texts], grams, log10_p)
                columns = [pa.array(c, pa.int64()) for c in zip(*map(text_counts, texts))]
                yield pa.RecordBatch.from_arrays(
                    [keys, langs.slice(at, len(texts)), *columns, pa.array(scores),
                     pa.array(lengths), rest],
                    names=[key_col, "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "frequent_p", "length", "rest"])
                at += len(texts)

    measured = stored(source.mapInArrow(
        measure, f"`{key_col}` {kind}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                 "n_repeat_words long, frequent_p double, length long, rest array<long>")
        .withColumn("at_row", F.monotonically_increasing_id()), "quality")
    # The model has every n-gram of these texts.  A few numbers for each text: stored, so that
    # small ones are broadcast and texts stay where they are.
    rare = stored(measured.select("at_row", F.explode("rest").alias("gram")).join(model.rare, "gram")
                  .groupBy("at_row").agg(F.sum("log10_p").alias("rare_p")), "rare-grams")
    perplexity = -(F.col("frequent_p") + F.coalesce("rare_p", F.lit(0.0))) / F.col("length")
    measured = measured.drop("rest").join(rare, "at_row", "left").withColumn("log10_perplexity", perplexity).drop(
        "at_row", "frequent_p", "rare_p")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    half = F.percentile_approx("log10_perplexity", [0.25, 0.75], 10_000)
    # One row for each language; the rows joined to it may carry whole documents.
    bands = broadcast_if_small(stored(measured.where(~failed).groupBy(F.col("lang").alias("of")).agg(
        half.alias("half"), F.percentile_approx("length", 0.5, 10_000).alias("typical")), "bands"), what="languages")
    low, high = F.col("half")[0], F.col("half")[1]
    shorter = F.sqrt(F.greatest(F.lit(1.0), F.col("typical") / F.col("length")))
    room = BAND_WIDTHS * F.greatest(high - low, F.lit(LEAST_WIDTH)) * shorter
    inside = F.coalesce(F.col("log10_perplexity").between(low - room, high + room), F.lit(True))
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left").withColumn(
        "kept", ~F.col("base_failed") & inside).drop("lang", "length", "of", "half", "typical")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for each document."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "log10_perplexity")
