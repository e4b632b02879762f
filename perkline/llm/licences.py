"""Licence notices in texts, found through a positional index of rare words."""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.licence_notices import NOTICES
from perkline.llm.pieces import text_groups
from perkline.sources.tables import read_table

# Key phrases that give a label wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Of every stretch of so many words, the rarest words of each possible notice are looked up in the index.
STRETCH, RARE_WORDS = 256, 12
# How many of them must stand in place, how far they may have moved, and the
# share of a notice's pairs of words that the text must have there.
LEAST_WORDS, SLACK, LEAST_SHARE = 3, 3, 0.5

_word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and other characters, with A-Z in lower case."""
    return _word.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _vocabulary() -> set[bytes]:
    return {w for _, _, wording in NOTICES for w in words_of(wording)}


def document_frequency(docs: DataFrame, text_col: str = "text") -> dict[bytes, int]:
    """In how many documents each word of the notices stands; at most one row for each such word."""
    def count(batches):
        vocabulary, found = _vocabulary(), Counter()
        for _, texts in text_groups(batches):
            for text in texts:
                found.update(vocabulary.intersection(words_of(text)))
        yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())},
                                         pa.schema([("word", pa.binary()), ("n", pa.int64())]))

    counted = docs.select(F.lit(0), F.col(text_col).cast("string")).mapInArrow(count, "word binary, n long")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class Notice:
    """One wording of a licence."""

    def __init__(self, label: str, keys: list[str], wording: str):
        self.label, self.words = label, words_of(wording)
        self.keys = [words_of(key) for key in keys]
        self.key_words = frozenset(w for key in self.keys for w in key)
        self.pairs = set(zip(self.words, self.words[1:]))
        self.room = SLACK + len(self.words) // 5

    def likeness(self, words: list[bytes], start: int) -> float:
        """Share of its pairs of words in a text around the place where it would start; 0 without its key phrases."""
        part = words[max(0, start - self.room):max(0, start + len(self.words) + self.room)]
        if not self.key_words.issubset(part) or not all(places(part, key) for key in self.keys):
            return 0.0
        return len(self.pairs.intersection(zip(part, part[1:]))) / len(self.pairs)


class NoticeIndex:
    """Places of words in the notices.

    Each text's rarest licence words are looked up.  Where several agree on the
    start of a notice, the notice is compared with the text.
    """

    def __init__(self, frequency: dict[bytes, int], documents: int):
        self.notices = [Notice(*notice) for notice in NOTICES]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, notice in enumerate(self.notices):
            for place, word in enumerate(notice.words):
                self.postings[word].append((number, place))
        idf = {w: math.log((documents + 1) / (frequency.get(w, 0) + 0.5)) for w in self.postings}
        self.rank = {w: k for k, w in enumerate(sorted(idf, key=lambda w: (-idf[w], w)))}

    def starts(self, words: list[bytes], wanted: set[int]) -> list[tuple[int, int]]:
        """Numbers of notices and where they may start: for each place, the start most words agree on."""
        votes: dict[int, dict[int, set[bytes]]] = defaultdict(lambda: defaultdict(set))
        for first in range(0, len(words), STRETCH):
            part = words[first:first + STRETCH]
            present = set(part)
            rare = set().union(*(heapq.nsmallest(RARE_WORDS, present.intersection(self.notices[k].words), key=self.rank.get)
                                 for k in wanted))
            for place, word in enumerate(part, first):
                if word in rare:
                    for number, own in self.postings[word]:
                        if number in wanted:
                            votes[number][place - own].add(word)
        found = []
        for number, at in votes.items():
            best = None  # the strongest start among those close to one another
            for start in sorted(at):
                near = len(set().union(*(at.get(start + d, ()) for d in range(-SLACK, SLACK + 1))))
                if near < LEAST_WORDS:
                    continue
                if best and start - best[1] > SLACK:
                    found.append((number, best[1]))
                    best = None
                best = max(best or (0, start), (near, start), key=lambda x: x[0])
            if best:
                found.append((number, best[1]))
        return found

    def labels(self, words: list[bytes]) -> dict[str, float]:
        """Licences whose notices stand in a text, with their likeness."""
        present = set(words)
        wanted = {k for k, notice in enumerate(self.notices) if notice.key_words <= present}
        return self.verified(words, self.starts(words, wanted)) if wanted else {}

    def verified(self, words: list[bytes], starts: list[tuple[int, int]]) -> dict[str, float]:
        """Licences whose notices do stand at the given starts.

        The notice with most in common with the text comes first, and no word counts for two notices.
        """
        common = [(-self.notices[k].likeness(words, start) * len(self.notices[k].pairs), k, start) for k, start in starts]
        left, found = list(words), {}
        for _, number, start in sorted(c for c in common if c[0]):
            notice = self.notices[number]
            share = notice.likeness(left, start)
            if share >= LEAST_SHARE:
                found[notice.label] = max(share, found.get(notice.label, 0.0))
                for place in range(max(0, start), min(len(left), start + len(notice.words))):
                    if left[place] in notice.words:
                        left[place] = b""
        return found


def places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where the words of a phrase stand one after another."""
    found, at = [], -1
    for _ in range(words.count(phrase[0])):
        at = words.index(phrase[0], at + 1)
        if words[at:at + len(phrase)] == phrase:
            found.append(at)
    return found


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence labels of every text.

    Returns the id, ``n_words``, the places of key phrases (``phrase_places``,
    word numbers from 0, ascending), their labels (``phrase_labels``), the labels
    of notices found through the index (``notice_labels``; both sorted), and
    ``score``: 1 for a text with a key phrase, else the largest likeness of a
    notice, else 0.  A null text is an empty one; repeated
    rows and null ids are kept.  The inverse document frequencies by which
    words are rare come from all documents.
    """
    index = NoticeIndex(document_frequency(docs, text_col), docs.count())
    phrases = [(words_of(phrase), label) for phrase, label in PHRASES.items()]
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    kind = source.schema[0].dataType.simpleString()

    def find(batches):
        for keys, texts in text_groups(batches, 512):
            rows = []
            for text in texts:
                words = words_of(text)
                at = [(p, label) for phrase, label in phrases for p in places(words, phrase)]
                notices = index.labels(words)
                rows.append((len(words), sorted(p for p, _ in at), sorted({x for _, x in at}), sorted(notices),
                             1.0 if at else max(notices.values(), default=0.0)))
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(
                [keys, *columns], names=[id_col, "n_words", "phrase_places", "phrase_labels", "notice_labels", "score"])

    return source.mapInArrow(find, f"`{id_col}` {kind}, n_words long, phrase_places array<long>, "
                                   "phrase_labels array<string>, notice_labels array<string>, score double")


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document, and where."""
    found = find_licences(read_table(spark, data_dir, "documents"))
    labels = F.array_sort(F.array_union("phrase_labels", "notice_labels"))
    return found.select(
        "doc_id", "n_words", F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min("phrase_places").alias("first_word"), F.array_max("phrase_places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), "score")
