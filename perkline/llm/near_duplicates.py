"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, grouping.

Texts with the same set of word shingles are one class from the start, so a
group of copies costs as much as one text.  Classes that agree in a band of
their signatures are candidates; links are confirmed on the full sets.  In a
large group each text is first compared with the group's most central one.
Texts that this leaves apart are compared only where they share a shingle that
is rare enough for a link to be possible, which loses none.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.pieces import text_groups
from perkline.llm.storage import stored
from perkline.sources.tables import read_table

SHINGLE_WORDS, LEAST_PERCENT = 5, 75
# 32 bands of 4: two sets of similarity 0.75 share no band once in 200,000 times.
HASHES, BAND = 128, 4
# Signatures estimate the similarity with a deviation below 0.04; pairs this far under the limit are no links.
LEAST_ESTIMATE = 0.55
FILTER_BITS = 2**26
# Places of the table that tells how common a shingle is; shingles that share one count together.
COUNT_SLOTS = 2**22

_word = re.compile(rb"[^\x20\x09-\x0D]+")
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """64-bit hashes of words, kept while there are few enough."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        found = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return found


_hashes = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words; a shorter text is one run, an empty one none."""
    words = _word.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return np.empty(0, dtype="uint64")
    codes = np.fromiter(map(_hashes.__getitem__, words), dtype="uint64", count=len(words))
    size = min(SHINGLE_WORDS, len(words))
    runs = len(words) - size + 1
    total = np.full(runs, size, dtype="uint64")
    for k in range(size):
        total = _mixed(total * _GOLDEN + codes[k:k + runs])
    return np.unique(total)


def signature(elements: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of a set of at least one element.

    Each element visits the places of the signature in a random order of its
    own (a shuffle drawn step by step) and offers a value between j and j + 1
    at its j-th stop.  Once every place holds a value below j + 1, later stops
    cannot change it and the search ends; large sets need two or three.
    """
    values = np.full(HASHES, np.inf)
    order = np.tile(np.arange(HASHES, dtype="uint8"), (len(elements), 1))
    rows = np.arange(len(elements))
    for j in range(HASHES):
        drawn = _mixed(elements + np.uint64((j + 1) * int(_GOLDEN) % 2**64))
        other = j + ((drawn & np.uint64(0xFFFFFF)) % np.uint64(HASHES - j)).astype("int64")
        place = order[rows, other]
        order[rows, other] = order[:, j]
        np.minimum.at(values, place, j + (drawn >> np.uint64(24)) * 2.0**-40)
        if values.max() < j + 1:
            break
    return values


def _sketches(docs: DataFrame) -> DataFrame:
    """Per document: size and digest of its set, band hashes, and 16 bits of each signature value."""
    def sketch(batches):
        for keys, texts in text_groups(batches):
            rows = []
            for text in texts:
                found = shingles(text)
                if not len(found):
                    rows.append((0, None, None, None))
                    continue
                bits = _mixed(signature(found).view("uint64"))
                bands = np.zeros(HASHES // BAND, dtype="uint64")
                for k in range(BAND):
                    bands = _mixed(bands * _GOLDEN + bits[k::BAND])
                bands = _mixed(bands + np.arange(len(bands), dtype="uint64"))
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).hexdigest(),
                             bands.view("int64"), bits.astype("uint16").tobytes()))
            types = [pa.int64(), pa.string(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [keys, *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                names=["id", "n_shingles", "digest", "bands", "signature"])

    return docs.mapInArrow(sketch, "id long, n_shingles long, digest string, bands array<long>, signature binary")


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` whose signatures don't rule out a link."""
    def keep(batches):
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype="uint16").reshape(-1, HASHES)
                          for k in (2, 3))
            yield batch.filter(pa.array((one == other).mean(axis=1) >= LEAST_ESTIMATE)).select(["a", "b"])

    own = classes.select("id", "signature")
    joined = (
        pairs.join(own.withColumnsRenamed({"id": "a", "signature": "sign_a"}), "a")
        .join(own.withColumnsRenamed({"id": "b", "signature": "sign_b"}), "b")
    )
    return joined.select("a", "b", "sign_a", "sign_b").mapInArrow(keep, "a long, b long")


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the slot of each id is set; other ids may share a slot.

    It spares most texts that are in no pair from being cut into shingles and
    moved.  However many ids there are, it has ``FILTER_BITS`` bits.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 5).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(slot & 31 AS INT))")).alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 32, dtype="uint32")
    bitmap[words["at"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _shingle_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, shingles`` for at least the ids given."""
    bitmap = _id_filter(ids)

    def sets(batches):
        for batch in batches:
            slots = batch.column(2).to_numpy()
            wanted = bitmap[slots >> 5] >> (slots & 31).astype("uint32") & 1 == 1
            for keys, texts in text_groups([batch.filter(pa.array(wanted)).select([0, 1])]):
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array([shingles(t).tobytes() for t in texts], pa.binary())], names=["id", "shingles"])

    slots = docs.where("id IS NOT NULL").withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)))
    return stored(slots.select("id", "text", "slot").mapInArrow(sets, "id long, shingles binary")
                  .dropDuplicates(["id"]), "shingle-sets")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of document ids that are similar enough on their full shingle sets."""
    def similar(batches):
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = (np.frombuffer(x.as_buffer(), dtype="uint64") for x in (one, other))
                shared = len(one) + len(other) - len(np.union1d(one, other))
                keep.append(100 * shared >= LEAST_PERCENT * (len(one) + len(other) - shared))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    joined = (
        pairs.join(sets.withColumnsRenamed({"id": "a", "shingles": "set_a"}), "a")
        .join(sets.withColumnsRenamed({"id": "b", "shingles": "set_b"}), "b")
    )
    return joined.select("a", "b", "set_a", "set_b").mapInArrow(similar, "a long, b long")


def _commonness(sets: DataFrame) -> np.ndarray:
    """For each slot of shingles, how many there are in all sets: 0, 1 or, from 2 on, eight steps for each doubling."""
    def count(batches):
        total = np.zeros(COUNT_SLOTS, dtype="int64")
        for batch in batches:
            for found in batch.column(0):
                np.add.at(total, np.frombuffer(found.as_buffer(), dtype="uint64") % np.uint64(COUNT_SLOTS), 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])

    rows = sets.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    steps = np.zeros(COUNT_SLOTS, dtype="uint16")
    steps[rows["slot"].to_numpy()] = 1 + np.round(8 * np.log2(rows["n"].to_numpy()))
    return steps


def _sharing_rare(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that can be similar enough, of those in ``roots`` (``id, root``) whose root differs.

    All sets are put in one order, rare shingles first.  Two sets that need
    ``k`` shingles in common have the first of them no later than ``k`` places
    before the end of either.  Texts that differ from the bulk of a group by
    too much thus meet only where they share what sets them apart.
    """
    common = _commonness(sets)

    def first_places(batches):
        for batch in batches:
            for doc, root, found in zip(*batch.columns):
                found = np.frombuffer(found.as_buffer(), dtype="uint64")
                steps = common[found % np.uint64(COUNT_SLOTS)]
                places = np.lexsort((found, steps))[:len(found) * (100 - LEAST_PERCENT) // 100 + 1]
                places = np.arange(len(places))[steps[places] > 1], places[steps[places] > 1]
                n = len(places[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[places[1]].view("int64")), pa.array(places[0]), pa.array(np.full(n, len(found))),
                     pa.array(np.full(n, doc.as_py())), pa.array(np.full(n, root.as_py()))],
                    names=["shingle", "place", "size", "id", "root"])

    places = stored(sets.join(roots, "id").select("id", "root", "shingles").mapInArrow(
        first_places, "shingle long, place long, size long, id long, root long"), "rare-shingles")
    small, large = (places.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("place", "size", "id", "root")])
                    for side in "ab")
    # The least overlap of two sets with these sizes, rounded up.
    least = F.ceil(LEAST_PERCENT * (F.col("size_a") + F.col("size_b")) / (100 + LEAST_PERCENT) - 1e-9)
    return (
        small.where(F.col("place_a") <= F.col("size_a") * (1 - 2 * LEAST_PERCENT / (100 + LEAST_PERCENT)) + 1e-9)
        .join(large, "shingle")
        .where((F.struct("size_a", "id_a") < F.struct("size_b", "id_b")) & (F.col("root_a") != F.col("root_b"))
               & (F.col("place_a") <= F.col("size_a") - least) & (F.col("place_b") <= F.col("size_b") - least))
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    )


def connected(links: DataFrame) -> DataFrame:
    """Groups of linked nodes: ``node, root`` for every node of ``links`` (``a, b``), root the smallest of its group.

    Union-find in rounds.  Every node points to its smallest neighbour if that
    is smaller, pointers are followed to their ends, and the links are
    rewritten between the ends until none is left.
    """
    links = stored(links.where("a <> b"), "links")
    found = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
                       .select("node", F.least("node", "root").alias("root")), "roots")
        while True:
            above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
            moved = stored(roots.join(above, "root").select("node", "top", (F.col("top") < F.col("root")).alias("up")),
                           "roots")
            roots = moved.select("node", F.col("top").alias("root"))
            if moved.where("up").isEmpty():
                break
        new = lambda side: roots.withColumnsRenamed({"node": side, "root": f"{side}_root"})
        links = stored(links.join(new("a"), "a").join(new("b"), "b")
                       .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).where("a <> b").distinct(), "links")
        if found is None:
            found = roots
        else:
            later = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
            found = stored(found.join(later, "root", "left").select("node", F.coalesce("top", "root").alias("root")),
                           "roots")
    return found if found is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by 75 percent or more of their union.

    Returns ``doc_id, n_shingles, component_id`` (the smallest id that can be
    reached over links) and ``kept`` (whether that is the document itself).
    Texts without words, null texts among them, are linked with nothing.  A row
    with a null id is linked with nothing either: its ``component_id`` is null
    and it is kept.  A repeated id stands for one text that was delivered again.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(_sketches(docs), "sketches")
    classes = stored(
        sketches.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("signature").alias("signature")),
        "classes")
    members = classes.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "band"), "band-members")

    # First each class with the most central one it shares a band with: one pair for each class, however large the group.
    central = members.groupBy("id").agg(F.struct((-F.sum("n")).alias("n"), "id").alias("rank"))
    members = stored(members.join(central, "id").select("band", "id", "rank"), "band-members")
    hubs = members.groupBy("band").agg(F.min("rank").alias("hub"))
    stars = (members.join(hubs, "band").groupBy("id").agg(F.min("hub").alias("hub"))
             .select(F.col("id").alias("a"), F.col("hub.id").alias("b")).where("a <> b"))
    pairs = stored(_estimated(stars, classes), "pairs")
    links = stored(_verified(pairs, _shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs)), "links")
    roots = connected(links)

    # Then what shares a band but is not connected yet.
    grouped = stored(members.select("band", "id").join(roots.withColumnRenamed("node", "id"), "id", "left")
                     .select("band", "id", F.coalesce("root", "id").alias("root")), "band-members")
    mixed = grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = stored(grouped.join(mixed.select("band"), "band").select("id", "root").distinct(), "apart")
    if not apart.isEmpty():
        sets = _shingle_sets(apart.select("id"), docs)
        rest = stored(_estimated(_sharing_rare(sets, apart), classes), "pairs")
        roots = connected(links.union(_verified(rest, sets)))

    known = classes.select("digest", F.col("id").alias("node")).join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("root"))
    return (
        sketches.select("id", "n_shingles", "digest").join(stored(known, "classes"), "digest", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles",
                F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents; the smallest id of each group is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
