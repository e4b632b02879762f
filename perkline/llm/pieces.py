"""Texts as a public BPE vocabulary sees them: split into pieces, each with its ids.

A BPE vocabulary never merges across the pieces of its split pattern, so the ids
of a text are the ids of its pieces in order.  Running text repeats its words,
which makes it far cheaper to encode each piece once per worker and to join the
stored ids than to encode every text from its characters.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex

# White space in Unicode's sense, as the tokenizer files mean it by \s.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Pieces kept per worker before the store is emptied and filled again.
MAX_STORED_PIECES = 500_000


# Split patterns; {L}, {N} and {S} are the members of a class of letters, numbers and white space.
_WORDS = "'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^{S}{L}{N}]+"
_BYTES = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"


def _latin(category: str) -> str:
    """The Latin-1 characters of a general category; small classes match fastest."""
    return "".join(chr(c) for c in range(256) if unicodedata.category(chr(c))[0] == category)


def _is_latin(text: str) -> bool:
    try:
        return text.isascii() or text.encode("latin-1") is not None
    except UnicodeEncodeError:
        return False


class Splitter:
    """Splits texts as the given tokenizer file does (``tokenizers`` JSON).

    Two kinds of file are understood: byte-level BPE, whose pieces carry their
    leading space, and lower-casing BPE with word ends, which drops white space.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.model = spec["model"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.lowercase = spec["normalizer"] is not None
        pattern = _WORDS if self.lowercase else _BYTES
        self._find = regex.compile(pattern.format(L=r"\p{L}", N=r"\p{N}", S=_SPACE)).findall
        latin = {"L": _latin("L"), "N": _latin("N"), "S": "\t-\r \x85\xa0"}
        self._find_latin = re.compile(pattern.format(**latin)).findall
        self._path, self._known, self._new = path, set(), set()

    def _has_new_characters(self, text: str) -> bool:
        """Whether a text has characters that Python's Unicode tables lack; the library may know them."""
        if unseen := set(text) - self._known:
            self._new |= {c for c in unseen if unicodedata.category(c) == "Cn"}
            self._known |= unseen
        return bool(self._new) and not self._new.isdisjoint(text)

    def _plain(self, text: str) -> list[str]:
        if not _is_latin(text) and self._has_new_characters(text):
            tokenizer = _tokenizer(self._path)
            text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
            return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        if self.lowercase:
            if not text.isascii():
                # Lower case here goes character by character: no final sigma.
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            text = text.lower()
        return self._find_latin(text) if _is_latin(text) else self._find(text)

    def split(self, text: str) -> list[str]:
        """The pieces of a text; special tokens written out in it are pieces too."""
        if self._added is None or not self._added.search(text):
            return self._plain(text)
        out: list[str] = []
        for part in self._added.split(text):
            out += [part] if part in self.added else self._plain(part)
        return out


class PieceIds:
    """Ids of each piece as unsigned 32-bit bytes, computed when first asked for."""

    def __init__(self, splitter: Splitter, encode: Callable[[list[str]], Iterable[tuple[str, bytes]]]):
        self._splitter, self._encode = splitter, encode
        self._added = {piece: np.array([i], dtype="<u4").tobytes() for piece, i in splitter.added.items()}
        self._ids = dict(self._added)
        self.largest_id = max([*splitter.model["vocab"].values(), *splitter.added.values()])

    def of(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of whole texts; a null text is an empty one."""
        if len(self._ids) >= MAX_STORED_PIECES:
            self._ids = dict(self._added)
        split = [self._splitter.split(text or "") for text in texts]
        if new := set().union(*split).difference(self._ids):
            self._ids.update(self._encode(list(new)))
        return [np.frombuffer(b"".join(map(self._ids.__getitem__, pieces)), dtype="<u4") for pieces in split]


class JoinedEncoder:
    """Encodes many pieces as one text, which costs far less than one call for each.

    Pieces that are sure to be split again where they were joined are joined;
    the ids are then cut where the pieces end.
    """

    def __init__(self, tokenizer, splitter: Splitter):
        self._tokenizer = tokenizer
        suffix = splitter.model.get("end_of_word_suffix")
        self._words = bool(suffix)
        names = [""] * (max([*splitter.model["vocab"].values(), *splitter.added.values()]) + 1)
        for name, i in splitter.model["vocab"].items():
            names[i] = name
        # A token ends a word, or is as many bytes long as its name has characters.
        self._weight = np.array([name.endswith(suffix) if suffix else len(name) for name in names], dtype="int64")

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        joined = pieces if self._words else [p for p in pieces if p[0] == " " and len(p) > 1 and not p.isspace()]
        alone = [] if self._words else [p for p in pieces if p[0] != " " or len(p) == 1 or p.isspace()]
        if joined:
            text = (" " if self._words else "").join(joined)
            ids = self._encode([text])[0]
            if self._words:
                ends = np.arange(1, len(joined) + 1)
            else:
                ends = np.cumsum([*map(len, joined)] if text.isascii() else [len(p.encode()) for p in joined])
            reached = np.cumsum(self._weight[ids])
            cuts = np.searchsorted(reached, ends)
            if reached[-1] == ends[-1] and (reached[cuts] == ends).all():
                flat, cuts = ids.tobytes(), [0, *(4 * cuts + 4).tolist()]
                yield from zip(joined, map(flat.__getitem__, map(slice, cuts, cuts[1:])))
            else:
                alone = pieces
        yield from zip(alone, (ids.tobytes() for ids in self._encode(alone)))


@functools.cache
def _tokenizer(path: str):
    """A vocabulary file as the ``tokenizers`` library reads it."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.cache
def library_ids(path: str) -> PieceIds:
    """Piece ids by the ``tokenizers`` library, one store for each worker process."""
    splitter = Splitter(path)
    return PieceIds(splitter, JoinedEncoder(_tokenizer(path), splitter))


def text_groups(batches: Iterator[pa.RecordBatch], rows: int = 64) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Batches of ``(key, text)`` in small groups, so that few texts are Python strings at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.column(0), part.column(1).to_pylist()
