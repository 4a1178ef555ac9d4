"""Byte-level BPE: encode texts to token ids and decode them again.

A word starts as its bytes. A segment tree over the ranks of adjacent pairs
keeps the leftmost pair of the lowest rank at its root; merging it changes
three leaves, each in a logarithmic number of steps, until no pair has a rank.
The trees of many words are rows of one numpy array and take their steps
together. Words seen before come from a bounded cache.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F, types as T

from ledgerflow.llm.text import whole_text

#: How a text is cut into words before merging; a blank belongs to the word after it.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Ranges of letters and numbers that came after Unicode 15.1; vocabularies were made before
#: and count them as other signs.
NEWER_CHARACTERS = (
    (0x558, 0x558), (0x58B, 0x58C), (0x88F, 0x88F), (0xC5C, 0xC5C), (0xCDC, 0xCDC), (0x208F, 0x208F),
    (0x209D, 0x209F), (0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4), (0xA7DD, 0xA7DD), (0xA7E2, 0xA7E2),
    (0xA7F1, 0xA7F1), (0xAB6C, 0xAB6D), (0x107BB, 0x107BF), (0x10940, 0x10959), (0x10EC5, 0x10EC7),
    (0x10ED9, 0x10EEE), (0x11B0A, 0x11B0A), (0x11DB0, 0x11DDB), (0x11DE0, 0x11DE9), (0x11DF1, 0x11DF1),
    (0x1246F, 0x1246F), (0x12475, 0x1247F), (0x12550, 0x12686), (0x16EA0, 0x16EB8), (0x16EBB, 0x16ED3),
    (0x16FF2, 0x16FF6), (0x187F8, 0x187FF), (0x18CD6, 0x18CDA), (0x18D09, 0x18D20), (0x18D80, 0x18DF2),
    (0x18E00, 0x19191), (0x191A0, 0x191D2), (0x1B123, 0x1B128), (0x1B168, 0x1B168), (0x1D6A6, 0x1D6A6),
    (0x1DF1F, 0x1DF24), (0x1DF2B, 0x1DF81), (0x1DF90, 0x1DF96), (0x1DFCD, 0x1DFFF), (0x1E6C0, 0x1E6DE),
    (0x1E6E0, 0x1E6E2), (0x1E6E4, 0x1E6E5), (0x1E6E7, 0x1E6ED), (0x1E6F0, 0x1E6F4), (0x1E6FE, 0x1E6FF),
    (0x2B73A, 0x2B73F), (0x2B81E, 0x2B81E), (0x2CEA2, 0x2CEAD), (0x323B0, 0x33479), (0x3D000, 0x3FC3F))
BEYOND_LATIN = re.compile("[\u0558-\U0010ffff]")
NO_PAIR = np.int64(1) << 62
CACHED_WORDS = 500_000
#: Leaves of all trees that are worked on together.
LEAVES = 1 << 19
#: Characters of text that are encoded together, unless one text has more.
CHUNK = 1 << 19


def byte_letters() -> dict[str, int]:
    """The printable letter that a vocabulary file writes for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Bpe:
    """A vocabulary file's merges, as arrays, with a cache of encoded words."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in self.special}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.words = regex.compile(WORDS)
        newer = "".join(f"{chr(a)}-{chr(b)}" for a, b in NEWER_CHARACTERS)
        self.newer = re.compile(f"[{newer}]")
        self.careful_words = regex.compile(
            WORDS.replace(r"[^\s\p{L}\p{N}]", "OTHER").replace(r"\p{L}", rf"[\p{{L}}--[{newer}]]")
            .replace(r"\p{N}", rf"[\p{{N}}--[{newer}]]")
            .replace("OTHER", rf"[[^\s\p{{L}}\p{{N}}]||[{newer}]]"), regex.V1)
        self.cut = regex.compile("(" + "|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}

    def leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """rank * width + place of each pair, or NO_PAIR; ids below 0 stand for the end of a word."""
        key = (left << 32) | np.maximum(right, 0)
        spot = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = (self.pairs[spot] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[spot] * width + at, NO_PAIR)

    def merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Token ids, as 32-bit numbers, of words of at most ``width`` bytes, a power of two."""
        n, lengths = len(words), np.fromiter(map(len, words), np.int64, len(words))
        ids = np.full((n, width + 1), -1, np.int64)
        ids[np.arange(width + 1) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NO_PAIR, np.int64)
        tree[:, width:] = self.leaves(ids[:, :-1], ids[:, 1:], np.arange(width), width)
        level = width
        while level > 1:
            np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2], out=tree[:, level // 2:level])
            level //= 2
        row = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(row):
            rank, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            following, previous = np.minimum(after[row, gone], width), before[row, at]
            token = self.merged[rank]
            ids[row, at], ids[row, gone] = token, -1
            after[row, at], before[row, following] = following, at
            self._put(tree, row, gone, np.full(len(row), NO_PAIR), width)
            self._put(tree, row, at, self.leaves(token, ids[row, following], at, width), width)
            had = np.flatnonzero(previous >= 0)
            self._put(tree, row[had], previous[had],
                      self.leaves(ids[row[had], previous[had]], token[had], previous[had], width), width)
            row = row[tree[row, 1] < NO_PAIR]
        kept = ids >= 0
        flat, ends = ids[kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    @staticmethod
    def _put(tree: np.ndarray, row: np.ndarray, place: np.ndarray, value: np.ndarray, width: int) -> None:
        """Change one leaf in each of some trees, and what stands above it."""
        inside = place < width
        node = place + width
        if not inside.all():
            row, node, value = row[inside], node[inside], value[inside]
        tree[row, node] = value
        for _ in range(width.bit_length() - 1):
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    def learn(self, words: set[str]) -> None:
        """Put words into the cache, those of like length together."""
        by_width: dict[int, list[str]] = {}
        for word in words:
            by_width.setdefault(1 << (len(word.encode()) - 1).bit_length(), []).append(word)
        for width, group in by_width.items():
            step = max(1, LEAVES // width)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                self.cache.update(zip(part, self.merge([w.encode() for w in part], width)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the vocabulary's special tokens are known by their text."""
        pieces = [self._words(t) for t in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        self.cache.update((t, np.int32(i).tobytes()) for t, i in self.special.items())
        self.learn(set(chain.from_iterable(pieces)) - self.cache.keys())
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, p)), np.int32) for p in pieces]

    def _words(self, text: str) -> list[str]:
        newer = not text.isascii() and BEYOND_LATIN.search(text) and self.newer.search(text)
        words = self.careful_words if newer else self.words
        if self.cut is None or not any(t in text for t in self.special):
            return words.findall(text)
        return list(chain.from_iterable(
            [part] if part in self.special else words.findall(part) for part in self.cut.split(text)))

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def load(vocabulary: str) -> Bpe:
    return Bpe(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's text; by default the 50k byte-level one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about CHUNK characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the text that the ids give back.

    ``docs`` needs text; columns with the two names are replaced. A missing
    text is encoded as an empty one, which has no ids. Texts are taken whole,
    of any length, and each row stands for itself.
    """
    docs = docs.drop("token_ids", "decoded").withColumn("_text", whole_text(F.col("text")))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(shared.value)
        for batch in batches:
            texts = batch.column("_text").to_pylist()
            for start, end in _chunks(texts):
                ids = bpe.encode(texts[start:end])
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                part = batch.slice(start, end - start).drop_columns(["_text"])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                     pa.array(list(map(bpe.decode, ids)), pa.string())],
                    [*part.schema.names, "token_ids", "decoded"])

    schema = T.StructType([f for f in docs.schema if f.name != "_text"])
    schema = schema.add("token_ids", T.ArrayType(T.IntegerType())).add("decoded", T.StringType())
    return docs.mapInArrow(encode, schema)
