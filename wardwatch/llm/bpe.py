"""Byte-pair encoding and decoding of texts with a vocabulary file of word-end tokens.

Reads the JSON files that the ``tokenizers`` library writes for this kind of
vocabulary: lower case, white space dropped, merges inside words, and the last
token of a word marked as its end. Each word is merged in a contiguous array of
parts with the merge ranks of neighbours beside it: take the lowest rank, delete
the boundary, refresh the two neighbouring ranks. Words recur, so each worker
keeps those it met lately.
"""
from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
# Python takes these four control characters for white space; the vocabulary's rules do not.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
KEPT_WORDS = 150_000
SHORT = 128


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Encoder(dict):
    """Maps a stretch of text without white space to its ids, as little-endian 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab: dict[str, int] = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.inner = [vocab[c] for c in byte_letters()]
        self.last = [vocab[c + end] for c in byte_letters()]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merged = [vocab[a + b] for a, b in merges]
        self.rank = {vocab[a] << 32 | vocab[b]: i for i, (a, b) in reversed(list(enumerate(merges)))}
        self.none = len(merges)
        self.strings = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.strings[i] = token.encode()
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            ids = array("I", self._chunk(chunk)).tobytes()
        if len(self) >= KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        if len(chunk) <= SHORT:
            self[chunk] = ids
        return ids

    def _chunk(self, chunk: str) -> Iterator[int]:
        for part in self.special_pattern.split(chunk) if "<" in chunk else (chunk,):
            if part in self.special:
                yield self.special[part]
                continue
            # Letters are lower-cased one by one: a capital sigma is never a final one.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in PIECES.findall(part):
                raw = piece.encode()
                parts = [self.inner[b] for b in raw[:-1]] + [self.last[raw[-1]]]
                yield from self._merge(parts) if len(parts) <= SHORT else self._merge_long(parts)

    def _merge(self, parts: list[int]) -> list[int]:
        rank, none = self.rank, self.none
        ranks = [rank.get(a << 32 | b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) < none:
            i = ranks.index(low)
            parts[i] = self.merged[low]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank.get(parts[i] << 32 | parts[i + 1], none)
            if i:
                ranks[i - 1] = rank.get(parts[i - 1] << 32 | parts[i], none)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a very long word, where scanning for the minimum would take too long: a heap finds it."""
        n, rank, none = len(parts), self.rank, self.none
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i) for i in range(n - 1) if (r := rank.get(parts[i] << 32 | parts[i + 1], none)) < none]
        heapq.heapify(heap)
        while heap:
            low, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= n or rank.get(parts[i] << 32 | parts[j], none) != low:
                continue
            parts[i], parts[j], after[i] = self.merged[low], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (i, before[i]):
                if a >= 0 and after[a] < n and (r := rank.get(parts[a] << 32 | parts[after[a]], none)) < none:
                    heapq.heappush(heap, (r, a))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as little-endian 32-bit integers."""
        chunks = filter(None, WHITE_SPACE.split(text)) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, chunks))

    def decode(self, ids: bytes) -> bytes:
        """The text of ids: their tokens with a space between them, word ends marked as in the vocabulary."""
        return b" ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder for a vocabulary file, read once in each worker."""
    return Encoder(path)


def encode(path: str, text: str | Column) -> Column:
    """Token ids of whole texts as binary little-endian 32-bit integers. A missing or empty text has none.

    ``path`` is a vocabulary file that every executor can open.
    """
    @F.pandas_udf("binary")
    def compute(texts: pd.Series) -> pd.Series:
        return texts.map(encoder(path).encode)

    return compute(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def decode(path: str, ids: str | Column) -> Column:
    """The text of binary token ids, as ``encode`` returns them."""
    @F.pandas_udf("string")
    def compute(batch: pd.Series) -> pd.Series:
        own = encoder(path)
        return batch.map(lambda x: own.decode(x).decode())

    return compute(F.coalesce(F.col(ids) if isinstance(ids, str) else ids, F.expr("X''")))


def round_trip(path: str, text: str | Column) -> Column:
    """Encode whole texts and decode the ids again, in one pass: a struct of ``ids`` (binary) and ``decoded``."""
    @F.pandas_udf("ids binary, decoded binary")
    def compute(texts: pd.Series) -> pd.DataFrame:
        own = encoder(path)
        ids = texts.map(own.encode)
        return pd.DataFrame({"ids": ids, "decoded": ids.map(own.decode)})

    return compute(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
