"""Drop lines that many documents repeat, by probing a sharded minimal perfect hash.

Lines are known by a 128-bit hash of their key. Those found in enough documents
to be dropped are indexed: in each shard, a minimal perfect hash gives every key its own
place in compact arrays of fingerprints, document counts and the largest
document id. Documents look their lines up in these arrays, so lines are never
joined back to documents.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.frames import by_bytes, free_name, save, utf8

KEYS_PER_SHARD = 1 << 16
BYTES_PER_KEY = 24
SHARD_SCHEMA = "shard long, sizes binary, bits binary, prints binary, counts binary, keepers binary"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The line without white space at its ends and in lower case (A-Z); None if shorter than ``min_chars``."""
    key = line.strip().lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return key


def _hashes(keys: list[bytes]) -> np.ndarray:
    """128-bit hashes as two columns of unsigned 64-bit numbers."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def _slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    x = hashes[:, 0] ^ (hashes[:, 1] + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ x >> np.uint64(29)) % np.uint64(size)).astype(np.int64)


class MinimalPerfectHash:
    """Gives each of ``n`` known keys its own place from 0 to n - 1.

    Keys alone in their slot of the first level are placed; the others go on to
    the next level. A key's place is the number of taken slots before its own.
    """

    def __init__(self, sizes: np.ndarray, taken: np.ndarray):
        self.sizes, self.taken = sizes, taken
        self.places = np.cumsum(taken, dtype=np.int32) - 1

    @classmethod
    def build(cls, hashes: np.ndarray) -> MinimalPerfectHash:
        """From distinct hashes."""
        sizes, levels = [], []
        while len(hashes):
            size = 8 * (len(hashes) // 4 + 1)
            slots = _slots(hashes, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            hashes = hashes[~alone[slots]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, bool))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash; for an unknown one, -1 or any place."""
        found, open_, start = np.full(len(hashes), -1, np.int64), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes.tolist()):
            slots = start + _slots(hashes[open_], level, size)
            hit = self.taken[slots]
            found[open_[hit]] = self.places[slots[hit]]
            open_, start = open_[~hit], start + size
        return found


@dataclass
class Shard:
    """One part of the index; the arrays are in the order of the places."""
    places: MinimalPerfectHash
    prints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def load(cls, row: pd.Series) -> Shard:
        sizes = np.frombuffer(row.sizes, np.int64)
        taken = np.unpackbits(np.frombuffer(row.bits, np.uint8)).astype(bool)
        return cls(MinimalPerfectHash(sizes, taken), np.frombuffer(row.prints, np.uint64),
                   np.frombuffer(row.counts, np.int32), np.frombuffer(row.keepers, np.int64))


def _build_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    hashes = np.c_[rows.high.to_numpy().view(np.uint64), rows.low.to_numpy().view(np.uint64)]
    places = MinimalPerfectHash.build(hashes)
    order = np.argsort(places.find(hashes))
    return pd.DataFrame({
        "shard": [key[0]], "sizes": [places.sizes.tobytes()], "bits": [np.packbits(places.taken).tobytes()],
        "prints": [hashes[order, 1].tobytes()], "counts": [rows.n_docs.to_numpy(np.int32)[order].tobytes()],
        "keepers": [rows.keeper.to_numpy(np.int64)[order].tobytes()]})


def shared_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> DataFrame:
    """Lines found in ``min_docs`` documents or more: hash (``high``, ``low``), ``n_docs`` and ``keeper``, the largest id."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            keys, rows = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = {line_key(line, min_chars) for line in text.split(b"\n")} - {None}
                keys += own
                rows += [row] * len(own)
            hashes = _hashes(keys).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), batch.column("id").take(pa.array(rows, pa.int64()))],
                ["high", "low", "id"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text")).where("id is not null")
    return (rows.mapInArrow(lines, "high long, low long, id long").groupBy("high", "low")
            .agg(F.count_distinct("id").cast("int").alias("n_docs"), F.max("id").alias("keeper")).where(F.col("n_docs") >= min_docs))


@dataclass
class Probe:
    """The shards of the index that a worker holds at a time, out of ``n_shards``, and what it takes to use them."""
    index: Broadcast
    n_shards: int
    min_docs: int
    min_chars: int

    def load(self) -> dict[int, Shard]:
        return {row.shard: Shard.load(row) for row in self.index.value.itertuples()}

    def find(self, shards: dict[int, Shard], texts: list[list[bytes]], ids: pd.Series) -> dict[int, set[int]]:
        """The lines to drop: their numbers, by the row of their text. ``texts`` are split into lines."""
        keyed = [(row, at, key) for row, own in enumerate(texts) for at, line in enumerate(own)
                 if (key := line_key(line, self.min_chars)) is not None]
        hashes = _hashes([key for _, _, key in keyed])
        shard_of = hashes[:, 0].view(np.int64) % self.n_shards
        row_ids, known = ids.fillna(0).to_numpy(np.int64), ids.notna().to_numpy()
        gone: dict[int, set[int]] = {}
        for number, shard in shards.items():
            own = np.flatnonzero(shard_of == number)
            place = shard.places.find(hashes[own])
            own, place = own[place >= 0], place[place >= 0]
            hit = (shard.prints[place] == hashes[own, 1]) & (shard.counts[place] >= self.min_docs)
            for i, keeper in zip(own[hit].tolist(), shard.keepers[place[hit]].tolist()):
                row, at, _ = keyed[i]
                if not known[row] or keeper != row_ids[row]:
                    gone.setdefault(row, set()).add(at)
        return gone


def _found_lines(docs: DataFrame, probe: Probe) -> DataFrame:
    """The lines to drop from ``docs (high, low, id, text)`` by one part of the index: ``high``, ``low`` and ``line``, a number."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards = probe.load()
        for batch in batches:
            gone = probe.find(shards, [text.split(b"\n") for text in batch.text], batch.id)
            rows = [row for row, own in gone.items() for _ in own]
            yield batch[["high", "low"]].iloc[rows].assign(line=[at for own in gone.values() for at in own])

    return docs.mapInPandas(find, "high long, low long, line int")


def drop_repeated_lines(docs: DataFrame, out: str = "deduplicated", id_col: str = "doc_id", text_col: str = "text",
                        min_docs: int = 5, min_chars: int = 40, index_bytes: int = 64 << 20) -> DataFrame:
    """Drop the lines of at least ``min_chars`` characters that ``min_docs`` documents hold.

    Adds the struct column ``out`` to ``docs`` (in place of one of that name):
    ``text`` (binary), the lines that stay; ``n_lines``, the lines before; and
    ``n_dropped``. Lines compare by ``line_key``. Every copy of such a line goes,
    except those in the document with the largest id that holds it. Rows that share an id
    count as one document; rows without an id count as none and lose every such
    line. A missing text is one empty line.

    Workers hold ``index_bytes`` of the index at a time. A larger index is gone
    through in rounds. All but the last write the numbers of the lines that they find, never texts.
    """
    shared = save(shared_lines(docs, id_col, text_col, min_chars, min_docs), "shared_lines")
    n_keys = shared.count()
    rounds = -(-n_keys * BYTES_PER_KEY // index_bytes) or 1
    n_shards = max(-(-n_keys // KEYS_PER_SHARD), rounds)
    index = save(shared.withColumn("shard", F.pmod("high", F.lit(n_shards))).groupBy("shard")
                 .applyInPandas(_build_shard, SHARD_SCHEMA), "line_index")

    def part(number: int) -> Probe:
        loaded = index.where(F.col("shard") % rounds == number).toPandas()
        return Probe(docs.sparkSession.sparkContext.broadcast(loaded), n_shards, min_docs, min_chars)

    doc_id, text = F.col(id_col).cast("long"), utf8(text_col)
    if rounds == 1:
        return docs.withColumn(out, _drop(part(0))(text, doc_id, F.lit(None).cast("array<int>")))
    # Rows with the same id and text lose the same lines, so a hash of both is enough to find them again.
    key = {"high": F.xxhash64(doc_id, text), "low": F.xxhash64(F.lit(1), doc_id, text)}
    rows = docs.select(*[c.alias(name) for name, c in key.items()], doc_id.alias("id"), text.alias("text"))
    found = [save(_found_lines(rows, part(number)), "found_lines") for number in range(rounds - 1)]
    high, low, lines = (free_name(docs, name) for name in ("high", "low", "lines"))
    earlier = (reduce(DataFrame.unionByName, found).groupBy(F.col("high").alias(high), F.col("low").alias(low))
               .agg(F.collect_set("line").alias(lines)))
    return (docs.join(earlier, (key["high"] == F.col(high)) & (key["low"] == F.col(low)), "left")
            .withColumn(out, _drop(part(rounds - 1))(text, doc_id, F.col(lines))).drop(high, low, lines))


def _drop(probe: Probe) -> Callable[..., Column]:
    """A function of text, document id and the lines found earlier that drops these and those found now."""
    @F.pandas_udf("text binary, n_lines int, n_dropped int")
    def drop(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        shards = probe.load()
        for texts, ids, earlier in batches:
            split = [text.split(b"\n") for text in texts]
            gone = probe.find(shards, split, ids)
            for row in np.flatnonzero(earlier.notna()).tolist():
                gone.setdefault(row, set()).update(earlier.iloc[row].tolist())
            kept = [text if row not in gone else b"\n".join(x for at, x in enumerate(own) if at not in gone[row])
                    for row, (text, own) in enumerate(zip(texts, split))]
            yield pd.DataFrame({"text": kept, "n_lines": [len(own) for own in split],
                                "n_dropped": [len(gone.get(row, ())) for row in range(len(split))]})

    return drop
