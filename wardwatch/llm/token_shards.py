"""Token ids on disk in training order: fixed-size records in a keyed random order.

All texts are encoded and cut into sequences of equal length. A keyed Feistel
permutation gives each sequence a global slot; cycle-walking keeps slots below the
number of sequences, so they are dense. Slots in the same range form a shard, one
file of records of fixed size. A reader finds any slot by arithmetic, reads
forward from there, and can resume anywhere.
"""
from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.frames import by_bytes, save, utf8

ROUNDS = 4
# Records are compressed this hard on their way to the shards.
LEVEL = 9
# How the vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level encoding of a ``.tiktoken`` rank file, read once in each worker."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def record_type(length: int) -> np.dtype:
    """One record: the id of the document that the sequence starts in, its tokens before padding, all ids, a line break."""
    return np.dtype([("doc_id", "<i8"), ("n_tokens", "<i4"), ("tokens", "<u2", (length,)), ("end", "S1")])


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Map 0 to n - 1 onto themselves in an order that ``key`` sets."""
    half = np.uint64(max(1, -(-(n - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, np.uint64)
    out = index.astype(np.uint64)
    open_ = np.arange(len(out))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ mixed >> np.uint64(32) & mask
        out[open_] = left << half | right
        open_ = open_[out[open_] >= n]
    return out.astype(np.int64)


def write_training_order(docs: DataFrame, path: str, vocabulary: str, key: int = 0, length: int = 512,
                         per_shard: int = 1 << 14, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts and write them to the new folder ``path`` as shards of ``per_shard`` records.

    ``vocabulary`` is a ``.tiktoken`` rank file that every executor can open; the end token is the id after its last.
    Texts follow one another in each partition of ``docs``, each with an end token, and are cut
    every ``length`` tokens; the partition's last sequence is filled up with end tokens.
    Shard ``s`` is the file in ``shard=s`` and has slots from ``s * per_shard``, as records of
    ``record_type``. A missing text is empty; a missing id is written as -1. Returns ``read_records`` of the folder.
    """
    spark, kind = docs.sparkSession, record_type(length)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"), utf8(text_col).alias("text"))
    end = encoding(vocabulary).max_token_value + 1
    if end >= 1 << 16:
        raise ValueError("records hold ids of 16 bits; the vocabulary has more")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        encode = encoding(vocabulary).encode_to_numpy
        for batch in by_bytes(batches, "text", 4 << 20):
            yield batch.column("id").to_numpy(), [np.append(encode(t.as_py().decode("utf-8", "replace"), disallowed_special=()), end)
                                                  .astype("<u2") for t in batch.column("text")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, at = TaskContext.get().partitionId(), 0
        tokens, owners = np.zeros(0, "<u2"), np.zeros(0, np.int64)

        def records(size: int) -> pa.RecordBatch:
            nonlocal at, tokens, owners
            out = np.zeros(-(-size // length), kind)
            flat = np.full(len(out) * length, end, "<u2")
            flat[:size] = tokens[:size]
            out["tokens"], out["doc_id"], out["end"] = flat.reshape(-1, length), owners[:size:length], b"\n"
            out["n_tokens"] = np.minimum(length, size - np.arange(len(out)) * length)
            start, at, tokens, owners = at, at + len(out), tokens[size:], owners[size:]
            return pa.RecordBatch.from_pylist([{"partition": partition, "start": start, "n": len(out),
                                                "records": zstandard.compress(out.tobytes(), LEVEL)}])

        for ids, texts in encoded(batches):
            tokens = np.concatenate([tokens, *texts])
            owners = np.r_[owners, np.repeat(ids, [len(t) for t in texts])]
            if len(tokens) >= length:
                yield records(len(tokens) // length * length)
        if len(tokens):
            yield records(len(tokens))

    # Encoded and written once; how many sequences come before a partition's own is known only afterwards.
    pieces = save(rows.mapInArrow(cut, "partition long, start long, n long, records binary"), "sequences")
    first, n = {}, 0
    for partition, size in sorted(map(tuple, pieces.groupBy("partition").agg(F.sum("n")).collect())):
        first[partition], n = n, n + size

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each record its slot. Those of a piece that go to the same shard travel together, compressed."""
        for batch in batches:
            for partition, start, size, records in zip(*batch.columns):
                at, own = first[partition.as_py()] + start.as_py(), np.frombuffer(zstandard.decompress(records.as_py()), kind)
                slots = permute(np.arange(at, at + size.as_py()), n, key)
                order = np.argsort(slots)
                for part in np.split(order, np.flatnonzero(np.diff(slots[order] // per_shard)) + 1):
                    yield pa.RecordBatch.from_pylist([{"shard": slots[part[0]] // per_shard, "slots": slots[part].tobytes(),
                                                       "records": zstandard.compress(own[part].tobytes(), LEVEL)}])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, slots, records in zip(*batch.columns):
                own, raw = np.frombuffer(slots.as_py(), np.int64), zstandard.decompress(records.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), shard.as_py())), pa.array(own), pa.array(
                        [raw[i:i + kind.itemsize - 1] for i in range(0, len(raw), kind.itemsize)], pa.binary())],
                    ["shard", "slot", "record"])

    # The text writer puts bytes out as they are and ends each record with the line break.
    (pieces.mapInArrow(place, "shard long, slots binary, records binary").repartition("shard")
     .mapInArrow(unpack, "shard long, slot long, record binary")
     .sortWithinPartitions("shard", "slot").select("shard", F.col("record").cast("string").alias("value"))
     .write.partitionBy("shard").option("compression", "none").text(path))
    return read_records(spark, path, length, per_shard)


def read_records(spark: SparkSession, path: str, length: int = 512, per_shard: int = 1 << 14) -> DataFrame:
    """One row per record of a folder of shards: ``slot``, ``shard``, its byte ``offset`` there, ``doc_id``,
    ``n_tokens`` and the ids themselves (``tokens``, binary, 16 bits each)."""
    kind = record_type(length)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                records = np.frombuffer(content.as_buffer(), kind)
                for at in range(0, len(records), 1 << 12):
                    own = records[at:at + (1 << 12)]
                    places = np.arange(at, at + len(own))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard * per_shard + places), pa.array(np.full(len(own), shard)),
                         pa.array(places * kind.itemsize), pa.array(own["doc_id"].copy()), pa.array(own["n_tokens"].copy()),
                         pa.array([t.tobytes() for t in own["tokens"]], pa.binary())],
                        ["slot", "shard", "offset", "doc_id", "n_tokens", "tokens"])

    files = spark.read.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary, shard long").load(path)
    return files.select("shard", "content").mapInArrow(
        parse, "slot long, shard long, offset long, doc_id long, n_tokens int, tokens binary")
