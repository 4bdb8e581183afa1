"""Near-duplicate documents by SimHash: fingerprints within a few bits of each other are linked.

Fingerprints are matched by anchor-point covering. The 64 bits are split into
parts so that two fingerprints within ``max_bits`` differ by at most one bit in
some part. On each part a covering code supplies the anchors: every value lies
within one bit of an anchor (a Hamming code on 15 of the part's bits, any value
on the rest). A value within one bit of another is therefore within two bits of
that one's nearest anchor, so sending every fingerprint to all anchors within
two bits brings each linked pair together at some anchor, where the full
fingerprints are compared.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.components import connected_components
from wardwatch.llm.frames import by_bytes, free_name, save, utf8

SEED = 42
CHUNK = 1 << 15
CODE_BITS = 15
SMALL_GROUP = 64


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """64-bit SimHash over ``shingle``-word shingles of a text, repeats included.

    A-Z count as a-z and words are split at ASCII white space. A text with fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends.tolist()]
    ends = (ends - 1).tolist()[shingle - 1:] or [len(joined)]
    ones, hash_of = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), CHUNK):
        hashes = np.array([hash_of(joined[a:b], SEED) for a, b in zip(starts[at:], ends[at:at + CHUNK])], np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(ends)).view(">u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """One row per document: its id and its fingerprint as a signed long. A missing text counts as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            prints = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))],
                                             ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))
    return rows.mapInArrow(compute, "id long, fingerprint long").withColumnRenamed("id", id_col)


def part_widths(max_bits: int) -> list[int]:
    """Widths of the parts of 64 bits, as many as leave one differing bit at most in some part."""
    parts = max_bits // 2 + 1
    return [64 // parts + (i < 64 % parts) for i in range(parts)]


def anchor_flips(width: int) -> list[np.ndarray]:
    """Per syndrome of the Hamming code: the masks of two bits at most that turn a value into an anchor.

    The syndrome is the exclusive-or of the positions (from 1) of the set code
    bits; bits beyond the code have position 0, as any value is allowed there.
    """
    code = min(CODE_BITS, width)
    position = [i + 1 if i < code else 0 for i in range(width)]
    flips: list[list[int]] = [[] for _ in range(16)]
    flips[0].append(0)
    for i in range(width):
        flips[position[i]].append(1 << i)
        for j in range(i):
            flips[position[i] ^ position[j]].append(1 << i | 1 << j)
    return [np.array(f, np.uint64) for f in flips]


def _syndromes(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values), np.uint64)
    for i in range(CODE_BITS):
        out ^= (values >> np.uint64(i) & np.uint64(1)) * np.uint64(i + 1)
    return out


def at_anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor that each fingerprint goes to: (anchor keys, fingerprints)."""
    keys, members, shift = [], [], 0
    for part, width in enumerate(part_widths(max_bits)):
        values = prints >> np.uint64(shift) & np.uint64((1 << width) - 1)
        syndromes = _syndromes(values)
        for syndrome, flips in enumerate(anchor_flips(width)):
            own = np.flatnonzero(syndromes == syndrome)
            keys.append((values[own, None] ^ flips | np.uint64(part << 60)).ravel())
            members.append(np.repeat(prints[own], len(flips)))
        shift += width
    return np.concatenate(keys), np.concatenate(members)


def _links_in_large_group(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a group: each member found is taken out, so a tight cluster costs few comparisons."""
    left = prints
    while len(left):
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            block = reached.pop()
            for x in block:
                near = np.bitwise_count(left ^ x) <= max_bits
                if near.any():
                    found, left = left[near], left[~near]
                    yield np.full(len(found), x), found
                    reached.append(found)


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among the members of each anchor; ``keys`` are sorted and every group is whole."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        yield from _links_in_large_group(prints[start:start + size], max_bits)
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    keys, prints = keys[small], prints[small]
    for lag in range(1, int(sizes[sizes <= SMALL_GROUP].max(initial=1))):
        a, b = prints[:-lag], prints[lag:]
        near = (np.bitwise_count(a ^ b) <= max_bits) & (keys[:-lag] == keys[lag:])
        if near.any():
            yield a[near], b[near]


def link_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(src, dst)`` that connect all of the distinct ``fingerprint`` values within ``max_bits`` bits."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, members = at_anchors(batch.column(0).to_numpy().view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(members.view(np.int64))],
                                             ["anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def linked(whole: bool) -> Iterator[pa.RecordBatch]:
            keys, members = (np.concatenate(x) for x in zip(*held))
            cut = len(keys) if whole else int(np.searchsorted(keys, keys[-1]))
            held[:] = [(keys[cut:], members[cut:])]
            found = list(_links(keys[:cut], members[:cut], max_bits)) if cut else []
            if found:
                src, dst = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

        for batch in batches:
            keys = batch.column(0).to_numpy()
            held.append((keys, batch.column(1).to_numpy().view(np.uint64)))
            if len(keys) and keys[-1] != held[0][0][0]:
                yield from linked(False)
        if held:
            yield from linked(True)

    return (prints.select("fingerprint").mapInArrow(spread, "anchor long, fingerprint long")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "src long, dst long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: its id, ``fingerprint`` (signed long) and
    ``component_id``, the smallest id in its group. Documents that share a
    fingerprint are compared once. Documents without words share fingerprint 0.
    A row without an id gets the group of its fingerprint; a group without any id
    has a null ``component_id``.
    """
    return _grouped(docs, id_col, text_col, shingle, max_bits).select(id_col, "fingerprint", "component_id")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """``near_duplicates`` with ``linked``, a fingerprint of each group that tells it from groups with the same smallest id."""
    prints = save(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    labels = connected_components(link_fingerprints(nodes, max_bits))
    linked = labels.join(nodes.withColumnRenamed("fingerprint", "node"), "node")
    groups = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    of_linked = labels.join(groups, "component").select(F.col("node").alias("fingerprint"), "group_id", "component")
    of_all = nodes.join(of_linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id"),
        F.coalesce("component", "fingerprint").alias("linked"))
    return prints.join(of_all, "fingerprint").select(id_col, "fingerprint", "component_id", "linked")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Different texts may share a ``doc_id``: each counts in its own group. Rows without an id stay.
    """
    groups = save(_grouped(docs, "doc_id", "text", shingle, max_bits), "near_duplicates").where("doc_id is not null")
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    unique = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return unique
    alone = unique.join(repeated, "doc_id", "left_anti").select(*docs.columns)

    @F.pandas_udf("long")
    def print_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    # An id doesn't tell these rows apart, so their fingerprints do.
    own = free_name(docs, "fingerprint")
    first = groups.groupBy("linked").agg(F.min(F.struct("doc_id", F.col("fingerprint").alias(own))).alias("kept")).select("kept.*")
    shared = docs.join(repeated, "doc_id", "left_semi").withColumn(own, print_of(utf8("text")))
    kept = shared.join(first, ["doc_id", own], "left_semi").dropDuplicates(["doc_id", own])
    return alone.unionByName(kept.select(*docs.columns))
