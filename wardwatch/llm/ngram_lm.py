"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Words and word pairs of the training texts are counted. A count c is kept as its
level 1 + floor(log2 c), by adding the n-gram to a Bloom filter once for each
level up to its own; reading it back takes repeated membership probes, one level
at a time until one fails. The filter is as large as all n-grams need. No worker
holds it whole: it is cut into segments by n-gram, and the n-grams of the texts to
score are sent to their segments, packed by chunks of text.

The score of a text is the log10 probability of a mixture of bigram models that
trust pair counts to different degrees, so a text of unseen pairs is
scored by its words, and one that repeats training text by its pairs.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.frames import by_bytes, save, utf8

LEAST_SEGMENTS = 64
WORDS_PER_SEGMENT = 1 << 21
BITS_PER_ENTRY = 32
CHUNK_BYTES = 8 << 20
# Texts scored at once. Each of their words takes dozens of numbers meanwhile, so a whole chunk would take hundreds of MB.
SCORED_BYTES = 1 << 20
COMMON_WORDS = 1 << 17
TRUST = np.array([0.0, 0.05, 0.5, 0.95])
# Words hold no white space, so these stand for the end and the start of a text.
END, START = (xxhash.xxh3_64_intdigest(x) for x in (b" end", b" start"))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def tokens(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's words (A-Z as a-z, split at ASCII white space) and of its end."""
    return np.array([*map(xxhash.xxh3_64_intdigest, text.lower().split()), END], np.uint64)


def single_keys(words: np.ndarray) -> np.ndarray:
    """Filter keys of words alone: odd numbers."""
    return _mix(words) | np.uint64(1)


def pair_keys(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Filter keys of words with the one before them: even numbers. ``starts``: where texts begin."""
    before = np.r_[np.uint64(START), words[:-1]]
    before[starts] = START
    return _mix(before * _MIX + words) & ~np.uint64(1)


@dataclass
class CountFilter:
    """Bloom filter in 64-bit words; each entry sets three bits of one word."""
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> CountFilter:
        """A filter with room for these counts."""
        out = cls(np.zeros(entries(counts) * BITS_PER_ENTRY // 64 + 1, np.uint64))
        out.add(keys, counts)
        return out

    def _places(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        x = _mix(keys + np.uint64(level * int(_MIX) & (1 << 64) - 1))
        mask = np.uint64(1) << (x & np.uint64(63))
        for shift in (6, 12):
            mask = mask | np.uint64(1) << (x >> np.uint64(shift) & np.uint64(63))
        return ((x >> np.uint64(18)) % np.uint64(len(self.words))).astype(np.int64), mask

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Enter each key at every level up to that of its count."""
        level = 1
        while len(keys):
            place, mask = self._places(keys, level)
            np.bitwise_or.at(self.words, place, mask)
            keys, counts, level = keys[counts >= 1 << level], counts[counts >= 1 << level], level + 1

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key's count, by probing from level 1 until one is missing; 0 for an unknown key."""
        out, open_, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
        while len(open_) and level < 40:
            place, mask = self._places(keys[open_], level)
            open_ = open_[self.words[place] & mask == mask]
            out[open_] = level
            level += 1
        return out


def entries(counts: np.ndarray) -> int:
    """How many entries the filter takes for these counts."""
    return int(np.floor(np.log2(counts)).sum()) + len(counts)


def segment_count(words: int) -> int:
    """How many segments so many words take, so that none outgrows a worker."""
    return max(LEAST_SEGMENTS, -(-words // WORDS_PER_SEGMENT))


def _in_segments(keys: np.ndarray, segments: int) -> np.ndarray:
    """Keys as the number of their segment, from their upper halves, above their lower halves."""
    return (keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def _by_segment(keys: np.ndarray, segments: int = 1 << 32) -> tuple[np.ndarray, np.ndarray]:
    """The segments of sorted keys, by their upper halves, and where each segment's keys begin and end.

    With the default, the upper half is the segment's number, as :func:`_in_segments` puts it there.
    """
    of = (keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
    return of[starts].astype(np.int64), np.r_[starts, len(keys)]


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of 32-bit ``values``, a row from each cut to the next: the first bytes of all, then the second ones, and so on.

    Small numbers then leave long runs of zeros, which a shuffle's compression removes.
    """
    return pa.array([values[a:b].view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())


def _packed_keys(keys: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The lower halves of each segment's sorted keys, packed as their distances."""
    low = keys.astype(np.uint32)
    steps = np.diff(low, prepend=np.uint32(0))
    steps[cuts[:-1]] = low[cuts[:-1]]
    return _packed(steps, cuts)


def _unpacked(row: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(row, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _unpacked_keys(row: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(row), dtype=np.uint32)


def _look_up(key: tuple, counted: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """Build a segment of the filter from its counts, and read the levels of the keys asked for."""
    if not len(asked):
        return pd.DataFrame({"chunk": [], "segment": [], "levels": []})
    keys = np.concatenate([np.zeros(0, np.uint32), *map(_unpacked_keys, counted["keys"])])
    counts = np.concatenate([np.zeros(0, np.uint32), *map(_unpacked, counted["counts"])])
    keys, at = np.unique(keys, return_inverse=True)
    segment = CountFilter.of(keys.astype(np.uint64), np.bincount(at, counts, len(keys)).astype(np.int64))
    wanted = np.concatenate([*map(_unpacked_keys, asked["keys"])])
    # The same n-grams are wanted by many chunks.
    wanted, at = np.unique(wanted, return_inverse=True)
    levels = segment.levels(wanted.astype(np.uint64)).astype(np.uint8)[at].tobytes()
    ends = np.cumsum([0, *(len(x) // 4 for x in asked["keys"])]).tolist()
    return pd.DataFrame({"chunk": asked["chunk"], "segment": asked["segment"],
                         "levels": [levels[a:b] for a, b in zip(ends, ends[1:])]})


def _hash_texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts of a batch in a row, and where each text starts."""
    each = [tokens(t) for t in batch.column("text").to_pylist()]
    return np.concatenate(each), np.cumsum([0, *map(len, each[:-1])])


def _in_parts(batch: pa.RecordBatch, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch of about ``SCORED_BYTES`` of text, each with its own tokens and where its texts start in them."""
    bounds, row = np.r_[starts, len(words)], 0
    for part in by_bytes(iter([batch]), "text", SCORED_BYTES):
        first, row = row, row + part.num_rows
        yield part, words[bounds[first]:bounds[row]], starts[first:row] - bounds[first]


def _keys(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The keys of all words, then those of all pairs."""
    return np.r_[single_keys(words), pair_keys(words, starts)]


def _distinct_keys(words: np.ndarray, starts: np.ndarray, segments: int) -> np.ndarray:
    """The distinct keys of all words and pairs, sorted by segment. Sorted in place, as ``np.unique`` is slower and takes more memory."""
    keys = np.concatenate([_in_segments(x, segments) for x in (single_keys(words), pair_keys(words, starts))])
    keys.sort()
    return keys[np.r_[True, keys[1:] != keys[:-1]]]


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token occurs: ``word`` (its hash) and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            words, n = np.unique(_hash_texts(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_ngrams(texts: DataFrame, segments: int) -> DataFrame:
    """The n-grams of all texts with their counts, packed by segment: ``keys`` and ``counts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 12 << 20):
            keys, n = np.unique(_in_segments(_keys(*_hash_texts(batch)), segments), return_counts=True)
            numbers, cuts = _by_segment(keys)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers), _packed_keys(keys, cuts), _packed(n.astype(np.uint32), cuts)],
                ["segment", "keys", "counts"])

    return texts.select("text").mapInArrow(count, "segment long, keys binary, counts binary")


def pack_texts(rows: DataFrame) -> DataFrame:
    """Chunks of about ``CHUNK_BYTES`` of text: ``chunk``, its number, ``size`` in bytes, and ``rows``, compressed."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", CHUNK_BYTES):
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as stream:
                stream.write_batch(batch)
            size = pc.sum(pc.binary_length(batch.column("text"))).as_py()
            yield pa.RecordBatch.from_arrays([pa.array([size], pa.int64()), pa.array([out.getvalue().to_pybytes()], pa.binary())],
                                             ["size", "rows"])

    packed = rows.mapInArrow(pack, "size long, rows binary")
    # Written once, so that the numbers stay as they are.
    return save(packed.select(F.monotonically_increasing_id().alias("chunk"), "size", "rows"), "lm_chunks")


def _unpack(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()


def ngram_levels(chunks: DataFrame, training: DataFrame, segments: int) -> DataFrame:
    """For each chunk, the ``levels`` of its distinct n-grams in the order of their keys, a part for each segment."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in zip(batch.column("chunk"), batch.column("rows")):
                keys = _distinct_keys(*_hash_texts(_unpack(rows)), segments)
                numbers, cuts = _by_segment(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk.as_py()] * len(numbers), pa.int64()), pa.array(numbers), _packed_keys(keys, cuts)], ["chunk", "segment", "keys"])

    asked = chunks.mapInArrow(ask, "chunk long, segment long, keys binary")
    found = (count_ngrams(training, segments).groupBy("segment").cogroup(asked.groupBy("segment"))
             .applyInPandas(_look_up, "chunk long, segment long, levels binary"))
    return found.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("segment", "levels")))["levels"].alias("levels"))


@dataclass
class Model:
    """What every worker holds: exact counts of the most common words, and totals."""
    common: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    texts: int

    def exact(self, words: np.ndarray) -> np.ndarray:
        """The counts of common words, -1 for others."""
        if not len(self.common):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.common, words), len(self.common) - 1)
        return np.where(self.common[at] == words, self.counts[at], -1)

    def log10_score(self, starts: np.ndarray, single: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """log10 probability of each text under the mixture of all degrees of trust in pairs.

        ``single`` and ``pair`` are the levels of each word, and of it with the one before.
        A level stands for the middle of its counts, and for the greatest of them where it divides.
        """
        middle = np.select([single == 0, single == 1], [0.0, 1.0], np.sqrt(0.5) * np.exp2(single))
        alone = (middle + 0.5) / (self.total + 0.5 * (self.distinct + 1))
        before = np.r_[0.0, (np.exp2(single) - 1)[:-1]]
        before[starts] = self.texts
        paired = np.where(pair > 0, np.minimum(1.0, np.exp2(pair - 1.0) / np.maximum(before, 1)), 0.0)
        each = np.stack([np.add.reduceat(np.log10((1 - t) * alone + t * paired), starts) for t in TRUST])
        best = each.max(axis=0)
        return best + np.log10(np.exp((each - best) * np.log(10)).mean(axis=0))


def train(texts: DataFrame) -> tuple[Model, DataFrame]:
    """Learn from all of ``texts`` (binary column ``text``): the model, and the table of exact word counts."""
    vocabulary = save(count_words(texts), "word_counts")
    total, distinct = vocabulary.agg(F.sum("n"), F.count("*")).first()
    common = vocabulary.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()
    words, counts = common.word.to_numpy(np.int64).view(np.uint64), common.n.to_numpy(np.int64)
    order = np.argsort(words)
    ends = vocabulary.where(F.col("word") == int(np.uint64(END).view(np.int64))).first()
    return Model(words[order], counts[order], int(total or 0), distinct, ends.n if ends else 0), vocabulary


def _score_batches(model: Broadcast, segments: int):
    def score_part(texts: pa.RecordBatch, words: np.ndarray, starts: np.ndarray, keys: np.ndarray, levels: np.ndarray) -> pa.RecordBatch:
        own: Model = model.value
        space = own.total + 0.5 * (own.distinct + 1)
        wanted, at = np.unique(_in_segments(_keys(words, starts), segments), return_inverse=True)
        single, pair = levels[np.searchsorted(keys, wanted)].astype(float)[at].reshape(2, -1)
        sizes = np.diff(np.r_[starts, len(words)])
        counts = own.exact(words)
        common = counts >= 0
        exact = np.where(common, np.log10((np.maximum(counts, 0) + 0.5) / space), 0.0)
        rare = np.flatnonzero(~common)
        text = np.repeat(np.arange(len(sizes)), sizes)[rare]
        offsets = pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)), pa.int32())
        return pa.RecordBatch.from_arrays(
            [texts.column("row"), texts.column("id"), pa.array(sizes), pa.array(np.add.reduceat(common.astype(np.int64), starts)),
             pa.array(np.add.reduceat(exact, starts)), pa.array(own.log10_score(starts, single, pair)),
             pa.ListArray.from_arrays(offsets, pa.array(words[rare].view(np.int64)))],
            ["row", "id", "n_tokens", "n_common", "common_score", "score", "rare"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, parts in (x for b in batches for x in zip(b.column("rows"), b.column("levels"))):
            batch = _unpack(rows)
            words, starts = _hash_texts(batch)
            keys = _distinct_keys(words, starts, segments)
            levels = np.frombuffer(b"".join(parts.as_py()), np.uint8)
            for texts, *own_words in _in_parts(batch, words, starts):
                yield score_part(texts, *own_words, keys, levels)
    return score


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts by a model learned from ``training``, a table with the same text column.

    Returns one row per row of ``docs``: its id; ``n_tokens``, its words and one end;
    ``n_known``, those found in training; ``train_tokens``; ``base_score``, the sum
    of log10((c + 0.5) / (N + 0.5 (V + 1))) over tokens by their exact training counts
    c; and ``score``, the model's log10 probability of the text. A missing text is empty.

    For the base score, the counts of the ``COMMON_WORDS`` most frequent words go to every worker, and other
    words are joined with theirs. The model's score takes all counts from the filter.
    """
    training = training.select(utf8(text_col).alias("text"))
    model, vocabulary = train(training)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                       utf8(text_col).alias("text"))
    chunks = pack_texts(rows)
    # A word and the space after it take two bytes at least, and several as a rule.
    asked = (chunks.agg(F.sum("size")).first()[0] or 0) // 4
    segments = segment_count(max(model.total, asked))
    levels = ngram_levels(chunks, training, segments)
    scored = save(chunks.join(levels, "chunk").select("rows", "levels").mapInArrow(
        _score_batches(docs.sparkSession.sparkContext.broadcast(model), segments),
        "row long, id long, n_tokens long, n_common long, common_score double, score double, rare array<long>"), "lm_scores")
    space = model.total + 0.5 * (model.distinct + 1)
    rare = (scored.select("row", F.explode("rare").alias("word")).join(vocabulary, "word", "left").groupBy("row")
            .agg(F.count("n").alias("n_rare"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / space)).alias("rare_score")))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")
