"""Find benchmark passages in documents, paraphrases included, by latent semantic retrieval.

Benchmark passages are weighted by TF-IDF, with document frequencies counted over
all documents, and reduced by a randomised singular value decomposition. Stretches of
a document that hold enough of the passages' rarer words are compared with the
passages by the product of their latent vectors, which is never too low for a
stretch that holds the passage. Each candidate is then checked in full: the longest common subsequence of words with the passage, and with its answer.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.frames import by_bytes, save, utf8

ITEMS_PER_BLOCK = 1 << 9
STRIDE = 16
PUNCTUATION = bytes.maketrans(b".,;:!?\"()[]{}", b" " * 13)


def words(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z), split at ASCII white space and punctuation."""
    return text.translate(PUNCTUATION).lower().split()


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two arrays of word numbers; negative numbers match nothing."""
    where: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b.tolist():
        if x >= 0 and (own := where.get(x)):
            row = (row + (row & own) | row & ~own) & full
    return len(a) - row.bit_count()


@dataclass
class Passages:
    """A block of benchmark passages with what it takes to find them.

    ``vocab`` numbers their words; ``idf`` and ``basis`` (latent vectors) have a row for each word.
    """
    ids: list[int]
    texts: list[np.ndarray]
    answers: list[np.ndarray]
    vocab: dict[bytes, int]
    idf: np.ndarray
    basis: np.ndarray
    min_share: float

    def __post_init__(self):
        self.vectors = np.array([self.latent(t) for t in self.texts])
        self.least, self.lost = np.array([self._bounds(t, v) for t, v in zip(self.texts, self.vectors)]).T
        spans = np.array([-(-len(t) // STRIDE) + 1 for t in self.texts])
        self.by_span = {int(s): (own := np.flatnonzero(spans == s), *self._rare_words(own)) for s in np.unique(spans)}

    def _rare_words(self, items: np.ndarray) -> tuple[np.ndarray, int]:
        """Which words are in the rarer half of some passage, and how many of them any stretch with a passage holds.

        The last flag is for unknown words. A passage may lack a few words, and these may all be rare ones.
        """
        rare, least = np.zeros(len(self.idf) + 1, bool), []
        for text in (self.texts[i] for i in items):
            half = -(-len(text) // 2)
            rare[text[np.argsort(-self.idf[text], kind="stable")[:half]]] = True
            least.append(half - int(len(text) * (1 - self.min_share) + 1e-9))
        return rare, max(1, min(least))

    def _bounds(self, text: np.ndarray, vector: np.ndarray) -> tuple[float, float]:
        """The least product of a passage's TF-IDF weights with those of a stretch that holds enough of it, and the
        length of what its latent vector lacks.

        Each word found in the stretch adds its squared weight, once for each time that the passage has it.
        """
        _, at, counts = np.unique(text, return_inverse=True, return_counts=True)
        each = np.sort(self.idf[text] ** 2 * counts[at])
        needed = int(np.ceil(len(text) * self.min_share - 1e-9))
        return each[:needed].sum() * (1 - 1e-9), np.sqrt(max(0.0, each.sum() - vector @ vector))

    def latent(self, numbers: np.ndarray) -> np.ndarray:
        """The TF-IDF weights of some words, projected on the latent dimensions."""
        numbers = numbers[numbers >= 0]
        return self.idf[numbers] @ self.basis[numbers]

    def find(self, text: bytes) -> dict[int, float]:
        """The passages in a text: their ids, each with the share of its words found in order."""
        get = self.vocab.get
        numbers = np.array([get(w, -1) for w in words(text)], np.int64)
        found: dict[int, float] = {}
        for span, (items, rare, least) in self.by_span.items():
            held = np.cumsum(np.r_[0, rare[numbers]])
            if held[-1] < least:
                continue
            starts = np.arange(0, len(numbers), STRIDE)
            ends = np.minimum(starts + span * STRIDE, len(numbers))
            likely = held[ends] - held[starts] >= least
            for start, end in zip(starts[likely].tolist(), ends[likely].tolist()):
                part = numbers[start:end]
                vector = self.latent(part)
                length = self.idf[part[part >= 0]].sum()
                near = self.vectors[items] @ vector + self.lost[items] * length >= self.least[items]
                for i in items[near].tolist():
                    share = common_subsequence(self.texts[i], part) / len(self.texts[i])
                    if share > found.get(self.ids[i], 0) and share >= self.min_share and self._answered(i, part):
                        found[self.ids[i]] = share
        return found

    def _answered(self, i: int, part: np.ndarray) -> bool:
        """Whether most words of a passage's answer, if it has one, stand in order in a stretch of text."""
        return not len(self.answers[i]) or 2 * common_subsequence(self.answers[i], part) > len(self.answers[i])


def document_frequencies(texts: DataFrame, vocab: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """The number of texts, and of those that hold each word of ``vocab``."""
    shared = texts.sparkSession.sparkContext.broadcast(vocab)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = shared.value, np.zeros(len(shared.value) + 1, np.int64)
        for batch in by_bytes(batches, "text"):
            for text in batch.column("text").to_pylist():
                held[[known[w] for w in known.keys() & words(text)]] += 1
            held[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(len(held))), pa.array(held)], ["word", "n"])

    counted = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(vocab) + 1, np.int64)
    out[counted.word] = counted.n
    return int(out[-1]), out[:-1]


def latent_basis(spark: SparkSession, texts: list[np.ndarray], idf: np.ndarray, rank: int, passes: int = 3) -> np.ndarray:
    """Right singular vectors of the TF-IDF matrix of ``texts``, by randomised subspace iteration.

    Each pass multiplies a basis by the matrix and its transpose; workers do so for
    their rows and the products are summed. The columns are the ``rank`` leading vectors.
    """
    rows = spark.createDataFrame(pd.DataFrame({"words": [t.tolist() for t in texts]}), "words array<int>").repartition(
        spark.sparkContext.defaultParallelism)
    width = min(rank + 8, len(idf))
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((len(idf), width)))[0]
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = np.zeros((len(idf), width))
            for batch in batches:
                for text in batch.column("words").to_pylist():
                    np.add.at(own, text, np.outer(idf[text], idf[text] @ shared.value[text]))
            cuts = range(0, len(own), 1 << 10)
            yield pa.RecordBatch.from_arrays([pa.array(cuts, pa.int64()), pa.array(
                [own[i:i + (1 << 10)].tobytes() for i in cuts], pa.binary())], ["start", "part"])

        def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"start": [key[0]], "part": [sum(np.frombuffer(p) for p in parts.part).tobytes()]})

        summed = (rows.mapInArrow(multiply, "start long, part binary").groupBy("start")
                  .applyInPandas(add, "start long, part binary").toPandas().sort_values("start"))
        product = np.concatenate([np.frombuffer(p) for p in summed.part]).reshape(-1, width)
        values, turn = np.linalg.eigh(basis.T @ product)
        basis, last = np.linalg.qr(product)[0], basis @ turn[:, ::-1][:, values[::-1] > 1e-9 * max(values[-1], 1e-9)]
    return last[:, :rank]


def index_passages(docs: DataFrame, passages: pd.DataFrame, min_share: float) -> Passages:
    """Prepare a block of passages (``id``, ``text`` and ``answer``, null for none) for search in ``docs (text)``.

    There are as many latent dimensions as passages, so that each keeps its own.
    """
    split = [words(t) for t in passages.text]
    asked = [[] if a is None else words(a) for a in passages.answer]
    vocab = {w: i for i, w in enumerate(sorted({w for t in [*split, *asked] for w in t}))}
    texts = [np.array([vocab[w] for w in t], np.int64) for t in split]
    answers = [np.array([vocab[w] for w in own], np.int64) for own in asked]
    total, held = document_frequencies(docs, vocab)
    idf = np.log((total + 2) / (held + 1))
    return Passages(passages.id.tolist(), texts, answers, vocab, idf, latent_basis(docs.sparkSession, texts, idf, len(texts)),
                    min_share)


def _search(block: Broadcast, text: Column) -> Column:
    @F.pandas_udf("item_ids array<long>, shares array<double>")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [block.value.find(t) for t in batch]
            yield pd.DataFrame({"item_ids": [list(f) for f in found], "shares": [list(f.values()) for f in found]})

    return search(text)


def mark_leaks(docs: DataFrame, benchmark: DataFrame, out: str = "leaks", text_col: str = "text",
               min_share: float = 0.8) -> DataFrame:
    """Find the passages of ``benchmark (item_id, text)`` in whole documents.

    Adds the struct column ``out`` to ``docs`` (in place of one of that name):
    ``item_ids``, the passages found, and ``shares``, the part of each one's words
    that stand in the document in order and close together, at least ``min_share``.
    Where ``benchmark`` has a column ``answer`` and it holds words, most of them must be
    there too. Passages without an id or words match nothing; a missing text holds none.

    Passages are searched for in blocks of about ``ITEMS_PER_BLOCK``, which workers hold
    one at a time; with several blocks, documents are written between them.
    """
    answer = F.col("answer").cast("string").cast("binary") if "answer" in benchmark.columns else F.lit(None).cast("binary")
    items = (benchmark.select(F.col("item_id").cast("long").alias("id"), utf8("text").alias("text"), answer.alias("answer"))
             .where("id is not null").distinct())
    blocks = -(-items.count() // ITEMS_PER_BLOCK)
    none = F.struct(F.array().cast("array<long>").alias("item_ids"), F.array().cast("array<double>").alias("shares"))
    docs = docs.withColumn(out, none)
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toPandas().sort_values("id")
        part = part[[bool(words(t)) for t in part.text]]
        if not len(part):
            continue
        if number:
            docs = save(docs, "leaks")
        block = docs.sparkSession.sparkContext.broadcast(
            index_passages(docs.select(utf8(text_col).alias("text")), part, min_share))
        now = _search(block, utf8(text_col))
        docs = docs.withColumn(out, F.struct(*[F.concat(F.col(out)[c], now[c]).alias(c) for c in ("item_ids", "shares")]))
    return docs
