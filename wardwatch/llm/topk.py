"""Exact top-k inner-product search over an impact-ordered index.

Vectors are held in blocks. A block's index has, for each dimension, postings cut
into segments of equal quantised impact, the size of a component by powers of two.
Segments are taken in descending order of impact, each for many queries at once. After
each impact, every vector has a proven lower and upper bound, from the length of what
is still unread of it; once few vectors can still reach the k-th best lower bound,
the query stops and scores these exactly.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 1 << 13
QUERIES_PER_BLOCK = 1 << 12
QUERIES_AT_ONCE = 64
IMPACTS = 6
LIMIT = 1 << 26


class ImpactIndex:
    """Postings of a block of integer vectors (one per row), by quantised impact and dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        size = np.abs(vectors)
        top = max(1, int(size.max(initial=0)))
        impact = sum((size > top >> cut).astype(np.int8) for cut in range(1, IMPACTS))
        self.segments, self.unread = [], []
        for level in range(IMPACTS - 1, -1, -1):
            rows = [np.flatnonzero((own == level) & (values != 0)) for own, values in zip(impact.T, vectors.T)]
            self.segments.append([(d, r, vectors[r, d, None].astype(float)) for d, r in enumerate(rows) if len(r)])
            self.unread.append(np.sqrt((np.where(impact < level, vectors, 0).astype(float) ** 2).sum(axis=1)))
        # Covers the rounding of sums in floating point.
        self.rounding = 1e-12 * np.sqrt((vectors.astype(float) ** 2).sum(axis=1))

    def possible(self, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query (a row), its number and the rows that hold every one of its ``k`` best products, ties included."""
        n = len(self.vectors)
        if n <= 4 * k:
            yield from ((i, np.arange(n)) for i in range(len(queries)))
            return
        open_, weights = np.arange(len(queries)), queries.T.astype(float)
        lengths, scores = np.sqrt((weights ** 2).sum(axis=0)), np.zeros((n, len(queries)))
        for left, segments, unread in zip(range(IMPACTS - 1, -1, -1), self.segments, self.unread):
            for d, rows, values in segments:
                scores[rows] += values * weights[d]
            slack = (unread + self.rounding)[:, None] * lengths
            least = np.partition((scores - slack).T, n - k, axis=1)[:, n - k]
            able = (scores + slack >= least).T
            done = (able.sum(axis=1) <= max(4 * k, n // 64)) | (left == 0)
            yield from ((int(open_[i]), np.flatnonzero(able[i])) for i in np.flatnonzero(done))
            if done.all():
                return
            if done.any():
                open_, weights, lengths, scores = open_[~done], weights[:, ~done], lengths[~done], scores[:, ~done]


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    out = np.zeros((len(vectors), dims), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _search_block(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((3, 0), np.int64)]
        if len(vectors) and len(queries):
            dims = max(vectors.vector.map(len).max(), queries.vector.map(len).max())
            index, ids = ImpactIndex(_matrix(vectors.vector, dims)), vectors.id.to_numpy(np.int64)
            asked, wanted = queries.id.to_numpy(np.int64), _matrix(queries.vector, dims)
            sorted_ids = np.sort(ids)
            own = np.searchsorted(sorted_ids, asked, "right") - np.searchsorted(sorted_ids, asked)
            # Queries with as many rows of their own id share a turn, as these rows take places among the best.
            order = np.argsort(own, kind="stable")
            for turn in np.split(order, range(QUERIES_AT_ONCE, len(order), QUERIES_AT_ONCE)):
                for i, rows in index.possible(wanted[turn], k + int(own[turn].max())):
                    query_id, query = asked[turn[i]], wanted[turn[i]]
                    rows = rows[ids[rows] != query_id]
                    scores = index.vectors[rows] @ query
                    best = np.lexsort((ids[rows], -scores))[:k]
                    found.append(np.stack([np.full(len(best), query_id), ids[rows[best]], scores[best]]))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["query_id", "vec_id", "score"])
    return search


def quantise(vector: str, scale: int) -> Column:
    """Components as floor(``scale`` * x), x taken as double. Beyond +-2^26, where sums could overflow, it is an error."""
    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) > LIMIT, F.raise_error(F.lit(f"A component times {scale} is beyond +-{LIMIT}"))).otherwise(
            F.floor(scaled)).cast("int")

    return F.transform(F.col(vector), whole)


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product, for each of ``queries``.

    Components are quantised to integers first (``quantise``), so scores are exact.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores rank
    by the smaller id. Rows with the query's own id are no candidates for it.
    Other repeated rows each take a rank; of a query id with several vectors the
    greatest one counts. A shorter vector ends in zeros. Rows without an id, and
    vectors that are null or hold a null, NaN or infinite component, take no part.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite)
                .select(F.col(id_col).cast("long").alias("id"), quantise(vector_col, scale).alias("vector")))

    vectors, queries = usable(vectors), usable(queries).groupBy("id").agg(F.max("vector").alias("vector"))
    blocks = -(-vectors.count() // VECTORS_PER_BLOCK) or 1
    turns = -(-queries.count() // QUERIES_PER_BLOCK) or 1
    # Vectors are dealt by position, not value, so equal ones spread over all blocks.
    vectors = (vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
               .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))))
    queries = (queries.withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    found = (vectors.groupBy("block", "turn").cogroup(queries.groupBy("block", "turn"))
             .applyInPandas(_search_block(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
