"""Hard negatives for contrastive training, found with R-trees over the vectors.

For an anchor and one of its best matches of the same label (a positive), hard
negatives are rows of other labels that score within a window below the positive: close
enough to be hard, not so close that they may be unlabelled positives.

Vectors are dealt to blocks, and each block is packed into an R-tree by sorting and
tiling (STR), label first. The inner product of a query with all vectors in a box lies
between the sums of its least and its greatest products per coordinate. A best-first queue
opens boxes by that upper limit. It leaves out boxes outside the score windows, boxes that lie strictly
below the k-th best score found, and boxes without a label that is looked for.
"""
from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.llm.frames import save
from wardwatch.llm.topk import quantise

VECTORS_PER_BLOCK = 1 << 13
ANCHORS_PER_TURN = 1 << 12
LEAF = 128
FANOUT = 8
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def tile(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Sort-tile-recursive packing: the rows of ``points`` in leaves of at most ``leaf``, neighbours close together.

    Rows are sorted by the first column and cut into slabs, and each slab is tiled by the columns after it.
    """
    def cut(rows: np.ndarray, column: int) -> list[np.ndarray]:
        if len(rows) <= leaf:
            return [rows]
        left = points.shape[1] - column
        slabs = max(2, int(np.ceil((len(rows) / leaf) ** (1 / max(1, left)))))
        ordered = rows[np.argsort(points[rows, min(column, points.shape[1] - 1)], kind="stable")]
        return [found for slab in np.array_split(ordered, slabs) for found in cut(slab, column + 1)]

    return cut(np.arange(len(points)), 0)


class RTree:
    """Bounding boxes over labelled integer vectors. Node ``i`` has the children ``children[i]``, or, in a leaf, rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        # The coordinates that differ most come first, as only a few are used for tiling.
        widest = np.argsort(-vectors.std(axis=0), kind="stable")
        leaves = tile(np.c_[labels, vectors[:, widest]])
        self.leaves, self.children = len(leaves), list(leaves)
        boxes = [(vectors[rows].min(axis=0), vectors[rows].max(axis=0), labels[rows].min(), labels[rows].max()) for rows in leaves]
        level = range(len(leaves))
        while len(level) > 1:
            groups = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
            for group in groups:
                low, high, first, last = zip(*(boxes[i] for i in group))
                boxes.append((np.min(low, axis=0), np.max(high, axis=0), min(first), max(last)))
                self.children.append(np.array(group))
            level = range(len(boxes) - len(groups), len(boxes))
        self.low, self.high, self.first_label, self.last_label = (np.array(x) for x in zip(*boxes))

    def limits(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each query (a row) can have in each box."""
        over, under = np.maximum(queries, 0), np.minimum(queries, 0)
        return over @ self.low.T + under @ self.high.T, over @ self.high.T + under @ self.low.T

    def search(self, query: np.ndarray, least: list[int], most: list[int], own_id: int, label: int, same: bool,
               windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """The ``k`` best (-score, id) in each window of scores, of rows with the same or another label.

        ``least`` and ``most`` are the query's limits for all boxes.
        """
        best: list[list[tuple[int, int]]] = [[] for _ in windows]
        # No score below this is wanted in the window: its lower end, then the k-th best score found.
        floor = [low for low, _ in windows]

        def wanted(box: int) -> bool:
            alone = self.first_label[box] == self.last_label[box] == label
            here = self.first_label[box] <= label <= self.last_label[box] if same else not alone
            return here and any(most[box] >= low and least[box] <= high for low, (_, high) in zip(floor, windows))

        top = len(self.children) - 1
        queue = [(-most[top], top)]
        while queue:
            _, box = heapq.heappop(queue)
            if not wanted(box):
                continue
            if box >= self.leaves:
                for child in self.children[box].tolist():
                    heapq.heappush(queue, (-most[child], child))
                continue
            rows = self.children[box]
            rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != own_id)]
            scores = self.vectors[rows] @ query
            for i, (_, high) in enumerate(windows):
                inside = np.flatnonzero((scores >= floor[i]) & (scores <= high))
                if len(inside):
                    best[i] = heapq.nsmallest(k, best[i] + list(zip((-scores[inside]).tolist(), self.ids[rows[inside]].tolist())))
                    if len(best[i]) == k:
                        floor[i] = -best[i][-1][0]
        return best


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _search_block(k: int, same: bool):
    """Search a block's tree for all anchors of a turn. An anchor's ``windows`` hold the id, low and high of each positive."""
    def search(vectors: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(anchors):
            width = max(1, vectors.vector.map(len).max(), anchors.vector.map(len).max())
            tree = RTree(vectors.id.to_numpy(np.int64), vectors.label.to_numpy(np.int64), _matrix(vectors.vector, width))
            queries = _matrix(anchors.vector, width)
            least, most = (x.tolist() for x in tree.limits(queries))
            for i, (own_id, label, windows) in enumerate(zip(anchors.id, anchors.label, anchors.windows)):
                spans = [(w["low"], w["high"]) for w in windows]
                for w, best in zip(windows, tree.search(queries[i], least[i], most[i], own_id, label, same, spans, k)):
                    found.extend((own_id, w["positive_id"], w["positive_score"], vec_id, -score) for score, vec_id in best)
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"], dtype=np.int64)
    return search


def _best(vectors: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each window of each anchor, ranked over all blocks."""
    blocks = -(-vectors.count() // VECTORS_PER_BLOCK) or 1
    turns = -(-anchors.count() // ANCHORS_PER_TURN) or 1
    # Dealt by id, so that equal vectors and rows of a common label spread over all blocks.
    dealt = (vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))))
    asked = (anchors.withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    found = dealt.groupBy("block", "turn").cogroup(asked.groupBy("block", "turn")).applyInPandas(
        _search_block(k, same), "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
         scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """The hardest usable negatives of each of ``anchors`` among ``vectors``.

    Components are quantised to integers first, so scores (inner products) are exact. An anchor's positives
    are the ``positives`` best other rows with its label. For each of them, the ``negatives`` best rows of other labels are
    returned whose score is between ``window`` percent of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Equal scores rank by the smaller id.

    Rows without an id or a label, and vectors that are null or hold a null, NaN or infinite component, take no part. A
    shorter vector ends in zeros. Rows with the anchor's own id are no candidates for it; other repeated rows
    each count, but of an anchor with several rows the greatest counts, and a repeated positive once.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite)
                .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        quantise(vector_col, scale).alias("vector")))

    vectors = usable(vectors)
    anchors = usable(anchors).groupBy("id").agg(F.max(F.struct("label", "vector")).alias("own")).select("id", "own.*")

    def windows(positive_id, score, low, high):
        return F.struct(positive_id.cast("long").alias("positive_id"), score.cast("long").alias("positive_score"),
                        low.cast("long").alias("low"), high.cast("long").alias("high"))

    everything = F.array(windows(F.lit(0), F.lit(0), F.lit(LOWEST), F.lit(HIGHEST)))
    matches = _best(vectors, anchors.withColumn("windows", everything), positives, same=True)
    low, high = (F.lit(x) * F.col("score") for x in window)
    ranges = save(matches.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(
        windows(F.col("vec_id"), F.col("score"), F.ceil(low / 100), F.floor(high / 100))).alias("windows")), "positives")
    found = _best(vectors, anchors.join(ranges, "id"), negatives, same=False)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
