"""Mine hard negatives: rows of another label that score nearly as high as a true match.

Vectors become integers, so scores are exact and ties are real. Anchors and candidates meet in
tiles; a tile of scores is the product of two integer matrices, taken by Strassen's recursion (seven
half-size products and additions instead of eight products, zeros where a size is odd).
Each tile feeds bounded heaps, one per anchor for its positives and, once those are known, one per
anchor and positive for the window of scores below it. Heaps of different tiles are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.llm.common import staged

LEAF = 32
NONE = np.iinfo(np.int64).min  # the score of an empty place in a heap
LAST = np.iinfo(np.int64).max
# A hundred times any score stays within 64 bits up to this component and this many dimensions.
LARGEST, MOST_DIMENSIONS = 1 << 21, 1 << 14
# Anchors and candidates that meet in one group.
ANCHORS, CANDIDATES, TILE = 2048, 8192, 512
FOUND = "anchor long, place int, score long, id long"


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The product of two int64 matrices. Exact wherever its own values fit 64 bits, since
    sums that wrap around on the way wrap back."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        return a @ b
    if m % 2 or k % 2 or n % 2:
        return strassen(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))), leaf)[:m, :n]
    a11, a12, a21, a22 = (part for rows in np.split(a, 2) for part in np.split(rows, 2, axis=1))
    b11, b12, b21, b22 = (part for rows in np.split(b, 2) for part in np.split(rows, 2, axis=1))
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


class Heaps:
    """The ``size`` best ``(score, id)`` of each of ``n`` rows: high scores first, then small ids.

    The same score and id counts once, so heaps may be merged in any order and repeatedly.
    """

    def __init__(self, n: int, size: int):
        self.scores, self.ids = np.full((n, size), NONE), np.full((n, size), LAST)

    def add(self, row: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        size = self.scores.shape[1]
        worst, last = self.scores[row, -1], self.ids[row, -1]
        better = (score > worst) | ((score == worst) & (id_ < last))
        touched = np.unique(row[better])
        if not len(touched):
            return
        row = np.r_[row[better], np.repeat(touched, size)]
        score = np.r_[score[better], self.scores[touched].ravel()]
        id_ = np.r_[id_[better], self.ids[touched].ravel()]
        order = np.lexsort((id_, -np.maximum(score, NONE + 1), row))
        row, score, id_ = row[order], score[order], id_[order]
        new = np.r_[True, (np.diff(row) != 0) | (np.diff(score) != 0) | (np.diff(id_) != 0)]
        row, score, id_ = row[new], score[new], id_[new]
        start = np.maximum.accumulate(np.where(np.r_[True, np.diff(row) != 0], np.arange(len(row)), 0))
        place = np.arange(len(row)) - start
        kept = place < size
        self.scores[touched], self.ids[touched] = NONE, LAST
        self.scores[row[kept], place[kept]], self.ids[row[kept], place[kept]] = score[kept], id_[kept]


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null unless all are finite and fit the sums."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return F.when(F.coalesce(fits, F.lit(False)) & (F.size(vector) <= MOST_DIMENSIONS), scaled)


def matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as the rows of a matrix; shorter ones end in zeros."""
    rows = lists.combine_chunks()
    found = np.zeros((len(rows), width), np.int64)
    found[np.arange(width) < rows.value_lengths().to_numpy()[:, None]] = rows.flatten().to_numpy()
    return found


# Adds a tile's scores to the heaps of its anchors: (heaps, first anchor, anchors, candidates, scores).
Judge = Callable[[Heaps, int, pa.Table, pa.Table, np.ndarray], None]


def best_found(anchors: DataFrame, rows: DataFrame, judge: Judge, heaps_each: int, best: int) -> DataFrame:
    """Score all ``anchors`` against all ``rows`` and keep the best of what ``judge`` selects.

    Both have ``id, label, vector``. They are dealt into a grid whose cells hold a bounded number of each, so
    every pair meets in one cell. Returns ``anchor, place, found``: for each of an anchor's
    ``heaps_each`` heaps its best ``(score, id)``, in order.
    """
    down, across = -(-anchors.count() // ANCHORS) or 1, -(-rows.count() // CANDIDATES) or 1
    deal = F.xxhash64("id", "vector")
    left = anchors.withColumn("down", F.pmod(deal, F.lit(down))).withColumn(
        "across", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))
    )
    # Both may come from one table; new names keep their columns apart.
    right = rows.toDF(*rows.columns).withColumn("across", F.pmod(deal, F.lit(across)).cast("int")).withColumn(
        "down", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(down - 1).cast("long")))
    )

    def compare(own: pa.Table, others: pa.Table) -> pa.Table:
        heaps = Heaps(len(own) * heaps_each, best)
        width = max(1, *(t["vector"].combine_chunks().value_lengths().to_numpy().max(initial=0) for t in (own, others)))
        a, b = matrix(own["vector"], width), matrix(others["vector"], width)
        for i in range(0, len(a), TILE):
            for j in range(0, len(b), TILE):
                scores = strassen(a[i : i + TILE], b[j : j + TILE].T)
                judge(heaps, i, own.slice(i, TILE), others.slice(j, TILE), scores)
        row, rank = np.nonzero(heaps.scores != NONE)
        return pa.table({
            "anchor": own["id"].to_numpy()[row // heaps_each], "place": (row % heaps_each).astype(np.int32),
            "score": heaps.scores[row, rank], "id": heaps.ids[row, rank],
        })

    cells = ["down", "across"]
    left, right = (side.repartition(down * across, *cells).groupBy(*cells) for side in (left, right))
    found = left.cogroup(right).applyInArrow(compare, FOUND)
    # Sorted by falling score, then id: the complement of a whole number falls as it rises.
    entry = F.struct(F.bitwise_not("score").alias("order"), "id", "score")
    return found.groupBy("anchor", "place").agg(F.slice(F.array_sort(F.collect_set(entry)), 1, best).alias("found"))


def same_label(heaps: Heaps, start: int, own: pa.Table, others: pa.Table, scores: np.ndarray) -> None:
    """Candidates for an anchor's positives: other rows of its label."""
    labels, ids = ([t[c].to_numpy() for t in (own, others)] for c in ("label", "id"))
    rows = np.arange(start, start + len(own))
    fit = (labels[0][:, None] == labels[1]) & (ids[0][:, None] != ids[1]) & (scores >= heaps.scores[rows, -1][:, None])
    a, b = np.nonzero(fit)
    heaps.add(rows[a], scores[a, b], ids[1][b])


def in_window(percent: int, each: int) -> Judge:
    """Candidates for the negatives below each positive: rows of another label with a score of at
    least ``percent`` of the positive's, and at most all of it."""

    def judge(heaps: Heaps, start: int, own: pa.Table, others: pa.Table, scores: np.ndarray) -> None:
        other_label = own["label"].to_numpy()[:, None] != others["label"].to_numpy()
        tops = matrix(own["tops"], each)
        known = np.arange(each) < own["tops"].combine_chunks().value_lengths().to_numpy()[:, None]
        ids = others["id"].to_numpy()
        for place in range(each):
            top, rows = tops[:, place, None], (start + np.arange(len(own))) * each + place
            fit = other_label & known[:, place, None] & (scores <= top) & (100 * scores >= percent * top)
            a, b = np.nonzero(fit & (scores >= heaps.scores[rows, -1][:, None]))
            heaps.add(rows[a], scores[a, b], ids[b])

    return judge


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives for ``vectors (vec_id, embedding, label)``; ``anchors`` says which rows are anchors.

    A score is the inner product of vectors whose components are ``floor(scale * x)``. An anchor's positives
    are the ``positives`` best other rows of its label; the negatives of a positive are the
    ``negatives`` best rows of other labels that score between ``percent`` of it and all of it. Equal scores go by the smaller
    ``vec_id``. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without id, label or vector, with null or non-finite components, or with components
    of 8,192 and more (at ``scale`` 256) take no part. Rows that repeat count once; a shorter vector is taken to end in zeros.
    """
    able = staged(
        vectors.select(
            F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
            whole_numbers(F.col("embedding"), scale).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
        ).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"),
        "hard_negatives",
    )
    rows, chosen = able.drop("is_anchor"), able.where("is_anchor").drop("is_anchor")
    best = staged(best_found(chosen, rows, same_label, 1, positives), "hard_negatives")
    tops = best.select(F.col("anchor").alias("id"), F.col("found.score").alias("tops"))
    window = best_found(chosen.join(tops, "id"), rows, in_window(percent, positives), positives, negatives)
    matched = best.select("anchor", F.posexplode("found").alias("place", "positive"))
    return matched.join(window, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"),
        F.col("positive.score").alias("positive_score"), F.posexplode("found").alias("at", "negative"),
    ).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        "positive_score", F.col("negative.score").alias("negative_score"),
    )
