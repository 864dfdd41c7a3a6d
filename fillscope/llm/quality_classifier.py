"""Learned text quality: a linear support vector machine over naive-Bayes-scaled n-grams.

Each document is a set of n-grams: its words, and runs of up to three word forms (letter
case, digits, punctuation, repetition of the word before). An n-gram's indicator is scaled by how much likelier it is in good documents
than in poor ones (log-count ratio), and dual coordinate descent fits a hinge-loss linear
model to the scaled indicators.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.llm.common import fold, labelled_sample, map_rows, read, staged

BUCKETS = 1 << 18
REPEATED = 7


def form(token: str) -> str:
    """The token with runs of capitals, other letters and digits each put as one sign."""
    token = re.sub(r"\d+", "0", token)
    token = "".join("X" if c.isupper() else "x" if c.isalpha() else c for c in token)
    return re.sub(r"(.)\1+", r"\1\1", re.sub(r"(X|x)\1+", r"\1", token))


class Tokens(dict):
    """Token -> hashes of the token and of its form, remembered up to a bound."""

    def __missing__(self, token: str) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        word = zlib.crc32(token.lower().encode("utf-8", "replace"))
        self[token] = both = word << 31 | zlib.crc32(form(token).encode("utf-8", "replace")) >> 1
        return both


def ngrams(text: str | None, tokens: Tokens) -> np.ndarray:
    """The distinct n-gram buckets of a text, in order."""
    parts = (text or "").split()
    both = np.fromiter(map(tokens.__getitem__, parts), np.int64, len(parts))
    word, shape = both >> 31, both & 0x7FFFFFFF
    shape[1:][word[1:] == word[:-1]] = REPEATED
    pairs = shape[:-1] * 1_000_003 + shape[1:]
    triples = pairs[:-1] * 998_244_353 + shape[2:]
    mixed = np.concatenate([word * 3, shape * 5 + 1, pairs * 7 + 2, triples * 11 + 3]).view(np.uint64)
    mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)
    return np.unique(mixed).astype(np.int32)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per bucket, the log ratio of its share among good and among poor documents' n-grams."""
    counts = [np.ones(BUCKETS), np.ones(BUCKETS)]
    for row, label in zip(rows, good, strict=True):
        counts[int(label)][row] += 1
    poor, fine = counts
    return np.log((fine / fine.sum()) / (poor / poor.sum()))


def dual_coordinate_descent(
    rows: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray, cost: np.ndarray, epochs: int
) -> np.ndarray:
    """Weights of the L2-regularised hinge-loss model; ``cost`` bounds each row's dual variable."""
    weights, dual = np.zeros(BUCKETS), np.zeros(len(rows))
    norms = np.array([float(v @ v) for v in values])
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            if norms[i]:
                slope = sign[i] * float(weights[rows[i]] @ values[i]) - 1
                new = min(max(dual[i] - slope / norms[i], 0.0), cost[i])
                if new != dual[i]:
                    weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                    dual[i] = new
    return weights


def calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities."""
    slope, offset = 1.0, 0.0
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        w, gap = p * (1 - p) + 1e-9, p - target
        hessian = np.array([[(w * margins**2).sum() + 1e-3, (w * margins).sum()], [(w * margins).sum(), w.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [(gap * margins).sum(), gap.sum()])
        slope, offset = slope - step[0], offset - step[1]
        if abs(step).max() < 1e-6:
            break
    return float(slope), float(offset)


def quality_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 15_000, epochs: int = 10, max_ngrams: int = 30_000_000
):
    """Learn from ``labels (doc_id, quality)``; return a function: text column -> score.

    ``max_labelled`` bounds the labelled documents the model is fitted to, and ``max_ngrams`` about how many
    n-grams they hold together, so they may pass through the driver. Null texts count as empty. With one class only, every score is that
    class; without labels it is 0.5.
    """

    def read_ngrams(rows: dict) -> dict:
        tokens = Tokens()
        return {**{c: rows[c] for c in ("draw", "label")}, "ngrams": [ngrams(text, tokens) for text in rows["text"]]}

    sample = F.broadcast(labelled_sample(labels, "quality", max_labelled))
    draw = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(1_000_003)) / 1_000_003
    labelled = docs.select("doc_id", "text").join(sample, "doc_id").select(draw.alias("draw"), "label", "text")
    found = staged(map_rows(labelled, read_ngrams, "draw double, label int, ngrams array<int>"), "quality")
    held = found.agg(F.sum(F.size("ngrams"))).first()[0] or 1
    fitted = found.where(F.col("draw") <= max_ngrams / held).select("label", "ngrams").toArrow()
    good = fitted["label"].to_numpy() == 1
    rows = [row for chunk in fitted["ngrams"].chunks for row in np.split(
        chunk.flatten().to_numpy(), chunk.offsets.to_numpy()[1:-1] - chunk.offsets.to_numpy()[0])]
    if len(good) and 0 < good.sum() < len(good):
        ratios = log_count_ratios(rows, good).astype(np.float32)
        scale = [ratios[row] / max(1e-9, np.linalg.norm(ratios[row])) for row in rows]
        balance = np.where(good, len(good) / good.sum(), len(good) / (~good).sum()) / 2
        weights = dual_coordinate_descent(rows, scale, np.where(good, 1, -1), balance, epochs)
        margins = np.array([weights[row] @ value for row, value in zip(rows, scale, strict=True)])
        slope, offset = calibrated(margins, good)
    else:
        ratios = weights = np.zeros(BUCKETS)
        slope, offset = 0.0, 0.0 if not len(good) else 30.0 if good.all() else -30.0
    ratios, weights = ratios.astype(np.float32), weights.astype(np.float32)
    name = uuid.uuid4().hex

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if name not in _TOKENS:
            _TOKENS.clear()
            _TOKENS[name] = Tokens()
        for texts in batches:
            margins = []
            for text in texts:
                row = ngrams(text, _TOKENS[name])
                value = ratios[row]
                margins.append(float(weights[row] @ value) / max(1e-9, float(np.linalg.norm(value))))
            yield pd.Series(1 / (1 + np.exp(-np.clip(slope * np.array(margins) + offset, -30, 30))))

    return score


# Token hashes kept between the tasks of one Python worker.
_TOKENS: dict[str, Tokens] = {}


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fold."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    score = quality_model(docs, labels.where(fold("doc_id", 4) != 2))
    return docs.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), score(F.col("text")).alias("score")
    ).select("*", (F.col("score") >= 0.7).cast("int").alias("predicted"))
