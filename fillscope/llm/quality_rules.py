"""Quality rules: repetition and symbol counts, and compression bands.

A text that zstandard shrinks far more than prose of its length is repetitive; one it
hardly shrinks is noise, such as encoded binary data. Both show in the whole text or in its
fixed-size chunks, and what is normal depends on the length, so limits are per length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.llm.common import read

# (bytes from which the band holds, least ratio, largest ratio) of compressed to raw size.
BANDS = ((64, 0.40, 1.20), (256, 0.30, 0.90), (1024, 0.25, 0.75), (4096, 0.20, 0.70), (16384, 0.15, 0.65))
CHUNK = 4096
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
RULES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, bad_chunks double, in_band boolean"
)


def in_band(size: int, ratio: float, bands: tuple = BANDS) -> bool:
    """Whether a ratio is normal for a text of ``size`` bytes; shorter texts always are."""
    low, high = next(((lo, hi) for least, lo, hi in reversed(bands) if size >= least), (0.0, np.inf))
    return low <= ratio <= high


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words that lie in a window of words found twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(window):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n]
    _, where, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = counts[where] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[window : window + n] -= repeated
    return int((edges.cumsum() > 0).sum())


def judge(text: str | None, compressor: zstandard.ZstdCompressor, bands: tuple, max_bad: float) -> tuple:
    """The counts and the compression verdict of one text, as in ``RULES``."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()  # bytes split at exactly blank and the controls tab to return
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    ratio = len(compressor.compress(raw)) / len(raw) if raw else 1.0
    chunks = [raw[i : i + CHUNK] for i in range(0, len(raw) - CHUNK + 1, CHUNK)]
    if chunks and len(raw) % CHUNK:
        chunks.append(raw[-CHUNK:])
    bad = sum(not in_band(CHUNK, len(compressor.compress(c)) / CHUNK, bands) for c in chunks)
    bad_share = bad / len(chunks) if chunks else 0.0
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        ratio,
        bad_share,
        in_band(len(raw), ratio, bands) and bad_share <= max_bad,
    )


def quality_rules(bands: tuple = BANDS, max_bad_chunks: float = 0.25, level: int = 3):
    """A function from a text column to the struct ``RULES``.

    ``in_band`` is false where the whole text leaves the band of its length or more than
    ``max_bad_chunks`` of its chunks leave theirs; the last chunk ends with the text and may
    overlap the one before. A null text counts as empty; an
    empty or very short text is in band.
    """

    @F.pandas_udf(RULES)
    def rules(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=level)
        names = [part.split()[0] for part in RULES.split(", ")]
        for texts in batches:
            rows = [judge(text, compressor, bands, max_bad_chunks) for text in texts]
            yield pd.DataFrame(rows, columns=names)

    return rules


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document, and whether it is kept.

    A document fails at once with under 20 words, or with over 30% of its words in
    repeated windows; the compression bands decide on the others.
    """
    docs = read(spark, folder, "documents")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        docs.select("doc_id", quality_rules()(F.col("text")).alias("rules"))
        .select("doc_id", "rules.*")
        .withColumn("base_failed", failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", (~F.col("base_failed") & F.col("in_band")).alias("kept"), "ratio", "bad_chunks",
        )
    )
