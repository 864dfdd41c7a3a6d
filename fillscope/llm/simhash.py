"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is embedded as the vector of bit counts of its 2-bit segments. The Manhattan
distance of two such vectors never exceeds the Hamming distance of the fingerprints, so it
serves as a lower bound: two fingerprints within ``k`` bits lie within distance ``k``, and when the
segments are dealt into ``k + 3`` groups, at least three groups agree in every count. Joining
on the grid cells that any three groups span therefore finds every pair. Inside a cell, vectors
farther apart than ``k`` are skipped, and the fingerprints of the others are compared exactly.

Counts are written in unary (0 as ``00``, 1 as ``01``, 2 as ``11``), so the Manhattan distance of two
vectors is the number of bits in which their codes differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.llm.common import components, read, staged
from fillscope.llm.graph import local_components

LOW_BITS = 0x5555555555555555
LANES = np.uint64(0x0101010101010101)


def majority(hashes: np.ndarray) -> int:
    """The bits set in more than half of the 64-bit hashes, as a signed integer."""
    n = len(hashes)
    if not n:
        return 0
    starts = np.arange(0, n, 255)
    counts = np.empty((8, 8), np.int64)  # byte of the hash, bit of the byte
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & LANES  # one bit per byte: 255 rows cannot overflow
        sums = np.add.reduceat(lanes, starts)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(0, np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: str | None, size: int) -> int:
    """SimHash of the text's shingles of ``size`` words, letters A to Z lower-cased."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= size:
        return majority(np.array([xxhash.xxh64_intdigest(joined, 42)], np.uint64))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    found = [digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)]
    return majority(np.array(found, np.uint64))


def fingerprints(shingle: int):
    """A function from a text column to its fingerprint (64 bits as a long)."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return of


def segment_counts(bits: Column) -> Column:
    """Bit counts of the 32 two-bit segments, in unary, each in its own segment's place."""
    low, high = bits.bitwiseAND(LOW_BITS), F.shiftrightunsigned(bits, 1).bitwiseAND(LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def counts_of(bits: np.ndarray) -> np.ndarray:
    """:func:`segment_counts` of an array."""
    low, high = bits & np.uint64(LOW_BITS), bits >> np.uint64(1) & np.uint64(LOW_BITS)
    return low | high | (low & high) << np.uint64(1)


def cell_masks(max_bits: int) -> list[int]:
    """Masks, as signed longs, of every three of ``max_bits + 3`` groups of segments."""
    groups = [0] * (max_bits + 3)
    for segment in range(32):
        groups[segment % len(groups)] |= 3 << (2 * segment)
    masks = [a | b | c for a, b, c in combinations(groups, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def pairs_within(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one cell that connect all that are close.

    Count vectors within distance ``max_bits`` agree exactly in one of ``max_bits + 1`` ranges of
    segments. Sorted by each range in turn, only neighbours that agree in it are compared.
    """
    roots, width = np.arange(len(bits)), 2 * -(-32 // (max_bits + 1))
    counts = counts_of(bits)
    for part in range(max_bits + 1):
        key = (counts >> np.uint64(part * width)) & np.uint64((1 << width) - 1)
        order = np.argsort(key, kind="stable")
        key, sorted_bits, sorted_counts = key[order], bits[order], counts[order]
        for step in range(1, len(bits)):
            same = np.flatnonzero(key[step:] == key[:-step])
            if not len(same):
                break
            near = same[np.bitwise_count(sorted_counts[same] ^ sorted_counts[same + step]) <= max_bits]
            near = near[np.bitwise_count(sorted_bits[near] ^ sorted_bits[near + step]) <= max_bits]
            a, b = order[near], order[near + step]
            new = roots[a] != roots[b]
            if new.any():
                own = np.arange(len(bits))
                roots = local_components(len(bits), np.r_[own, a[new]], np.r_[roots, b[new]])
    joined = np.flatnonzero(roots != np.arange(len(bits)))
    return joined, roots[joined]


def links_by_cell(cells: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``(a, b)`` among the fingerprints ``bits`` of each ``(mask, cell)``.

    Cells arrive sorted, and only one is held at a time.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            change = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            starts, ends = np.r_[0, change], np.r_[change, len(rows)]
            found = [np.empty((0, 2), np.int64)]
            for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
                bits = rows[start:end, 2]
                a, b = pairs_within(bits.view(np.uint64), max_bits)
                found.append(np.c_[bits[a], bits[b]])
            edges = np.concatenate(found)
            return pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            if len(rows):
                last = int(np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))[-1:].sum() + 1)
                last = 0 if (rows[0, :2] == rows[-1, :2]).all() else last
                if last:
                    yield links(np.ascontiguousarray(rows[:last]))
                rest = rows[last:]
        if len(rest):
            yield links(np.ascontiguousarray(rest))

    return cells.select("mask", "cell", "bits").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Rows ``(doc_id, fingerprint, component_id)`` for ``docs (doc_id, text)``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable by links. A text of fewer words
    than a shingle is one shingle; null and wordless texts have fingerprint zero and are
    linked like any other. Copies are compared once: only distinct fingerprints are joined.
    """
    hashed = staged(
        docs.select("doc_id", fingerprints(shingle)(F.col("text")).alias("fingerprint")), "simhash"
    )
    distinct = staged(
        hashed.groupBy(F.col("fingerprint").alias("bits")).agg(F.min("doc_id").alias("first")), "simhash"
    )
    counts = segment_counts(F.col("bits"))
    masks = F.array(*[
        F.struct(F.lit(i).cast("long").alias("mask"), counts.bitwiseAND(F.lit(mask)).alias("cell"))
        for i, mask in enumerate(cell_masks(max_bits))
    ])
    cells = (
        distinct.select("bits", F.explode(masks).alias("at"))
        .select("at.mask", "at.cell", "bits")
        .repartition("mask", "cell")
        .sortWithinPartitions("mask", "cell", "bits")
    )
    linked = components(links_by_cell(cells, max_bits)).select(F.col("node").alias("bits"), "component")
    grouped = distinct.join(linked, "bits", "left").withColumn("group", F.coalesce("component", "bits"))
    grouped = staged(grouped.select("bits", "group", "first"), "simhash")
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = staged(
        grouped.join(smallest, "group").select(F.col("bits").alias("fingerprint"), "component_id"), "simhash"
    )
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    return near_duplicates(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
