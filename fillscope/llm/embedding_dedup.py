"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are turned onto their leading principal directions and sorted by the grid
cells (side epsilon) they fall into there. The sorted sequence is cut into blocks, and the
join descends a tree of sequence intervals: two intervals whose bounding boxes are farther
apart than epsilon cannot hold a link, nor can any part of them, so they are skipped.
Pairs of blocks that remain are compared by one matrix product each. They are dealt out in tiles of
neighbouring blocks, so that a block is sent once for all its pairs in a tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.llm.common import components, read, staged
from fillscope.llm.graph import local_components

FAN_BITS = 3  # an interval has 8 parts
TILE_BITS = 3  # a tile compares 8 blocks with 8
BLOCK_VALUES = 1024 * 64  # vectors of more dimensions come in smaller blocks
BLOCK = (
    "task int, seq int, low array<double>, high array<double>, first_label long, last_label long, "
    "ids binary, labels binary, counts binary, vectors binary"
)


def matrix(lists: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix of doubles."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def float_kind(vectors: DataFrame) -> str:
    return "f8" if "double" in vectors.schema["vector"].dataType.simpleString() else "f4"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def principal_directions(vectors: DataFrame, dims: int) -> np.ndarray:
    """The ``dims`` directions along which the unit vectors spread most.

    Each task sends its sums of products, of which there are as many as dimensions squared.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, products = 0, 0.0, 0.0
        for batch in batches:
            if batch.num_rows:
                rows = unit(matrix(batch["vector"]))
                n, total, products = n + len(rows), total + rows.sum(0), products + rows.T @ rows
        if n:
            sums = np.r_[n, total, products.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums))), pa.array(sums)], ["at", "x"])

    sums = vectors.select("vector").mapInArrow(moments, "at long, x double").groupBy("at").agg(F.sum("x"))
    values = np.array([x for _, x in sorted(map(tuple, sums.collect()))])
    size = round((-1 + np.sqrt(1 + 4 * (len(values) - 1))) / 2)
    mean = values[1 : size + 1] / values[0]
    spread = values[size + 1 :].reshape(size, size) / values[0] - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :dims]


def grid_ordered_blocks(vectors: DataFrame, directions: np.ndarray, epsilon: float, rows: int) -> DataFrame:
    """``vectors (id, label, n, vector)`` sorted by label and grid cells, in blocks of ``rows``."""
    kind = float_kind(vectors)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = np.floor(unit(matrix(batch["vector"])) @ directions / epsilon).astype(np.int64)
                packed = np.zeros(len(at), np.int64)
                for column in at.T:  # lexicographic order of the cells, first direction first
                    packed = packed * 128 + np.clip(column + 64, 0, 127)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(packed)], [*batch.schema.names, "cell"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seq, waiting = TaskContext.get().partitionId(), 0, None

        def block(table: pa.Table) -> pa.RecordBatch:
            nonlocal seq
            vectors = matrix(table["vector"]).astype(kind)
            at, labels = unit(vectors) @ directions, table["label"].to_numpy().astype(np.int64)
            seq += 1
            row = [
                task, seq - 1, at.min(0).tolist(), at.max(0).tolist(), int(labels.min()), int(labels.max()),
                table["id"].to_numpy().tobytes(), labels.tobytes(),
                table["n"].to_numpy().tobytes(), vectors.tobytes(),
            ]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            while waiting.num_rows >= rows:
                yield block(waiting.slice(0, rows))
                waiting = waiting.slice(rows)
        if waiting is not None and waiting.num_rows:
            yield block(waiting)

    names = [field.split()[0] for field in BLOCK.split(", ")]
    types = [pa.int32(), pa.int32(), *[pa.list_(pa.float64())] * 2, pa.int64(), pa.int64(), *[pa.binary()] * 4]
    fields = f"id long, label long, n long, vector {vectors.schema['vector'].dataType.simpleString()}, cell long"
    ordered = vectors.select("id", "label", "n", "vector").mapInArrow(cells, fields)
    return (
        ordered.repartitionByRange("label", "cell", "id")
        .sortWithinPartitions("label", "cell", "id")
        .select("id", "label", "n", "vector")
        .mapInArrow(blocks, BLOCK)
    )


def near_intervals(blocks: DataFrame, dims: int, epsilon: float) -> DataFrame:
    """Pairs ``(a, b)`` of block numbers, ``a <= b``, that may hold a link.

    Starts with the whole sequence against itself and splits both intervals of each pair
    that is near enough, level by level.
    """
    bounds = staged(
        blocks.select(
            "number", "first_label", "last_label",
            *[F.col("low")[i].alias(f"low{i}") for i in range(dims)],
            *[F.col("high")[i].alias(f"high{i}") for i in range(dims)],
        ),
        "intervals",
    )
    last = bounds.agg(F.max("number")).first()[0] or 0
    level = -(-int(last).bit_length() // FAN_BITS)
    pairs = blocks.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    gap = sum(
        F.pow(F.greatest(F.lit(0.0), F.col(f"b_low{i}") - F.col(f"a_high{i}"),
                         F.col(f"a_low{i}") - F.col(f"b_high{i}")), 2)
        for i in range(dims)
    )
    while level > 0:
        level -= 1
        intervals = bounds.groupBy(F.shiftright("number", FAN_BITS * level).alias("at")).agg(
            F.min("first_label").alias("first_label"), F.max("last_label").alias("last_label"),
            *[F.min(f"low{i}").alias(f"low{i}") for i in range(dims)],
            *[F.max(f"high{i}").alias(f"high{i}") for i in range(dims)],
        )
        intervals = staged(intervals.withColumn("up", F.shiftright("at", FAN_BITS)), "intervals")
        a, b = (intervals.select([F.col(c).alias(f"{side}_{c}") for c in intervals.columns]) for side in "ab")
        pairs = staged(
            pairs.join(a, F.col("a") == F.col("a_up"))
            .join(b, F.col("b") == F.col("b_up"))
            .where(
                (F.col("a_at") <= F.col("b_at"))
                & (F.col("a_first_label") <= F.col("b_last_label"))
                & (F.col("b_first_label") <= F.col("a_last_label"))
                & (gap <= epsilon**2)
            )
            .select(F.col("a_at").alias("a"), F.col("b_at").alias("b")),
            "intervals",
        )
    return pairs


def compare_blocks(threshold: float, kind: str):
    """For the pairs of blocks in a tile, links per vector and edges that connect what is linked."""

    def compare(pairs: pa.Table, blocks: pa.Table) -> pa.Table:
        found = {}
        for block in blocks.to_pylist():
            ids, labels, counts = (np.frombuffer(block[c], np.int64) for c in ("ids", "labels", "counts"))
            rows = np.frombuffer(block["vectors"], kind).reshape(len(ids), -1)
            found[block["number"]] = ids, labels, counts, unit(rows.astype(np.float64))
        out = [np.empty((0, 3), np.int64)]
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True):
            (ids, labels, counts, left), (other_ids, other_labels, other_counts, right) = found[a], found[b]
            close = (left @ right.T >= threshold) & (labels[:, None] == other_labels)
            if a == b:
                np.fill_diagonal(close, False)
            links = [(ids, close @ other_counts)] + ([] if a == b else [(other_ids, counts @ close)])
            nodes = np.concatenate([ids, other_ids])
            x, y = np.nonzero(close)
            to = nodes[local_components(len(nodes), x, y + (0 if a == b else len(ids)))]
            for start, (own, n) in zip((0, len(ids)), links, strict=False):
                out.append(np.c_[own, n, to[start : start + len(own)]][n > 0])
        return pa.table(dict(zip(("id", "links", "to"), np.concatenate(out).T, strict=True)))

    return compare


def tile_links(pairs: DataFrame, blocks: DataFrame, threshold: float, kind: str) -> DataFrame:
    """Rows ``(id, links, to)`` from all ``pairs (a, b)`` of ``blocks``; each block goes to a tile once."""
    tile = ["down", "across"]
    pairs = pairs.select("*", *[F.shiftright(c, TILE_BITS).alias(t) for c, t in zip("ab", tile, strict=True)])
    n = max(1, pairs.select(*tile).distinct().count())
    wanted = pairs.select(*tile, F.explode(F.array("a", "b")).alias("number")).distinct()
    sent = wanted.join(blocks.select("number", "ids", "labels", "counts", "vectors"), "number")
    # Both come from the same pairs; new names keep their columns apart.
    left, right = (side.repartition(n, *tile).groupBy(*tile) for side in (pairs, sent.toDF(*sent.columns)))
    return left.cogroup(right).applyInArrow(compare_blocks(threshold, kind), "id long, links long, to long")


def linked_embeddings(
    vectors: DataFrame, threshold: float = 0.93, dims: int = 8, block_rows: int = 1024
) -> DataFrame:
    """Rows ``(vec_id, n_links, component_id)`` for ``vectors (vec_id, embedding, label)``.

    Vectors of equal label are linked when their cosine, in double precision, is at least
    ``threshold``. ``component_id`` is the smallest ``vec_id`` reachable by links. A null label,
    and a vector that is null, zero or has null or non-finite components, links with nothing. Equal
    vectors are compared once and counted as often as they occur. A shorter vector is taken to end in zeros.
    """
    keyed = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))
    able = usable(F.col("vector")) & F.col("label").isNotNull()
    # Adding zero turns -0 into 0, so that equal vectors have equal text.
    text = F.concat_ws(",", "label", F.transform("vector", lambda x: (x + F.lit(0.0)).cast("string")))
    keyed = keyed.withColumn("key", F.when(able, F.md5(text)))
    names = staged(keyed.select("vec_id", "key"), "embeddings")
    distinct = staged(
        keyed.where("key IS NOT NULL").groupBy("key").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("n"),
            F.first("label").alias("label"), F.first("vector").alias("vector"),
        ),
        "embeddings",
    )
    if distinct.isEmpty():
        return names.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    width, narrow = distinct.agg(F.max(F.size("vector")), F.min(F.size("vector"))).first()
    if narrow < width:
        zeros = F.array_repeat(F.lit(0.0), width - F.size("vector")).cast(distinct.schema["vector"].dataType)
        distinct = distinct.withColumn("vector", F.concat("vector", zeros))
    block_rows = max(1, min(block_rows, BLOCK_VALUES // width))
    epsilon = float(np.sqrt(2 - 2 * threshold)) + 1e-9
    directions = principal_directions(distinct, dims)
    dims = directions.shape[1]
    blocks = staged(grid_ordered_blocks(distinct, directions, epsilon, block_rows), "embeddings")
    starts, start = {}, 0
    for task, n in sorted(map(tuple, blocks.groupBy("task").count().collect())):
        starts[task], start = start, start + n
    first = F.create_map(*[F.lit(x) for pair in starts.items() for x in pair])
    blocks = blocks.withColumn("number", (first[F.col("task")] + F.col("seq")).cast("long"))
    pairs = near_intervals(blocks, dims, epsilon)
    links = staged(tile_links(pairs, blocks, threshold, float_kind(distinct)), "links")
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    found = staged(
        distinct.select("key", "id", "n")
        .join(totals, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "links",
    )
    return names.join(found, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; one of each group is kept."""
    found = linked_embeddings(read(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
