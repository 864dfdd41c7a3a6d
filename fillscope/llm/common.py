"""Helpers the corpus operators share: staging, folds, labelled samples, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.session import staged

__all__ = ["WORD", "components", "fold", "labelled_sample", "map_rows", "read", "staged"]

# A word is a run of characters other than blank and the ASCII controls tab to return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` rows ``(doc_id, label)`` with a label, chosen by id hash.

    The bound makes the result safe to broadcast. An id that repeats keeps its
    largest label.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return chosen.groupBy("doc_id").agg(F.max("label").alias("label"))


def map_rows(df: DataFrame, make: Callable[[dict], Iterator[dict] | dict], schema: str) -> DataFrame:
    """``mapInArrow`` over columns as Python lists: ``make`` gets and gives dicts of columns."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(make(batch.to_pydict()), schema=arrow)

    return df.mapInArrow(run, schema)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges (a, b)``: rows ``(node, component)``.

    ``component`` is the smallest node reachable. Nodes without edges do not appear.
    Each round points every node at its smallest neighbour, follows the pointers to their
    ends (twice as far with each join), and contracts the graph to those ends, which at
    least halves its nodes. Rounds are written to the shared folder; every join is between
    two such tables, so adaptive execution can split a node that has very many neighbours.
    """
    edges = staged(edges.where("a <> b").select("a", "b").distinct(), "edges")
    rounds = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("b"))
        ends = staged(nearest.select(F.col("a").alias("node"), F.least("a", "b").alias("to")), "ends")
        while True:
            ahead = ends.select(F.col("node").alias("to"), F.col("to").alias("next"))
            further = staged(
                ends.join(ahead, "to").select(
                    "node", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")
                ),
                "ends",
            )
            ends = further.select("node", "to")
            if further.where("moved").isEmpty():
                break
        rounds.append(ends)
        left = ends.select(F.col("node").alias("a"), F.col("to").alias("x"))
        right = ends.select(F.col("node").alias("b"), F.col("to").alias("y"))
        edges = staged(
            edges.join(left, "a")
            .join(right, "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "edges",
        )
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("to"), F.col("to").alias("last"))
        found = staged(
            rounds.pop()
            .join(later, "to", "left")
            .select("node", F.coalesce("last", "to").alias("to")),
            "ends",
        )
    return found.select("node", F.col("to").alias("component"))
