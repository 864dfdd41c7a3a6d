"""Pack tokenised documents into fixed-length training sequences with little padding.

Each task packs its documents online with bounded space: a fixed number of windows
stays open, a piece goes to the open window it fills best, and when it fits none the
fullest window is closed to make room. Windows still open at the end of a task are left over; their
pieces are gathered from many tasks and packed again, until one task holds the rest.
"""

from __future__ import annotations

import base64
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.llm.common import read, staged

# How the vocabulary's makers split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, task int"
)
# Has an id of its own, the one after the ranks, wherever it stands in a text.
END_OF_TEXT = "<|endoftext|>"


def vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes -> id, from a rank file (one base64 token and its id per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Blank-separated part of a text -> its token ids as little-endian 32-bit numbers.

    No token spans a blank that has other characters on both sides, so such texts are
    encoded part by part and frequent parts only once.
    """

    def __init__(self, ranks: dict[bytes, int], most: int = 400_000):
        super().__init__()
        special = {END_OF_TEXT: len(ranks)}
        self.bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.most = most

    def __missing__(self, part: str) -> bytes:
        ids = self.ids(part)
        if len(part) <= 40:
            if len(self) >= self.most:
                self.clear()
            self[part] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self.bpe.encode(text, allowed_special="all"))

    def encode(self, text: str) -> bytes:
        parts = text.split()
        if len(parts) < 2 or len(text) != sum(map(len, parts)) + len(parts) - 1:
            return self.ids(text)  # white space side by side, or at an end
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[part] for part in map(" ".__add__, rest)])


class Windows:
    """The open windows of one task; ``out`` collects the rows of closed ones."""

    def __init__(self, length: int, most: int, prefix: int, least_cut: int):
        self.length, self.most, self.least_cut = length, most, least_cut
        self.prefix, self.closed = prefix, 0
        self.open: list[tuple[int, list[tuple]]] = []
        self.out: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.out.append((*piece, self.prefix + self.closed, offset))
            offset += piece[2]
        self.closed += 1

    def put(self, i: int, piece: tuple) -> None:
        used, pieces = self.open[i]
        pieces.append(piece)
        self.open[i] = used + piece[2], pieces
        if used + piece[2] == self.length:
            self.close(self.open.pop(i)[1])

    def add(self, piece: tuple, cut=None) -> None:
        """Place a piece shorter than a window. ``cut(piece, n)`` splits it after ``n`` ids."""
        size = piece[2]
        fits = [i for i, (used, _) in enumerate(self.open) if used + size <= self.length]
        if fits:
            return self.put(max(fits, key=lambda i: self.open[i][0]), piece)
        if len(self.open) == self.most:
            fullest = max(range(self.most), key=lambda i: self.open[i][0])
            room = self.length - self.open[fullest][0]
            if cut and room >= self.least_cut and size - room >= self.least_cut:
                head, piece = cut(piece, room)
                self.put(fullest, head)
                return self.add(piece, cut)
            self.close(self.open.pop(fullest)[1])
        self.open.append((0, []))
        self.put(len(self.open) - 1, piece)


def columns(rows: list[tuple], task: int, names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    values = [list(c) for c in zip(*rows, strict=True)] if rows else [[] for _ in names]
    return pa.RecordBatch.from_pydict(
        dict(zip(names, values, strict=True)) | {"task": [task] * len(rows)}, schema=schema
    )


def pack(
    docs: DataFrame,
    ranks: dict[bytes, int],
    length: int = 2048,
    end_id: int = 1,
    open_windows: int = 32,
    least_cut: int = 32,
    merge: int = 64,
    with_ids: bool = False,
) -> DataFrame:
    """Pieces of ``docs (doc_id, text)`` and their places in sequences of ``length`` ids.

    Each document's ids end with ``end_id``; a null text is empty and packs as that id
    alone; a document that occurs twice is packed twice. Documents longer than a sequence
    are cut into full sequences and a rest. A window about to be closed with
    ``least_cut`` or more free places is filled with the beginning of the waiting piece. Leftovers of
    ``merge`` tasks at a time are packed again. With ``with_ids`` each row also
    carries its ids (``ids``, little-endian 32-bit).
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    kept = "ids binary, " if with_ids else ""
    fields = PIECES.replace("sequence_id", kept + "sequence_id")
    schema = to_arrow_schema(StructType.fromDDL(fields))
    names = [name for name in schema.names if name != "task"]
    end, name = end_id.to_bytes(4, "little"), uuid.uuid4().hex

    def piece(doc: int, ids: bytes, start: int, size: int) -> tuple:
        part = ids[4 * start : 4 * (start + size)]
        return (doc, start, size, zlib.crc32(part), len(ids) // 4, *([part] if with_ids else []))

    def online(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[name] = Encoder(ranks)
        encoder = _ENCODERS[name]
        task = TaskContext.get().partitionId()
        windows = Windows(length, open_windows, task << 32, least_cut)
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                size, start = len(ids) // 4, 0
                while size - start >= length:
                    windows.close([piece(doc, ids, start, length)])
                    start += length
                if start < size:

                    def cut(whole: tuple, n: int, ids: bytes = ids, doc: int = doc) -> tuple:
                        return piece(doc, ids, whole[1], n), piece(doc, ids, whole[1] + n, whole[2] - n)

                    windows.add(piece(doc, ids, start, size - start), cut)
            yield columns(windows.out, task, names, schema)
            windows.out.clear()
        left = [(*p, None, None) for _, pieces in windows.open for p in pieces]
        yield columns(left, task, names, schema)

    packed = staged(docs.select("doc_id", "text").mapInArrow(online, fields), "packing")
    done, left, level = [packed.where("sequence_id IS NOT NULL")], packed.where("sequence_id IS NULL"), 1
    while True:
        tasks = left.agg(F.count_distinct("task")).first()[0]
        parts = max(1, -(-tasks // merge))
        last = parts == 1

        def again(
            batches: Iterable[pa.RecordBatch], level: int = level, last: bool = last
        ) -> Iterator[pa.RecordBatch]:
            rows = [r for batch in batches for r in zip(*(batch[n].to_pylist() for n in names), strict=True)]
            task = TaskContext.get().partitionId()
            most = len(rows) + 1 if last else open_windows
            windows = Windows(length, most, level << 56 | task << 32, least_cut)
            for row in sorted(rows, key=lambda r: (-r[2], r[0], r[1])):
                windows.add(row[:-2])
            if last:
                for _, pieces in windows.open:
                    windows.close(pieces)
                windows.open = []
            yield columns(windows.out, task, names, schema)
            yield columns([(*p, None, None) for _, ps in windows.open for p in ps], task, names, schema)

        merged = staged(
            left.withColumn("task", F.floor(F.col("task") / merge).cast("int"))
            .repartition(parts, "task")
            .mapInArrow(again, fields),
            "packing",
        )
        done.append(merged.where("sequence_id IS NOT NULL"))
        if last:
            break
        left, level = merged.where("sequence_id IS NULL"), level + 1
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.drop("task")


# The encoder kept between the tasks of one Python worker.
_ENCODERS: dict[str, Encoder] = {}


def packed_documents(
    spark: SparkSession, folder: str, ranks_path: str | None = None
) -> DataFrame:
    """All documents packed into sequences of 2048 ids.

    ``ranks_path`` names the byte-level vocabulary; by default ``byte_bpe_50k.tiktoken``
    in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read(spark, folder, "documents"), vocabulary(ranks_path))
