"""Write pages to WARC archives and find them again through a two-level capture index.

Every page becomes one record, compressed on its own, so that it can be read without the
rest of its file. Pages with equal payloads are stored once: the others are revisit records that refer
to it. The index sorts captures by URL key (host name reversed, so that a domain's hosts
lie together) into compressed blocks; a sparse directory has the first key of each block.
A lookup searches the directory, reads one block, searches it, and reads the record's range.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.llm.common import map_rows, read, staged
from fillscope.session import run_dir

MAX_KEY = 400
MAX_BLOCKS = 100_000
PART_BYTES = 16 << 20  # compressed bytes of archive that one task reads
CAPTURE = "key string, url string, page_id long, file string, start long, size long"


def url_key(url: str | None, page_id: int | None) -> str:
    """Sort key of a capture: reversed host, path and query, then the page's number if it has one."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
        place = f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()
    except ValueError:  # not a valid address, such as an unclosed bracket in the host
        place = f"){url}"
    place = "".join(c if c > " " else "%20" for c in place)
    if len(place) > MAX_KEY:  # still one key for each address
        place = f"{place[:MAX_KEY]}~{hashlib.md5(place.encode('utf-8', 'replace')).hexdigest()}"
    return f"{place} {'-' if page_id is None else f'{page_id + (1 << 63):020d}'}"


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One record, compressed: a response, or a revisit of the page it refers to."""
    payload = (html or "").encode("utf-8", "replace")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": page_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else "%20" for c in url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else page_urn(refers_to),
        "WARC-Profile": None if refers_to is None
        else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields up to the empty line, lower-cased names, and what follows it."""
    head, _, rest = block.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}, rest


def parsed(record: bytes) -> tuple[int | None, str, bytes, int, str, int | None]:
    """Of a compressed record: page, type, payload, and its full payload's size and digest;
    the page it refers to."""
    fields, block = headers(zlib.decompress(record, wbits=31))
    http, payload = headers(block[: int(fields["content-length"])])
    numbers = (
        fields.get(n, "").removeprefix("<urn:page:").removesuffix(">") for n in ("warc-record-id", "warc-refers-to")
    )
    page, refers = (int(number) if number else None for number in numbers)
    if fields["warc-type"] == "revisit":
        size, digest = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return page, fields["warc-type"], payload, size, digest, refers


@dataclass(frozen=True)
class Archive:
    """Where the archives and their index are; ``directory`` has one row per index block."""

    folder: str
    directory: DataFrame


def batches_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def write_records(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """One archive file per task; a row per record with its place.

    A task that is run again writes a file of a new name, and only files of finished
    tasks are named in the result.
    """
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in map(str.split, CAPTURE.split(", "))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page, url, html, refers in zip(*(c for c in batch.columns), strict=True):
                page, url = page.as_py(), url.as_py()
                record = warc_record(page, url, html.as_py(), refers.as_py(), date)
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(record)
                rows.append((url_key(url, page), url, page, name, at, len(record)))
                at += len(record)
            yield batches_of(rows, schema)
        if out:
            out.close()

    return staged(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str, block_lines: int) -> DataFrame:
    """Sort captures by key into compressed blocks; return the directory of blocks."""
    fields = "first_key string, file string, start long, size long"
    schema = pa.schema([("first_key", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("size", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, out, at, lines = f"{uuid.uuid4().hex}.idx", None, 0, []

        def block() -> tuple:
            nonlocal out, at
            packed = zlib.compress("\n".join(lines).encode())
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            out.write(packed)
            at += len(packed)
            return lines[0][: lines[0].index("\t")], name, at - len(packed), len(packed)

        for batch in batches:
            rows = []
            for key, *rest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines.append(f"{key}\t{json.dumps(rest)}")
                if len(lines) == block_lines:
                    rows.append(block())
                    lines.clear()
            yield batches_of(rows, schema)
        if lines:
            yield batches_of([block()], schema)
        if out:
            out.close()

    ordered = captures.repartitionByRange("key").sortWithinPartitions("key")
    return staged(ordered.select("key", "file", "start", "size", "url").mapInArrow(write, fields), "index")


def write_archive(
    pages: DataFrame, least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", block_lines: int = 3000
) -> Archive:
    """Archive ``pages (page_id, url, html)`` under the session's shared folder.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one
    with the largest ``page_id`` is stored and the others refer to it. A null page is empty; a null URL
    sorts first. Blocks grow with the archive so that the directory keeps at most about
    ``MAX_BLOCKS`` rows and may be sent to every task.
    """
    folder = run_dir(pages.sparkSession, "warc")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    html = F.coalesce("html", F.lit(""))
    digest = F.when(F.octet_length(html) >= least_revisit_bytes, F.sha1(html.cast("binary")))
    pages = pages.select("page_id", "url", "html", digest.alias("digest"))
    repeated = staged(
        pages.where("digest IS NOT NULL").groupBy("digest")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "payloads",
    )
    refers = F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept")).alias("refers_to")
    captures = write_records(
        pages.join(repeated, "digest", "left").select("page_id", "url", "html", refers), folder, date
    )
    lines = max(block_lines, -(-captures.count() // MAX_BLOCKS))
    return Archive(folder, write_index(captures, folder, lines))


def located(archive: Archive, wanted: DataFrame) -> DataFrame:
    """Places of the records of ``wanted (url, page_id)``, by binary search in directory and block.

    Addresses that differ only in scheme, ``www.`` or letter case have one key, and a key finds all its
    captures, once however often it is wanted. They may fill several blocks; all that can hold a key are searched.
    """
    directory = sorted(map(tuple, archive.directory.collect()))
    firsts, folder = [row[0] for row in directory], archive.folder

    def sought(rows: dict) -> dict:
        keys = [url_key(url, page) for url, page in zip(rows["url"], rows["page_id"], strict=True)]
        return {
            "key": keys,
            "first": [max(0, bisect_left(firsts, k) - 1) for k in keys],
            "last": [max(0, bisect_right(firsts, k) - 1) for k in keys],
        }

    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("size", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        current, lines = None, []
        for batch in batches:
            rows = []
            for key, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if block != current:
                    _, name, start, size = directory[block]
                    with store.open_input_file(f"{path}/{name}") as index:
                        lines = zlib.decompress(index.read_at(size, start)).decode().split("\n")
                    current = block
                at = bisect_left(lines, f"{key}\t")
                while at < len(lines) and lines[at].startswith(f"{key}\t"):
                    rows.append(tuple(json.loads(lines[at].partition("\t")[2])[:3]))
                    at += 1
            yield batches_of(rows, schema)

    return (
        map_rows(wanted.select("url", "page_id"), sought, "key string, first int, last int").distinct()
        .select("key", F.explode(F.sequence("first", "last")).alias("block"))
        .repartition("block").sortWithinPartitions("block", "key")
        .mapInArrow(search, "file string, start long, size long")
    )


def read_records(archive: Archive, places: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read records by range; neighbours in a file are read together."""
    fields = "page_id long, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
    folder = archive.folder

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            places = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            while places:
                file, start, _ = places[0]
                n = end = 0
                while n < len(places) and places[n][0] == file and places[n][1] - start < 4 << 20 and (
                    n == 0 or places[n][1] - end < 64 << 10
                ):
                    end, n = places[n][1] + places[n][2], n + 1
                if file != name:
                    name, source = file, store.open_input_file(f"{path}/{file}")
                data = source.read_at(end - start, start)
                found = [parsed(data[at - start : at - start + size]) for _, at, size in places[:n]]
                yield batches_of([(r[0], r[1], r[2] if with_payload else None, *r[3:]) for r in found], schema)
                places = places[n:]

    places = staged(places, "places")
    parts = max(1, -(-(places.agg(F.sum("size")).first()[0] or 0) // PART_BYTES))
    ordered = places.repartitionByRange(parts, "file", "start").sortWithinPartitions("file", "start")
    return ordered.mapInArrow(fetch, fields)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, look every one up in the index, and report what its record holds."""
    pages = read(spark, folder, "pages")
    archive = write_archive(pages)
    found = read_records(archive, located(archive, pages.select("url", "page_id")), with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
