"""WARC archives: written as one gzip stream, rewritten record by record, read back by offset.

Some crawlers compress a whole archive as a single gzip stream, which can only
be read from its start. The normaliser inflates such a file once, writes every
record as a gzip member of its own and notes where each begins in a sidecar
index, so that any record can then be fetched alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.staging import stage
from rowtide.session import job_root

INDEX = "path string, offset long, length long, record_id string, record_type string"
PAGE_ID = "urn:page:"


def filesystem(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, local or remote, and the path on it."""
    return pa.fs.FileSystem.from_uri(path)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                revisit: bool, date: str) -> bytes:
    """A response record, or a revisit that keeps only the headers of an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    def named(i: int | None) -> str:
        return f"<{PAGE_ID}{'' if i is None else i}>"

    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": named(page_id), "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}
    if revisit:
        headers |= {"WARC-Refers-To": named(refers_to),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v != "")
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """``(headers, block, whole record)`` for each record of an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        lines = [line]
        while (line := stream.readline()).strip():
            lines.append(line)
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.decode().partition(":") for x in lines[1:])}
        block = stream.read(n := int(headers["content-length"]))
        if len(block) < n:
            raise EOFError("the archive ends within a record")
        yield headers, block, b"".join(lines) + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, payload, refers_to, revisit)``, one gzip stream per task; return the paths.

    A task that is run again writes a new file; only files listed in the
    result belong to the archive.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        fs.create_dir(root, recursive=True)
        name, n = f"{uuid.uuid4().hex}.warc.gz", 0
        with fs.open_output_stream(posixpath.join(root, name), compression=None) as out, \
                gzip.GzipFile(fileobj=out, mode="wb", compresslevel=6, mtime=0) as zipped:
            for batch in batches:
                for row in batch.to_pylist():
                    zipped.write(make_record(row["page_id"], row["url"], row["payload"], row["refers_to"],
                                             row["revisit"], date))
                    n += 1
        yield pa.RecordBatch.from_arrays([pa.array([posixpath.join(folder, name)]), pa.array([n])], ["path", "n"])

    columns = pages.select("page_id", "url", "payload", "refers_to", "revisit")
    return stage(columns.mapInArrow(write, "path string, n long"), "archives").where("n > 0").select("path")


def normalise_archives(paths: DataFrame) -> DataFrame:
    """Rewrite each archive of ``paths(path)`` with one gzip member per record; return the index.

    The new archive lies beside the old one and has a sidecar file ``.index``
    with a line per record: offset, length, record id and type. Archives that
    already have several members, or end early, are read alike; the latter raise.
    """
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            target = f"{path.removesuffix('.gz').removesuffix('.warc')}-{uuid.uuid4().hex[:8]}.warc.gz"
            fs, source = filesystem(path)
            _, out_path = filesystem(target)
            rows, offset = [], 0
            with fs.open_input_stream(source, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream, \
                    fs.open_output_stream(out_path, compression=None) as out:
                for headers, _, record in records(stream):
                    member = gzip.compress(record, 6, mtime=0)
                    out.write(member)
                    rows.append((target, offset, len(member), headers.get("warc-record-id", "").strip("<>"),
                                 headers["warc-type"]))
                    offset += len(member)
            with fs.open_output_stream(f"{out_path}.index") as out:
                out.write("".join(f"{o}\t{n}\t{i}\t{t}\n" for _, o, n, i, t in rows).encode())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                 ["path", "offset", "length", "record_id", "record_type"])

    spread = paths.repartition(max(1, paths.count()), "path")
    return stage(spread.mapInArrow(normalise, INDEX), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """The pages of the indexed records, each fetched by its offset.

    A revisit has no payload of its own; its length and digest are those of the
    payload it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    fs, source = filesystem(path := row["path"])
                    file = fs.open_input_file(source)
                file.seek(row["offset"])
                member = gzip.decompress(file.read(row["length"]))
                headers, block, _ = next(records(io.BytesIO(member)))
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit = headers["warc-type"] == "revisit"
                size = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
                given = headers["warc-payload-digest"].removeprefix("sha1:")
                if not revisit and (size, given) != (len(payload), digest(payload)):
                    raise ValueError(f"damaged record {headers['warc-record-id']} in {path}")
                ids = [headers.get(k, "").strip("<>").removeprefix(PAGE_ID) for k in ("warc-record-id", "warc-refers-to")]
                rows.append((int(ids[0]) if ids[0] else None, headers.get("warc-target-uri"),
                             None if revisit else payload, size, given, headers["warc-type"],
                             int(ids[1]) if ids[1] else None))
            types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return index.mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, "
                                  "payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages(page_id, url, html)`` and return what the archives hold, one row per page.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with
    the smallest id is kept whole and the others revisit it; rows that repeat
    that id are kept whole too. A null html is an empty payload; pages without
    an id revisit one with an id, if there is any.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha", F.sha1("payload"))
    copies = stage(pages.where(F.octet_length("payload") >= least_bytes).groupBy("sha")
                   .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "copies")
    again = F.coalesce(F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")), F.lit(False))
    marked = (pages.join(copies, "sha", "left").withColumn("revisit", again)
              .withColumn("refers_to", F.when(again, F.col("first"))))
    folder = posixpath.join(job_root(pages.sparkSession, "warc"), "files")
    return read_records(normalise_archives(write_archives(marked, folder)))
