"""Web archives (WARC 1.1) written from and read into a table of payload chunks.

A payload of any size is a run of rows with the record's identifier and a chunk number, so that no
process outside the page table's own reader holds a whole record.  Each chunk that is read carries the number
of bytes and the SHA-1 digest up to its end; those of the last chunk belong to the whole payload.

Pages with equal payloads are stored once: the one with the largest identifier as ``response``, the others as
``revisit`` records that name it.  Every record is a gzip member of its own, as readers of archives expect.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.llm.common import stored
from verdure.session import scratch_path, ship_package

CHUNK_BYTES = 1 << 18
# A task starts a new archive when the current one has grown to this size.
ARCHIVE_BYTES = 1 << 29
# Chunks that are handed to Spark at once hold about this much.
HELD_BYTES = 8 << 20

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:x-record:"
CHUNKS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("declared_bytes", pa.int64()), ("declared_digest", pa.string()), ("chunk", pa.int32()), ("data", pa.binary()),
    ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_()),
])
CHUNK_COLUMNS = (
    "record_id string, record_type string, target_uri string, refers_to string, declared_bytes long, declared_digest string, "
    "chunk int, data binary, bytes_so_far long, digest_so_far string, last boolean"
)


def storage(path: str):
    """The file system of a path and the path within it; any store that pyarrow knows will do."""
    from pyarrow import fs

    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if colon else path).lstrip("/")
    return fs.FileSystem.from_uri(path)


def payload_chunks(pages: DataFrame, id_col: str, url_col: str, payload_col: str, min_bytes: int = 0) -> DataFrame:
    """The chunk rows of all pages, with the type of each record.

    Rows that share an identifier and a payload are alike: both are responses or both revisits.  Rows without an
    identifier are responses.  A null payload is an empty one.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    own = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.sha1(payload).alias("digest"),
        F.octet_length(payload).cast("long").alias("size"), payload.alias("payload"),
    )
    known = stored(own.drop("payload"), "page-digests")
    largest = known.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.max("id").alias("refers_to"))
    revisits = known.join(largest, "digest").where("id < refers_to").select("id", "url", "digest", "size", "refers_to")
    cut = F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.col("size") / CHUNK_BYTES) - 1, F.lit(0)).cast("int")),
        lambda k: F.substring(F.col("payload"), k * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)),
    )
    first = own.join(revisits.select("id", "digest"), ["id", "digest"], "left_anti")
    responses = first.select("id", "url", "digest", "size", F.lit(None).cast(known.schema["id"].dataType).alias("refers_to"), F.posexplode(cut).alias("chunk", "data"))
    return responses.unionByName(revisits.withColumns({"chunk": F.lit(0), "data": F.lit(b"")}))


def header(row: dict, date: str) -> bytes:
    """The header of a record with that of its HTTP response; a revisit has only the latter as content."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    name = lambda value: f"<{RECORD}{quote(str(value), safe='')}>"
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if row["id"] is None else name(row["id"]),
        "WARC-Date": date,
        # White space and control characters would end the field, so they are percent-encoded.
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f-\xa0  ]", lambda m: quote(m[0]), row["url"]) if row["url"] else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": name(row["refers_to"]) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["size"]),
    }
    return "".join(["WARC/1.1\r\n", *[f"{k}: {v}\r\n" for k, v in fields.items() if v is not None], "\r\n", http]).encode()


class ArchiveWriter:
    """Writes records one chunk at a time; an archive gets its final name when it is complete."""

    def __init__(self, folder: str, task: int, date: str):
        self.files, self.folder = storage(folder)
        self.task, self.date, self.number = task, date, 0
        self.out = self.member = None
        self.records, self.done = 0, []

    def add(self, row: dict) -> None:
        if row["chunk"] == 0:
            self.end_record()
            if self.out is not None and self.out.tell() >= ARCHIVE_BYTES:
                self.end_archive()
            if self.out is None:
                self.part = f"{self.folder}/.part-{self.task}-{uuid.uuid4().hex}"
                self.out = self.files.open_output_stream(self.part, compression=None)
            self.member = zlib.compressobj(6, zlib.DEFLATED, 31)
            self.out.write(self.member.compress(header(row, self.date)))
            self.records += 1
        self.out.write(self.member.compress(row["data"]))

    def end_record(self) -> None:
        if self.member is not None:
            self.out.write(self.member.compress(b"\r\n\r\n") + self.member.flush())
            self.member = None

    def end_archive(self) -> None:
        self.end_record()
        if self.out is not None:
            self.out.close()
            path = f"{self.folder}/pages-{self.task:05d}-{self.number:04d}.warc.gz"
            self.files.move(self.part, path)
            self.done.append((path, self.records))
            self.out, self.records, self.number = None, 0, self.number + 1


def write_archives(pages: DataFrame, id_col: str, url_col: str, payload_col: str, min_bytes: int = 0) -> DataFrame:
    """Write all pages to archives in the session's shared folder: one row per archive, with its path and number of records."""
    spark = pages.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "archives")
    files, inside = storage(folder)
    files.create_dir(inside)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ArchiveWriter(folder, TaskContext.get().partitionId(), date)
        for batch in batches:
            for k in range(batch.num_rows):
                writer.add(batch.slice(k, 1).to_pylist()[0])
        writer.end_archive()
        paths, records = zip(*writer.done) if writer.done else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(records, pa.int64())], ["path", "records"])

    chunks = payload_chunks(pages, id_col, url_col, payload_col, min_bytes)
    # The store's own prefix is lost in paths that pyarrow uses, so the shared folder's is put before them again.
    prefix = folder[: len(folder) - len(inside)] if folder.endswith(inside) else ""
    written = stored(chunks.mapInArrow(write, "path string, records long"), "archive-list")
    return written.select(F.concat(F.lit(prefix), "path").alias("path"), "records")


def fields(stream) -> dict[str, str]:
    """Header fields up to the empty line, with names in lower case."""
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            found[name.strip().lower()] = value.strip()
    return found


def named(uri: str | None) -> str | None:
    """The identifier in a record's name, or none if the record was written without one."""
    inner = (uri or "").strip("<>")
    return unquote(inner.removeprefix(RECORD)) if inner.startswith(RECORD) else None


def record_chunks(stream) -> Iterator[tuple]:
    """The chunk rows of all records in an archive, read with one chunk in memory."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = fields(stream)
        start = stream.tell()
        end = start + int(head.get("content-length", 0))
        if head.get("warc-type") not in ("response", "revisit"):
            while stream.tell() < end and stream.read(min(CHUNK_BYTES, end - stream.tell())):
                pass
            continue
        size = int(fields(stream).get("content-length", 0))
        common = (
            named(head.get("warc-record-id")), head["warc-type"], head.get("warc-target-uri"), named(head.get("warc-refers-to")),
            size, head.get("warc-payload-digest", "").removeprefix("sha1:"),
        )
        digest, chunk, done = hashlib.sha1(), 0, 0
        while chunk == 0 or stream.tell() < end:
            data = stream.read(min(CHUNK_BYTES, end - stream.tell())) if stream.tell() < end else b""
            if chunk and not data:
                raise EOFError(f"archive ends within record {common[0]}")
            digest.update(data)
            done += len(data)
            yield *common, chunk, data, done, base64.b32encode(digest.digest()).decode(), stream.tell() >= end
            chunk += 1


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunk table of all archives named in the column ``path``.

    Revisits have one empty chunk.  ``declared_bytes`` and ``declared_digest`` come from the headers and describe the
    full payload of revisits too; ``bytes_so_far`` and ``digest_so_far`` are counted while reading.
    """
    ship_package(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            files, inside = storage(path)
            with files.open_input_stream(inside, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                held, size = [], 0
                for row in record_chunks(stream):
                    held.append(row)
                    size += len(row[7]) + 500
                    if size >= HELD_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), CHUNKS)], schema=CHUNKS)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), CHUNKS)], schema=CHUNKS)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, CHUNK_COLUMNS)


def payload_summary(chunks: DataFrame) -> DataFrame:
    """One row per record: size and digest of its full payload, its type, and whether what was read matches the header."""
    revisit = F.col("record_type") == "revisit"
    size = F.when(revisit, F.col("declared_bytes")).otherwise(F.col("bytes_so_far"))
    digest = F.when(revisit, F.col("declared_digest")).otherwise(F.col("digest_so_far"))
    return chunks.where("last").select(
        "record_id", size.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to",
        ((size == F.col("declared_bytes")) & (digest == F.col("declared_digest"))).alias("intact"),
    )
