"""WARC archives written and read as streams of chunks.

Pages become records in gzip members, one member a record, in files that the executors write to shared storage.
Reading gives a table of chunks: record, chunk number, bytes, and the digest and size up to there, so that a task
holds one chunk of a payload at a time, however large the record.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads under this many bytes are always written out.
MIN_REVISIT_BYTES = 1000
CHUNK_BYTES = 1 << 20
#: A task begins a new archive once the last one has this size. Each archive is read by one task.
ARCHIVE_BYTES = 1 << 28
CHUNKS = (
    "file string, position long, record_type string, page_id long, refers_to long, uri string, "
    "chunk long, last boolean, payload binary, bytes_so_far long, digest_so_far string"
)


def _open(path: str, write: bool = False) -> BinaryIO:
    """A stream of a file on any storage that Arrow reaches by its address."""
    system, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    return system.open_output_stream(name, compression=None) if write else system.open_input_stream(name, compression=None)


def plan_records(pages: DataFrame) -> DataFrame:
    """Adds digest (hex SHA-1 of the payload), payload_bytes, record_type and refers_to to pages.

    pages: page_id, url, html. Of equal payloads of at least MIN_REVISIT_BYTES, the page with the largest page_id is
    the response and the others revisit it; all smaller ones are responses. So are rows without a page_id where no
    page of that payload has one, and repeated rows of the largest page_id. A null html is empty.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.select("page_id", "url", "html", F.sha1(body).alias("digest"), F.length(body).cast("long").alias("payload_bytes"))
    large = pages.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
    # Only payloads that occur more than once are joined, one row for each.
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisit = ~F.col("page_id").eqNullSafe(F.col("response")) & F.col("response").isNotNull()
    return pages.join(repeated, "digest", "left").withColumns(
        {"record_type": F.when(revisit, "revisit").otherwise("response"), "refers_to": F.when(revisit, F.col("response"))}
    )


def _header(row: dict, payload_bytes: int) -> bytes:
    """A WARC record up to its payload; a revisit has the HTTP header of its page, and so its length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    revisit = row["record_type"] == "revisit"
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Target-URI": "".join((row["url"] or "").split()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else payload_bytes),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n", http]).encode()


def _write_record(out: BinaryIO, row: dict, payload: memoryview) -> int:
    """Compresses a record as a gzip member of its own, one piece of the payload at a time; returns the member's size."""
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    size = out.write(pack.compress(_header(row, len(payload))))
    if row["record_type"] != "revisit":
        for at in range(0, len(payload), CHUNK_BYTES):
            size += out.write(pack.compress(payload[at : at + CHUNK_BYTES]))
    return size + out.write(pack.compress(b"\r\n\r\n") + pack.flush())


def write_archives(planned: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes the records of plan_records and returns the paths of the archives (column file).

    folder: a new folder on storage that all executors share; without a scheme it lies on Spark's default file system.
    Every attempt of a task writes files of its own and only the files of those that succeeded are listed, in a table
    beside them; after a lost executor nothing is listed twice. Payloads go from Spark's batches to the archive
    without a copy of the whole.
    """
    spark: SparkSession = planned.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(path)
    target = system.makeQualified(path).toString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, out, size = [], None, 0
        for rows in batches:
            html = rows.column("html")
            for place, row in enumerate(rows.drop_columns(["html"]).to_pylist()):
                if out is None:
                    paths.append(f"{target}/{uuid.uuid4().hex}.warc.gz")
                    out, size = _open(paths[-1], write=True), 0
                size += _write_record(out, row, memoryview(html[place].as_buffer() or b""))
                if size >= archive_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["file"])

    planned.mapInArrow(run, "file string").write.parquet(f"{folder}/files")
    return spark.read.schema("file string").parquet(f"{folder}/files")


class _Inflated:
    """Bytes of consecutive gzip members, a bounded amount at a time."""

    def __init__(self, source: BinaryIO, chunk_bytes: int):
        self.chunk_bytes = chunk_bytes
        self.source, self.gzip, self.ready, self.packed = source, zlib.decompressobj(31), b"", b""

    def fill(self) -> bool:
        """Adds at most chunk_bytes to what is ready; False at the end of the file."""
        while True:
            if self.gzip.eof:
                self.packed, self.gzip = self.gzip.unused_data, zlib.decompressobj(31)
            if not self.packed:
                self.packed = self.source.read(self.chunk_bytes)
                if not self.packed:
                    return False
            more = self.gzip.decompress(self.packed, self.chunk_bytes)
            self.packed = b"" if self.gzip.eof else self.gzip.unconsumed_tail
            if more:
                self.ready += more
                return True

    def until(self, mark: bytes) -> bytes | None:
        """What comes up to a mark, which is passed over; None at the end."""
        while (at := self.ready.find(mark)) < 0:
            if not self.fill():
                return None
        found, self.ready = self.ready[:at], self.ready[at + len(mark) :]
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """The next `size` bytes in pieces of at most chunk_bytes."""
        while size:
            if not self.ready and not self.fill():
                raise EOFError("the archive ends inside a record")
            piece = self.ready[: min(size, self.chunk_bytes)]
            self.ready, size = self.ready[len(piece) :], size - len(piece)
            yield piece


def _fields(header: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in header.decode().split("\r\n")[1:])}


def _page(field: str | None) -> int | None:
    number = (field or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def _chunks(path: str, chunk_bytes: int) -> Iterator[tuple]:
    """Rows of the chunk table of one archive."""
    with _open(path) as source:
        stream, position = _Inflated(source, chunk_bytes), 0
        while (header := stream.until(b"\r\n\r\n")) is not None:
            record = _fields(header)
            http = stream.until(b"\r\n\r\n")
            size = int(record["content-length"]) - len(http) - 4
            about = path, position, record["warc-type"], _page(record["warc-record-id"]), _page(record.get("warc-refers-to")), record["warc-target-uri"]
            if record["warc-type"] == "revisit":
                yield *about, 0, True, b"", int(_fields(http)["content-length"]), record["warc-payload-digest"].removeprefix("sha1:")
            else:
                digest, done, number = hashlib.sha1(), 0, 0
                for piece in stream.take(size) if size else [b""]:
                    digest.update(piece)
                    done += len(piece)
                    yield *about, number, done == size, piece, done, digest.hexdigest()
                    number += 1
            stream.until(b"\r\n\r\n")
            position += 1


def read_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of archives (column file), with the columns of CHUNKS.

    Chunks have at most chunk_bytes and those of a record are in order; the `last` one has the size and digest of the
    whole payload. A revisit is one chunk without bytes that has the size and digest of the payload it stands for.
    There are as many tasks as archives.
    """
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    types = [kinds[c.split()[1]] for c in CHUNKS.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for rows in batches:
            for path in rows.column("file").to_pylist():
                for chunk in _chunks(path, chunk_bytes):
                    waiting.append(chunk)
                    size += len(chunk[8]) + 200
                    if size > 4 * chunk_bytes:
                        yield batch(waiting)
                        waiting, size = [], 0
        if waiting:
            yield batch(waiting)

    # With a stated number, Spark doesn't merge the tasks of a list that is short but stands for much data.
    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(run, CHUNKS)
