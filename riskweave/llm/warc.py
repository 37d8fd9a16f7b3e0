"""Web archives (WARC): written and read by Spark tasks.

Records are gzip members of their own, one after another, so that an archive can
be read from the start, or from any record. Payloads that occur again are stored
once; later records refer to the first. The reader decompresses piece by piece,
takes each record's extent from its length fields and verifies payload digests.

Archives are written and read through Spark's own file formats, and so live
wherever Spark can store data.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.common import slices
from riskweave.session import ship_package

CHUNK = 1 << 16
END = b"\r\n\r\n"


def _record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + END + block + END, 6, mtime=0)


def page_record(page_id: int | None, url: bytes | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that holds only the HTTP headers, as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    headers = {"WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date, "Content-Type": "application/http; msgtype=response",
               "WARC-Payload-Digest": f"sha256:{digest}"}
    if url:
        headers["WARC-Target-URI"] = "".join(c if c.isprintable() else "%" + c.encode().hex("%") for c in url.decode("utf-8", "replace"))
    if refers_to is None:
        return _record("response", headers, http + payload)
    headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return _record("revisit", headers, http)


def write_archives(df: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_shared: int = 100, archive_bytes: int = 64 << 20) -> None:
    """Write one record per row to new archive files in the folder ``path``.

    Of rows with equal payloads of at least ``least_shared`` bytes, the one with
    the smallest id is a response and the others revisit it. A null payload is
    empty, a null address is left out. Rows without an id are responses; rows
    that share an id each get a record. Ids are integers; other columns are
    ignored. An archive has at most ``archive_bytes``, or one longer record, so
    that it can be read back as one value.
    """
    ship_package(df.sparkSession)
    payload = F.coalesce(F.col(f"`{payload_col}`").cast("binary"), F.lit(b""))
    pages = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").cast("binary").alias("url"),
                      payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    keyed = pages.where(F.octet_length("payload") >= least_shared).select("id", "digest")
    shared = keyed.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = keyed.join(shared, "digest").where("id <> refers_to").select("id", "digest", "refers_to").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = bytearray()
        for batch in batches:
            for part in slices(batch):
                for row in zip(*(c.to_pylist() for c in part.columns)):
                    record = page_record(*row, date)
                    if archive and len(archive) + len(record) > archive_bytes:
                        yield _one_value(archive)
                        archive = bytearray()
                    archive += record
        if archive:
            yield _one_value(archive)

    rows = pages.join(again, ["id", "digest"], "left").select("id", "url", "payload", "digest", "refers_to")
    # The text format writes bytes as they are, followed by a separator: the zero byte that every archive here ends in.
    (rows.mapInArrow(run, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path))


def _one_value(archive: bytearray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([_without_last_zero(bytes(archive))], pa.binary())], names=["archive"])


def _without_last_zero(archive: bytes) -> bytes:
    """Gzip members end in their size; from 16 MB on, its last byte is not zero, and a small record follows."""
    if archive[-1]:
        archive += _record("metadata", {"Content-Type": "application/warc-fields"}, b"")
    return archive[:-1]


class ArchiveReader:
    """Reads the records of one archive in order, with memory for one chunk and one payload."""

    def __init__(self, data: bytes):
        self.data, self.at, self.buffer = memoryview(data), 0, bytearray()
        self.member = None

    def _more(self) -> bool:
        """Decompress the next piece of the current member."""
        if self.member.eof:
            return False
        if not self.member.unconsumed_tail and self.at >= len(self.data):
            raise ValueError("the archive ends inside a record")
        piece = self.member.unconsumed_tail
        if not piece:
            piece = self.data[self.at:self.at + CHUNK]
            self.at += len(piece)
        self.buffer += self.member.decompress(piece, CHUNK)
        return True

    def _until_blank_line(self) -> dict[str, str]:
        seen = 0
        while (end := self.buffer.find(END, max(0, seen - 3))) < 0:
            seen = len(self.buffer)
            if not self._more():
                raise ValueError("a record has no end of headers")
        lines = bytes(self.buffer[:end]).decode("utf-8", "replace").split("\r\n")
        self.taken = end + len(END)
        del self.buffer[:self.taken]
        return {"": lines[0]} | {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}

    def _take(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.buffer and not self._more():
                raise ValueError("a record is shorter than its length")
            piece = bytes(self.buffer[:size])
            del self.buffer[:size]
            size -= len(piece)
            yield piece

    def __iter__(self) -> Iterator[tuple[dict[str, str], dict[str, str], bytes, str]]:
        """Headers, HTTP headers, payload and its SHA-256 of each record; a broken record is an error."""
        while self.at < len(self.data):
            self.member, self.buffer = zlib.decompressobj(31), bytearray()
            headers = self._until_blank_line()
            if not headers[""].startswith("WARC/"):
                raise ValueError("not a WARC record")
            length, http = int(headers["content-length"]), {}
            if headers.get("content-type", "").startswith("application/http"):
                http = self._until_blank_line()
                length -= self.taken
            digest, pieces = hashlib.sha256(), []
            for piece in self._take(length):
                digest.update(piece)
                pieces.append(piece)
            while self._more():
                pass
            if bytes(self.buffer) != END:
                raise ValueError("a record is longer than its length")
            self.at -= len(self.member.unused_data)
            declared = headers.get("warc-payload-digest", "")
            if headers["warc-type"] == "response" and declared != f"sha256:{digest.hexdigest()}":
                raise ValueError(f"wrong payload digest in {headers.get('warc-record-id')}")
            yield headers, http, b"".join(pieces), digest.hexdigest()


RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit record of all archives in a folder.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for
    revisits, whose ``payload`` is null. Damaged archives fail the job.
    """
    ship_package(spark)

    def page(urn: str | None) -> int | None:
        number = (urn or "")[len("<urn:page:"):-1]
        return int(number) if number else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        schema = to_arrow_schema(wanted)
        for batch in batches:
            for i in range(batch.num_rows):
                rows, size = [], 0
                for headers, http, payload, digest in ArchiveReader(batch.column(0)[i].as_buffer()):
                    kind = headers["warc-type"]
                    if kind not in ("response", "revisit"):
                        continue
                    revisit = kind == "revisit"
                    rows.append((page(headers["warc-record-id"]), headers.get("warc-target-uri"), kind,
                                 page(headers.get("warc-refers-to")), int(http["content-length"]),
                                 headers["warc-payload-digest"].removeprefix("sha256:"), None if revisit else payload))
                    size += len(payload)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    wanted = spark.createDataFrame([], RECORDS).schema
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, wanted)
