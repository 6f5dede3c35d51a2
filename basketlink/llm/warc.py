"""Web archives (WARC 1.1) written from, and read into, chunked record tables.

A payload never has to fit a Python worker's memory. Records travel as rows of
record id, chunk number and a piece of the payload, in order. The writer passes
the pieces on to a gzip member per record; the reader streams each member and
hashes it piece by piece, so that every chunk row carries the digest so far and the
last one that of the whole payload.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlink.llm.files import new_folder, one_task_each, open_existing, open_new, saved
from basketlink.llm.workers import ship_package

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def captures(pages: DataFrame) -> DataFrame:
    """One row per page: a response with its payload, or a revisit of an equal payload.

    ``pages`` holds ``page_id``, ``url`` and ``html``. Of equal payloads the smallest
    ``page_id`` is the response; null html is an empty payload. Payloads are combined
    per digest before they are shuffled, and a revisit carries none.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    read = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    page = F.struct("page_id", "url")
    # Rows without an id come last, so that a response has an id if any equal page has one.
    order = F.struct(F.col("page_id").isNull(), F.col("page_id"), F.col("url"))
    first = read.groupBy("sha1").agg(
        F.min(F.struct(order.alias("order"), page.alias("page"), "payload")).alias("first")
    )
    responses = first.select(
        "sha1", "first.page.*", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"),
        F.octet_length("first.payload").cast("long").alias("payload_bytes"), "first.payload",
    )
    # Equal rows are counted, not moved; the response takes one of them.
    rows = read.groupBy("sha1", "page_id", "url", F.octet_length("payload").cast("long").alias("payload_bytes")).count()
    firsts = read.groupBy("sha1").agg(F.min(F.struct(order.alias("order"), page.alias("page"))).alias("first"))
    is_first = F.col("first.page").eqNullSafe(page)
    again = rows.join(firsts, "sha1").withColumn("times", F.col("count") - is_first.cast("int"))
    revisits = again.withColumn("time", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))).select(
        "sha1", "page_id", "url", F.lit("revisit").alias("record_type"),
        F.col("first.page.page_id").alias("refers_to"), "payload_bytes", F.lit(None).cast("binary").alias("payload"),
    )
    return responses.union(revisits)


def record_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``records`` with each payload cut into rows of ``chunk_no`` and ``chunk``, in order."""
    last = F.floor(F.greatest(F.lit(0), F.octet_length("payload") - 1) / chunk_bytes)
    numbered = records.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), F.coalesce(last, F.lit(0)).cast("int"))))
    chunk = F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes))
    return numbered.withColumn("chunk", chunk).drop("payload")


def _header(row: dict) -> bytes:
    """The WARC header of a record, and for a response the HTTP header before its payload."""
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((row["url"] or "about:blank").split()),
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(row["sha1"])).decode(),
        "X-Payload-Length": row["payload_bytes"],
        "Content-Type": "application/http; msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    body = len(http)
    if row["record_type"] == "revisit":
        fields |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": _IDENTICAL}
    else:
        body += row["payload_bytes"]
    lines = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": body}).items())
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode()


def write_archives(records: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``records`` (see ``captures``) as gzipped WARC files; returns their ``path`` column.

    Each task writes archives of its own and begins a new one beyond
    ``archive_bytes``.
    """
    ship_package(records)
    folder = new_folder(records.sparkSession, "archives")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, member = None, None, None
        for batch in batches:
            for i in range(batch.num_rows):
                if batch["chunk_no"][i].as_py() == 0:
                    if member:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                    if out and out.tell() > archive_bytes:
                        out.close()
                        yield pa.RecordBatch.from_pydict({"path": [path]})
                        out = None
                    if not out:
                        path, out = open_new(folder, ".warc.gz")
                    member = zlib.compressobj(6, zlib.DEFLATED, 31)
                    out.write(member.compress(_header({c: batch[c][i].as_py() for c in header_columns})))
                chunk = batch["chunk"][i]
                if chunk.is_valid:
                    out.write(member.compress(chunk.as_buffer()))
        if out:
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    header_columns = ["record_type", "page_id", "url", "sha1", "payload_bytes", "refers_to"]
    return saved(record_chunks(records).mapInArrow(write, "path string"), "archive-manifest")


class MemberStream:
    """The unpacked bytes of a gzipped file, read forward in bounded pieces."""

    def __init__(self, packed, piece: int = 1 << 16):
        self.packed = packed
        self.piece = piece
        self.member = zlib.decompressobj(31)
        self.held = b""

    def more(self) -> bool:
        """Unpack another piece; False at the end of the file."""
        rest = self.member.unconsumed_tail or self.member.unused_data or self.packed.read(self.piece)
        if self.member.eof:
            if not rest:
                return False
            self.member = zlib.decompressobj(31)
        elif not rest:
            raise EOFError("the archive ends within a record")
        self.held += self.member.decompress(rest, self.piece)
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Everything up to and with ``mark``; None at the end of the file."""
        while (at := self.held.find(mark)) < 0:
            if not self.more():
                return None
        found, self.held = self.held[: at + len(mark)], self.held[at + len(mark) :]
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if not self.held and not self.more():
                raise EOFError("the archive ends within a record")
            found, self.held = self.held[:size], self.held[size:]
            size -= len(found)
            if found:
                yield found


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode().split("\r\n")[1:]
    return {k.lower(): v for k, v in (line.split(": ", 1) for line in lines if line)}


def _page(urn: str | None) -> int | None:
    value = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(value) if value and value != "None" else None


def chunks_in(path: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The chunk rows of one archive."""
    with open_existing(path) as packed:
        stream = MemberStream(packed)
        record_no = 0
        while (header := stream.until(b"\r\n\r\n")) is not None:
            fields = _fields(header)
            http = stream.until(b"\r\n\r\n")
            left = int(fields["content-length"]) - len(http)
            row = {
                "path": path, "record_no": record_no, "page_id": _page(fields["warc-record-id"]),
                "record_type": fields["warc-type"], "refers_to": _page(fields.get("warc-refers-to")),
                "stated_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                "stated_bytes": int(fields["x-payload-length"]),
            }
            sha1, chunk_no, done = hashlib.sha1(), 0, 0
            while True:
                chunk = b"".join(stream.take(min(chunk_bytes, left)))
                left -= len(chunk)
                done += len(chunk)
                sha1.update(chunk)
                yield row | {
                    "chunk_no": chunk_no, "chunk": chunk, "bytes_so_far": done,
                    "digest_so_far": b32encode(sha1.digest()).decode(), "is_last": left == 0,
                }
                chunk_no += 1
                if not left:
                    break
            b"".join(stream.take(4))
            record_no += 1


_CHUNK_SCHEMA = pa.schema([
    ("path", pa.string()), ("record_no", pa.int64()), ("page_id", pa.int64()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("stated_digest", pa.string()), ("stated_bytes", pa.int64()), ("chunk_no", pa.int64()),
    ("chunk", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("is_last", pa.bool_()),
])


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunked record table of the archives named in column ``path``.

    ``path`` and ``record_no`` identify a record, ``chunk_no`` its pieces;
    ``bytes_so_far`` and ``digest_so_far`` (SHA-1 in base32) cover the payload up to
    and with the ``chunk``. A record without payload has a single empty chunk.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for row in chunks_in(path):
                    rows.append(row)
                    held += len(row["chunk"])
                    if held > 8 * CHUNK_BYTES or len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)

    ship_package(archives)
    schema = (
        "path string, record_no long, page_id long, record_type string, refers_to long, stated_digest string, "
        "stated_bytes long, chunk_no long, chunk binary, bytes_so_far long, digest_so_far string, is_last boolean"
    )
    return one_task_each(archives.select("path")).mapInArrow(read, schema)


def payload_index(chunks: DataFrame) -> DataFrame:
    """Per record ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Taken from the last chunk of a response as read; a revisit states its payload's
    size and digest in its header. ``intact`` is false where a response's payload does
    not have the digest that its header states.
    """
    response = F.col("record_type") == "response"
    return chunks.where("is_last").select(
        "page_id",
        F.when(response, F.col("bytes_so_far")).otherwise(F.col("stated_bytes")).alias("payload_bytes"),
        F.when(response, F.col("digest_so_far")).otherwise(F.col("stated_digest")).alias("payload_digest"),
        "record_type", "refers_to",
        (~response | (F.col("digest_so_far") == F.col("stated_digest"))).alias("intact"),
    )
