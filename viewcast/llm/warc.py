"""WARC archives with dictionary-compressed records.

Each archive is a ``.warc.zst`` file. Its first frame is skippable and holds a
Zstandard dictionary built from the archive's own first records; every record after
it is a frame of its own, compressed with that dictionary, so a reader can start at
any record. Payloads that were already archived become revisit records.

Tasks write straight to the archive folder, which must be reachable from every
executor (a mounted path, or a URI of a store that pyarrow supports). A file's name is
new for every attempt of a task, and the manifest lists only the files of attempts
that succeeded, so a lost executor or a repeated task leaves nothing wrong behind.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.operators.joins import bounded_broadcast
from viewcast.session import reliable_checkpoint

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 112 * 1024
TRAINING_BYTES = 4 * 1024 * 1024
ARCHIVE_BYTES = 256 * 1024 * 1024
REVISIT_BYTES = 100
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def record(page_id: int, url: str | None, date: str, payload: bytes, refers_to: int | None) -> bytes:
    """One response record, or a revisit record without the payload."""
    target = re.sub(r"[\s<>]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    body = _HTTP + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {target}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
             f"X-Payload-Length: {len(payload)}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(body)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers (lower-case names) and the payload of one record; raises if a digest is wrong."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = {k.lower(): v for k, _, v in (x.partition(": ") for x in head.decode().split("\r\n")[1:])}
    payload = rest[:int(headers["content-length"])].partition(b"\r\n\r\n")[2]
    if headers["warc-type"] == "response":
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        if (digest, str(len(payload))) != (headers["warc-payload-digest"], headers["x-payload-length"]):
            raise ValueError(f"damaged payload in {headers['warc-record-id']}")
    return headers | {"payload": payload}


def write_archive(out, records: Iterator[bytes], archive_bytes: int = ARCHIVE_BYTES) -> int:
    """Write records to a binary file until it holds ``archive_bytes`` of them; returns how many."""
    first, held, count, size = [], 0, 0, 0
    for data in records:
        first.append(data)
        held += len(data)
        if held >= min(TRAINING_BYTES, archive_bytes):
            break
    try:
        pieces = [x[i:i + 65536] for x in first for i in range(0, len(x), 65536)]
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, held // 8), pieces, k=1024, d=8)
    except zstandard.ZstdError:  # too few records to build one: the frames stand alone
        dictionary = None
    if dictionary:
        content = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    for data in first:
        out.write(compressor.compress(data))
        count, size = count + 1, size + len(data)
    while size < archive_bytes and (data := next(records, None)) is not None:
        out.write(compressor.compress(data))
        count, size = count + 1, size + len(data)
    return count


def read_archive(source) -> Iterator[bytes]:
    """The records of an archive, one at a time, from a binary file."""
    head = source.read(8)
    dictionary, pending = None, head
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        content = zstandard.ZstdDecompressor().decompress(source.read(struct.unpack("<I", head[4:])[0]))
        dictionary, pending = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    frame, parts = decompressor.decompressobj(), []
    while pending or (pending := source.read(1 << 20)):
        parts.append(frame.decompress(pending))
        pending = b""
        if frame.eof:
            yield b"".join(parts)
            pending, frame, parts = frame.unused_data, decompressor.decompressobj(), []


def plan_records(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest ``page_id`` with an equal payload, for all others.

    Only payloads of at least ``REVISIT_BYTES`` bytes are compared. Digests are counted
    first and only repeated ones are joined back, so a payload with any number of
    copies costs each task one row.
    """
    sized = pages.select("page_id", F.sha2(F.col("html").cast("binary"), 256).alias("digest"),
                         F.octet_length("html").alias("size")).where(F.col("size") >= REVISIT_BYTES)
    sized = reliable_checkpoint(sized.select("page_id", "digest"))
    again = (sized.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", "refers_to"))
    revisits = (sized.join(bounded_broadcast(reliable_checkpoint(again)), "digest")
                .where("page_id > refers_to").select("page_id", "refers_to").distinct())
    return pages.join(bounded_broadcast(reliable_checkpoint(revisits)), "page_id", "left")


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
               archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archive every row of ``pages(page_id, url, html)`` under ``folder``.

    The payload is ``html`` in UTF-8, empty for null. Rows with a null ``page_id`` can't be
    named or referred to and make the job fail. Repeated rows are archived as often as
    they come, and other columns are ignored. A task starts a new archive whenever one holds
    ``archive_bytes`` of records. Returns the manifest: ``path, records``, and fails if it
    does not list as many records as there are pages.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        rows = (record(i, url, date, (html or "").encode("utf-8", "replace"), refers_to)
                for batch in batches for part in (batch.slice(k, 200) for k in range(0, batch.num_rows, 200))
                for i, url, html, refers_to in zip(*(c.to_pylist() for c in part.columns)))
        while (first := next(rows, None)) is not None:
            name = f"{uuid.uuid4().hex}.warc.zst"
            store.create_dir(base, recursive=True)
            with store.open_output_stream(f"{base}/{name}", compression=None) as out:
                # Unlike a generator, chain leaves the rows open for the next archive.
                count = write_archive(out, itertools.chain([first], rows), archive_bytes)
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())], ["path", "records"])

    named = plan_records(pages.select(
        F.when(F.col("page_id").isNull(), F.raise_error(F.lit("page_id is null"))).otherwise(F.col("page_id"))
        .cast("long").alias("page_id"), "url", "html")).select("page_id", "url", "html", "refers_to")
    manifest = reliable_checkpoint(named.mapInArrow(write, "path string, records long"))
    written, wanted = manifest.agg(F.sum("records")).first()[0] or 0, pages.count()
    if written != wanted:
        raise RuntimeError(f"{written} records archived for {wanted} pages")
    return manifest


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the records of the listed archives, one archive per task at a time.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type, refers_to``, and
    fails if a payload does not match its digest.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    number = lambda urn: int(urn.strip("<>").rpartition(":")[2]) if urn else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                              [f.split()[0] for f in schema.split(", ")])

        for name in (n for b in batches for n in b.column(0).to_pylist()):
            rows = []
            with store.open_input_stream(f"{base}/{name}", compression=None) as source:
                for found in map(parse_record, read_archive(source)):
                    rows.append((number(found["warc-record-id"]), found["warc-target-uri"],
                                 int(found["x-payload-length"]), found["warc-payload-digest"].partition(":")[2],
                                 found["warc-type"], number(found.get("warc-refers-to"))))
                    if len(rows) == 10_000:
                        yield batch(rows)
                        rows = []
            if rows:
                yield batch(rows)

    files = manifest.select("path").repartition(manifest.sparkSession.sparkContext.defaultParallelism, "path")
    return files.mapInArrow(read, schema)
