"""Web archives: WARC records in Zstandard frames that share a dictionary.

An archive starts with a skippable frame that holds the dictionary; each record after it
is one frame.  Records of pages with an earlier-stored payload are ``revisit`` records,
which carry the HTTP header but not the payload.

Tasks write archives of bounded size straight into the shared folder, each under a
new name.  The table of written archives lists those of successful attempts only, so files
left by a lost executor are never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import fresh_dir, reliable_checkpoint

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 64 << 10
#: Pages, and bytes of each, from which the dictionary is trained.
SAMPLE_PAGES, SAMPLE_BYTES = 400, 8 << 10
ARCHIVE_BYTES = 64 << 20
#: Shorter payloads are stored each time; a revisit record would hardly be smaller.
LEAST_REVISIT_BYTES = 1000
_END = b"\r\n\r\n"


def page_record(page_id, url, payload: bytes, digest: str, size: int, refers_to, date: str) -> bytes:
    """One WARC record; a revisit of page ``refers_to`` unless that is None."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe='!#$%&()*+,/:;=?@[]~')}",
            "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + _END + block + _END


def parse_record(record: bytes) -> dict:
    """Fields of one record, checking its version line, lengths and payload digest."""
    head, found, rest = record.partition(_END)
    lines = head.decode("utf-8").split("\r\n")
    if not found or lines[0] not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("not a WARC record")
    fields = dict((name.lower(), value.strip()) for name, _, value in (line.partition(":") for line in lines[1:]))
    length = int(fields["content-length"])
    if len(rest) != length + len(_END) or rest[length:] != _END:
        raise ValueError(f"{fields.get('warc-record-id')}: Content-Length is {length}, the block has {len(rest) - len(_END)} bytes")
    http, _, payload = rest[:length].partition(_END)
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"{fields.get('warc-record-id')}: the payload does not match its length and digest")
    page = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["warc-type"], "refers_to": page("warc-refers-to"),
            "payload": None if revisit else payload}


def read_frames(file) -> Iterator[bytes]:
    """The content of each frame of an open archive, one at a time."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = file.read(size)
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    left = b""
    while left := left or file.read(1 << 20):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not (left := left or file.read(1 << 20)):
                raise ValueError("the archive ends within a frame")
            parts.append(frame.decompress(left))
            left = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(folder).scheme
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1) if scheme else f"file://{folder}")


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary from a bounded sample of records; the sample's own bytes if it is too small to train on."""
    sample = pages.select("page_id", "url", F.substring("html", 1, SAMPLE_BYTES).alias("html")).limit(SAMPLE_PAGES)
    records = []
    for row in sample.collect():
        body = (row.html or "").encode("utf-8", "replace")
        records.append(page_record(row.page_id, row.url, body, hashlib.sha1(body).hexdigest(), len(body), None, date))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:] or b"WARC/1.1\r\n"


def _write_rows(folder: str, dictionary: bytes, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open_folder(folder)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        file, name, size = None, "", 0
        written = []
        try:
            for batch in batches:
                for row in range(batch.num_rows):
                    page_id, url, html, digest, n, refers_to = (batch.column(i)[row].as_py() for i in range(6))
                    if file is None:
                        name, size = f"{uuid.uuid4().hex}.warc.zst", 0
                        file = system.open_output_stream(f"{root}/{name}", compression=None)
                        file.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                    frame = compressor.compress(page_record(page_id, url, html or b"", digest, n, refers_to, date))
                    file.write(frame)
                    size += len(frame)
                    if size >= ARCHIVE_BYTES:
                        file.close()
                        file = None
                        written.append(name)
            if file is not None:
                written.append(name)
        finally:
            if file is not None:
                file.close()
        yield pa.RecordBatch.from_pydict({"archive": pa.array(written, pa.string())})
    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html) pages as archives into ``folder``; returns (archive), the file names.

    Of pages with equal payloads of at least 1000 bytes, those with the largest page_id are
    stored and the others refer to it.  A null html is an empty payload.  A page without an id
    is never referred to.  Other input columns are ignored.
    """
    system, root = _open_folder(folder)
    system.create_dir(root, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("size"))
    stored = (rows.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    tagged = (rows.join(stored, "digest", "left").withColumn("refers_to", refers_to)
              .select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), "digest", "size", "refers_to"))
    return reliable_checkpoint(tagged.mapInArrow(_write_rows(folder, _train_dictionary(pages, date), date), "archive string"))


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of the named archives of ``folder``, each archive in one task, frame by frame.

    Returns (page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload); the payload
    is null for revisits, and everywhere if ``payloads`` is false.  A damaged archive is an error.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open_folder(folder)
        for name in (x for batch in batches for x in batch.column("archive").to_pylist()):
            with system.open_input_stream(f"{root}/{name}", compression=None) as file:
                rows, size = [], 0
                for frame in read_frames(file):
                    rows.append(parse_record(frame))
                    size += len(frame)
                    if not payloads:
                        rows[-1]["payload"] = None
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("archive").mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages as archives into a new folder of the shared work folder and read them back."""
    folder = fresh_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder, payloads=False)
