"""Web archives with an index: written record by record, read back by byte ranges.

Each task writes an archive of its own, every record a gzip member, and returns
a row for it: the file, offset, length, URL and digest.  The index is stored
with the archives.  To read, records are selected from the index; sorted by
place, neighbours are fetched in one read.

Of pages with the same payload one record holds it; the others are revisits
that refer to it, so a payload is stored once.

Archives are written and read with Arrow's file systems, which take local and
shared folders and the common object stores.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 1 << 30        # a task begins a new archive after so many
GAP_BYTES = 64 << 10           # unselected bytes between two records that are read over
READ_BYTES = 8 << 20           # most bytes fetched at once, but for longer records
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:x-page:"

_INDEX = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("file", pa.string()), ("offset", pa.int64()),
                   ("length", pa.int64()), ("payload_digest", pa.string())])
_READ = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                   ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                   ("payload", pa.binary())])


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the payload's length in its HTTP header, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_ID}{page_id}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    if url is not None:                                          # an address has no white space or line ends
        fields["WARC-Target-URI"] = "".join(f"%{ord(c):02X}" if c <= " " else c for c in url)
    if refers_to is not None:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{_ID}{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", 6, mtime=0)


def parse(member: bytes) -> dict:
    """Fields of a record written by `write_archives`, with its payload (None for a revisit)."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name].strip("<>").removeprefix(_ID)) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "refers_to": number("WARC-Refers-To"),
            "payload_bytes": int(sizes["Content-Length"]), "payload": None if revisit else payload}


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for each of ``pages`` (``page_id``, ``url``, ``html``) into ``folder``; returns the stored index.

    Of pages with equal html of at least ``least_bytes`` bytes, that with the
    largest id is the response and the others revisit it; smaller ones are all
    responses.  A null html is an empty payload; a null url is left out.  Ids
    are taken to be unique: equal rows become equal responses.  The index has
    page_id, url, file, offset, length and payload_digest.  A task that is run
    again writes a new archive, and the index names only that of the last run.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    first = (pages.where(F.octet_length("html") >= least_bytes).groupBy("sha1")
             .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        file, out, offset = "", None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, response in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "response"))):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    file, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    store.create_dir(root)
                    out = store.open_output_stream(f"{root}/{file}", compression=None)
                payload = html.encode()
                digest = base32_sha1(payload)
                member = _record(page_id, url, payload, digest, None if response in (None, page_id) else response, date)
                out.write(member)
                rows.append((page_id, url, file, offset, len(member), digest))
                offset += len(member)
            if rows:
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), _INDEX.types)], schema=_INDEX)
        if out is not None:
            out.close()

    (pages.join(first, "sha1", "left").select("page_id", "url", "html", "response")
     .mapInArrow(written, "page_id long, url string, file string, offset long, length long, payload_digest string")
     .write.parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index")


def ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Reads that cover records sorted by (file, offset, length): file, first byte, end, and the records in each."""
    held: list[tuple[int, int]] = []
    name, end = "", 0
    for file, offset, length in places:
        near = held and file == name and offset <= end + GAP_BYTES and offset + length - held[0][0] <= READ_BYTES
        if held and not near:
            yield name, held[0][0], end, held
            held = []
        held.append((offset, length))
        name, end = file, max(end, offset + length) if near else offset + length
    if held:
        yield name, held[0][0], end, held


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records of ``selected`` rows of the index, with the payloads that they hold.

    Returns page_id, url, record_type, payload_digest, refers_to, payload_bytes
    (of the full payload, also for a revisit) and payload (null for a revisit).
    """
    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = "", None
        for batch in batches:
            for file, begin, end, records in ranges(list(zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))))):
                if file != name:
                    name, source = file, store.open_input_file(f"{root}/{file}")
                data = source.read_at(end - begin, begin)
                found = [parse(data[at - begin:at - begin + length]) for at, length in records]
                yield pa.RecordBatch.from_pylist(found, _READ)

    n = selected.sparkSession.sparkContext.defaultParallelism
    return (selected.select("file", "offset", "length").repartitionByRange(4 * n, "file", "offset")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(fetched, "page_id long, url string, record_type string, payload_digest string, refers_to long, "
                                 "payload_bytes long, payload binary"))
