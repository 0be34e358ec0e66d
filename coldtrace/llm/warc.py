"""Web archives in Zstandard-compressed WARC files: a writer and a reader.

A file begins with a skippable frame that holds the dictionary its records were
compressed with; then follows one frame for each record, so a record can be
read without those before it.  Pages whose payload is the same as that of a
page with a smaller id are stored as ``revisit`` records without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import urllib.parse
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.chunks import groups
from coldtrace.llm.files import open_file, write_file
from coldtrace.session import materialize, work_dir

DICTIONARY_FRAME = 0x184D2A5D
FILE_BYTES = 32_000_000
SAMPLE_PAGES, DICTIONARY_BYTES = 200, 16_384
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "2000-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a ``revisit`` if ``refers_to`` names the page that holds the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"urn:page:{page_id}"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def compress(records: list[bytes]) -> list[bytes]:
    """The parts of an archive file: the dictionary's frame and one frame for each record."""
    import zstandard

    sample = records[:: -(-len(records) // SAMPLE_PAGES)]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform records to learn from
        dictionary = b"".join(sample)[:DICTIONARY_BYTES]
    writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
    return [DICTIONARY_FRAME.to_bytes(4, "little"), len(dictionary).to_bytes(4, "little"), dictionary, *map(writer.compress, records)]


def frames(stream, step: int = 16_384) -> Iterator[bytes]:
    """The content of every frame of an archive, one at a time.

    Fails on a missing dictionary and on a frame that is damaged or cut short.
    """
    import zstandard

    head = stream.read(8)
    if int.from_bytes(head[:4], "little") != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = stream.read(int.from_bytes(head[4:], "little"))
    if dictionary[:4] == zstandard.FRAME_HEADER:  # the dictionary may itself be compressed
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    held = stream.read(step)
    while held:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not held:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(held))
            held = frame.unused_data if frame.eof else stream.read(step)
        held = held or stream.read(step)
        yield b"".join(parts)


def parse(raw: bytes) -> dict:
    """Header fields (lower-case names), ``http`` header and ``payload`` of a record.

    Fails on a wrong version line, a malformed header line, a length that does
    not match, and a payload whose digest does not match.
    """
    head, found, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"malformed header line: {line[:80]!r}")
        fields[name.strip().lower()] = value.strip()
    if not found or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    if len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"{fields.get('warc-record-id')}: the block does not have the length its header names")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length:")[2])
    if fields["warc-type"] == "response" and (len(payload) != size or fields["warc-payload-digest"] != f"sha1:{payload_digest(payload)}"):
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its length and digest")
    return fields | {"http": http, "payload": payload, "payload_bytes": size}


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = CAPTURED) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and list the files.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest page_id is a response and the others revisit it.  A null html
    counts as empty.  A row without page_id is always a response, and of rows
    that repeat the smallest page_id each is one.  Returns ``path`` and
    ``n_records`` of each file.
    """
    content = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", content.alias("payload")).withColumn("digest", F.when(F.length("payload") >= min_bytes, F.sha2("payload", 256)))
    # Stored first: a plain table beside the join lets Spark split a very frequent payload over many tasks.
    first = materialize(
        keyed.where("digest is not null and page_id is not null").groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "first-captures",
    )
    linked = keyed.join(first, "digest", "left").select("page_id", "url", "payload", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(k).to_pylist() for k in range(4)), strict=True))
        for some in groups((record(i, u, p, r, date) for i, u, p, r in rows), len, FILE_BYTES):
            yield pa.RecordBatch.from_pydict({"path": [write_file(folder, ".warc.zst", compress(some))], "n_records": [len(some)]})

    return materialize(linked.mapInArrow(write, "path string, n_records long"), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """What the records of the listed files say, one row per record.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (both of the
    full payload, also for revisits), ``record_type``, ``refers_to``, ``url``.
    """

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            with open_file(path) as stream:
                for some in groups(map(parse, frames(stream)), lambda r: len(r["payload"]) + 200, 8_000_000):
                    yield pa.RecordBatch.from_pydict(
                        {
                            "page_id": pa.array([page(r["warc-record-id"]) for r in some], pa.int64()),
                            "payload_bytes": pa.array([r["payload_bytes"] for r in some], pa.int64()),
                            "payload_digest": [r["warc-payload-digest"].removeprefix("sha1:") for r in some],
                            "record_type": [r["warc-type"] for r in some],
                            "refers_to": pa.array([page(r.get("warc-refers-to")) for r in some], pa.int64()),
                            "url": [r["warc-target-uri"] for r in some],
                        }
                    )

    tasks = max(1, min(files.count(), 10_000))
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    return files.select("path").repartition(tasks).mapInArrow(read, schema)


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive the pages in the shared folder and list the records read back from the files."""
    return read_archives(write_archives(pages, work_dir(pages.sparkSession, "archives"), min_bytes))
