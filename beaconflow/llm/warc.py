"""Web archives compressed with Zstandard and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary, plain or compressed.
Each record is one frame after it. The reader walks through a file frame by frame, so that
its memory holds one record at a time, and checks every record's headers and lengths.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconflow.operators.records import materialize

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME = 0xFD2FB528
READ = 1 << 15
# The dictionary is trained on at most so many bytes of the first records of an archive.
TRAINING_BYTES = 1 << 21
DICTIONARY_BYTES = 1 << 15
ARCHIVE_BYTES = 1 << 29
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
                 "payload_bytes long, payload binary, fault string")


class WarcError(ValueError):
    """A record or archive that breaks the format."""


def format_record(kind: str, record_id: str, uri: str | None, date: str, digest: str, payload: bytes,
                  refers_to: str | None = None) -> bytes:
    """One record. A revisit has the response's HTTP headers, but not its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if kind == "response" else b"")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if uri:
        head.append("WARC-Target-URI: " + "".join(c for c in uri if c not in "\r\n"))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    head, gap, rest = data.partition(b"\r\n\r\n")
    if not gap:
        raise WarcError("headers without an end")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = [line.partition(":") for line in lines]
    if any(not sep for _, sep, _ in pairs):
        raise WarcError("a header without a colon")
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA`` of one record; raises ``WarcError`` if it is damaged."""
    first, head, rest = _headers(data)
    if not first.startswith("WARC/1."):
        raise WarcError("not a WARC record")
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if not head.get(name):
            raise WarcError(f"no {name} header")
    if not head["content-length"].isdecimal() or len(rest) != int(head["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise WarcError("the block isn't as long as its header says")
    payload, length = rest[:-4], None
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:").lower() or None
    if head.get("content-type", "").startswith("application/http"):
        _, http, payload = _headers(payload)
        length = int(http["content-length"]) if http.get("content-length", "").isdecimal() else None
    if head["warc-type"] != "revisit":
        if length not in (None, len(payload)):
            raise WarcError("the payload isn't as long as its header says")
        length, actual = len(payload), hashlib.sha1(payload).hexdigest()
        if digest and len(digest) == 40 and digest != actual:
            raise WarcError("the payload doesn't match its digest")
        digest = actual
    return {"record_id": head["warc-record-id"].strip("<>"), "record_type": head["warc-type"],
            "target_uri": head.get("warc-target-uri"), "refers_to": (head.get("warc-refers-to") or "").strip("<>") or None,
            "payload_digest": digest, "payload_bytes": length, "payload": payload, "fault": None}


def read_frames(stream: BinaryIO) -> Iterator[bytes]:
    """The content of every frame of an archive, decoded with the dictionary from its first frame."""
    data, decoder = stream.read(READ), zstandard.ZstdDecompressor()
    first = True
    while data:
        while len(data) < 8 and (more := stream.read(READ)):
            data += more
        magic = struct.unpack("<I", data[:4])[0] if len(data) >= 4 else 0
        if magic in SKIPPABLE:
            size = struct.unpack("<I", data[4:8])[0]
            data = data[8:]
            if len(data) < size:
                data += stream.read(size - len(data))
            content, data = data[:size], data[size:]
            if len(content) < size:
                raise WarcError("the archive ends in a skippable frame")
            if first and magic == DICTIONARY_FRAME:
                if content[:4] == struct.pack("<I", FRAME):
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        elif magic == FRAME:
            frame, parts = decoder.decompressobj(), []
            while True:
                parts.append(frame.decompress(data))
                if frame.eof:
                    break
                data = stream.read(READ)
                if not data:
                    raise WarcError("the archive ends in a record")
            data = frame.unused_data
            yield b"".join(parts)
        else:
            raise WarcError("neither a record nor a skippable frame")
        first = False
        data = data or stream.read(READ)


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of an archive. A damaged record has its ``fault``; after a damaged frame nothing follows."""
    blank = dict.fromkeys(part.split()[0] for part in RECORD_SCHEMA.split(", "))
    try:
        for data in read_frames(stream):
            try:
                yield parse_record(data)
            except WarcError as e:
                yield blank | {"fault": str(e)}
    except (WarcError, zstandard.ZstdError) as e:
        yield blank | {"fault": str(e)}


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives whose URIs are in the column ``archive``, one row per record.

    Columns: ``archive`` and those of ``RECORD_SCHEMA``. Each archive is read by one task from
    any store that Arrow opens. Null names are left out; a missing file fails the job. Damaged
    records have a ``fault`` and nothing else.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive in frame["archive"]:
                store, path = fs.FileSystem.from_uri(archive)
                rows, held = [], 0
                with store.open_input_stream(path) as stream:
                    for record in read_records(stream):
                        rows.append(record | {"archive": archive})
                        held += len(record["payload"] or b"") + 1000
                        if held > 1 << 23:
                            yield pd.DataFrame(rows)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    names = materialize(archives.select("archive").where("archive IS NOT NULL"))
    names = names.repartition(max(1, names.count()))
    columns = ["archive", *[part.split()[0] for part in RECORD_SCHEMA.split(", ")]]
    return names.mapInPandas(lambda frames: (f[columns] for f in run(frames)), f"archive string, {RECORD_SCHEMA}")


class _ArchiveWriter:
    """Writes records to one archive; the first of them train its dictionary."""

    def __init__(self, uri: str):
        self.uri, self.held, self.size, self.stream, self.records = uri, [], 0, None, 0

    def add(self, record: bytes) -> None:
        self.held.append(record)
        self.size += len(record)
        self.records += 1
        if self.stream or self.size > TRAINING_BYTES:
            self.flush()

    def flush(self) -> None:
        if not self.stream:
            store, path = fs.FileSystem.from_uri(self.uri)
            self.stream, options = store.open_output_stream(path), {}
            try:
                options = {"dict_data": zstandard.train_dictionary(DICTIONARY_BYTES, self.held)}
            except zstandard.ZstdError:
                pass  # too few or too uniform records; such an archive has no dictionary
            else:
                content = zstandard.compress(options["dict_data"].as_bytes())
                self.stream.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            self.compressor = zstandard.ZstdCompressor(level=3, **options)
        for record in self.held:
            self.stream.write(self.compressor.compress(record))
        self.held = []

    def close(self) -> dict:
        self.flush()
        self.stream.close()
        return {"archive": self.uri, "records": self.records}


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``records`` to archives below ``folder`` (a URI on shared storage); returns ``archive, records``.

    ``records``: ``record_id, record_type, target_uri, refers_to, payload_digest`` (strings) and
    ``payload`` (binary, null: empty). Every task writes files of its own with new names. The
    returned list names those of successful tasks only, so files that a lost executor left
    behind are never read. Save the list before use: reading it again writes again.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        for frame in frames:
            for r in frame.itertuples(index=False):
                writer = writer or _ArchiveWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                writer.add(format_record(r.record_type, r.record_id, r.target_uri, date, r.payload_digest,
                                         bytes(r.payload or b""), r.refers_to))
                if writer.size > ARCHIVE_BYTES:
                    yield pd.DataFrame([writer.close()])
                    writer = None
        if writer:
            yield pd.DataFrame([writer.close()])

    columns = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload"]
    return records.select(*columns).mapInPandas(run, "archive string, records long")


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``payload_digest``, ``record_type`` and ``refers_to`` to ``page_id, payload`` rows.

    Of payloads of at least ``min_bytes`` that are equal, the one with the largest ``page_id``
    is the response, and the others revisit it. Smaller ones are all responses, and so are pages without an id.

    Equal payloads are found by their digests alone. The payloads themselves are joined by page, so
    however many pages are equal, their contents never meet in one task.
    """
    pages = pages.withColumn("payload_digest", F.sha1("payload"))
    long = materialize(pages.where(F.octet_length("payload") >= min_bytes).select("page_id", "payload_digest"))
    shared = materialize(long.groupBy("payload_digest").agg(F.max("page_id").alias("__first"), F.count("*").alias("__n"))
                         .where("__n > 1").drop("__n"))
    revisits = (long.join(shared, "payload_digest").where("page_id <> __first").distinct()
                .select(F.col("page_id").alias("__page"), F.col("payload_digest").alias("__digest"), "__first"))
    same = (F.col("page_id") == F.col("__page")) & (F.col("payload_digest") == F.col("__digest"))
    return (pages.join(revisits, same, "left")
            .withColumns({"record_type": F.when(F.col("__first").isNull(), "response").otherwise("revisit"),
                          "refers_to": F.col("__first")})
            .drop("__page", "__digest", "__first"))
