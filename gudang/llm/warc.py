"""Web archives (WARC) compressed record by record with a dictionary of their own.

An archive begins with a skippable Zstandard frame that holds a dictionary
built from its first records.  Every record is a frame of its own, so a
reader can start at any of them.  Pages whose payload another page has too
are written as revisits of that page, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gudang.llm.files import new_file, open_folder

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# Records that the dictionary is built from, in bytes.
SAMPLE_BYTES = 4 << 20
# Payload bytes after which a new archive begins.
ARCHIVE_BYTES = 1 << 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _page(key: int | None) -> str:
    return f"<urn:page:{'' if key is None else key}>"


def _page_id(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record with an HTTP response as its block; revisits have only its headers."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _page(page_id)), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    if revisit:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _page(refers_to))]
    else:
        block += payload
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archive(out, records: Iterator[bytes]) -> int:
    """Write records to an open file; returns how many."""
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[: 128 << 10] for r in first])
    except zstandard.ZstdError:  # too few records to learn from
        dictionary = None
    else:
        data = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    count = 0
    for some in (first, records):
        for r in some:
            out.write(compressor.compress(r))
            count += 1
    return count


def write_pages(pages: DataFrame, folder: str, date: str, min_bytes: int = 0) -> DataFrame:
    """Archive every page; returns ``archive`` (file name) and ``records`` once the result is used.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null counts as empty);
    other columns are ignored.  Of pages with equal payloads of at least
    ``min_bytes`` bytes, that with the largest ``page_id`` is archived in
    full and the others as its revisits.  Repeated rows of that page are all
    archived in full, and so are payloads that only rows without an id have.
    """

    def write(batches):
        task = TaskContext.get()
        rows = (r for batch in batches for small in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)) for r in small.to_pylist())
        number, state = 0, {"left": True}

        def some():
            written = 0
            for r in rows:
                digest = base64.b32encode(bytes.fromhex(r["sha1"])).decode()
                yield record(r["page_id"], r["url"], r["payload"] or b"", r["size"], digest, r["refers_to"], r["revisit"], date)
                written += r["size"]
                if written >= ARCHIVE_BYTES:
                    return
            state["left"] = False

        while state["left"]:
            name = f"pages-{task.partitionId():06d}-{number:04d}.warc.zst"
            with new_file(folder, name, task.taskAttemptId()) as out:
                count = write_archive(out, some())
            number += 1
            yield pa.record_batch([pa.array([name]), pa.array([count], pa.int64())], ["archive", "records"])

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    own = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("key", F.sha2("payload", 256))
    full = own.groupBy("key").agg(F.max("page_id").alias("full"))
    revisit = F.col("full").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("full")) & (F.length("payload") >= min_bytes)
    return (
        own.join(full, "key")
        .select(
            "page_id", "url", F.when(~revisit, F.col("payload")).alias("payload"), F.length("payload").cast("long").alias("size"),
            F.sha1("payload").alias("sha1"), F.when(revisit, F.col("full")).alias("refers_to"), revisit.alias("revisit"),
        )
        .mapInArrow(write, "archive string, records long")
    )


def read_archive(stream) -> Iterator[dict]:
    """The records of an open archive, one after another; checks the digest of every payload."""
    head = stream.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<I", head[4:])[0]))
    else:
        stream.seek(0)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(stream, read_across_frames=True)
    buffer = bytearray()

    def take(n: int | None) -> bytes:
        """The next n bytes, or with None all up to the end of the header."""
        while (end := buffer.find(b"\r\n\r\n") + 4 if n is None else n) > len(buffer) or end == 3:
            more = reader.read(1 << 20)
            if not more:
                if n is None and not buffer:
                    return b""
                raise ValueError("the archive ends within a record")
            buffer.extend(more)
        out = bytes(buffer[:end])
        del buffer[:end]
        return out

    while header := take(None):
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:-2])
        block = take(int(fields["Content-Length"]) + 4)[:-4]
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        full = fields["WARC-Type"] == "response"
        if full and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
        yield {
            "page_id": _page_id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": _page_id(fields.get("WARC-Refers-To")), "payload_digest": digest,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": payload if full else None,
        }


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives named in the column ``archive``; without ``payloads`` that column is null."""

    def read(batches):
        system, path = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with system.open_input_file(f"{path}/{name}") as stream:
                    for r in read_archive(stream):
                        rows.append(r if payloads else r | {"payload": None})
                        size += 200 + len(rows[-1]["payload"] or b"")
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in RECORD.split(", "))])
    return archives.select("archive").repartition("archive").mapInArrow(read, RECORD)
