"""WARC archives with dictionary-compressed records.

Every task writes one archive of its pages: a skippable frame that holds a
Zstandard dictionary built from the archive's own first records, then one
compressed frame per record, so that a reader can start at any record.  Pages
whose payload another page holds are written as revisits of that page.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.llm.storage import Workspace, text_slices

#: Magic number of the skippable frame that carries a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
ARCHIVES = "archive string, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def digest_text(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _urn(page_id)), ("WARC-Date", date)]
    if url is not None:
        head.append(("WARC-Target-URI", "".join(url.splitlines())))
    head += [("WARC-Payload-Digest", f"sha1:{digest_text(payload)}"), ("WARC-Payload-Length", len(payload))]
    block = HTTP % len(payload)
    if refers_to is None:
        block += payload
    else:
        head += [("WARC-Refers-To", _urn(refers_to)), ("WARC-Profile", SAME_PAYLOAD)]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the start of the records where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, records, threads=0).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:size]


def _writer(folder: str, sample_bytes: int, dictionary_bytes: int, level: int, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _record(page_id, url, (html or "").encode(), refers_to, date)
            for batch in batches for part in text_slices(batch, 2)
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in part.columns))
        )
        sample, held = [], 0
        for record in records:
            sample.append(record)
            held += len(record)
            if held >= sample_bytes:
                break
        if not sample:
            return
        files, base = pafs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pafs.LocalFileSystem(), folder)
        files.create_dir(base, recursive=True)
        task = TaskContext.get()
        name = f"pages-{task.partitionId():06d}.warc.zst"
        part = f"{base}/.{name}.{task.taskAttemptId()}"
        data = build_dictionary(sample, dictionary_bytes)
        packer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(data))
        count, size = 0, 8 + len(data)
        with files.open_output_stream(part, compression=None) as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            for source in (sample, records):
                for record in source:
                    frame = packer.compress(record)
                    out.write(frame)
                    count, size = count + 1, size + len(frame)
        files.move(part, f"{base}/{name}")  # whole archives only, also when a task runs twice
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count]), pa.array([size])], ["archive", "records", "bytes"])

    return write


def write_archives(
    pages: DataFrame, folder: str, least_revisit: int = 0, sample_bytes: int = 2 << 20, dictionary_bytes: int = 64 << 10, level: int = 3, date: datetime | None = None,
) -> DataFrame:
    """Write a record for each of ``pages`` (page_id, url, html) into archives below ``folder``.

    Of the pages with equal payloads of at least ``least_revisit`` bytes, the
    one with the largest page_id becomes a response and the others revisits of
    it.  A null html is an empty payload, a null url is left out, and
    a page with a null page_id is always a response.  Each archive's
    dictionary comes from its first ``sample_bytes``.  Repeated rows give a record
    each.  ``folder`` must be a path that every executor reaches.  Returns the
    archives (path, records, bytes).
    """
    ws = Workspace(pages.sparkSession, "warc-revisits")
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"))
    revisited = ws.save(
        keyed.where(F.octet_length(html) >= least_revisit).groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    )
    refers = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    rows = keyed.join(revisited, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return ws.finish(rows.mapInArrow(_writer(folder, sample_bytes, dictionary_bytes, level, stamp), ARCHIVES))


def _frames(stream: pa.NativeFile) -> Iterator[bytes]:
    """The records of an archive, read from its start."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    frame, rest = unpacker.decompressobj(), b""
    parts: list[bytes] = []
    while data := rest or stream.read(1 << 20):
        parts.append(frame.decompress(data))
        rest = b""
        if frame.eof:
            yield b"".join(parts)
            rest, parts, frame = frame.unused_data, [], unpacker.decompressobj()


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    stored = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        if digest_text(payload) != stored:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return _number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], _number(fields.get("WARC-Refers-To")), int(fields["WARC-Payload-Length"]), stored, payload


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        for path in batch.column(0).to_pylist():
            files, name = pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)
            with files.open_input_stream(name, compression=None) as stream:
                rows, held = [], 0
                for record in _frames(stream):
                    rows.append(_parse(record))
                    held += len(record)
                    if held >= 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """The records of the listed archives (column ``archive``), one row each.

    ``payload`` is null for revisits.  Raises an error where a payload does not
    match its digest.  Each archive is read by one task.
    """
    paths = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return paths.mapInArrow(_read, RECORDS)
