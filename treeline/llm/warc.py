"""Read and write Zstandard-compressed web archives (`*.warc.zst`).

A file may begin with a skippable frame containing a dictionary. Each subsequent frame is one WARC
record, compressed with that dictionary. Tasks stream whole files, one record at a time.
"""

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from treeline.llm.corpus import (
    utf8_bytes,
    resolve_filesystem,
    store,
    text_or_empty,
    join_metadata,
)
from treeline.sources.filesystem import Location
from treeline.sources.scratch import scratch_scope

DICTIONARY_BYTES = 112_640
DICTIONARY_SAMPLE_PAGES = 1_000
MAX_RECORD_BYTES = 1 << 30

WARC_RECORD_SCHEMA = (
    "archive string, offset long, record_type string, headers map<string, string>, "
    "http_headers map<string, string>, payload binary, error string"
)

# Magic numbers for compressed frames, skippable frames and the dictionary frame.
_ZSTD_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

# Versions, mandatory headers and the revisit profile, as defined by the WARC standard.
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_PAGE_URN = "urn:page:"
_SAMPLE_BYTES = 16_384
_BATCH_BYTES = 8_000_000


class CorruptRecordError(ValueError):
    """Raised when a single record fails validation."""


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or corrupt and no further frames can be read."""


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read all records from the archives in `folder` into a DataFrame with `WARC_RECORD_SCHEMA`.

    Header names are lowercased. The payload of an HTTP record is the body after its HTTP headers.
    A record with an invalid checksum, header, length or digest produces a row with only `archive`,
    `offset` and `error`, and reading continues. A truncated or unrecognized frame produces one
    final error row for that file. Empty files and folders produce no rows.
    """
    schema = StructType.fromDDL(WARC_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = resolve_filesystem(uri)
            with fs.open_input_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                rows, buffered_bytes = [], 0
                for record in read_records(stream, max_record_bytes):
                    rows.append({"archive": uri, **record})
                    buffered_bytes += len(record.get("payload", b"")) + 1_000
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    return files_df.select("path").mapInArrow(read_partition, schema)


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[dict]:
    """Yield the records of a single archive. See `read_archives` for parsing and error handling."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        for magic, frame in _iter_frames(stream):
            try:
                if magic == _ZSTD_FRAME_MAGIC:
                    yield {
                        "offset": offset,
                        **_parse_record(
                            _decompress_frame(decompressor, frame, max_record_bytes)
                        ),
                    }
                elif magic == _DICTIONARY_FRAME_MAGIC and offset == 0:
                    dictionary = frame[8:]
                    if dictionary.startswith(zstandard.FRAME_HEADER):
                        dictionary = _decompress_frame(
                            decompressor, dictionary, max_record_bytes
                        )
                    decompressor = zstandard.ZstdDecompressor(
                        zstandard.ZstdCompressionDict(dictionary)
                    )
            except (CorruptRecordError, zstandard.ZstdError) as exc:
                yield {"offset": offset, "error": str(exc)}
            offset += len(frame)
    except CorruptArchiveError as exc:
        yield {"offset": offset, "error": str(exc)}


@scratch_scope()
def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to an empty `folder` and return the count.

    Payloads of at least `min_revisit_bytes` are deduplicated: all rows with the smallest `page_id`
    for a payload are written as responses, and the rest as revisit records that refer to that ID.
    Null IDs sort last. Null HTML becomes an empty payload, and a null or empty URL becomes
    `about:blank`. Other columns are ignored. Empty input produces an empty folder.

    Each task writes one temporary file and renames it on completion, so retries are idempotent.
    """
    output_dir = Location(pages_df.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{output_dir.uri} is not empty")
    output_dir.make()
    df = pages_df.select(
        "page_id",
        text_or_empty("url").alias("url"),
        utf8_bytes("html").alias("payload"),
    )
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    payload_groups = df.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    first_ids_df = payload_groups.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    )
    records_df = join_metadata(
        df, store(first_ids_df.where("copies > 1")), "content", "left"
    )

    timestamp = f"{date or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_archive, output_dir.uri, _train_dictionary(df), timestamp
    )
    counts_df = records_df.drop("content", "copies").mapInArrow(
        write_partition, "records long"
    )
    return counts_df.agg(F.sum("records")).first()[0] or 0


def extract_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID written by `write_archives`, or null if there is none."""
    return F.regexp_extract(record_id, f"^<{_PAGE_URN}(-?[0-9]+):", 1).try_cast("long")


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32 SHA-1 digest in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _iter_frames(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield (magic number, frame) pairs, finding frame ends from block headers without decompressing."""

    def read_exact(size: int) -> bytes:
        parts.append(stream.read(size))
        if len(parts[-1]) < size:
            raise CorruptArchiveError("the file ends inside a frame")
        return parts[-1]

    while first_byte := stream.read(1):
        parts = [first_byte]
        magic = int.from_bytes(first_byte + read_exact(3), "little")
        if magic in _SKIPPABLE_MAGIC_RANGE:
            read_exact(int.from_bytes(read_exact(4), "little"))
        elif magic == _ZSTD_FRAME_MAGIC:
            has_checksum = read_exact(1)[0] & 4
            is_last = False
            read_exact(zstandard.frame_header_size(b"".join(parts)) - 5)
            while not is_last:
                block_header = int.from_bytes(read_exact(3), "little")
                is_last = block_header & 1
                is_rle = block_header >> 1 & 3 == 1
                read_exact(1 if is_rle else block_header >> 3)
            read_exact(4 if has_checksum else 0)
        else:
            raise CorruptArchiveError("no Zstandard frame starts here")
        yield magic, b"".join(parts)


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise CorruptRecordError(f"the record has more than {max_bytes} bytes")
    return bytes(content)


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, *lines = raw_headers.split(b"\r\n")
    if version not in _VERSIONS:
        raise CorruptRecordError("the record does not start with a known WARC version")
    if not all(b":" in line or line[:1].isspace() for line in lines):
        raise CorruptRecordError("a header line is no field")
    headers = _parse_headers(lines)
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise CorruptRecordError(f"the record lacks {', '.join(missing)}")
    block = body.removesuffix(_BLANK_LINE)
    declared_length = headers["content-length"]
    if len(block) == len(body) or declared_length.lstrip("0") != str(len(block)).lstrip(
        "0"
    ):
        raise CorruptRecordError("the block does not end where content-length says")

    payload, http_headers = block, None
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_headers(raw_http_headers.split(b"\r\n")[1:])
    digest = headers.get("warc-payload-digest", "")
    has_full_payload = (
        headers["warc-type"] != "revisit" and "warc-segment-number" not in headers
    )
    if (
        has_full_payload
        and digest.startswith("sha1:")
        and digest != payload_digest(payload)
    ):
        if digest[5:].lower() != hashlib.sha1(payload).hexdigest():
            raise CorruptRecordError("the payload does not match its digest")
    fields = {"headers": headers, "http_headers": http_headers, "payload": payload}
    return {"record_type": headers["warc-type"], **fields}


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers into a dict, unfolding continuation lines and comma-joining repeated headers."""
    headers, name = {}, ""
    for line in (line.decode(errors="replace") for line in lines):
        if line.startswith((" ", "\t")) and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = (part.strip() for part in line.partition(":"))
            name = name.lower()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _train_dictionary(df: DataFrame) -> bytes:
    """Train a Zstandard dictionary on sampled payload prefixes; return empty bytes if there are too few."""
    sample_df = df.sample(
        min(1.0, DICTIONARY_SAMPLE_PAGES / max(df.count(), 1)), seed=0
    )
    prefixes = sample_df.select(F.substring("payload", 1, _SAMPLE_BYTES)).collect()
    try:
        samples = [bytes(prefix) for (prefix,) in prefixes]
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_archive(
    folder: str, dictionary: bytes, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, path = resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid4().hex}.partial"
    record_count = 0
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        if dictionary:
            stream.write(
                struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(dictionary))
                + dictionary
            )
        for batch in chain([first_batch], batches):
            for row in batch.to_pylist():
                stream.write(compressor.compress(_serialize_record(date=date, **row)))
            record_count += batch.num_rows
    fs.move(temp_path, f"{path}/pages-{TaskContext.get().partitionId():06d}.warc.zst")
    yield pa.record_batch({"records": [record_count]})


def _serialize_record(
    page_id: int | None, first_id: int | None, url: str, payload: bytes, date: str
) -> bytes:
    digest = payload_digest(payload)
    is_revisit = first_id not in (None, page_id)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": f"<{_PAGE_URN}{first_id}:{digest}>",
    }
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{_PAGE_URN}{page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=") or "about:blank",
        "WARC-Payload-Digest": digest,
        **(revisit_headers if is_revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE
