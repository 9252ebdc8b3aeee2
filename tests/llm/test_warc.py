"""Tests for WARC reading and writing, using round trips and hand-built files."""

import base64
import hashlib
import io
import random
import struct

import pytest
import zstandard

from tests.compare import assert_rows_equal
from tests.llm.corpora import make_documents_df, random_text, write_table
from treeline.llm.queries import archived_pages
from treeline.llm.warc import (
    extract_page_id,
    payload_digest,
    read_archives,
    read_records,
    write_archives,
)

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:a>\r\nWARC-Date: 2025-01-01\r\n"
    b"Note: folded\r\n\tline\r\nWARC-Payload-Digest: %s\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
) % payload_digest(b"hello").encode()

compress = zstandard.ZstdCompressor(write_checksum=True).compress


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def read_payloads_or_errors(*frames, **options):
    records = read_records(io.BytesIO(b"".join(frames)), **options)
    return [record.get("error") or record["payload"] for record in records]


def test_query_round_trips_response_and_revisit_records(spark, tmp_path):
    pages = [
        (5, "u", "é"),
        (2, None, "é"),
        (9, "a\r\nWARC-Type: x", None),
        (-1, "", ""),
        (3, "u", "b"),
    ]
    refers_to = {5: 2, 9: -1}
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in refers_to else "response"
        expected.append(
            (page_id, len(payload), digest, record_type, refers_to.get(page_id))
        )
    assert_rows_equal(
        archived_pages(spark, write_table(spark, tmp_path, "pages", pages)), expected
    )


def test_payloads_round_trip_with_dictionary_compression(spark, tmp_path):
    rng = random.Random(16)
    archive_dir = tmp_path / "web archives"
    texts = [f"<p>{random_text(rng, 300)}</p>" for _ in range(200)]
    rows = [*enumerate([*texts, RECORD.decode(), "z" * 3_000_000, "tiny", "tiny"])]
    rows += [(None, "nameless"), rows[0]]
    pages_df = make_documents_df(spark, rows).selectExpr(
        "*", "doc_id AS page_id", "'u' AS url", "text AS html"
    )
    assert write_archives(pages_df, str(archive_dir), min_revisit_bytes=5) == len(rows)
    assert {path.read_bytes()[:4] for path in archive_dir.iterdir()} == {
        b"\x5d\x2a\x4d\x18"
    }

    records_df = read_archives(spark, str(archive_dir))
    actual_df = records_df.select(
        extract_page_id(records_df.headers["warc-record-id"]), "record_type", "payload"
    )
    assert_rows_equal(
        actual_df, [(page_id, "response", html.encode()) for page_id, html in rows]
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(archive_dir))


@pytest.mark.parametrize("store_dictionary", [bytes, compress])
def test_reads_raw_or_compressed_dictionary_and_ignores_other_skippable_frames(
    store_dictionary,
):
    frame = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(RECORD)
    ).compress(RECORD)
    dictionary_frame = make_skippable_frame(0x184D2A5D, store_dictionary(RECORD))
    assert (
        read_payloads_or_errors(
            dictionary_frame, frame, make_skippable_frame(0x184D2A50, b"index"), frame
        )
        == [b"hello"] * 2
    )
    assert read_payloads_or_errors(frame) != [b"hello"]


# These corruption cases are synthetic.
@pytest.mark.parametrize(
    "frame, complaint",
    [
        (compress(RECORD.replace(b"WARC/1.0", b"WARC/9")), "version"),
        (compress(RECORD.replace(b"WARC-Date", b"Date")), "lacks warc-date"),
        (compress(RECORD.replace(b"Note:", b"Note")), "no field"),
        (compress(RECORD.replace(b"length: 5", b"length: 4")), "content-length"),
        (compress(RECORD.replace(b"length: 5", b"length: -5")), "content-length"),
        (compress(RECORD[:-4]), "content-length"),
        (compress(RECORD * 2), "content-length"),
        (compress(RECORD.replace(b"hello", b"jello")), "digest"),
        (compress(RECORD)[:-4] + b"0000", "checksum"),
        (compress(RECORD + bytes(10**6)), "more than 1000 bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(frame, complaint):
    error, payload = read_payloads_or_errors(
        frame, compress(RECORD), max_record_bytes=1000
    )
    assert complaint in error and payload == b"hello"


def test_reports_error_for_truncated_or_non_zstd_file():
    frame = compress(RECORD)
    for size in range(1, len(frame)):
        assert read_payloads_or_errors(frame, frame[:size]) == [
            b"hello",
            "the file ends inside a frame",
        ]
    assert read_payloads_or_errors(RECORD) == ["no Zstandard frame starts here"]
    assert read_payloads_or_errors() == []
    assert next(read_records(io.BytesIO(frame)))["headers"]["note"] == "folded line"
