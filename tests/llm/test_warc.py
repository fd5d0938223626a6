"""Tests for WARC reading and writing. All pages and archives are synthetic; some are intentionally corrupt."""

import base64
import gzip
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from feedwright.llm import frames, queries, warc
from feedwright.llm.warc_records import ArchiveFile, CorruptArchiveError, encode_record
from tests.llm.corpus import generate_text, read_parquet_rows, table

PAGES_SCHEMA = "page_id long, url string, html string"
RESOURCE_HEADERS = {"WARC-Type": "resource"}


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_in_ranges(archive: bytes, split_bytes: int) -> list[bytes]:
    return [
        record.block
        for start in range(0, len(archive), split_bytes)
        for record in ArchiveFile(pa.BufferReader(archive), "archive").records(
            start, start + split_bytes
        )
    ]


@pytest.mark.parametrize("step", [1, 2, 61, 1000, 1 << 20])
def test_splits_read_each_record_once_despite_embedded_magic_bytes_and_nested_archives(
    step,
):
    nested = encode_record(RESOURCE_HEADERS, b"inner") * 3
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"no record"),
        nested,
        b"a\r\n\r\n",
        b"x" * 500,
        nested,
    ]
    assert (
        read_in_ranges(
            b"".join(
                encode_record(RESOURCE_HEADERS, block, level=0) for block in blocks
            ),
            step,
        )
        == blocks
    )


def test_large_nested_archive_is_read_as_one_record():
    rng = random.Random(12)
    blocks = [
        b"first",
        b"".join(
            encode_record(RESOURCE_HEADERS, rng.randbytes(9000)) for _ in range(30)
        ),
        b"last",
    ]
    assert (
        read_in_ranges(
            b"".join(encode_record(RESOURCE_HEADERS, block) for block in blocks), 20_000
        )
        == blocks
    )


@pytest.mark.parametrize("step", [50, 170, 1 << 20])
def test_corrupt_archive_raises(step):
    record = encode_record(RESOURCE_HEADERS, b"some content")
    for archive in (
        record * 3 + b"junk" + record * 3,
        record * 3 + record[:-5],
        b"junk" + record,
    ):
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(archive, step)


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, -1])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    long_text = generate_text(random.Random(13), 100_000)
    warc_like_text = "é\r\n\r\nWARC/1.1\r\n\r\n"
    cases = [
        (-5, "http://a.example/ x\r\nPage-ID: 9", warc_like_text, None),
        (-5, None, warc_like_text, None),
        (None, "http://b.example", warc_like_text, -5),
        (None, None, "alone", None),
        (1, "", None, None),
        (2, "http://c.example", "", 1),
        (3, "http://d.example", long_text, None),
        *(
            (page_id, "http://e.example", "hot", 10 if page_id > 10 else None)
            for page_id in range(10, 200)
        ),
    ]
    output_dir = str(tmp_path / "web 100%")
    assert warc.write_warc(
        table(spark, [case[:3] for case in cases], PAGES_SCHEMA), output_dir
    ) == len(cases)
    records = warc.read_warc(spark, output_dir, split_bytes=40_000).collect()
    actual = [
        (row.page_id, row.refers_to, row.payload_digest, row.payload_bytes, row.payload)
        for row in records
    ]
    assert Counter(actual) == Counter(
        (
            page_id,
            refers_to,
            digest(html),
            len((html or "").encode()),
            None if refers_to else (html or "").encode(),
        )
        for page_id, _, html, refers_to in cases
    )
    response_ids = {
        row.headers["warc-record-id"]
        for row in records
        if row.record_type == "response"
    }
    assert {
        row.headers["warc-refers-to"] for row in records if row.record_type == "revisit"
    } <= response_ids
    with pytest.raises(FileExistsError):
        warc.write_warc(table(spark, [], PAGES_SCHEMA), output_dir)


@pytest.mark.parametrize("rows", [[], [(1, "u", "ab"), (2, "u", "ab")]])
def test_small_payloads_and_empty_tables(spark, tmp_path, rows):
    warc.write_warc(
        table(spark, rows, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    assert [
        row.record_type for row in warc.read_warc(spark, str(tmp_path)).collect()
    ] == ["response"] * len(rows)


def test_corpus_report_matches_source_pages(spark, data_root):
    pages = read_parquet_rows(data_root, "pages")
    report = queries.round_trip_warc(spark, f"{data_root}/sf0.001").collect()
    expected = [
        (page["page_id"], len(page["html"].encode()), digest(page["html"]))
        for page in pages
    ]
    assert sorted(row[:3] for row in report) == sorted(expected)
