"""Test WARC round trips and capture assembly from hand-written records. All pages are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from boretrace.llm import warc
from tests.llm.corpus import EDGE_CASE_TEXTS, write_tables

BODIES = [
    *EDGE_CASE_TEXTS,
    "<p>same</p>",
    "x" * 5_000_000,
    "a\r\n\r\nWARC/1.1\r\n",
    *["<p>same</p>"] * 9,
]
URLS = [
    None,
    "",
    "http://example.com/é b\r\nWARC-Type: revisit",
    "http://example.com/#top",
]
PAGES = [(20 - i, URLS[i % 4], body) for i, body in enumerate(BODIES)]


def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, salted_joins
):
    data_dir = write_tables(
        tmp_path, pages=[*PAGES, PAGES[3], PAGES[-2], (None, None, "no id")]
    )
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = min(
            other_id for other_id, _, body in PAGES if (body or "") == (html or "")
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    assert sorted(warc.archived_pages(spark, data_dir).collect()) == sorted(expected)


def test_small_payloads_skip_deduplication_and_files_roll_over(spark, tmp_path):
    pages_df = spark.read.parquet(
        f"{write_tables(tmp_path, pages=PAGES)}/pages.parquet"
    )
    warc.write_archives(
        pages_df, f"{tmp_path}/out", min_revisit_bytes=12, file_bytes=3000
    )
    archives = list((tmp_path / "out" / "archives").iterdir())
    assert len(archives) > 3
    warcinfo_prefix = b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    assert all(
        gzip.decompress(file.read_bytes()).startswith(warcinfo_prefix)
        for file in archives
    )

    records_df = warc.read_records(spark.read.parquet(f"{tmp_path}/out/files"))
    captures = warc.assemble_captures(records_df).collect()
    assert {
        row.metadata[0].fields: bytes(row.response.payload) for row in captures
    } == {
        f"page-id: {page_id}\r\n": (html or "").encode() for page_id, _, html in PAGES
    }
    assert all(row.request.head.startswith("GET ") for row in captures)
    assert {row.response.status for row in captures} == {200}


def make_warc_record(record_type: str, record_id: str, *concurrent_to: str) -> bytes:
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <urn:{other_id}>\r\n" for other_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:{record_id}>\r\n{concurrent_headers}"
    return (
        f"{header}Content-Length: {len(record_id)}\r\n\r\n{record_id}\r\n\r\n".encode()
    )


def test_concurrent_records_are_linked_in_either_direction_and_across_files(
    spark, tmp_path
):
    records = [
        *(
            make_warc_record("response", "a"),
            make_warc_record("request", "qa", "a"),
            make_warc_record("metadata", "ma", "a"),
        ),
        *(
            make_warc_record("revisit", "b", "qb"),
            make_warc_record("request", "qb"),
            make_warc_record("metadata", "mb", "qb"),
        ),
        *(
            make_warc_record("response", "c"),
            make_warc_record("request", "qc", "c"),
            make_warc_record("metadata", "mc", "qc"),
        ),
        *(
            make_warc_record("metadata", "nc", "qc", "c"),
            make_warc_record("response", "d"),
            make_warc_record("response", "d"),
        ),
        make_warc_record("request", "lost", "nowhere"),
    ]
    (tmp_path / "even.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "odd.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    files_df = spark.createDataFrame(
        [(f"file:{file}",) for file in tmp_path.iterdir()], ["path"]
    )

    actual = [
        (
            row.capture_id,
            row.request and row.request.record_id,
            [m.fields for m in row.metadata],
        )
        for row in warc.assemble_captures(warc.read_records(files_df)).collect()
    ]
    assert sorted(actual) == [
        ("<urn:a>", "<urn:qa>", ["ma"]),
        ("<urn:b>", "<urn:qb>", ["mb"]),
        ("<urn:c>", "<urn:qc>", ["mc", "nc"]),
        ("<urn:d>", None, []),
    ]


def test_reading_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_warc_record("response", "abcdef")[:-7])
    files_df = spark.createDataFrame([(f"file:{tmp_path}/cut.warc",)], ["path"])
    with pytest.raises(PythonException, match="cut off"):
        warc.read_records(files_df).collect()


def test_empty_table_produces_no_captures(spark, no_corpus):
    assert warc.archived_pages(spark, no_corpus).collect() == []
