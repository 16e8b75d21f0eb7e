"""Tests for WARC archiving. All pages and records are synthetic."""

import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from sensorloom.llm import warc
from tests.llm.corpus import to_sorted_tuples

PAGES = "page_id bigint, url string, html string, payload string, size int"
LARGE, SMALL = "é" * 500, "e" * 999
EMBEDDED_WARC_HEADERS = "WARC/1.1\r\nWARC-Type: revisit\r\n\r\n\x00" * 40_000
ROWS = [
    (1, "http://a.invalid/", LARGE),
    (7, "http://b.invalid/ x\r\nWARC-Refers-To: <urn:page:9:x>", LARGE),
    (None, None, LARGE),
    (1, "http://a.invalid/", LARGE),
    (2, "http://c.invalid/", SMALL),
    (-3, "http://c.invalid/", SMALL),
    (4, "", None),
    (5, "http://d.invalid/", ""),
    (6, "http://e.invalid/", EMBEDDED_WARC_HEADERS),
    (6, "http://f.invalid/", EMBEDDED_WARC_HEADERS),
]


def make_pages_df(spark, rows):
    return spark.createDataFrame([(*row, "clash", 0) for row in rows], PAGES)


def make_warc_record(record_type: str, content_type: str, block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type:\t{record_type}\r\nContent-Type: {content_type}\r\n"
    )
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_records_round_trip_through_files_and_archive_byte_for_byte(spark, tmp_path):
    warc.archive_pages(make_pages_df(spark, ROWS), f"{tmp_path}/first")
    assert spark.read.parquet(f"{tmp_path}/first/payloads").count() == 4
    binary_payload = bytes(range(256))
    external_records = [
        make_warc_record("resource", "image/png", binary_payload),
        make_warc_record(
            "response",
            "application/http",
            b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n" + binary_payload,
        ),
        make_warc_record("request", "application/http", b"GET / HTTP/1.0\r\n"),
    ]
    records = warc.restore_records(spark, f"{tmp_path}/first").select("record")
    records = records.union(
        spark.createDataFrame(
            [(record,) for record in external_records], "record binary"
        )
    )

    warc.write_warc_files(records, f"{tmp_path}/files")
    written_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("files/*.gz")
    )
    assert len(written_bytes) == sum(
        len(record) for (record,) in to_sorted_tuples(records)
    )
    assert (
        b"WARC-Target-URI: http://b.invalid/%20x%0D%0AWARC-Refers-To:%20"
        in written_bytes
    )

    warc.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/files"), f"{tmp_path}/second"
    )
    assert spark.read.parquet(f"{tmp_path}/second/payloads").count() == 5
    assert to_sorted_tuples(
        warc.restore_records(spark, f"{tmp_path}/second").select("record")
    ) == to_sorted_tuples(records)


def test_restore_fails_on_corrupt_payload(spark, tmp_path):
    warc.archive_pages(make_pages_df(spark, ROWS[:1]), f"{tmp_path}/good")
    payloads = pq.read_table(tmp_path / "good/payloads")
    spark.read.parquet(f"{tmp_path}/good/heads").write.parquet(f"{tmp_path}/bad/heads")
    corrupted = payloads.set_column(1, "payload", pa.array([b"?"]))
    pq.write_to_dataset(corrupted, tmp_path / "bad/payloads")
    with pytest.raises(PySparkException, match="missing or corrupt payload"):
        warc.restore_records(spark, f"{tmp_path}/bad").collect()


def test_read_fails_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("resource", "text/plain", b"some text")[:-6]
    )
    with pytest.raises(PySparkException, match="does not end where"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.archive_pages(make_pages_df(spark, []), str(tmp_path))
    assert warc.restore_records(spark, str(tmp_path)).isEmpty()
