"""A content-addressed web archive that can reconstruct every WARC record byte for byte.

An archive is a directory containing two Parquet tables:

- ``payloads``: deduplicated payloads, keyed by ``address``, the SHA-256 of their bytes.
- ``heads``: one row per record with its raw WARC and HTTP headers, its payload address, and a
  flag for whether the record includes the payload or only references it.

Header queries therefore never scan payloads. Records follow WARC 1.1 (ISO 28500:2017).
"""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    sha1,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
)

from sensorloom.llm.frames import (
    materialize_for_join,
    map_batches,
    materialize,
    with_struct_fields,
    write_table,
)
from sensorloom.llm.sieve import BloomFilter
from sensorloom.llm.texts import CHUNK_BYTES
from sensorloom.scratch import passing_scratch

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAYLOAD_SCHEMA = "address binary, payload binary"
_HEADER_SCHEMA = "head binary, address binary, carries_payload boolean"


@passing_scratch()
def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
) -> None:
    """Archive one record per row of ``pages`` (``page_id``, ``url``, ``html``) in a new directory.

    The payload is the UTF-8 encoded HTML, of any length; null is treated as empty. Among identical
    payloads of at least ``min_revisit_bytes``, rows with the highest page ID become ``response``
    records and the rest become ``revisit`` records that reference them. Null IDs sort lowest, and
    duplicate rows produce identical records. A null URL is treated as empty, and control characters
    and spaces in URLs are percent-encoded. Other columns are ignored. Empty input produces an
    empty archive.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    page_metadata = pages.select(
        "page_id",
        _sanitize_uri(col("url").cast("string")).alias("uri"),
        _content_address("payload").alias("address"),
        sha1("payload").alias("sha1"),
        octet_length("payload").alias("size"),
    )
    page_metadata = materialize(page_metadata, "pages")
    _write_payloads(pages, page_metadata, folder)

    originals = (
        page_metadata.filter(col("size") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined = page_metadata.join(
        materialize_for_join(originals, "originals"), "address", "left"
    )
    original_id = col("original_id")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    headers = joined.select(
        _build_page_headers(is_revisit, captured_at).cast("binary").alias("head"),
        "address",
        (~is_revisit).alias("carries_payload"),
    )
    write_table(headers, f"{folder}/heads")


@passing_scratch()
def archive_records(records: DataFrame, folder: str) -> None:
    """Archive existing WARC records from the binary ``record`` column in a new directory.

    A record's payload is its content block, excluding any HTTP header. Null or malformed records
    fail the job because they cannot be reconstructed.
    """
    parsed = map_batches(
        records.select("record"), _split_records, "head binary, payload binary"
    )
    address = _content_address("payload").alias("address")
    headers = parsed.select("head", address, lit(True).alias("carries_payload"))
    headers = materialize(headers, "heads")
    _write_payloads(parsed, headers, folder)
    write_table(headers, f"{folder}/heads")


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the original bytes of each archived ``record``, with its ``head`` and full ``payload``.

    The job fails if a payload is missing or its hash no longer matches its address.
    """
    headers = spark.read.schema(_HEADER_SCHEMA).parquet(f"{folder}/heads")
    payloads = spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{folder}/payloads")
    valid_payloads = payloads.filter(_content_address("payload") == col("address"))
    error_message = concat(lit("missing or corrupt payload "), lower(F.hex("address")))
    verified_payload = coalesce("payload", raise_error(error_message).cast("binary"))
    # Both sides are plain scans, so Spark can split a skewed payload address across tasks.
    joined = headers.join(valid_payloads, "address", "left").withColumn(
        "payload", verified_payload
    )
    body = when(col("carries_payload"), col("payload")).otherwise(lit(b""))
    record = concat("head", body, lit(_BLANK_LINE))
    return joined.select(record.alias("record"), "head", "payload")


def with_header_fields(records: DataFrame, **field_names: str) -> DataFrame:
    """Extract WARC header fields from ``head`` into string columns. Missing fields are null."""
    header = substring_index(col("head").cast("string"), _BLANK_LINE.decode(), 1)
    fields = (
        get(regexp_extract_all(header, lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)")), 0)
        for name in field_names.values()
    )
    return with_struct_fields(
        records,
        struct(*(field.alias(alias) for field, alias in zip(fields, field_names))),
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page ID from a record ID generated by ``archive_pages``."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write complete records to a new directory as gzipped WARC files, one per task."""
    # The text writer passes bytes through unchanged, and lineSep restores each record's terminator.
    record = col("record")
    unterminated = record.substr(lit(1), octet_length(record) - len(_BLANK_LINE)).cast(
        "string"
    )
    records.select(unterminated).write.text(
        folder, compression="gzip", lineSep=_BLANK_LINE.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files, one ``record`` per row. Tasks load one file at a time."""
    files = spark.read.format("binaryFile").load(path)
    return map_batches(files.select("content"), _parse_warc_files, "record binary")


def _content_address(payload_col: str) -> Column:
    return unhex(sha2(payload_col, 256))


def _write_payloads(df: DataFrame, addresses: DataFrame, folder: str) -> None:
    """Write deduplicated payloads, given a materialized table with the ``address`` of every row.

    Unique payloads are written without a shuffle. The rest are deduplicated within each task
    first, so a hot payload is shuffled only once per task.
    """
    duplicate_addresses = materialize(
        addresses.groupBy("address").count().filter(col("count") > 1), "repeated"
    )
    payloads = df.select(_content_address("payload").alias("address"), "payload")
    possible_duplicates, unique = BloomFilter(duplicate_addresses, "address").split(
        payloads, "address"
    )
    write_table(
        unique.union(possible_duplicates.dropDuplicates(["address"])),
        f"{folder}/payloads",
    )


def _sanitize_uri(url: Column) -> Column:
    def percent_encode(part: Column) -> Column:
        escape = concat(lit("%"), lpad(F.hex(F.ascii(part)), 2, "0"))
        return when(part.rlike(r"^[\x00-\x20]"), escape).otherwise(part)

    parts = split(url, r"(?=[\x00-\x20])|(?<=[\x00-\x20])")
    cleaned = when(
        url.rlike(r"[\x00-\x20]"), array_join(transform(parts, percent_encode), "")
    )
    return coalesce(cleaned, url, lit(""))


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END))


def _build_page_headers(is_revisit: Column, captured_at: str) -> Column:
    def build_record_id(page_id_col: str) -> Column:
        page_id = coalesce(col(page_id_col).cast("string"), lit("unknown"))
        return concat(lit("<urn:page:"), page_id, lit(":"), "sha1", lit(">"))

    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    body_length = when(is_revisit, 0).otherwise(col("size"))
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": build_record_id("page_id"),
            "WARC-Date": lit(captured_at),
            "WARC-Target-URI": col("uri"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, build_record_id("original_id")),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header) + body_length,
        },
    )
    return concat(warc_header, http_header)


def _parse_content_length(header: bytes) -> int:
    length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)[ \t]*\r\n", header)
    if not (
        header.startswith(b"WARC/") and header.endswith(_BLANK_LINE) and length_match
    ):
        raise ValueError(f"not a WARC header: {header[:60]!r}")
    return int(length_match[1])


def _split_record(record: bytes) -> tuple[bytes, bytes]:
    header = record[: record.find(_BLANK_LINE) + len(_BLANK_LINE)]
    start = len(header)
    end = len(header) + _parse_content_length(header)
    if record[end:] != _BLANK_LINE:
        raise ValueError(
            f"the record does not end where its header says: {header[:200]!r}"
        )
    if re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header):
        http_end = record.find(_BLANK_LINE, start, end)
        start = end if http_end < 0 else http_end + len(_BLANK_LINE)
    return record[:start], record[start:end]


def _split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        columns = zip(
            *(_split_record(record or b"") for record in batch["record"].to_pylist())
        )
        yield pa.record_batch(
            [pa.array(column, pa.binary()) for column in columns], ["head", "payload"]
        )


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for content in (value.as_py() for batch in batches for value in batch["content"]):
        for record in _iter_warc_records(content):
            buffer.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.record_batch([pa.array(buffer, pa.binary())], ["record"])
                buffer, buffered_bytes = [], 0
    yield pa.record_batch([pa.array(buffer, pa.binary())], ["record"])


def _iter_warc_records(content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while header := stream.readline():
        while not header.endswith(_BLANK_LINE) and (line := stream.readline()):
            header += line
        content_length = _parse_content_length(header)
        body = stream.read(content_length + len(_BLANK_LINE))
        if body[content_length:] != _BLANK_LINE:
            raise ValueError(
                f"the record does not end where its header says: {header[:200]!r}"
            )
        yield header + body
