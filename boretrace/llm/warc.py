"""Write web pages as WARC archives, and read archives back as one nested row per capture.

A *capture* is one fetch: a response or revisit record, plus the request and metadata records linked
to it by ``WARC-Concurrent-To``. These can appear in any order and in any file, so they are joined
on record id. Files follow WARC 1.1, with each record compressed as a separate gzip member.
"""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boretrace.llm.bounds import split_batches_by_bytes, skew_safe_lookup
from boretrace.sources.storage import (
    ensure_checkpoint_dir,
    new_shared_dir,
    qualify_path,
    resolve_filesystem,
)

CAPTURE_TYPES = ("response", "revisit")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
BYTES_PER_BATCH = 4 << 20

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages and read back each page's payload size, digest and record type."""
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    output_dir = output_dir or new_shared_dir(spark, "warc")
    write_archives(pages_df, output_dir, min_revisit_bytes=0)

    manifest_df = spark.read.parquet(f"{output_dir}/files")
    records_df = read_records(manifest_df, with_payloads=False)
    page_id = F.regexp_extract(F.get("metadata", 0)["fields"], r"page-id: (-?\d+)", 1)
    captures_df = (
        assemble_captures(records_df)
        .select("capture_id", page_id.cast("long").alias("page_id"), "response.*")
        .drop("status", "head", "payload")
        .checkpoint()
    )
    # Revisit records have no payload, so look up the size on the response they refer to.
    original_ids_df = (
        captures_df.select(F.col("refers_to").alias("capture_id")).dropna().distinct()
    )
    originals_df = (
        captures_df.join(original_ids_df, "capture_id")
        .select(
            F.col("capture_id").alias("refers_to"),
            F.struct("page_id", "payload_bytes").alias("original"),
        )
        .checkpoint()
    )
    return skew_safe_lookup(
        captures_df, originals_df, "refers_to", spread_by="capture_id"
    ).select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    file_bytes: int = 128 << 20,
) -> None:
    """Write each ``page_id``, ``url`` and ``html`` as a request, a response and a metadata record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    the response record and its duplicates get revisit records. Files of about ``file_bytes`` are
    written to ``archives`` and listed in the Parquet manifest ``files``. Readers follow the
    manifest, so orphan files from failed tasks are ignored. The write fails if ``output_dir``
    already contains a manifest.

    Null HTML is treated as empty, a null URL becomes ``about:blank``, and characters not allowed in
    a header are percent-encoded. Exact duplicate rows produce identical records, which readers
    deduplicate. A page is never split across records. Rows with a null id are dropped, other
    columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages_df.sparkSession
    ensure_checkpoint_dir(spark)
    output_dir = qualify_path(spark, output_dir)
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    fetch_key = F.concat_ws(" ", F.lit(date), "page_id", F.hex("digest"), "url")
    fetches_df = (
        pages_df.where(F.col("page_id").isNotNull())
        .select(
            F.col("page_id").cast("long"),
            F.coalesce("url", F.lit("about:blank")).alias("url"),
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        )
        .withColumn("digest", F.unhex(F.sha1("payload")))
        .withColumn("fetch", F.md5(fetch_key))
    )
    originals_df = (
        fetches_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "fetch")).alias("first"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .select("digest", F.col("first.fetch").alias("original"))
        .checkpoint()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(output_dir)
        transactions = (
            _serialize_transaction(date, **row)
            for chunk in split_batches_by_bytes(batches, "payload", BYTES_PER_BATCH)
            for row in chunk.to_pylist()
        )
        transaction = next(transactions, None)
        while transaction:
            name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz"
            fs.create_dir(f"{base_path}/archives")
            with fs.open_output_stream(
                f"{base_path}/archives/{name}", None, 1 << 20
            ) as stream:
                headers = f"WARC-Filename: {name}\r\nContent-Type: application/warc-fields\r\n"
                fields = b"software: boretrace\r\nformat: WARC File Format 1.1\r\n"
                size = stream.write(
                    _serialize_record(
                        "warcinfo", uuid.uuid4().hex, date, headers, fields
                    )
                )
                while transaction:
                    size += stream.write(transaction)
                    transaction = next(transactions, None)
                    if size >= file_bytes:
                        break
            yield pa.record_batch(
                {"path": [f"{output_dir}/archives/{name}"], "size": [size]}
            )

    (
        skew_safe_lookup(fetches_df, originals_df, "digest", spread_by="page_id")
        .mapInArrow(write_partition, "path string, size long")
        .write.parquet(f"{output_dir}/files")
    )


def _record_id(fetch: str, record_type: str) -> str:
    """Build a name-based UUID from the fetch hash. The variant digit distinguishes its records."""
    variant = {"request": "9", "metadata": "a"}.get(record_type, "8")
    groups = [
        fetch[:8],
        fetch[8:12],
        "3" + fetch[13:16],
        variant + fetch[17:20],
        fetch[20:],
    ]
    return f"<urn:uuid:{'-'.join(groups)}>"


def _serialize_record(
    record_type: str, fetch: str, date: str, headers: str, block: bytes
) -> bytes:
    """Serialize one WARC record as a gzip member."""
    warc_header = (
        f"WARC/1.1\r\nWARC-Type: {record_type}\r\n"
        f"WARC-Record-ID: {_record_id(fetch, record_type)}\r\nWARC-Date: {date}\r\n"
        f"{headers}Content-Length: {len(block)}\r\n\r\n"
    )
    content = b"".join([warc_header.encode(), block, b"\r\n\r\n"])
    # Initializing the default 32 kB window takes longer than compressing a short record.
    window_bits = min(max(len(content).bit_length(), 10), zlib.MAX_WBITS)
    compressor = zlib.compressobj(
        level=1, wbits=16 + window_bits, memLevel=window_bits - 7
    )
    return compressor.compress(content) + compressor.flush()


def _serialize_transaction(
    date: str,
    page_id: int,
    url: str,
    payload: bytes,
    digest: bytes,
    fetch: str,
    original: str | None,
) -> bytes:
    """Serialize the request, response (or revisit) and metadata records for one page."""
    url = quote(url, URL_SAFE_CHARACTERS)
    target_header = f"WARC-Target-URI: {url}\r\n"
    common_headers = (
        f"{target_header}WARC-Concurrent-To: {_record_id(fetch, 'response')}\r\n"
    )
    request_headers = (
        f"{common_headers}Content-Type: application/http; msgtype=request\r\n"
    )
    metadata_headers = f"{common_headers}Content-Type: application/warc-fields\r\n"
    response_headers = (
        f"{target_header}WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}\r\n"
        "Content-Type: application/http; msgtype=response\r\n"
    )
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original in (None, fetch):
        capture = _serialize_record(
            "response", fetch, date, response_headers, http_head + payload
        )
    else:
        response_headers += (
            f"WARC-Profile: {REVISIT_PROFILE}\r\n"
            f"WARC-Refers-To: {_record_id(original, 'response')}\r\nWARC-Refers-To-Date: {date}\r\n"
        )
        capture = _serialize_record("revisit", fetch, date, response_headers, http_head)
    http_request = f"GET {url.partition('#')[0]} HTTP/1.0\r\n\r\n".encode()
    request = _serialize_record("request", fetch, date, request_headers, http_request)
    fields = f"page-id: {page_id}\r\n".encode()
    metadata = _serialize_record("metadata", fetch, date, metadata_headers, fields)
    return b"".join([request, capture, metadata])


def read_records(manifest_df: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read all records from the plain or gzipped archive at each fully qualified ``path``.

    ``head`` is the HTTP header of a request, response or revisit, or the whole block of a metadata
    or warcinfo record. The rest of the block is the payload. Its size and SHA-1 are computed on
    read, except for revisits, which declare the digest of their original. Files are streamed. A
    truncated or malformed record fails the read.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = resolve_filesystem(path)
            with io.BufferedReader(fs.open_input_stream(fs_path), 1 << 18) as stream:
                records, batch_bytes = [], 0
                for headers, block in _split_records(stream, path):
                    records.append(_parse_record(headers, block, with_payloads))
                    batch_bytes += len(block) + 512
                    if batch_bytes >= BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                        records, batch_bytes = [], 0
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    num_partitions = int(
        manifest_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    paths_df = manifest_df.select("path").repartitionByRange(num_partitions, "path")
    return paths_df.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def _split_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and block, lowercasing header names and joining repeated ones."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{path} is malformed: a record starts with {line[:20]!r}")
        headers, name = {}, ""
        while (line := stream.readline()).strip():
            value = line.decode(errors="replace")
            if value[0] not in " \t":
                name, _, value = value.partition(":")
                name = name.lower()
            headers[name] = (
                f"{headers[name]} {value.strip()}" if name in headers else value.strip()
            )
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"{path} is malformed: a record is cut off or lacks its length"
            )
        yield headers, block


def _parse_record(headers: dict[str, str], block: bytes, with_payload: bool) -> dict:
    """Parse a WARC record into a row matching ``RECORD_SCHEMA``."""
    record_type = headers.get("warc-type")
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
    elif record_type in ("metadata", "warcinfo"):
        head, payload = block, b""
    else:
        head, payload = b"", block
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": record_type,
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": headers.get("warc-concurrent-to", "").split(),
        "refers_to": headers.get("warc-refers-to"),
        "head": head.decode(errors="replace"),
    }
    if record_type == "revisit":
        record["payload_digest"] = (
            headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        )
    elif payload or record_type == "response":
        record["payload_bytes"] = len(payload)
        record["payload_digest"] = base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode()
        record["payload"] = payload if with_payload else None
    return record


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with a nested ``request`` and ``metadata`` array.

    The direction of references varies by crawler. A request or metadata record belongs to a capture
    if either references the other, or if both are linked that way to a third record. A capture with
    no related records has a null request and an empty array. If several requests match, the one
    with the smallest id is used. Orphan records and records with a null id are dropped, and
    repeated ids are deduplicated. The records are first materialized to Parquet so that the
    archives are parsed only once.
    """
    spark = records_df.sparkSession
    staging_dir = new_shared_dir(spark, "warc-records")
    record_id = F.col("record_id")
    record_type = F.col("record_type")
    writer = records_df.where(record_id.isNotNull()).write
    writer.option("parquet.enable.dictionary", "false").parquet(staging_dir)
    records_df = spark.read.schema(records_df.schema).parquet(staging_dir)

    # Map record ids to captures: a capture's id and the ids it references map to that capture, and
    # a request's id maps to the captures it references. Request and metadata records then join to
    # this mapping on their own id or any id they reference.
    is_capture = record_type.isin(*CAPTURE_TYPES)
    is_request = record_type == "request"
    linked_ids = F.array_append("concurrent_to", record_id)
    id_to_capture_df = (
        records_df.where(is_capture | is_request)
        .withColumn(
            "tie", F.when(is_capture, linked_ids).otherwise(F.col("concurrent_to"))
        )
        .withColumn("tie", F.explode("tie"))
        .select(
            F.when(is_capture, F.col("tie")).otherwise(record_id).alias("claimed"),
            # Ids share a common prefix, so they sort much faster when reversed.
            F.reverse(F.when(is_capture, record_id).otherwise(F.col("tie"))).alias(
                "capture"
            ),
        )
    )
    request = F.when(is_request, F.struct(record_id, "head", "payload"))
    metadata = F.when(~is_request, F.struct(record_id, F.col("head").alias("fields")))
    related_records_df = (
        records_df.where(record_type.isin("request", "metadata"))
        .withColumn("claimed", F.explode(linked_ids))
        .join(id_to_capture_df.hint("shuffle_hash"), "claimed")
        .repartition("capture")
        .groupBy("capture")
        .agg(
            F.min(request).alias("request"), F.collect_list(metadata).alias("metadata")
        )
    )
    status = F.regexp_extract("head", r"^HTTP/\S+ (\d{3})", 1).try_cast("int")
    response = F.struct(
        "record_type",
        status.alias("status"),
        "head",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    return (
        records_df.where(is_capture)
        .withColumn("capture", F.reverse(record_id))
        .repartition("capture")
        .dropDuplicates(["capture"])
        .join(related_records_df, "capture", "left")
        .select(
            record_id.alias("capture_id"),
            "target_uri",
            F.col("date").try_cast("timestamp").alias("fetched_at"),
            "request",
            response.alias("response"),
            F.sort_array(F.array_distinct(F.coalesce("metadata", F.array()))).alias(
                "metadata"
            ),
        )
    )
