"""Read and write WARC files as DataFrames of chunked records.

Each record is represented as a sequence of rows keyed by ``record_id`` and ``chunk_no``, each holding a bounded chunk
of the payload. Shuffles and Python workers therefore never need to hold an entire record, regardless of its size.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote
from uuid import UUID

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    sha1,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.copies import split_heavy_duplicates
from footfall.llm.lookups import lookup_join
from footfall.llm.shared_files import BUFFER_BYTES, atomic_output, require_empty_folder
from footfall.llm.text import row_bytes, text_or_empty
from footfall.llm.warc_format import (
    Chunk,
    base32,
    format_header,
    read_chunks,
    write_record,
)
from footfall.sources.arrow_files import open_input
from footfall.sources.files import Store, escape_glob
from footfall.tasks import register_pickle_by_value
from footfall.workspace import materialize

CHUNK_BYTES = 64 << 10
FILE_BYTES = 1 << 30
BATCH_BYTES, BATCH_ROWS = 4 << 20, 4096

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
DEFAULT_URL = "about:blank"

CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "declared_bytes": pa.int64(),
        "declared_digest": pa.string(),
        "chunk_no": pa.int64(),
        "last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = FILE_BYTES,
) -> int:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to an empty folder as gzipped WARC and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest ID (nulls last) becomes a response record and the rest become revisit records
    that refer to it. Rows identical in all three columns produce a single record. URLs are percent-encoded, and missing
    URLs default to ``about:blank``.
    """
    spark = pages.sparkSession
    folder = require_empty_folder(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        records = groupby(
            chain.from_iterable(rows.to_pylist() for rows in slices),
            itemgetter("record_id"),
        )
        for file_index, first_record in enumerate(records):
            with atomic_output(
                f"{folder}/pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            ) as file:
                for records_written, (_, chunks) in enumerate(
                    chain([first_record], records), 1
                ):
                    _write_page(file, chunks, warc_date)
                    if file.tell() >= file_bytes:
                        break
            yield pa.record_batch({"records": [records_written]})

    chunks = _build_page_chunks(
        pages, min_revisit_bytes, chunk_bytes
    ).sortWithinPartitions("record_id", "chunk_no")
    record_count = (
        chunks.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
    )
    Store(spark, folder).mark_complete(folder)
    return record_count or 0


def read_warc(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` files under ``folder`` into one row per record chunk.

    Each row has the record's headers, ``chunk_no``, ``data``, a ``last`` flag, and the cumulative size and base32 SHA-1
    of the payload through that chunk. A record with no payload yields one empty chunk. A corrupt file fails the job
    with its path in the error instead of silently dropping records.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            try:
                yield from _read_file(unquote(path), chunk_bytes)
            except (ValueError, EOFError, OSError) as error:
                raise ValueError(f"Can't read {path}: {error}") from error

    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.load(escape_glob(folder)).select(
        col("_metadata.file_path").alias("path")
    )
    return files.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Summarize ``read_warc`` output as one row per record, with its full ``payload_bytes`` and ``payload_digest``.

    Both are computed from the stored bytes. ``intact`` indicates whether the digest matches the header, and is null if
    the header has no SHA-1. Revisit records store no payload, so their declared size and digest are used.
    """
    is_revisit = col("record_type") == "revisit"
    return chunks.where("last").select(
        "file",
        "record_id",
        "record_type",
        "url",
        "page_id",
        "refers_to",
        when(is_revisit, col("declared_bytes"))
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        when(is_revisit, col("declared_digest"))
        .otherwise(col("digest_so_far"))
        .alias("payload_digest"),
        (is_revisit | (col("declared_digest") == col("digest_so_far"))).alias("intact"),
    )


def _build_page_chunks(
    pages: DataFrame, min_revisit_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Split pages into chunk rows, partitioned by record. A revisit gets one empty chunk with ``original`` set."""
    page_id = col("page_id").cast("bigint")
    pages = split_heavy_duplicates(
        pages.select(page_id.alias("page_id"), "url", "html"), row_bytes("html")
    ).collapsed()
    records = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    records = records.withColumns(
        {"sha1": unhex(sha1("payload")), "size": length("payload").cast("bigint")}
    )
    records = records.withColumn(
        "record_id", F.md5(to_json(struct("page_id", "url", "sha1")))
    )

    original = F.min(
        struct(page_id.isNull().alias("unnamed"), "page_id", "record_id")
    ).alias("original")
    payloads = (
        records.where(col("size") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(original, count("*").alias("pages"))
    )
    duplicates = materialize(payloads.where("pages > 1").drop("pages"))

    # Chunk the payloads before joining to the original records, since the join may shuffle them.
    offsets = sequence(
        lit(0), greatest(length("payload") - 1, lit(0)), lit(chunk_bytes)
    )
    payload_chunks = transform(
        offsets, lambda offset: substring("payload", offset + 1, lit(chunk_bytes))
    )
    chunks = records.select(
        "*", posexplode(payload_chunks).alias("chunk_no", "data")
    ).drop("payload")

    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    chunks = lookup_join(chunks, col("sha1"), duplicates, "left").where(
        ~is_revisit | (col("chunk_no") == 0)
    )
    updates = {
        "original": when(is_revisit, col("original")),
        "data": when(is_revisit, b"").otherwise(col("data")),
    }
    return chunks.withColumns(updates).repartition("record_id")


def _write_page(file: pa.NativeFile, chunks: Iterator[dict], warc_date: str) -> None:
    unique_chunks = (
        next(duplicates) for _, duplicates in groupby(chunks, itemgetter("chunk_no"))
    )
    page = next(unique_chunks)
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_urn(page["record_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or DEFAULT_URL, safe=URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base32(page['sha1'])}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _format_urn(original["record_id"])
        fields["Refers-To-Page-ID"] = original["page_id"]
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["size"]},
    )
    block = chain([http_header, page["data"]], map(itemgetter("data"), unique_chunks))
    write_record(
        file, fields, len(http_header) + (0 if original else page["size"]), block
    )


def _format_urn(md5: str) -> str:
    return f"<{UUID(md5, version=3).urn}>"


def _read_file(path: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    with io.BufferedReader(open_input(path), BUFFER_BYTES) as file:
        stream = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file
        rows, buffered_bytes = [], 0
        for chunk in read_chunks(stream, chunk_bytes):
            rows.append(_build_chunk_row(path, chunk))
            buffered_bytes += len(chunk.data)
            if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _build_chunk_row(path: str, chunk: Chunk) -> dict:
    headers = chunk.warc_headers
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    return {
        "file": path,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int(headers.get("page-id")),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "declared_bytes": _parse_int(chunk.http_headers.get("content-length")),
        "declared_digest": (
            declared_digest.upper() if algorithm.lower() == "sha1" else None
        ),
        "chunk_no": chunk.number,
        "last": chunk.last,
        "data": chunk.data,
        "bytes_so_far": chunk.size,
        "digest_so_far": chunk.digest,
    }


def _parse_int(text: str | None) -> int | None:
    if (
        text
        and len(text) <= 20
        and text.removeprefix("-").isdecimal()
        and -(1 << 63) <= int(text) < 1 << 63
    ):
        return int(text)
    return None


register_pickle_by_value(__name__)
