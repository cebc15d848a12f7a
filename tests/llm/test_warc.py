import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from itertools import groupby

import pytest
from pyspark.errors import PythonException

from footfall.llm import copies, warc, warc_format
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_colliding_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic inputs: a payload that mimics the start of another record, and a URL with an injected header.
RECORD_INJECTION_HTML = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
HEADER_INJECTION_URL = "http://example.org/a b\r\nWARC-Type: revisit"


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def written(spark, rows, output_dir, **options):
    warc.write_warc(
        add_colliding_columns(make_df(spark, rows, PAGES_SCHEMA)),
        str(output_dir),
        **options,
    )
    return str(output_dir)


def test_payloads_round_trip_in_chunks_with_running_digests(
    spark, as_if_large, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        RECORD_INJECTION_HTML,
        "é" * 1500,
        "x" * 1000,
        "y" * 700,
        generate_text(0, 100_000),
    ]
    rows = [(page_id, HEADER_INJECTION_URL, html) for page_id, html in enumerate(texts)]
    output_dir = written(
        spark,
        rows + rows[-2:],
        tmp_path / "100% [odd] name",
        chunk_bytes=1000,
        file_bytes=600,
    )
    columns = (
        "page_id",
        "chunk_no",
        "last",
        "data",
        "bytes_so_far",
        "digest_so_far",
        "declared_digest",
    )
    chunks = collect_sorted_rows(
        warc.read_warc(spark, output_dir, chunk_bytes=700), *columns
    )
    assert [page_id for page_id, _ in groupby(chunk[0] for chunk in chunks)] == list(
        range(len(texts))
    )
    assert len(chunks) == sum(max(-(-len(html.encode()) // 700), 1) for html in texts)
    for page_id, chunk_no, is_last, data, size, digest, declared_digest in chunks:
        payload = texts[page_id].encode()
        prefix = payload[: 700 * (chunk_no + 1)]
        assert (data, size, digest) == (
            prefix[700 * chunk_no :],
            len(prefix),
            sha1(prefix),
        )
        assert is_last == (prefix == payload) and declared_digest == sha1(payload)


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, min_revisit_bytes
):
    rows = [
        (7, "u", "same"),
        (-3, None, "same"),
        (None, "v", "same"),
        (7, "w", "other"),
        (8, "u", None),
        (9, "u", ""),
    ]
    output_dir = written(spark, rows, tmp_path, min_revisit_bytes=min_revisit_bytes)
    result = warc.summarize_records(warc.read_warc(spark, output_dir))
    payloads = [(html or "").encode() for *_, html in rows]
    expected = [
        (
            row[0],
            "response" if original_id is None else "revisit",
            original_id,
            len(payload),
            sha1(payload),
            True,
        )
        for row, payload, original_id in zip(
            rows, payloads, [-3, None, -3, None, None, None if min_revisit_bytes else 8]
        )
    ]
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "intact",
    )
    assert_same_rows(result.select(*columns), expected)
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"\r\nsame")
            for file in tmp_path.glob("*.warc.gz")
        )
        == 1
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    written(
        spark,
        [(1, HEADER_INJECTION_URL, "one"), (2, HEADER_INJECTION_URL, "two")],
        tmp_path,
    )
    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("*.warc.gz"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert sorted(member[-7:] for member in members) == [b"one\r\n\r\n", b"two\r\n\r\n"]
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.count(b"\nWARC-Type") == 1
        for member in members
    )


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    chunk_data, num_chunks = bytes(1 << 16), 1024
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as file:
        warc_format.write_record(
            file,
            {"WARC-Record-ID": "<urn:x>"},
            len(chunk_data) * num_chunks,
            [chunk_data] * num_chunks,
        )
    with gzip.open(tmp_path / "huge.warc.gz") as file:
        size = max(
            chunk.size for chunk in warc_format.read_chunks(file, len(chunk_data))
        )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size == len(chunk_data) * num_chunks and peak_memory < size / 16


def test_reads_records_from_other_writers():
    archive = b"WARC/1.0\nwarc-type: resource\nX-Note: folded\n\tline\ncontent-length: 2\n\nhi\n\n"
    (chunk,) = warc_format.read_chunks(io.BytesIO(archive), 10)
    assert chunk.data == b"hi" and chunk.warc_headers["x-note"] == "folded line"


def test_truncated_file_error_includes_filename(spark, tmp_path):
    # The payload is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nhalf")
    with pytest.raises(PythonException, match="cut.warc: The file ends inside"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.read_warc(spark, written(spark, [], tmp_path / "none")).collect() == []


def test_heavily_duplicated_pages_are_deduplicated_before_shuffle(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(copies, "CROWD_BYTES", 100)
    rows = [(1, None, "same")] * 300 + [(2, None, "same"), (3, None, "other")]
    assert (
        warc._build_page_chunks(
            make_df(spark, rows, PAGES_SCHEMA), 0, warc.CHUNK_BYTES
        ).count()
        == 3
    )
    records = warc.summarize_records(
        warc.read_warc(spark, written(spark, rows, tmp_path))
    )
    assert collect_sorted_rows(records, "page_id", "refers_to") == [
        (1, None),
        (2, 1),
        (3, None),
    ]
