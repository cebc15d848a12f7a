"""Tests for CSV reading and writing. All inputs are synthetic, and several are intentionally malformed."""

import csv
import gzip
import io
import random
from datetime import datetime
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.sources import csv_blocks
from footfall.sources.csv_blocks import CsvBlockReader, parse_records
from footfall.sources.csv_fields import CsvOptions
from footfall.sources.csv_files import find_csv_files, load_csv, write_csv
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    write_files,
)

HEADER = "user_id,event_type,timestamp\n"


def test_single_file_loads_with_typed_columns(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "log.txt": "user_id,event_type,event_time,price\n1,перегляд,2024-01-01 10:00:00 UTC,9.5\n"
        },
    )
    write_files(tmp_path, {"other.csv": HEADER + "2,view,\n"})
    events = load_csv(spark, str(tmp_path / "log.txt"))
    assert dict(events.dtypes) == {
        "user_id": "bigint",
        "event_type": "string",
        "timestamp": "timestamp_ntz",
        "price": "double",
    }
    assert collect_sorted_rows(events) == [(1, "перегляд", timestamp_at(hours=10), 9.5)]


def test_files_are_unioned_by_column_name(spark, tmp_path):
    files = {
        "a.csv": "user_id,event_type,Event_Time\n1,view,2024-01-01T03:00:00+03:00\n1,view,2024-01-01T03:00:00+03:00\n",
        "b.csv": "USER_SESSION,timestamp,user_id,event_type\ns,junk,2,cart\nt,2024-01-01 01:00:00,3\n",
    }
    events = load_csv(spark, write_files(tmp_path, files))
    assert events.columns == ["user_id", "event_type", "timestamp", "session_id"]
    assert collect_sorted_rows(events) == [
        *[(1, "view", timestamp_at(), None)] * 2,
        (2, "cart", None, "s"),
        (3, None, timestamp_at(hours=1), "t"),
    ]


def test_null_markers_and_unparseable_numbers_load_as_null(spark, tmp_path):
    lines = [
        "NA,N/A,NaN",
        'null,"",',
        "guest,5f,null",
        "1.5,on request,NA",
        "99999999999999999999,0x1p3,",
        "-7,1e2, NA",
    ]
    events = load_csv(
        spark,
        write_files(tmp_path, {"a.csv": "\n".join(["user_id,price,brand", *lines])}),
    )
    assert collect_sorted_rows(events) == [
        (-7, 100.0, " NA"),
        *[(None, None, None)] * 5,
    ]


def test_subdirectories_are_used_only_without_top_level_csv_files(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "old/deep/a.csv": HEADER,
            "b.CSV": HEADER,
            "c.csv.tmp": HEADER,
            "d.csv/e.txt": "",
        },
    )
    nested = find_csv_files(spark, str(tmp_path))
    assert (
        [path[-5:] for path in nested.sizes],
        nested.from_subfolders,
        nested.files_found,
    ) == (["a.csv"], True, 4)
    top_level = find_csv_files(
        spark, write_files(tmp_path, {"f.csv": HEADER, ".f.csv.crc": ""})
    )
    assert (
        [path[-5:] for path in top_level.sizes],
        top_level.from_subfolders,
        top_level.files_found,
    ) == (["f.csv"], False, 5)


def test_missing_path_or_directory_without_csv_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No such file"):
        load_csv(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError, match="No CSV files"):
        load_csv(spark, str(tmp_path))


def test_files_with_special_characters_in_names_are_read_once(spark, tmp_path):
    names = [
        "a b.csv",
        "a+b.csv",
        "100%.csv",
        "a%20b.csv",
        "[x].csv",
        "{y}.csv",
        "*.csv",
        "звіт.csv",
        "_late.csv",
    ]
    files = {
        f"year=2024/{name}": f"{HEADER}{user},view,\n"
        for user, name in enumerate(names)
    }
    events = load_csv(spark, write_files(tmp_path, files))
    assert collect_sorted_rows(events) == [
        (user, "view", None) for user in range(len(names))
    ]


def test_header_edge_cases(spark, tmp_path):
    files = {
        "bom.csv": "\ufeffuser_id,unit.price\r\n1,x\r\n",
        "broken.csv": '"two\nlines",user_id\ny,2\n',
        "case.csv": "user_id,Price,price\n3,dear,4\n",
        "empty.csv": "",
        "header_only.csv": "user_id,spare\n",
    }
    events = load_csv(spark, write_files(tmp_path, files))
    assert events.columns == [
        "user_id",
        "unit.price",
        "two\nlines",
        "Price_",
        "price",
        "spare",
    ]
    assert collect_sorted_rows(events) == [
        (1, "x", *[None] * 4),
        (2, None, "y", *[None] * 3),
        (3, None, None, "dear", 4.0, None),
    ]


def test_duplicate_header_column_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="twice"):
        load_csv(spark, write_files(tmp_path, {"a.csv": "timestamp,event_time\n"}))


def test_options_add_aliases_types_and_timestamp_formats(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "epoch.csv": "UID,ts,stars\n1,1704067200,4\n",
            "dotted.csv": "timestamp\n10.03.2024 02:30\n",
        },
    )
    options = CsvOptions(
        aliases={"uid": "user_id", "ts": "timestamp"},
        column_types={"stars": "int"},
        epoch_unit="s",
    )
    assert collect_sorted_rows(
        load_csv(spark, str(tmp_path / "epoch.csv"), options)
    ) == [(1, timestamp_at(), 4)]
    custom_format_df = load_csv(
        spark,
        str(tmp_path / "dotted.csv"),
        CsvOptions(time_formats=["dd.MM.yyyy HH:mm"]),
    )
    assert collect_sorted_rows(custom_format_df) == [(datetime(2024, 3, 10, 2, 30),)]


def test_extra_column_types_are_inferred_across_all_files(spark, tmp_path):
    files = {
        "a.csv": "stars,weight,code,unused\n4,1,7,NA\n",
        "b.csv": "stars,weight,code\nNA,1.5,7f\n",
    }
    events = load_csv(spark, write_files(tmp_path, files), CsvOptions(infer_types=True))
    assert [dtype for _, dtype in events.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert collect_sorted_rows(events) == [(4, 1.0, "7", None), (None, 1.5, "7f", None)]


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    write_files(tmp_path, {"export.csv": HEADER})
    with pytest.raises(FileExistsError, match="export.csv"):
        write_csv(make_df(spark, []), str(tmp_path))
    assert (tmp_path / "export.csv").exists()


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16", "ISO-8859-1", "windows-1251"])
def test_values_round_trip_in_each_encoding(spark, tmp_path, encoding):
    candidates = [*EDGE_CASE_STRINGS, "кошик", "x" * 50_000]
    encodable_strings = [
        text
        for text in candidates
        if text.encode(encoding, "ignore").decode(encoding) == text
    ]
    rows = [
        (n, text, timestamp_at(microseconds=179_575), 0.1 + n * 1e-15)
        for n, text in enumerate(encodable_strings)
    ]
    events = make_df(
        spark,
        rows,
        "user_id bigint, brand string, timestamp timestamp_ntz, price double",
    )
    write_csv(events.limit(2), str(tmp_path / "new" / "out"), encoding)
    write_csv(events, str(tmp_path / "new" / "out"), encoding)
    expected = [
        (n, None if text in ("", "NA", "null") else text, timestamp, price)
        for n, text, timestamp, price in rows
    ]
    assert (
        collect_sorted_rows(
            load_csv(spark, str(tmp_path / "new" / "out"), CsvOptions(encoding))
        )
        == expected
    )


@pytest.mark.parametrize("block_bytes", [999, 2**30])
def test_special_character_combinations_round_trip(spark, tmp_path, block_bytes):
    strings = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('a ,"\\\r\n\t#\0', repeat=length)
    ]
    rows = list(zip(strings, reversed(strings)))
    write_csv(make_df(spark, rows, "x string, y string"), str(tmp_path))
    assert_same_rows(
        load_csv(spark, str(tmp_path), CsvOptions(block_bytes=block_bytes)), rows
    )


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from([*'a,,"""\n\n\r\0\ufeffĊ😀', "a long enough field"]),
        max_size=40,
    ).map("".join),
    st.sampled_from(["utf-8", "utf-8-sig", "utf-16", "utf-32-be"]),
    st.integers(1, 60),
)
def test_block_reader_matches_stdlib_csv_reader_for_any_block_size(
    body, encoding, block_bytes
):
    data = f"x,y,z\n{body}".encode(encoding)
    reader = CsvBlockReader(pa.BufferReader(data), encoding)
    actual = []
    in_quotes = False
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_blocks, "TAIL_BYTES", 20)
        for start in range(0, len(data), block_bytes):
            stop = min(start + block_bytes, len(data))
            quote_states = in_quotes, (
                in_quotes := reader.quoting_after(start, stop)[in_quotes]
            )
            _, records = reader.block(start, stop, quote_states, reader.header()[1])
            actual += zip(*[column.to_pylist() for column in parse_records(records, 3)])
    assert actual == [
        (*row, "", "")[:3]
        for row in csv.reader(io.StringIO(body.rstrip("\r\n"), newline=""))
        if row
    ]


def test_parses_nul_characters_and_ragged_records_in_large_input():
    rows = [
        [f"a long field\0{n}", "x" * (n % 30) + "\0", "y" * 20][: 2 + bool(n % 7)]
        for n in range(120_000)
    ]
    columns = parse_records("\n\n".join(map(",".join, rows)).encode(), 3)
    assert list(zip(*[column.to_pylist() for column in columns])) == [
        (*row, "")[:3] for row in rows
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_preserved_across_block_boundaries(
    spark, tmp_path, line_end
):
    rng = random.Random(5)
    rows = [
        (n, *("".join(rng.choices('ab ,"\n\n\\é', k=rng.randint(1, 40))) for _ in "xy"))
        for n in range(600)
    ]
    rows.append((600, "a field longer than a block\n" * 200, "end"))
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("user_id", "x", "y"), *rows]
    )
    write_files(tmp_path, {"a.csv": buffer.getvalue(), "b.csv": buffer.getvalue()})
    assert_same_rows(
        load_csv(spark, str(tmp_path), CsvOptions(block_bytes=2500)), rows * 2
    )


@pytest.mark.parametrize("block_bytes", [16, 2**30])
def test_malformed_files_load_identically_across_block_sizes(
    spark, tmp_path, block_bytes
):
    files = {
        "a.csv": 'user_id,item\n1,5" disk\n2,cable\n  \n3,8" disk,surplus\n',
        "b.csv": "\n \nuser_id,item\n4,non\uffffcharacter",
        ".c.csv": '"a name on\ntwo lines",user_id,item\r,5,"x\ry"\r',
    }
    events = load_csv(
        spark, write_files(tmp_path, files), CsvOptions(block_bytes=block_bytes)
    )
    expected_items = ['5" disk', "cable", '8" disk', "non\uffffcharacter", "x\ry"]
    assert collect_sorted_rows(events, "user_id", "item") == list(
        enumerate(expected_items, 1)
    )
    assert "Exchange" not in get_executed_plan(events).partition("MapInArrow")[0]


@pytest.mark.parametrize(
    ("encoding", "block_bytes"), [("utf-8-sig", 7), ("utf-16", 1000)]
)
def test_gzip_and_uncompressed_files_load_identically(
    spark, tmp_path, encoding, block_bytes
):
    text = f'\n{HEADER}1,"two\r\nlong ""quoted""\nlines",2024-01-01 10:00:00\r\n2,огляд\r\r3,5" nail,junk,extra'
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(text.encode(encoding)))
    uncompressed_df = load_csv(
        spark, write_files(tmp_path, {"a.csv": text}, encoding), CsvOptions(encoding)
    )
    gzip_df = load_csv(
        spark, str(tmp_path), CsvOptions(encoding, block_bytes=block_bytes, gzip=True)
    )
    assert (
        collect_sorted_rows(gzip_df) == collect_sorted_rows(uncompressed_df)
        and uncompressed_df.count() == 3
    )


def test_gzip_output_round_trips(spark, tmp_path):
    rows = [(user, 'a "b",\nc', timestamp_at(microseconds=user)) for user in range(3)]
    write_csv(make_df(spark, rows), str(tmp_path), gzip=True)
    assert (
        collect_sorted_rows(load_csv(spark, str(tmp_path), CsvOptions(gzip=True)))
        == rows
    )
