"""Read a byte range of a CSV file inside a Spark task, using Arrow's CSV parser.

Spark's built-in reader can't split files with multiline fields, and skips file names that start with an underscore or
a dot. This module reads every file in place, in blocks. The only state a block needs from the preceding text is whether
its first line starts inside a quoted field, which is derived by chaining the quote state transitions of earlier blocks.
"""

from __future__ import annotations

import codecs
import csv
import gzip
import io
import re
from collections import defaultdict
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv

from footfall.tasks import register_pickle_by_value

# An opening quote is only recognized at the start of a field. Embedded quotes are escaped by doubling.
QUOTED_FIELD_TAIL_PATTERN = r'(?:[^"]++|"")*+"'
BALANCED_QUOTES_PATTERN = rf'(?:[^"]++|(?<=[^,\r\n])"|"{QUOTED_FIELD_TAIL_PATTERN})*+'

PROBE_BYTES = 1 << 12
TAIL_BYTES = 1 << 18


class CsvBlockReader:
    """Random-access block reader for an open CSV file. Offsets are in bytes, and malformed bytes decode to U+FFFD."""

    def __init__(self, file: pa.NativeFile, encoding: str):
        self._file, self._size = file, file.size()
        self._codec = _resolve_codec(encoding, leading_bytes := file.read_at(4, 0))
        self._unit = np.dtype(f"u{len('\n'.encode(self._codec))}")
        self._line_ends = np.frombuffer("\r\n".encode(self._codec), self._unit)
        bom = "\ufeff".encode(self._codec, "ignore")
        self._text_start = len(bom) * leading_bytes.startswith(bom)

    def header(self) -> tuple[list[str], int]:
        """Return the fields and end offset of the first non-blank record."""
        start = self._text_start
        while start < self._size:
            line = self._text(start, stop := self._next_line(start))
            if line.strip():
                stop = self._record_start(stop, ends_inside_quotes(line, False))
                return (
                    next(csv.reader(io.StringIO(self._text(start, stop), newline=""))),
                    stop,
                )
            start = stop
        return [], start

    def quoting_after(self, start: int, stop: int) -> list[bool]:
        """Return whether a block ends inside quotes for each initial state: unquoted, then quoted.

        Most quoted fields make the two states converge, so scanning the block's tail is usually enough.
        """
        for scan_start in (max(start, stop - TAIL_BYTES), start):
            text = self._text(self._block_start(scan_start), self._block_start(stop))
            end_states = [
                ends_inside_quotes(text, False),
                ends_inside_quotes(text, True),
            ]
            if end_states[0] == end_states[1] or scan_start == start:
                return end_states

    def block(
        self, start: int, stop: int, quoted: tuple[bool, bool], data_start: int
    ) -> tuple[int, bytes]:
        """Return the offset and UTF-8 text of the data records starting in a block, given its boundary quote states."""
        boundaries = zip((start, stop), quoted)
        read_start, read_stop = (
            max(self._record_start(self._block_start(offset), in_quotes), data_start)
            for offset, in_quotes in boundaries
        )
        return read_start, self._text(read_start, read_stop).encode()

    def _block_start(self, offset: int) -> int:
        return (
            self._next_line(offset - offset % self._unit.itemsize)
            if offset
            else self._text_start
        )

    def _record_start(self, line_start: int, quoted: bool) -> int:
        while quoted and line_start < self._size:
            quoted = ends_inside_quotes(
                self._text(line_start, line_start := self._next_line(line_start)), True
            )
        return line_start

    def _next_line(self, offset: int) -> int:
        for start in range(offset, self._size, PROBE_BYTES):
            data = self._file.read_at(PROBE_BYTES, start)
            code_units = np.frombuffer(
                data, self._unit, len(data) // self._unit.itemsize
            )
            if len(
                newline_indices := np.flatnonzero(
                    (code_units == self._line_ends[0])
                    | (code_units == self._line_ends[1])
                )
            ):
                return start + (int(newline_indices[0]) + 1) * self._unit.itemsize
        return self._size

    def _text(self, start: int, stop: int) -> str:
        return self._file.read_at(stop - start, start).decode(self._codec, "replace")


class GzipCsvBlockReader:
    """Sequential, single-pass reader that decompresses an open gzip CSV file one block at a time."""

    def __init__(self, file: pa.NativeFile, encoding: str):
        decompressed = gzip.GzipFile(fileobj=file, mode="rb")
        self._text = io.TextIOWrapper(
            decompressed,
            _resolve_codec(encoding, decompressed.peek(4)),
            "replace",
            newline="",
        )

    def header(self) -> list[str]:
        """Read the first non-blank record and return its fields."""
        line = self._text.readline().removeprefix("\ufeff")
        while line.isspace():
            line = self._text.readline()
        return next(csv.reader(io.StringIO(self._whole_records(line), newline="")), [])

    def blocks(self, size: int) -> Iterator[tuple[int, bytes]]:
        """Yield the offset and UTF-8 text of the data records in blocks of about ``size`` characters."""
        self.header()
        offset = 0
        while lines := self._text.read(size) + self._text.readline():
            yield offset, (records := self._whole_records(lines).encode())
            offset += len(records)

    def _whole_records(self, lines: str) -> str:
        parts = [lines]
        quoted = ends_inside_quotes(lines, False)
        while quoted and (line := self._text.readline()):
            parts.append(line)
            quoted = ends_inside_quotes(line, True)
        return "".join(parts)


def ends_inside_quotes(lines: str, starts_quoted: bool) -> bool:
    """Return whether the given complete lines end inside a quoted field."""
    return not re.fullmatch(
        QUOTED_FIELD_TAIL_PATTERN * starts_quoted + BALANCED_QUOTES_PATTERN, lines
    )


def parse_records(text: bytes, num_columns: int) -> list[pa.ChunkedArray]:
    """Parse complete records into ``num_columns`` string columns. Missing fields are empty; extra ones are dropped."""
    if b"\0" in text:
        # Arrow's fast path can miss a comma that follows a NUL byte.
        placeholder = f"<{uuid4().hex}>"
        columns = parse_records(text.replace(b"\0", placeholder.encode()), num_columns)
        return [pc.replace_substring(column, placeholder, "\0") for column in columns]
    ragged_rows = defaultdict(dict)

    def collect_ragged_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows[row.actual_columns][row.number - 1] = row.text
        return "skip"

    table = _parse_csv_bytes(text, num_columns, collect_ragged_row)
    if ragged_rows:
        num_rows = len(table) + sum(map(len, ragged_rows.values()))
        tables = [table]
        row_indices = [
            np.delete(
                np.arange(num_rows),
                [index for rows in ragged_rows.values() for index in rows],
            )
        ]
        for num_fields, rows in ragged_rows.items():
            if rows := {index: row for index, row in rows.items() if row.strip()}:
                columns = _parse_csv_bytes(
                    "\n".join(rows.values()).encode(), num_fields
                ).columns
                tables.append(
                    pa.table(
                        [*columns, *[pa.repeat("", len(rows))] * num_columns][
                            :num_columns
                        ],
                        table.column_names,
                    )
                )
                row_indices.append(list(rows))
        table = pa.concat_tables(tables).take(np.argsort(np.concatenate(row_indices)))
    return table.columns


def _resolve_codec(encoding: str, leading_bytes: bytes) -> str:
    codec = codecs.lookup(encoding).name.removesuffix("-sig")
    if codec in ("utf-16", "utf-32"):
        codec += "-le" if leading_bytes.startswith(codecs.BOM_LE) else "-be"
    return codec


def _parse_csv_bytes(text: bytes, num_columns: int, on_invalid_row=None) -> pa.Table:
    names = list(map(str, range(num_columns)))
    # Prepend an empty line so that Arrow doesn't special-case empty input or a leading U+FEFF.
    return arrow_csv.read_csv(
        pa.py_buffer(b"\n" + text.rstrip(b"\r\n")),
        arrow_csv.ReadOptions(
            column_names=names, use_threads=False, block_size=len(text) + 2
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=on_invalid_row
        ),
        arrow_csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string())),
    )


register_pickle_by_value(__name__)
