"""Naive reference implementations for logic with no SQL equivalent.

These are independent of the library's readers.
"""

import gzip
import io
import json
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from xml.dom import minidom

from ringledger.sources.schemas import CARRIER_CELLS

_CSV_FIELD = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\r\n]*))(,|\r?\n|\Z)')
_TIME_PATTERN = re.compile(
    r" *(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})([ T]\d\d?(:\d\d){1,2}( [AP]M)?)? *",
    re.ASCII,
)
_TIME_FORMATS = [
    date_format + time_format
    for date_format in ("%Y-%m-%d", "%m/%d/%Y")
    for time_format in ("", " %H:%M", " %H:%M:%S", " %I:%M %p", " %I:%M:%S %p")
]


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_ch in enumerate(left, 1):
        row = [i]
        for j, right_ch in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_ch != right_ch),
                )
            )
        prev_row = row
    return prev_row[-1]


def number(value) -> int | None:
    """Parse an integer from a number or string, returning None if invalid."""
    if isinstance(value, str):
        match = re.fullmatch(r" *([0-9]{1,18})(\.0)? *", value)
        return match and int(match[1])
    return int(value) if type(value) in (int, float) and value == int(value) else None


def moment(value) -> datetime | None:
    """Parse a timestamp from a date cell or a string in a supported format."""
    if isinstance(value, str) and _TIME_PATTERN.fullmatch(value):
        for fmt in _TIME_FORMATS:
            with suppress(ValueError):
                return datetime.strptime(value.strip(" ").replace("T", " "), fmt)
    return value if isinstance(value, datetime) else None


def duration(value: str) -> int | None:
    match = re.fullmatch(r" *(\d\d?):([0-5]\d)(?::([0-5]\d))? *", value, re.ASCII)
    return match and int(match[1]) * 3600 + int(match[2]) * 60 + int(match[3] or 0)


def filter_files_by_name(
    files: list[dict], prefix: str, suffix: str
) -> dict[str, bytes]:
    """Return contents by path for inbox files whose name matches the prefix and suffix."""
    pattern = re.compile(f"(.*/)?{re.escape(prefix)}[^/]*{re.escape(suffix)}")
    return {
        f["file_path"]: f["file_bytes"]
        for f in files
        if pattern.fullmatch(f["file_path"])
    }


def report_rows(files: list[dict]) -> Iterator[dict]:
    for path, content in filter_files_by_name(files, "", ".tab.gz").items():
        try:
            lines = re.findall(
                r"([^\n]*?)\r?\n|([^\n]+)", gzip.decompress(content).decode()
            )
        except (OSError, EOFError, zlib.error, UnicodeDecodeError):
            continue
        for line_no, line in enumerate(lines, 1):
            cells = [cell or None for cell in "".join(line).split("\t")]
            yield {
                "file_path": path,
                "line_no": line_no,
                **dict(zip(CARRIER_CELLS, cells)),
            }


def csv_rows(files: list[dict]) -> Iterator[dict]:
    for path, content in filter_files_by_name(files, "", ".csv").items():
        try:
            text = content.decode().removeprefix("﻿")
        except UnicodeDecodeError:
            continue
        lines = [[]]
        for quoted, unquoted, delimiter in _CSV_FIELD.findall(text):
            lines[-1].append(quoted.replace('""', '"') or unquoted)
            lines += [] if delimiter == "," else [[]]
        non_empty_lines = [fields for fields in lines if fields not in ([], [""])]
        for fields in non_empty_lines[1:]:
            yield {"file_path": path, **dict(zip(non_empty_lines[0], fields))}


def json_documents(files: list[dict], prefix: str) -> Iterator[tuple[str, dict]]:
    for path, content in filter_files_by_name(files, prefix, ".json").items():
        try:
            yield path, json.loads(content)
        except ValueError:
            continue


def _sheets(content: bytes) -> Iterator[tuple[str, dict]]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        children = element.getElementsByTagName(tag)
        return "".join(node.data for child in children for node in child.childNodes)

    strings = [get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")]
    styles = find_elements("styles.xml", "cellXfs")[0].getElementsByTagName("xf")
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }

    def parse_cell(cell):
        kind = cell.getAttribute("t")
        raw = get_text(cell, "v")
        if kind:
            return (
                strings[int(raw)]
                if kind == "s"
                else raw == "1" if raw else get_text(cell, "t")
            )
        if styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId") == "22":
            return datetime(1899, 12, 30) + timedelta(
                seconds=int(float(raw) * 86400 + 0.5)
            )
        return float(raw)

    for sheet in find_elements("workbook.xml", "sheet"):
        rows = {}
        for cell in find_elements(parts[sheet.getAttribute("r:id")], "c"):
            letters, row_no = re.fullmatch(
                "([A-Z]+)([0-9]+)", cell.getAttribute("r")
            ).groups()
            column = sum(
                (ord(c) - 64) * 26**power for power, c in enumerate(reversed(letters))
            )
            if parse_cell(cell) != "":
                rows.setdefault(int(row_no), {})[column] = parse_cell(cell)
        yield sheet.getAttribute("name"), rows


def workbook_sheets(
    files: list[dict], prefix: str
) -> Iterator[tuple[str, int, str, dict]]:
    """Yield each sheet's file path, number, name and values keyed by row then column number."""
    for path, content in filter_files_by_name(files, prefix, ".xlsx").items():
        if zipfile.is_zipfile(io.BytesIO(content)):
            for sheet_no, (name, rows) in enumerate(_sheets(content), 1):
                yield path, sheet_no, name, rows


def rows_by_header(rows: dict, header_row: int) -> Iterator[tuple[int, dict]]:
    """Yield rows below the header, keyed by header. Duplicate headers use the leftmost column."""
    columns = {
        header: i
        for i, header in sorted(rows.get(header_row, {}).items(), reverse=True)
    }
    for row_no, cells in rows.items():
        if row_no > header_row:
            yield row_no, {header: cells.get(i) for header, i in columns.items()}
