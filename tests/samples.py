"""Builders for small test inputs. All names, numbers and notes in the tests are synthetic."""

import gzip
import io
import zipfile
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringledger.sources.schemas import CARRIER_CELLS, RAW_SCHEMAS

ANN, BO, CY, DI, ED = range(3125550101, 3125550106)
TOLL, OTHER_TOLL, UNMAPPED_TOLL = range(8005550100, 8005550103)
TOLL_SHEET = [
    {"row_no": 0, "toll": str(TOLL), "af_acct": "1000"},
    {"row_no": 1, "toll": str(OTHER_TOLL), "af_acct": "2000"},
]
PRACTICE_SHEET = [
    {"row_no": 0, "af_prac_id": 10, "af_practice": "North", "lead_email_form": "north"},
    {"row_no": 1, "af_prac_id": 20, "af_practice": "South", "lead_email_form": "south"},
]


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_raw_input(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows of one raw input as a Parquet file; columns that a row omits are null."""
    ddl = RAW_SCHEMAS[name] + (", unnamed string" if name == "message_rows" else "")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl))), path
    )


def write_feeds(folder: Path, **tables: list[dict]) -> str:
    for name in RAW_SCHEMAS:
        write_raw_input(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def call(timestamp: str, caller: int = ANN, toll: int = TOLL, **cells) -> dict:
    """The cells of a valid carrier line, for a time such as ``2022-11-05 10:00:00``."""
    day, time = timestamp.split()
    numbers = {
        "number_orig": str(caller),
        "number_dial": str(toll),
        "number_term": "3125550199",
    }
    return (
        {"connected_date": day, "connected_time": time, "duration": "0:01:00"}
        | numbers
        | cells
    )


def make_carrier_rows(path: str, *calls: dict, title: str = "Calls") -> list[dict]:
    """Build the rows of a carrier report: three header lines followed by the calls."""
    lines = [{"first_cell": title}, {}, {"connected_date": "DATE"}, *calls]
    return [
        {"file_path": path, "line_no": line_no, **line}
        for line_no, line in enumerate(lines, 1)
    ]


def message(
    timestamp: str, caller: int | None = ANN, practice: int | None = 10, **cells
) -> dict:
    lead = {"callerid": caller and str(caller), "practice_id": practice}
    return {"connected": datetime.fromisoformat(timestamp)} | lead | cells


def make_message_rows(path: str, *messages: dict) -> list[dict]:
    """Build the rows of a single-sheet message workbook."""
    source_fields = {"file_path": path, "sheet_name": "Messages"}
    return [
        {**source_fields, "row_no": row_no, **row}
        for row_no, row in enumerate(messages, 3)
    ]


def make_form_lead(
    timestamp: str, caller: int = ANN, label: str = "north", **cells
) -> dict:
    lead = {"af_msg_id": str(caller), "lead_name": "Ann B", "af_acct": "1000"}
    return {"date_submitted": timestamp, "practice": label} | lead | cells


def make_legacy_lead(day: str, caller: int = ANN, practice: int = 10, **cells) -> dict:
    lead = {"callerid": str(caller), "af_prac_id": practice, "af_acct": "1000"}
    return {"lead_delivery_date": day, "delivery_code": "BB"} | lead | cells


def make_file_metadata(path: str, modified: str) -> dict:
    return {"file_path": path, "modified": utc(modified), "size_bytes": 1}


def make_inbox_rows(files: dict[str, bytes]) -> list[dict]:
    """Build inbox rows whose modification times increase by one minute per file."""
    return [
        {
            "file_path": path,
            "modified": utc(f"2023-01-01 12:{minute:02d}"),
            "file_bytes": content,
        }
        for minute, (path, content) in enumerate(files.items())
    ]


def make_gzip_report(*calls: dict, title: str = "Calls", ending: str = "\n") -> bytes:
    rows = make_carrier_rows("", *calls, title=title)
    lines = (
        "\t".join(row.get(column) or "" for column in CARRIER_CELLS).rstrip("\t")
        for row in rows
    )
    return gzip.compress(ending.join(lines).encode())


_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'


def make_workbook_from_xml(
    sheets: dict[str, str],
    strings: str = "",
    styles: str = _STYLES_XML,
    properties: str = "",
) -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Parts are numbered in reverse sheet order."""
    parts = {
        "styles.xml": (
            "styles",
            f"<styleSheet {_SPREADSHEET_XMLNS}>{styles}</styleSheet>",
        ),
        "sharedStrings.xml": (
            "sharedStrings",
            f"<sst {_SPREADSHEET_XMLNS}>{strings}</sst>",
        ),
    }
    sheet_entries = ""
    for index, (name, rows_xml) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        parts[part] = (
            "worksheet",
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        )
        sheet_entries += f'<sheet name={quoteattr(name)} r:id="{part}"/>'
    relationships = "".join(
        f'<Relationship Id="{part}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{part}"/>'
        for part, (part_type, _) in parts.items()
    )
    workbook_xml = f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>{sheet_entries}</sheets></workbook>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        for part, (_, xml) in parts.items():
            archive.writestr(f"xl/{part}", xml)
    return buffer.getvalue()


def make_workbook(sheets: dict[str, list[list]], shared: bool = False) -> bytes:
    """Build an XLSX workbook from rows of Python values, using inline or ``shared`` strings."""
    strings = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, datetime):
            serial_date = (value - datetime(1899, 12, 30)).total_seconds() / 86400
            return f'<c r="{address}" s="1"><v>{serial_date}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        strings.append(f'<t xml:space="preserve">{escape(value)}</t>')
        if shared:
            return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is>{strings[-1]}</is></c>'

    def render_row(row_no: int, values: list) -> str:
        non_null_cells = (
            (chr(code), v) for code, v in enumerate(values, ord("A")) if v is not None
        )
        return f'<row r="{row_no}">{"".join(render_cell(f"{column}{row_no}", v) for column, v in non_null_cells)}</row>'

    xml_by_sheet = {
        name: "".join(
            render_row(row_no, values) for row_no, values in enumerate(rows, 1)
        )
        for name, rows in sheets.items()
    }
    return make_workbook_from_xml(
        xml_by_sheet, "".join(f"<si>{text}</si>" for text in strings)
    )
