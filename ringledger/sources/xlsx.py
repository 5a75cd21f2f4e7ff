"""Parse cell values from an ``.xlsx`` file. Spark has no built-in spreadsheet data source."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised for a corrupt archive, a missing part or malformed XML.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Ids of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Serial dates (days since 1899-12-30) for the bounds of years 1-9999 and for the 1904 epoch.
_FIRST_DAY = -693_593
_LAST_DAY = 2_958_466
_EPOCH_1904 = 1_462


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[tuple[Element, str]]:
    """Stream a part's ``tag`` elements with their namespace, clearing each after use."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag) and element.tag.rpartition("}")[2] == tag:
                yield element, element.tag.removesuffix(tag)
                element.clear()


def _string_item_text(item: Element, ns: str) -> str:
    """Return a string item's text, concatenating rich-text runs and skipping phonetic hints."""
    return "".join(
        node.findtext(f"{ns}t", "") for node in (item, *item.findall(f"{ns}r"))
    )


def _date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that format a number as a date."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", num_fmt.get("formatCode", "")
        )
        is_date[int(num_fmt.attrib["numFmtId"])] = bool(
            re.search("(?i)[dhmsy]", placeholders)
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _parse_index(text: str) -> int:
    if not (text.isdecimal() and len(text) <= 9):
        raise ValueError(f"bad row or string number {text!r}")
    return int(text)


def _column_no(address: str) -> int:
    letters = address.rstrip("0123456789")
    if not (letters.isascii() and letters.isupper() and len(letters) <= 3):
        raise ValueError(f"bad cell address {address!r}")
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


class _Workbook:
    """Workbook-level metadata: the sheet list, date epoch, shared strings and date styles."""

    def __init__(self, archive: zipfile.ZipFile):
        parts_by_id, parts_by_type = {}, {}
        for rel, _ in _iter_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts_by_id[rel.attrib["Id"]] = parts_by_type[
                rel.attrib["Type"].rpartition("/")[2]
            ] = part

        root = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        self.sheets = []
        for sheet in root.iterfind("{*}sheets/{*}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            self.sheets.append((attributes["name"], parts_by_id[attributes["id"]]))
        date1904_flags = [
            props.get("date1904") for props in root.iterfind("{*}workbookPr")
        ]
        self.epoch = _EPOCH_1904 if {"1", "true"} & set(date1904_flags) else 0

        self.strings, self.date_styles = [], set()
        if part := parts_by_type.get("sharedStrings"):
            self.strings = [
                _string_item_text(item, ns)
                for item, ns in _iter_elements(archive, part, "si")
            ]
        if part := parts_by_type.get("styles"):
            self.date_styles = _date_styles(ElementTree.fromstring(archive.read(part)))

    def value(
        self, cell: Element, ns: str
    ) -> tuple[str, str | None, float | None] | None:
        """Return a cell's kind, text and number, or None for an empty or error cell."""
        cell_type = cell.get("t", "n")
        raw = cell.findtext(f"{ns}v")
        if cell_type == "inlineStr":
            raw = "".join(
                _string_item_text(item, ns) for item in cell.findall(f"{ns}is")
            )
        elif cell_type == "s" and raw:
            raw = self.strings[_parse_index(raw.strip())]
        if not raw or cell_type == "e":
            return None
        if cell_type == "b":
            return "boolean", None, float(raw in ("1", "true"))
        if cell_type != "n":
            return "text", raw, None
        number = float(raw)
        if (
            cell.get("s", "0") in self.date_styles
            and _FIRST_DAY <= number + self.epoch < _LAST_DAY
        ):
            return "date", None, number + self.epoch
        return "number", None, number


def sheet_rows(content: bytes) -> Iterator[tuple[int, str, int, dict]]:
    """Yield each non-empty row as (sheet number, sheet name, row number, cells by column index)."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = _Workbook(archive)
        for sheet_no, (sheet_name, part) in enumerate(workbook.sheets, 1):
            row_no = 0
            for row, ns in _iter_elements(archive, part, "row"):
                row_no = _parse_index(row.get("r")) if row.get("r") else row_no + 1
                column_no, cells = 0, {}
                for cell in row.findall(f"{ns}c"):
                    address = cell.get("r")
                    column_no = _column_no(address) if address else column_no + 1
                    if value := workbook.value(cell, ns):
                        cells[column_no] = value
                if cells:
                    yield sheet_no, sheet_name, row_no, cells
