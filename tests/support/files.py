"""Builders for test workbooks, archives and CSV files, plus reference readers."""

import csv
import io
import re
import warnings
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from html import escape, unescape
from pathlib import Path

from tillroll.schema import FILE_HEADERS, RAW_COLUMNS

HEADER = [FILE_HEADERS[name] for name in RAW_COLUMNS]
CSV_HEADER = ",".join(FILE_HEADERS.values())

# The XML namespaces of the XLSX format.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class CellXml(str):
    """Raw XML for a cell: its attributes, ``>`` and its content."""


def write_files(directory: Path, files: dict[str, bytes | str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def make_zip(
    members: Iterable[tuple[str, bytes | str]], compression: int = zipfile.ZIP_STORED
) -> bytes:
    """Build a ZIP archive, uncompressed by default. Duplicate member names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def _links(*relationships: tuple[str, str]) -> str:
    elements = "".join(
        f'<Relationship Id="r{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{elements}</Relationships>'


def workbook(
    sheet_rows: Sequence[Sequence],
    *,
    shared: bool = True,
    from_1904: bool = False,
    ending: str = "</sheetData></worksheet>",
) -> bytes:
    """Build an XLSX file with ``sheet_rows`` on its first sheet, stored after the second sheet."""
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, CellXml):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value!r}</v></c>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = ""
    for row_number, values in enumerate(sheet_rows, start=1):
        cells = (
            render_cell(f"{letter}{row_number}", value)
            for letter, value in zip("ABCDEFGHIJ", values)
        )
        rows_xml += f'<row r="{row_number}">{"".join(cells)}</row>'
    workbook_xml = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
        '<sheets><sheet name="Lines" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets></workbook>'
    )
    parts = (
        ("worksheet", "one.xml"),
        ("worksheet", "/xl/two.xml"),
        ("sharedStrings", "text.xml"),
    )
    return make_zip(
        [
            ("_rels/.rels", _links(("officeDocument", "xl/workbook.xml"))),
            ("xl/workbook.xml", workbook_xml),
            ("xl/_rels/workbook.xml.rels", _links(*parts)),
            (
                "xl/one.xml",
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
            ),
            (
                "xl/two.xml",
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}{ending}',
            ),
            (
                "xl/text.xml",
                f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
            ),
        ]
    )


def make_workbook_from_lines(raw_lines: Iterable[dict]) -> bytes:
    """Build a workbook with the standard header followed by ``raw_lines``."""
    return workbook(
        [HEADER, *([row[name] for name in RAW_COLUMNS] for row in raw_lines)]
    )


def reference_workbook_rows(content: bytes) -> Iterator[tuple]:
    """Yield each row's number and raw columns. Uses regexes, so it assumes a simple XML layout."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: package.read(name).decode() for name in package.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    target = re.search(
        rf'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    from_1904 = 'date1904="1"' in parts["xl/workbook.xml"]
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def parse_cell(xml: str) -> str | float | None:
        value_match = re.search(r"<v>(.*?)</v>", xml)
        if value_match and not xml.startswith(' t="s"'):
            return float(value_match[1])
        string_xml = shared_strings[int(value_match[1])] if value_match else xml
        text_runs = re.findall(r"(?s)<t(?: [^>]*)?>(.*?)</t>", string_xml)
        return unescape("".join(text_runs)) or None

    def cast_cell(header: str, cell: str | float | None) -> str | float | None:
        if header in ("Quantity", "UnitPrice") and isinstance(cell, str):
            return (
                float(cell) if re.fullmatch(r"\s*[+-]?\d+(\.\d+)?\s*", cell) else None
            )
        if header in ("Quantity", "UnitPrice") or not isinstance(cell, float):
            return cell
        if header == "InvoiceDate":
            return str(epoch + timedelta(seconds=round(cell * 86_400)))
        return repr(cell).removesuffix(".0")

    column_letters = None
    for row_number, xml in re.findall(
        r'(?s)<row r="(\d+)">(.*?)</row>', parts[f"xl/{target}"]
    ):
        cell_matches = re.findall(r'(?s)<c r="([A-Z]+)\d+"(.*?)</c>', xml)
        cells = {letter: parse_cell(cell) for letter, cell in cell_matches}
        if column_letters is None:
            column_letters = {name: letter for letter, name in cells.items()}
        elif any(cells.get(column_letters[name]) is not None for name in HEADER):
            yield int(row_number), *(
                cast_cell(name, cells.get(column_letters[name])) for name in HEADER
            )


def make_csv_record(**overrides: str) -> str:
    """Build a CSV record from valid defaults, applying ``overrides`` as raw field text."""
    defaults = (
        "100,10A,Mug,2,2011-01-03 10:00:00,2.5,00123,France,5.0,2011,1,Jan,Monday,10,1"
    )
    return ",".join((dict(zip(FILE_HEADERS, defaults.split(","))) | overrides).values())


def reference_csv_rows(content: str) -> list[tuple | None]:
    """Parse CSV into typed records with the standard library. Malformed records become None."""

    def make_int_parser(bits: int):
        return lambda text: int.from_bytes(
            int(text).to_bytes(bits // 8, signed=True), signed=True
        )

    def parse_optional(text: str) -> str | None:
        return text or None

    def parse_required(text: str) -> str:
        if not text:
            raise ValueError("empty")
        return text

    def parse_timestamp(text: str) -> datetime:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")

    def parse_amount(text: str) -> Decimal:
        return Decimal(text).quantize(Decimal("0.01"))

    raw_parsers = [
        parse_optional,
        parse_optional,
        parse_optional,
        make_int_parser(32),
        parse_timestamp,
        float,
        parse_required,
        parse_optional,
    ]
    parsers = [
        *raw_parsers,
        parse_amount,
        make_int_parser(16),
        make_int_parser(8),
        parse_required,
        parse_required,
        make_int_parser(8),
        make_int_parser(8),
    ]

    def parse_record(fields: list[str]) -> tuple | None:
        try:
            return tuple(
                parser(text) for parser, text in zip(parsers, fields, strict=True)
            )
        except (ValueError, ArithmeticError):
            return None

    records = [
        fields for fields in csv.reader(io.StringIO(content, newline="")) if fields
    ]
    return [parse_record(fields) for fields in records[1:]]
