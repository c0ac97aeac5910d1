"""Extract the cells of selected columns from an XLSX file. Type conversion is left to Spark."""

import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from functools import reduce
from xml.etree.ElementTree import Element, fromstring, iterparse

# XLSX escape sequences for characters that XML can't hold, such as _x000D_ for a carriage return.
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

MAX_ROW_NUMBER = 2**31 - 1

Cell = str | float | None


class FirstSheet:
    """Reader for the first sheet, in tab order, of an open XLSX package."""

    def __init__(self, package: zipfile.ZipFile):
        self._package = package
        workbook_part = (
            _find_part_by_type(self._links(""), "officeDocument") or "xl/workbook.xml"
        )
        workbook = fromstring(package.read(workbook_part))
        relationships = self._links(workbook_part)
        self._namespace = workbook.tag.removesuffix("workbook")

        settings = workbook.find("{*}workbookPr")
        self.counts_from_1904 = settings is not None and settings.get("date1904") in (
            "1",
            "true",
        )

        sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        self._part = relationships[rel_id][1]

        strings_part = _find_part_by_type(relationships, "sharedStrings")
        items = self._stream(strings_part, "si") if strings_part else ()
        self._strings = [self._text(item) for item in items]

    def rows(self, headers: Sequence[str]) -> Iterator[tuple[int, list[Cell]]]:
        """Yield the row number and the cells under ``headers`` for each row after the header."""
        positions, row_number = None, 0
        for row in self._stream(self._part, "row"):
            row_number = int(row.get("r", row_number + 1))
            if not 0 < row_number <= MAX_ROW_NUMBER:
                raise ValueError(f"A sheet has no row {row_number}")
            cells = self._cells(row)
            if positions is not None:
                yield row_number, [cells.get(position) for position in positions]
                continue
            position_by_header = {
                name: position for position, name in reversed(cells.items())
            }
            if missing := [
                header for header in headers if header not in position_by_header
            ]:
                raise ValueError(f"The first sheet has no column {', '.join(missing)}")
            positions = [position_by_header[header] for header in headers]
        if positions is None:
            raise ValueError("The first sheet has no header")

    def _cells(self, row: Element) -> dict[int, Cell]:
        cells, position = {}, 0
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            position = _column_number(letters) if letters else position + 1
            cells[position] = self._value(cell)
        return cells

    def _value(self, cell: Element) -> Cell:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline = cell.find(f"{self._namespace}is")
            return None if inline is None else self._text(inline)
        raw_value = cell.findtext(f"{self._namespace}v")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "n":
            return float(raw_value)
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        if cell_type == "d":
            return f"{raw_value[:10]} {raw_value[11:19] or '00:00:00'}"
        return raw_value

    def _text(self, item: Element) -> str | None:
        """Concatenate a string item's plain text and rich text runs, ignoring phonetic hints."""
        text_tag = f"{self._namespace}t"
        elements = (item, *item.findall(f"{self._namespace}r"))
        text = "".join(element.findtext(text_tag, "") for element in elements)
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text) or None
        )

    def _stream(self, part: str, tag_name: str) -> Iterator[Element]:
        """Yield each ``tag_name`` element, clearing it after use to limit memory usage."""
        tag = self._namespace + tag_name
        with self._package.open(part) as stream:
            for _, element in iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target of each relationship of ``part``, keyed by relationship id."""
        part_dir, name = posixpath.split(part)
        rels_path = posixpath.join(part_dir, "_rels", f"{name}.rels")
        if rels_path not in self._package.namelist():
            return {}
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(part_dir, rel.attrib["Target"])
                ).lstrip("/"),
            )
            for rel in fromstring(self._package.read(rels_path))
        }


def _find_part_by_type(
    relationships: dict[str, tuple[str, str]], part_type: str
) -> str | None:
    return next(
        (
            target
            for rel_type, target in relationships.values()
            if rel_type == part_type
        ),
        None,
    )


def _column_number(letters: str) -> int:
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)
