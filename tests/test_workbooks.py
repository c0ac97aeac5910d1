"""Tests for reading Excel workbooks. The corrupt files are synthetic."""

import zipfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import rows
from tests.support.files import (
    HEADER,
    CellXml,
    make_zip,
    workbook,
    make_workbook_from_lines,
    write_files,
)
from tests.support.rows import DST_GAP_TIME, make_raw_line
from tillroll.errors import MissingInputError
from tillroll.sources.workbooks import read_workbooks


def read_column(spark, input_dir: Path, column: str, cells: list, **options) -> list:
    sheet = [
        HEADER,
        *(list(make_raw_line(**{column: cell}).values()) for cell in cells),
    ]
    result = read_workbooks(
        spark, write_files(input_dir, {"a.xlsx": workbook(sheet, **options)})
    )
    return [value for _, value in sorted(rows(result.lines, "sheet_row", column))]


@pytest.mark.parametrize("shared", [True, False])
def test_parses_text_cells(spark, tmp_path, shared):
    rich_text_runs = (
        "<r><t>RED </t></r><r><rPr><b/></rPr><t>MUG</t></r><rPh><t>hint</t></rPh>"
    )
    cases = [
        (" NA ", " NA "),
        ("A&B <C>", "A&B <C>"),
        ("A_x000D_B_x005F_x000D_", "A\rB_x000D_"),
        ("", None),
        (None, None),
        (12345.0, "12345"),
        (1e15, "1000000000000000"),
        (12.5, "12.5"),
        (0.0005, "0.0005"),
        (12345678.25, "12345678.25"),
        (CellXml(f't="inlineStr"><is>{rich_text_runs}</is>'), "RED MUG"),
        (CellXml('t="str"><f>A1</f><v>worked out</v>'), "worked out"),
        (CellXml('t="e"><v>#N/A</v>'), None),
    ]
    cells, expected = map(list, zip(*cases))
    assert read_column(spark, tmp_path, "description", cells, shared=shared) == expected


def test_parses_numeric_cells(spark, tmp_path):
    cells = [2.9, 3e12, " -4.5 ", "+7", "NaN", "1,200", "1e3", "two", None]
    expected = [2.9, 3e12, -4.5, 7.0, None, None, None, None, None]
    assert read_column(spark, tmp_path, "quantity", cells) == expected


def test_parses_timestamp_cells(spark, tmp_path):
    cases = [
        (40629.0625, DST_GAP_TIME),
        (40544.999999, "2011-01-02 00:00:00"),
        (40529.56597222222, "2010-12-17 13:35:00"),
        (59, "1900-02-28 00:00:00"),
        (61, "1900-03-01 00:00:00"),
        (1e300, None),
        ("soon", "soon"),
        (CellXml('t="d"><v>2011-01-02T03:04:05Z</v>'), "2011-01-02 03:04:05"),
    ]
    cells, expected = map(list, zip(*cases))
    assert read_column(spark, tmp_path / "1900", "invoice_date", cells) == expected
    from_1904 = read_column(
        spark, tmp_path / "1904", "invoice_date", [39167.0625], from_1904=True
    )
    assert from_1904 == [DST_GAP_TIME]


def test_resolves_columns_by_name_and_counts_blank_rows_in_row_numbers(spark, tmp_path):
    values = list(make_raw_line().values())
    sheet = [["Note", *HEADER[::-1]], [], ["only a note"], ["", *values[::-1]]]
    result = read_workbooks(
        spark, write_files(tmp_path, {"deep/é #1.xlsx": workbook(sheet)})
    )
    assert rows(result.lines.drop("file")) == [(4, *values)]


def test_unreadable_workbooks_are_reported_and_skipped(spark, tmp_path):
    valid_workbook = make_workbook_from_lines([make_raw_line()])
    corrupt_files = {
        "empty.xlsx": b"",
        "text.xlsx": b"Try again later",
        "cut.xlsx": valid_workbook[:-30],
        "checksum.xlsx": valid_workbook.replace(b"MUG", b"JUG"),
        "bzip2.xlsx": make_zip([("xl/workbook.xml", "x")], zipfile.ZIP_BZIP2).replace(
            b"BZ", b"XX"
        ),
        "far_row.xlsx": workbook(
            [HEADER], ending='<row r="99999999999"/></sheetData></worksheet>'
        ),
        "no_book.xlsx": make_zip([("notes.txt", "hello")]),
        "no_header.xlsx": workbook([]),
        "no_country.xlsx": workbook([HEADER[:-1], list(make_raw_line().values())]),
        "breaks_off.xlsx": workbook(
            [HEADER] + [list(make_raw_line().values())] * 500, ending="<row><c"
        ),
    }
    input_dir = write_files(
        tmp_path, corrupt_files | {"sound.xlsx": valid_workbook, "x.txt": ""}
    )
    result = read_workbooks(spark, input_dir)
    assert [Path(file).name for (file,) in rows(result.lines, "file")] == ["sound.xlsx"]
    errors = {Path(file).name: error for file, error in rows(result.unreadable)}
    assert set(errors) == set(corrupt_files) and "Country" in errors["no_country.xlsx"]


def test_reads_single_workbook_by_path(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "a.xlsx": make_workbook_from_lines([make_raw_line()]),
            "b.xlsx": make_workbook_from_lines([make_raw_line()]),
        },
    )
    assert read_workbooks(spark, f"file://{input_dir}/a.xlsx").lines.count() == 1


def test_missing_directory_raises_and_allow_empty_accepts_empty_directory(
    spark, tmp_path
):
    with pytest.raises(MissingInputError, match="folder of workbooks"):
        read_workbooks(spark, str(tmp_path / "absent"))
    assert read_workbooks(spark, str(tmp_path), allow_empty=True).lines.isEmpty()
