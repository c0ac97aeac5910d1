"""Read raw invoice lines from XLSX workbooks.

Tasks decode workbooks into text and numeric cells, which Spark expressions convert to typed
columns. Workbooks aren't splittable, but the format limits a sheet to about a million rows.
"""

from collections.abc import Iterator
from typing import NamedTuple
from xml.etree.ElementTree import ParseError

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.errors import MissingInputError
from tillroll.functions.text import strip
from tillroll.schema import FILE_HEADERS, RAW_COLUMNS
from tillroll.sources import task_files
from tillroll.sources.archives import DAMAGED_ZIP_ERRORS, WORKBOOK_SUFFIX, open_zip
from tillroll.sources.xlsx import FirstSheet
from tillroll.workspace import materialize

_HEADERS = [FILE_HEADERS[name] for name in RAW_COLUMNS]
_CELL_SCHEMA = (
    "file string, sheet_row int, counts_from_1904 boolean, texts array<string>, "
    "numbers array<double>, problem string"
)
_PLAIN_DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)\z"
_SECONDS_PER_DAY = 86_400

# In days since 1899-12-30: the epoch of the 1904 date system, and the range of years 1 to 9999.
_EPOCH_1904_OFFSET_DAYS = 1_462
_SERIAL_DATE_RANGE = (-693_593, 2_958_466)


class DecodedWorkbooks(NamedTuple):
    """``lines`` has ``file``, ``sheet_row`` and the raw columns; the others list excluded files."""

    lines: DataFrame
    unreadable: DataFrame
    skipped: DataFrame | None = None


def read_workbooks(
    spark: SparkSession, input_dir: str, allow_empty: bool = False
) -> DecodedWorkbooks:
    """Read the first sheet of every workbook under ``input_dir``.

    Raises ``MissingInputError`` if no readable workbook is found, unless ``allow_empty`` is set.
    """
    files_df, skipped_df = task_files.list_files(
        spark, input_dir, WORKBOOK_SUFFIX, "folder of workbooks", allow_empty
    )
    workbooks = decode_workbooks(files_df)
    if not allow_empty:
        require_readable(workbooks, files_df, input_dir)
    return workbooks._replace(skipped=skipped_df)


def require_readable(
    workbooks: DecodedWorkbooks, files_df: DataFrame, source_path: str
) -> None:
    """Raise ``MissingInputError`` if no file in ``files_df`` could be read."""
    if workbooks.unreadable.count() == files_df.count():
        raise MissingInputError(f"No readable workbook at {source_path}")


def decode_workbooks(files_df: DataFrame) -> DecodedWorkbooks:
    """Decode the workbooks listed in ``files_df``, which has ``path`` and ``size`` columns.

    A workbook that is even partly corrupt, or lacks one of the eight headers, produces no lines.
    """
    paths_df = task_files.spread_by_size(files_df, "path").select("path")
    cells_df = materialize(
        task_files.expand_rows(paths_df, _decode_workbook, _CELL_SCHEMA)
    )
    has_error = F.col("problem").isNotNull()
    unreadable_df = cells_df.filter(has_error).select("file", "problem")

    converters = {
        "quantity": _cell_to_amount,
        "unit_price": _cell_to_amount,
        "invoice_date": _cell_to_time_string,
    }
    columns = [
        converters.get(name, _cell_to_text)(
            F.col("texts")[index], F.col("numbers")[index]
        ).alias(name)
        for index, name in enumerate(RAW_COLUMNS)
    ]
    valid_df = cells_df.filter(~has_error).join(
        materialize(unreadable_df), "file", "left_anti"
    )
    return DecodedWorkbooks(
        valid_df.select("file", "sheet_row", *columns), unreadable_df
    )


def _decode_workbook(path: str) -> Iterator[tuple]:
    """Yield a workbook's non-empty rows, ending with an error row if parsing fails."""
    try:
        with open_zip(path) as package:
            sheet = FirstSheet(package)
            for row_number, cells in sheet.rows(_HEADERS):
                if any(cell is not None for cell in cells):
                    texts = [cell if isinstance(cell, str) else None for cell in cells]
                    numbers = [
                        cell if isinstance(cell, float) else None for cell in cells
                    ]
                    yield path, row_number, sheet.counts_from_1904, texts, numbers, None
    except (*DAMAGED_ZIP_ERRORS, ParseError, LookupError) as error:
        yield path, None, None, None, None, f"{type(error).__name__}: {error}"


def _cell_to_text(text: Column, number: Column) -> Column:
    """Convert a cell to a string, formatting whole numbers so that ids never end in ``.0``."""
    integer_value = F.when(number == F.rint(number), number.try_cast("decimal(38,0)"))
    return F.coalesce(
        text,
        integer_value.cast("string"),
        _format_plain_decimal(number),
        number.cast("string"),
    )


def _format_plain_decimal(number: Column) -> Column:
    """Format a fractional number without the scientific notation that a string cast can produce."""
    decimal_value = F.when(F.abs(number) >= 1e-4, number.try_cast("decimal(38,21)"))
    return F.rtrim(decimal_value.cast("string"), F.lit("0"))


def _cell_to_amount(text: Column, number: Column) -> Column:
    """Convert a number or plain decimal text to a double. Text like ``NaN``, ``1,200`` is null."""
    trimmed = strip(text)
    return F.coalesce(
        number,
        F.when(trimmed.rlike(_PLAIN_DECIMAL_PATTERN), trimmed.try_cast("double")),
    )


def _cell_to_time_string(text: Column, serial_date: Column) -> Column:
    """Format an Excel serial date as a timestamp string to the nearest second; pass text through.

    The 1900 date system includes a nonexistent 1900-02-29, so earlier dates shift forward one day.
    """
    offset = (
        F.when(F.col("counts_from_1904"), _EPOCH_1904_OFFSET_DAYS)
        .when((serial_date >= 1) & (serial_date < 60), 1)
        .otherwise(0)
    )
    valid_serial = F.when(
        (serial_date + offset).between(*_SERIAL_DATE_RANGE), serial_date
    )
    days = F.floor(valid_serial)
    seconds = F.floor((valid_serial - days) * _SECONDS_PER_DAY + 0.5)
    elapsed = F.make_dt_interval(
        (days + offset).cast("int"), F.lit(0), F.lit(0), seconds
    )
    return F.coalesce(
        text, (F.lit("1899-12-30").cast("timestamp_ntz") + elapsed).cast("string")
    )
