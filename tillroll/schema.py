"""Invoice line schemas for raw input, feed messages and the analysis table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.errors import SchemaError

MONEY = DecimalType(18, 2)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


RAW_SCHEMA = _struct(
    invoice_no=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=IntegerType(),
    invoice_date=StringType(),
    unit_price=DoubleType(),
    customer_id=StringType(),
    country=StringType(),
)

FEED_SCHEMA = StructType(
    [*_struct(message_id=LongType(), sent_at=TimestampNTZType()), *RAW_SCHEMA]
)

LINE_SCHEMA = _struct(
    invoice_no=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=IntegerType(),
    invoice_date=TimestampNTZType(),
    unit_price=DoubleType(),
    customer_id=StringType(),
    country=StringType(),
    total_line_value=MONEY,
    invoice_year=ShortType(),
    invoice_month=ByteType(),
    month_name=StringType(),
    day_of_week=StringType(),
    invoice_hour=ByteType(),
    week_no=ByteType(),
)

RAW_COLUMNS = tuple(RAW_SCHEMA.names)
LINE_COLUMNS = tuple(LINE_SCHEMA.names)

# Nullable columns of a stored line.
OPTIONAL_COLUMNS = ("invoice_no", "stock_code", "description", "country")

# Columns used to look up stored lines.
LOOKUP_COLUMNS = ("customer_id", "invoice_no", "invoice_date", "stock_code", "country")

# Extra date column in the analysis table, used for data skipping. Spark pushes Parquet filters
# down for DATE columns, but not for TIMESTAMP_NTZ columns.
SALE_DATE = "sale_date"

# Maps each column name to its header in workbooks and CSV files.
FILE_HEADERS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
    "total_line_value": "TotalLineValue",
    "invoice_year": "Year",
    "invoice_month": "Month",
    "month_name": "MonthName",
    "day_of_week": "DayOfWeek",
    "invoice_hour": "Hour",
    "week_no": "WeekNo",
}


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` listing any missing ``columns``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(f"Columns missing from {description}: {', '.join(missing)}")
    return df
