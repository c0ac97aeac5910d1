"""Invoice line test data. All records and their data quality issues are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.schema import FEED_SCHEMA, LINE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

NAN = float("nan")
UK = "United Kingdom"

# This time falls in a daylight saving gap in the test session's time zone.
DST_GAP_TIME = "2011-03-27 01:30:00"


def make_raw_line(**overrides) -> dict:
    """Build a raw line from defaults that pass cleaning, applying ``overrides``."""
    defaults = ("100", "10A", "MUG", 1, "2011-01-03 10:00:00", 2.5, "12345", UK)
    return dict(zip(RAW_COLUMNS, defaults)) | overrides


def make_feed_message(message_id: int, sent_at: str, **overrides) -> dict:
    """Build a feed message: a raw line with a message ID and send timestamp."""
    return {
        "message_id": message_id,
        "sent_at": datetime.fromisoformat(sent_at),
    } | make_raw_line(**overrides)


def line(amount: str | int = "2.50", **overrides) -> dict:
    """Build a stored line worth ``amount``, deriving calendar fields unless overridden."""
    raw_line = make_raw_line(description="Mug") | overrides
    timestamp = datetime.fromisoformat(str(raw_line["invoice_date"]))
    derived = {
        "total_line_value": Decimal(amount),
        "invoice_year": timestamp.year,
        "invoice_month": timestamp.month,
        "month_name": timestamp.strftime("%b"),
        "day_of_week": timestamp.strftime("%A"),
        "invoice_hour": timestamp.hour,
        "week_no": timestamp.isocalendar().week,
    }
    return raw_line | derived | overrides | {"invoice_date": timestamp}


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, RAW_SCHEMA), RAW_SCHEMA)


def make_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, FEED_SCHEMA), FEED_SCHEMA)


def make_line_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, LINE_SCHEMA), LINE_SCHEMA)


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_data_dir(directory: Path, raw_lines=(), posted_lines=(), line_feed=()) -> str:
    """Write the three line tables to ``directory`` as Parquet and return its path."""
    write_parquet(directory / "raw_lines.parquet", raw_lines, RAW_SCHEMA)
    write_parquet(directory / "posted_lines.parquet", posted_lines, LINE_SCHEMA)
    write_parquet(directory / "line_feed.parquet", line_feed, FEED_SCHEMA)
    return str(directory)


# Sixteen lines with hand-computed expected results. Nine remain after cleaning.
HANDWRITTEN_LINES = [
    dict(zip(RAW_COLUMNS, values))
    for values in [
        (
            "100001",
            "10a",
            "RED T-LIGHT 3D",
            2,
            "2011-01-02 10:00:00",
            5.0,
            "123",
            "Germany",
        ),
        (
            "100001",
            " 10A ",
            "red t-light 3d",
            2,
            "2011-01-02 10:00:00",
            5.0,
            "00123",
            "Germany ",
        ),
        (
            "100001",
            "20",
            '7" FRAME, OAK',
            1,
            "2011-01-02 10:00:00",
            20.0,
            "123",
            "Germany",
        ),
        ("100001", "30", "MUG", 3, "2011-01-02 10:01:00", 10.0, "123", "Germany"),
        ("100002", "30", "MUG", 1, "2011-11-04 09:00:00", 10.0, "123", "Germany"),
        ("100003", "31", "MUG", 50, "2011-12-31 00:00:00", 10.0, "123", "France"),
        (
            "100004",
            "30",
            "MUG LARGE",
            101,
            "2011-12-31 10:00:00",
            5.0,
            "123456",
            "France",
        ),
        ("100005", "40", None, 1, "2011-11-01 00:00:00", 1.015, "20000", UK),
        ("100005", "41", "PIN", 1, "2011-11-01 00:00:00", 0.001, "20000", UK),
        ("c100006", "30", "MUG", 1, "2011-11-07 12:00:00", 1.01, "20001", UK),
        ("C100007", "30", "MUG", 1, "2011-11-07 12:00:00", 10.0, "20001", UK),
        ("100008", "30", "MUG", 1, "2011-11-07 12:00:00", 10.0, None, UK),
        ("100009", "30", "MUG", 0, "2011-11-07 12:00:00", 10.0, "20001", UK),
        ("100010", "30", "MUG", 1, "2011-11-07 12:00:00", -10.0, "20001", UK),
        ("100011", "30", "MUG", 1, "2011-11-07 12:00:00", NAN, "20001", UK),
        ("100012", "30", "MUG", 1, "not a date", 10.0, "20001", UK),
    ]
]

_NAMES = [
    "Mug",
    'Frame 7", Oak',
    "Two\nLines",
    "Cr\r\nLf",
    "A5\\A6",
    "NA",
    "",
    " Pad ",
    "🎁" * 45,
]
_RAW_PRICES = [None, NAN, 0.0, -1.0, 0.001, 0.125, 1.015, 2.5, 2.5, 9.99, 1e30]
_COUNTRIES = [UK] * 8 + ["Germany"] * 3 + ["GERMANY", "Åland", "\uff21", "🏳", "", None]


def _random_timestamp(rng: random.Random) -> str:
    edge_cases = [
        DST_GAP_TIME,
        "2011-10-30 01:30:00",
        "2011-12-31 00:00:00",
        "2011-01-02 23:59:59",
    ]
    timestamp = datetime(2010, 12, 1) + timedelta(
        days=rng.randrange(80) * 5, hours=rng.randrange(3)
    )
    return rng.choice(edge_cases) if rng.random() < 0.1 else str(timestamp)


def generate_edge_case_lines(count: int = 900, seed: int = 1) -> list[dict]:
    """Generate stored lines with nulls, ties, negative amounts, hot keys and bad calendar fields."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        code = rng.choice([None, "", *(f"S{number}" for number in range(14))])
        row = line(
            rng.choice(
                ["0.00", "0.01", "0.05", "2.50", "-3.75", "500.00", "500.01", "9000.25"]
            ),
            invoice_no=rng.choice(
                ["1", None, "", *(str(rng.randrange(70)) for _ in range(6))]
            ),
            stock_code=code,
            description=(
                rng.choice([*_NAMES, None]) if rng.random() < 0.03 else f"Name {code}"
            ),
            quantity=rng.choice([0, 1, 1, 2, 7, 60, -3, 2**31 - 1]),
            invoice_date=_random_timestamp(rng),
            unit_price=rng.choice(
                [0.001, 0.125, 1.015, 2.5, 1e7, -1.0, NAN, float("inf")]
            ),
            customer_id=rng.choice(
                ["70000", f"{rng.randrange(25):05d}", str(rng.randrange(300))]
            ),
            country=rng.choice(_COUNTRIES),
        )
        if rng.random() < 0.02:
            row |= {
                "day_of_week": "Holiday",
                "invoice_month": 13,
                "month_name": "Extra",
            }
        rows.append(row)
    return rows + [rows[0]] * (count // 2)


def generate_dirty_raw_lines(count: int = 900, seed: int = 2) -> list[dict]:
    """Generate raw lines with assorted data quality issues. A third are duplicates of one line."""
    rng = random.Random(seed)
    invalid_dates = [
        None,
        "",
        "2011-02-30 10:00:00",
        "2011-10",
        "2011-01-03 24:00:00",
        "3/1/2011",
    ]
    rows = [
        make_raw_line(
            invoice_no=rng.choice(
                [None, " ", "C7", "C8 ", " C7", "c7", "\t3\xa0", *"123456789"]
            ),
            stock_code=rng.choice([None, "", "s1", " S1", "S2", "é3"]),
            description=rng.choice([*_NAMES, None, "BAKER'S x-large 3d", "茶TEA ЗИМА"]),
            quantity=rng.choice([None, 0, -2, 1, 1, 1, 3, 3, 12, 2**31 - 1, -(2**31)]),
            invoice_date=(
                rng.choice(invalid_dates)
                if rng.random() < 0.1
                else _random_timestamp(rng)
            ),
            unit_price=rng.choice(_RAW_PRICES),
            customer_id=rng.choice(
                [None, "", "7", "-7", "00007", "\u30007", "123456", "staff"]
            ),
            country=rng.choice([*_COUNTRIES, " Germany"]),
        )
        for _ in range(count)
    ]
    return rows + [make_raw_line()] * (count // 2)


def generate_dirty_feed(count: int = 400, seed: int = 3) -> list[dict]:
    """Generate messages with dirty lines, multiple send times per invoice, and redeliveries."""
    rng = random.Random(seed)
    send_times = [
        "2011-01-04 10:00:00",
        "2011-01-04 10:00:01",
        DST_GAP_TIME,
        "2011-03-28 01:30:00",
    ]
    rows = [
        make_feed_message(message_id, rng.choice(send_times), **row)
        for message_id, row in enumerate(generate_dirty_raw_lines(count, seed))
    ]
    rows += rng.sample(rows, count // 10)
    rng.shuffle(rows)
    return rows
