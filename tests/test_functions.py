"""Tests comparing column expressions with Python's string, numeric and datetime functions."""

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tests.support.compare import rows
from tests.support.rows import NAN, DST_GAP_TIME
from tillroll.functions import clock, money, text


def evaluate(spark, values, schema, expression):
    df = spark.createDataFrame(
        [v if isinstance(v, tuple) else (v,) for v in values], schema
    )
    return [value for (value,) in rows(df.select(expression))]


def random_texts(alphabet: str, count: int = 3_000) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)]


def test_title_case_matches_python(spark):
    texts = random_texts("aZ  -'3\n\t.éÑßǆǅİıŉﬁªЗи茶🎁\u0301\xa0") + [
        "ΟΔΟΣ ΣΟΦΟΣ",
        "x" * 5_000,
    ]
    actual = evaluate(spark, texts, "t string", text.title_case(F.col("t")))
    assert actual == [value.title() for value in texts]


def test_strip_matches_python(spark):
    texts = random_texts(text.WHITE_SPACE + "aé🎁\u200b\ufeff")
    assert evaluate(spark, texts, "t string", text.strip(F.col("t"))) == [
        t.strip() for t in texts
    ]


def test_zero_pad_matches_python(spark):
    texts = random_texts("+-07é")
    padded = evaluate(spark, texts, "t string", text.zero_pad(F.col("t"), 5))
    assert padded == [value.zfill(5) for value in texts]


@pytest.mark.parametrize(
    "function", [text.strip, text.title_case, lambda t: text.zero_pad(t, 5)]
)
def test_text_functions_propagate_null(spark, function):
    assert evaluate(spark, [None], "t string", function(F.col("t"))) == [None]


def test_line_value_rounds_floating_point_product(spark):
    pairs = [
        (quantity, mills / 1000) for quantity in (1, 3, -7) for mills in range(1, 3_000)
    ]
    values = evaluate(
        spark, pairs, "q int, p double", money.line_value(F.col("q"), F.col("p"))
    )
    assert values == [
        Decimal(round(quantity * price * 100)) / 100 for quantity, price in pairs
    ]


def test_line_value_is_null_on_invalid_input_or_overflow(spark):
    pairs = [(1, NAN), (1, float("inf")), (10, 1e15), (None, 1.0), (9, 1e15)]
    values = evaluate(
        spark, pairs, "q int, p double", money.line_value(F.col("q"), F.col("p"))
    )
    assert values == [None, None, None, None, Decimal(9 * 10**15)]


@pytest.mark.parametrize(
    ("half_up", "mode"), [(False, ROUND_HALF_EVEN), (True, ROUND_HALF_UP)]
)
def test_rounded_ratio_is_exact(spark, half_up, mode):
    pairs = [
        (Decimal(pence) / 100, n)
        for pence in range(-60, 60)
        for n in (1, 2, 3, 4, 8, -2)
    ]
    near_ties = [
        (Decimal("5000000000.01"), 10**12),
        (Decimal("14999999999.99"), 10**12),
    ]
    pairs += [*near_ties, (Decimal("9" * 24), 7)]
    quotient = money.rounded_ratio(F.col("a"), F.col("n"), half_up=half_up)
    with localcontext(prec=60):
        expected = [(amount / n).quantize(Decimal("0.01"), mode) for amount, n in pairs]
    assert evaluate(spark, pairs, "a decimal(38,2), n bigint", quotient) == expected


def test_ratios_are_null_for_zero_denominator_or_null_numerator(spark):
    for function in (money.ratio, money.rounded_ratio):
        quotient = function(F.col("a"), F.col("n"))
        assert evaluate(spark, [(1, 0), (None, 1)], "a bigint, n bigint", quotient) == [
            None,
            None,
        ]


def test_parse_timestamp_accepts_only_complete_valid_timestamps(spark):
    invalid = [
        *(
            None,
            "",
            "2011-10",
            "2011-01-02",
            "2011-1-02 10:00:00",
            "2011-01-02T10:00:00",
        ),
        *(" 2011-01-02 10:00:00", "2011-01-02 10:00:00\n", "2011-01-02 10:00:00.5"),
        *("2011-02-29 10:00:00", "2011-01-02 24:00:00", "2011-01-02 23:59:60"),
        *("0000-01-01 00:00:00", "٢٠١١-01-02 10:00:00"),
    ]
    valid = [DST_GAP_TIME, "2012-02-29 23:59:59", "1582-10-10 00:00:00"]
    parsed = evaluate(
        spark, invalid + valid, "t string", clock.parse_timestamp(F.col("t"))
    )
    assert parsed == [None] * len(invalid) + [
        datetime.fromisoformat(ts) for ts in valid
    ]


def test_parse_timestamp_with_custom_format_preserves_wall_clock_time(spark):
    expr = clock.parse_timestamp(F.col("t"), "dd/MM/yyyy HH:mm")
    parsed = evaluate(
        spark, ["27/03/2011 01:30", "31/02/2011 10:00", "soon"], "t string", expr
    )
    assert parsed == [datetime.fromisoformat(DST_GAP_TIME), None, None]


@pytest.mark.parametrize("zone", ["Europe/London", "Pacific/Apia", "Asia/Kathmandu"])
def test_date_parts_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    starts = (datetime(2011, 3, 26), datetime(2011, 12, 29))
    timestamps = [
        start + timedelta(minutes=50 * step) for start in starts for step in range(120)
    ]
    ts_col = F.col("t")
    parts = F.struct(
        clock.hour_start(ts_col).alias("hour"),
        clock.weekday_name(ts_col).alias("day"),
        clock.year_month(ts_col).alias("month"),
    )
    assert evaluate(spark, timestamps, "t timestamp_ntz", parts) == [
        {
            "hour": t.replace(minute=0),
            "day": t.strftime("%A"),
            "month": t.strftime("%Y-%m"),
        }
        for t in timestamps
    ]
