"""Exact arithmetic for monetary amounts.

Amounts are summed, compared and divided as decimals, so results do not depend on how rows are
partitioned. Reports cast them to doubles as a final step.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.schema import MONEY


def line_value(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times unit price, rounded to the penny, or null on NaN or overflow.

    The binary floating-point product is rounded half to even, so one unit at 1.015 gives 1.01.
    ``round`` and ``bround`` use the decimal representation and would give 1.02.
    """
    pence = (
        F.rint(quantity * unit_price * 100).try_cast("bigint").try_cast("decimal(18,0)")
    )
    return (pence * F.lit(Decimal("0.01"))).cast(MONEY)


def rounded_ratio(
    numerator: Column, denominator: Column, places: int = 2, *, half_up: bool = False
) -> Column:
    """Divide two exact numeric columns, rounding only once. Return null if the denominator is 0.

    Ties round to even, or away from zero with ``half_up``. Rounding is based on the remainder,
    because decimal division would round to six places first and could introduce a false tie.
    """
    dividend = F.abs(numerator) * F.lit(Decimal(10**places))
    divisor = F.when(denominator != 0, F.abs(denominator))
    remainder = dividend % (divisor * 2)
    even_floor = ((dividend - remainder) / divisor).cast("decimal(30,0)")
    rounds_down = remainder * 2 < divisor if half_up else remainder * 2 <= divisor
    increment = F.when(rounds_down, 0).when(remainder * 2 < divisor * 3, 1).otherwise(2)
    sign = (F.signum(numerator) * F.signum(denominator)).cast("decimal(1,0)")
    return (even_floor + increment) * sign * F.lit(Decimal(1).scaleb(-places))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as the nearest double, or null if the denominator is 0."""
    # Scale to whole pence, which convert to doubles exactly, unlike fractional pounds.
    hundred = F.lit(Decimal(100))
    dividend = (numerator * hundred).cast("double")
    divisor = (denominator * hundred).cast("double")
    return F.try_divide(dividend, divisor)


def with_double_amounts(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, preserving column and row order."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
