"""DuckDB SQL fragments shared across queries."""

from tillroll.schema import LINE_COLUMNS, RAW_COLUMNS

RAW_SELECT_LIST = ", ".join(RAW_COLUMNS)
LINE_SELECT_LIST = ", ".join(LINE_COLUMNS)

REVENUE = "CAST(sum(total_line_value) AS DOUBLE)"
UNITS = "CAST(sum(quantity) AS BIGINT)"
ORDERS = "count(DISTINCT invoice_no)"
CUSTOMERS = "count(DISTINCT customer_id)"

SALE_TIME = r"""CASE
    WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND invoice_date >= '0001'
    THEN TRY_CAST(invoice_date AS TIMESTAMP) END"""

REJECTION_REASON = f"""CASE
    WHEN starts_with(invoice_no, 'C') THEN 'cancelled'
    WHEN customer_id IS NULL THEN 'no_customer'
    WHEN (quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)) IS NOT TRUE THEN 'not_positive'
    WHEN {SALE_TIME} IS NULL THEN 'bad_date' END"""

LINE_VALUE = """CAST(
    TRY_CAST(round_even(quantity * unit_price * 100, 0) AS DECIMAL(18, 0)) * 0.01
    AS DECIMAL(18, 2))"""


def strip_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL that divides two amounts to the nearest double; null if the denominator is 0."""
    return f"CAST(100 * {numerator} AS HUGEINT) / nullif(CAST(100 * {denominator} AS HUGEINT), 0)"


def rounded_ratio(
    numerator: str, denominator: str, places: int = 2, *, half_up: bool = False
) -> str:
    """Build SQL that rounds the exact quotient to ``places`` decimal places.

    Operands may have up to six decimal places. Rounds half to even unless ``half_up`` is set.
    """
    scaled_num = f"CAST(abs({numerator}) * {10 ** (6 + places)} AS HUGEINT)"
    scaled_denom = f"nullif(CAST(abs({denominator}) * 1000000 AS HUGEINT), 0)"
    rounded = f"(2 * {scaled_num} + {scaled_denom}) // (2 * {scaled_denom})"
    if not half_up:
        rounded += f" - CAST((2 * {scaled_num}) % (4 * {scaled_denom}) = {scaled_denom} AS INTEGER)"
    signed = f"sign({numerator}) * sign({denominator}) * ({rounded})"
    return f"CAST({signed} AS DOUBLE) / {10**places}"


_STRIPPED_CUSTOMER_ID = strip_whitespace("customer_id")
_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"

NORMALIZED_TEXT = f"""
    {strip_whitespace("invoice_no")} AS invoice_no,
    upper({strip_whitespace("stock_code")}) AS stock_code,
    array_to_string(list_transform(
        regexp_extract_all({strip_whitespace("description")}, '[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+'),
        lambda word: upper(word[1]) || lower(word[2:])), '') AS description,
    CASE WHEN length({_STRIPPED_CUSTOMER_ID}) >= 5 THEN {_STRIPPED_CUSTOMER_ID}
        WHEN {_STRIPPED_CUSTOMER_ID}[1] IN ('+', '-') THEN {_STRIPPED_CUSTOMER_ID}[1] || lpad({_STRIPPED_CUSTOMER_ID}[2:], 4, '0')
        ELSE lpad({_STRIPPED_CUSTOMER_ID}, 5, '0') END AS customer_id,
    {strip_whitespace("country")} AS country"""

CALENDAR_COLUMNS = """
    CAST(year(invoice_date) AS SMALLINT) AS invoice_year,
    CAST(month(invoice_date) AS TINYINT) AS invoice_month,
    strftime(invoice_date, '%b') AS month_name, dayname(invoice_date) AS day_of_week,
    CAST(hour(invoice_date) AS TINYINT) AS invoice_hour,
    CAST(week(invoice_date) AS TINYINT) AS week_no"""


def accepted(source: str, *extra_columns: str) -> str:
    """Build a query that cleans the raw lines in ``source`` without deduplicating them."""
    return f"""
SELECT {RAW_SELECT_LIST}, {LINE_VALUE} AS total_line_value, {", ".join([CALENDAR_COLUMNS, *extra_columns])}
FROM (
    SELECT * REPLACE ({SALE_TIME} AS invoice_date, {NORMALIZED_TEXT})
    FROM (SELECT * FROM {source} WHERE {REJECTION_REASON} IS NULL))"""


def select_clean_lines(source: str, *extra_columns: str) -> str:
    """Build a query that cleans and deduplicates the raw lines in ``source``."""
    return f"SELECT DISTINCT * FROM ({accepted(source, *extra_columns)})"
