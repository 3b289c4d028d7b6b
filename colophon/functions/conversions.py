"""Conversion of strings to declared scalar types.

Spark's built-in casts trim whitespace and accept ``yes`` as a boolean or ``2020`` as a date. A load must
reject such values, so the format is validated before casting.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from colophon.functions.expressions import let_sql, quote_literal
from colophon.functions.json_text import parse_value_sql
from colophon.schemas import BigNumericText, JsonText, TimeText, is_plain_text

_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?"
_TIME_ZONE = r" ?(?:Z|UTC|[+-][0-9]{2}(?::?[0-9]{2})?)"
# Number of BIGNUMERIC digits on each side of the decimal point.
_BIG_NUMERIC_DIGITS = 38

# Accepted string format for each type. Binary values are Base64-encoded.
_TYPE_PATTERNS = {
    LongType: r"-?[0-9]++",
    DoubleType: _NUMBER,
    DecimalType: _NUMBER,
    BigNumericText: _NUMBER,
    DateType: _DATE,
    TimeText: r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6}0*+)?",
    TimestampNTZType: f"{_DATE}(?:{_TIME})?",
    TimestampType: f"{_DATE}(?:{_TIME}(?:{_TIME_ZONE})?)?",
    BooleanType: r"(?i:true|false)",
    BinaryType: r"[A-Za-z0-9+/]*+={0,2}",
}


def from_text_sql(text: str, target_type: DataType) -> str:
    """Cast a string to ``target_type``, returning null if it is not valid for that type.

    Timestamps without a time zone are read as UTC. Decimals are rounded to their scale, with ties away from zero.
    The JSON literal ``null`` becomes SQL null.
    """
    if is_plain_text(target_type):
        return text
    if isinstance(target_type, JsonText):
        return f"IF({parse_value_sql(text, 'string')} IS NULL, NULL, {text})"
    if type(target_type) not in _TYPE_PATTERNS:
        raise ValueError(f"Text cannot be converted to {target_type.simpleString()}")
    match target_type:
        case BinaryType():
            value = f"try_to_binary({text}, 'base64')"
        case TimestampType():
            has_zone = f"{text} RLIKE {quote_literal(_TIME + _TIME_ZONE)}"
            value = f"try_cast({text} || IF({has_zone}, '', IF(length({text}) > 10, 'Z', 'T00:00:00Z')) AS timestamp)"
        case TimeText():
            value = f"left({text}, 8) || '.' || rpad(substr({text}, 10), 6, '0')"
        case BigNumericText():
            value = _big_numeric_sql(text)
        case _:
            value = f"try_cast({text} AS {target_type.simpleString()})"
    pattern = quote_literal(rf"\A{_TYPE_PATTERNS[type(target_type)]}\z")
    return f"IF({text} RLIKE {pattern}, {value}, NULL)"


def as_text_sql(value: str, source_type: DataType) -> str:
    """Cast a scalar to a string. Timestamps are formatted in UTC, regardless of the session time zone."""
    if isinstance(source_type, TimestampType):
        value = f"timestampadd(MICROSECOND, unix_micros({value}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"cast({value} AS string)"


def _big_numeric_sql(number: str) -> str:
    """Format a numeric string with exactly 38 decimal places, returning null on overflow.

    Uses string operations because BIGNUMERIC exceeds Spark's maximum decimal precision.
    """
    scale = _BIG_NUMERIC_DIGITS
    precision = 2 * _BIG_NUMERIC_DIGITS
    bindings = {
        "digits": f"trim(LEADING '0' FROM regexp_replace({number}, '[eE].*|[^0-9]', ''))",
        "whole_digits": f"""length(digits) - length(regexp_extract({number}, '[.]([0-9]*)'))
            + bigint(try_cast(regexp_extract({number} || 'e0', '[eE]([+-]?[0-9]+)') AS int))""",
        # Zero-pad to the full precision, plus one extra digit for rounding.
        "placed": f"""CASE WHEN digits = '' THEN repeat('0', {precision + 1}) WHEN whole_digits <= {scale}
            THEN rpad(repeat('0', least({scale} - whole_digits, {precision + 1})) || digits, {precision + 1}, '0') END""",
        "before_nines": f"trim(TRAILING '9' FROM left(placed, {precision}))",
        "rounded": f"""CASE WHEN right(placed, 1) < '5' THEN left(placed, {precision}) WHEN before_nines != '' THEN rpad(
            left(before_nines, length(before_nines) - 1) || (int(right(before_nines, 1)) + 1), {precision}, '0') END""",
    }
    value = f"""IF(startswith({number}, '-') AND trim(LEADING '0' FROM rounded) != '', '-', '')
        || trim(LEADING '0' FROM left(rounded, {scale - 1})) || substr(rounded, {scale}, 1)
        || '.' || right(rounded, {scale})"""
    for name, expression in reversed(bindings.items()):
        value = let_sql(name, expression, value)
    return value
