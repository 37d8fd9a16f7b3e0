"""Parsing of text fields into typed values.

All parsers are built from Spark SQL expressions, so they stay inside
whole-stage code generation. Bad text becomes null unless a strict variant is
asked for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant: date, 'T' or space, time with optional fraction, then
# 'Z', '+HH:MM', '-HH:MM' or nothing (meaning UTC).
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# Plain signed decimal, as written by people and spreadsheets without grouping.
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
# Plain signed decimal with an optional exponent.
DECIMAL_WITH_EXPONENT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Integer, or a decimal whose fraction is all zeros ('254.0').
INTEGRAL_TEXT = r"^([+-]?\d+)(\.0*)?\z"
INTEGER_TEXT = r"^[+-]?\d+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")


def parse_iso_utc(c: Column | str) -> Column:
    """Parse ISO-8601 text to an instant (TIMESTAMP); anything else gives null.

    The text is rebuilt into one canonical layout (microsecond fraction and an
    explicit offset) and read with a strict pattern, so impossible dates such
    as 2023-02-30 or hour 24 give null instead of rolling over.
    """
    text = _col(c)
    date = F.regexp_extract(text, ISO_INSTANT, 1)
    clock = F.regexp_extract(text, ISO_INSTANT, 2)
    fraction = F.regexp_extract(text, ISO_INSTANT, 3)
    zone = F.regexp_extract(text, ISO_INSTANT, 4)
    micros = F.rpad(F.substring(fraction, 2, 6), 6, "0")
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    canonical = F.concat_ws("", date, F.lit(" "), clock, F.lit("."), micros, offset)
    parsed = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    return F.when(date != "", parsed)


def parse_iso_utc_strict(c: Column | str) -> Column:
    """As :func:`parse_iso_utc`, but non-null text that does not parse fails the job."""
    text = _col(c)
    parsed = parse_iso_utc(text)
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable time text: "), text))
                  ).otherwise(parsed)


def parse_decimal(c: Column | str, exponent: bool = False) -> Column:
    """Trimmed plain signed decimal to DOUBLE; grouping commas or words give null."""
    text = strip_ws(c)
    pattern = DECIMAL_WITH_EXPONENT if exponent else PLAIN_DECIMAL
    return F.when(text.rlike(pattern), text.try_cast("double"))


def integral_code(c: Column | str) -> Column:
    """Integral text ('254', '254.0') to BIGINT; other text gives null."""
    text = strip_ws(c)
    return F.when(text.rlike(INTEGRAL_TEXT),
                  F.regexp_extract(text, INTEGRAL_TEXT, 1).try_cast("bigint"))


def integer_value(c: Column | str) -> Column:
    """Trimmed integer text to INT; other text gives null."""
    text = strip_ws(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
