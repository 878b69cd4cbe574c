"""Text codecs for check-exchange records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end: $ would also match before a final line break.
# Standard base64: alphabet A-Z a-z 0-9 + /, '=' padding, length a multiple of 4.
STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
DIGITS = r"^[0-9]+\z"


def strict_unbase64(text: Column) -> Column:
    """Decode strict base64; NULL for anything else (Spark's own decoder is
    lenient and would skip stray characters)."""
    return F.when(text.rlike(STRICT_BASE64), F.unbase64(text))


def base64_unbroken(data: Column) -> Column:
    """Standard base64 as one string; Spark inserts CRLF every 76 chars."""
    return F.regexp_replace(F.base64(data), r"[\r\n]", "")


def digits_to_long(text: Column) -> Column:
    """A field of decimal digits as a long; NULL unless all digits."""
    return F.when(text.rlike(DIGITS), text.try_cast("long"))


def zero_pad(value: Column, width: int) -> Column:
    """Left-pad an integer with zeros to ``width`` digits, never cutting it.

    ``lpad`` would truncate longer values and ``format_string`` prints
    'null', so NULL becomes empty text here.
    """
    padded = F.format_string(f"%0{width}d", value.cast("long"))
    return F.when(value.isNotNull(), padded).otherwise(F.lit(""))


def text_or_empty(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def yyyymmdd(value: Column) -> Column:
    return F.date_format(value, "yyyyMMdd")
