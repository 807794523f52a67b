"""Numeric parsing and rounding expressions.

Patterns end with ``\\z`` because Java's ``$`` also matches before a final
newline, and the raw exports do contain values with a trailing newline.
Money stays in decimals until the last projection: Spark rounds decimals half
away from zero, which is the rounding every report promises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign, ASCII digits, and optionally a point followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# ASCII digits only.
DIGITS = r"^[0-9]+\z"
# An optional minus sign and ASCII digits.
SIGNED_INTEGER = r"^-?[0-9]+\z"
# Exactly two digits, a dash, two digits, a dash and four digits.
DD_MM_YYYY_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
# One or two digit day and month and a four digit year.
D_M_YYYY = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"
RATIO = "decimal(20,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: Column | str) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL)


def to_money(c: Column | str) -> Column:
    """Decimal text to decimal(12,2), rounded half away from zero.

    NULL when the rounded value has more than ten integer digits.
    """
    return _col(c).try_cast(MONEY)


def digits_to_int(c: Column | str) -> Column:
    """ASCII digit text to int; NULL for other text, 0 kept, NULL beyond int range."""
    col = _col(c)
    wide = F.when(col.rlike(DIGITS), col.try_cast("decimal(38,0)"))
    return F.when(wide <= F.lit(2147483647), wide.cast("int"))


def rounded_ratio(num: Column, den: Column, out_type: str = RATIO, multiplier: int = 1) -> Column:
    """num * multiplier / den, exact decimal division rounded half away from
    zero to the scale of ``out_type``; NULL when den is 0 or NULL."""
    scale = int(out_type.split(",")[1].rstrip(")"))
    if multiplier != 1:
        digits = len(str(multiplier))
        num = num * F.lit(multiplier).cast(f"decimal({digits},0)")
    return F.round(F.try_divide(num, den), scale).cast(out_type)


def percent_of(part: Column, whole: Column) -> Column:
    """part / whole * 100 as decimal(20,2), NULL on a zero whole."""
    return rounded_ratio(part, whole, RATIO, multiplier=100)


def parse_count(c: Column | str, strip: str = ",") -> Column:
    """Report count text such as ``1,234``: remove ``strip`` characters, then an
    optional minus and digits become a bigint; ``-``, NULL or anything else is NULL."""
    col = _col(c)
    cleaned = F.regexp_replace(col, "[" + "".join("\\" + ch for ch in strip) + "]", "")
    return F.when(cleaned.rlike(SIGNED_INTEGER), cleaned.try_cast("bigint"))


def parse_percent(c: Column | str) -> Column:
    """Whole percent text such as ``75%`` to a 0-100 double; ``-`` or other text is NULL."""
    return parse_count(c, strip="%").cast("double")


def parse_decimal_double(c: Column | str) -> Column:
    """Plain decimal text to double; anything else NULL."""
    col = _col(c)
    return F.when(col.rlike(PLAIN_DECIMAL), col.try_cast("double"))
