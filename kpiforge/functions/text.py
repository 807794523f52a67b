"""Text normalisation expressions.

All helpers return Spark Columns and stay inside the JVM. Trimming removes the
space character only (tabs and newlines are content), matching how the raw
exports are defined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A "word" for title casing is a maximal run of Unicode letters and decimal digits.
_WORD_RUNS = r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)"
_WORD_START = r"^[\p{L}\p{Nd}]"
# Plain ASCII letters, digits and spaces: Spark's initcap gives the same result.
_ASCII_WORDS = r"^[A-Za-z0-9 ]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing space characters only."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == F.lit(""))


def title_case(c: Column | str) -> Column:
    """Trim spaces, then upper-case the first character of every run of
    letters and digits and lower-case the rest; other characters are kept.

    Unlike ``initcap`` a word starts after any non-alphanumeric character, so
    ``t-shirt`` becomes ``T-Shirt`` and ``o'neil`` becomes ``O'Neil``. Plain
    ASCII text takes the codegen fast path through ``initcap``.
    """
    s = F.trim(_col(c))
    runs = F.regexp_extract_all(s, F.lit(_WORD_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(_WORD_START),
            F.concat(F.upper(r.substr(F.lit(1), F.lit(1))), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    slow = F.array_join(cased, "")
    return F.when(s.isNull(), F.lit(None).cast("string")).when(s.rlike(_ASCII_WORDS), F.initcap(s)).otherwise(slow)
