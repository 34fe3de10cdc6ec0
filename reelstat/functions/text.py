"""Column expressions for cleaning free text.

Everything here is a native Spark expression (regex and string functions that
run inside whole-stage code generation); nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``strip``: every code point Python's ``str.isspace``
# accepts, i.e. the Unicode white space plus the ASCII separators U+001C-U+001F.
# Listed as a Java regex character class:
# TAB, LF, VT, FF, CR, U+001C-U+001F, SPACE, NEL, NBSP, OGHAM SPACE MARK,
# U+2000-U+200A, LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NBSP,
# MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Text values that mean "no value" when they make up a whole field, before any
# trimming; case matters. They are the missing-value markers that common CSV
# tooling writes and reads by default, so files produced by such tools keep
# their gaps as gaps.
MISSING_VALUE_WORDS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z"
# A trailing "(YYYY)" group together with the white space in front of it.
_TRAILING_YEAR = f"{WHITESPACE_CLASS}*\\(([0-9]{{4}})\\)\\z"


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``str.strip`` semantics).

    Spark's ``trim`` only removes the ASCII space, so tabs, newlines and the
    ideographic space would survive it.
    """
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def null_if_missing(col: Column, words=MISSING_VALUE_WORDS) -> Column:
    """Null when the whole field equals one of the missing-value words."""
    return F.when(col.isin(list(words)), F.lit(None).cast("string")).otherwise(col)


def trailing_year(stripped_title: Column, lo: int = 1888, hi: int = 2030) -> Column:
    """Year of a trailing ``(YYYY)`` group, null when absent or outside [lo, hi]."""
    digits = F.regexp_extract(stripped_title, _TRAILING_YEAR, 1)
    year = F.when(digits != "", digits.cast("int"))
    return F.when(year.between(lo, hi), year).cast("smallint")


def without_trailing_year(stripped_title: Column) -> Column:
    """Title with one trailing ``(YYYY)`` group removed, whatever the year."""
    return strip(F.regexp_replace(stripped_title, _TRAILING_YEAR, ""))
