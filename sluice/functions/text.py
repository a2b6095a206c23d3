"""String expressions shared by the intake rules.

Everything here returns a ``Column`` built from Spark's built-in functions, so the
expressions stay inside whole-stage codegen and Catalyst can fold, prune and
push them like any other projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript white space, as String.prototype.trim and the HTML form controls see it:
# tab, LF, VT, FF, CR, space, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000 and U+FEFF.
JS_WHITESPACE = (
    "\t\n\x0b\x0c\r \u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# The same set written as the body of a Java regex character class.
JS_WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c: Column | str) -> Column:
    """Null becomes the empty string, as an unfilled form control reads."""
    return F.coalesce(col_of(c), F.lit(""))


def js_trim(c: Column | str) -> Column:
    """Strip JavaScript white space from both ends (``String.prototype.trim``)."""
    return F.btrim(col_of(c), F.lit(JS_WHITESPACE))


def fold_js_whitespace(c: Column | str) -> Column:
    """Replace every JavaScript white-space character by a plain space, one for one."""
    return F.translate(col_of(c), JS_WHITESPACE, " " * len(JS_WHITESPACE))


def utf16_units(c: Column | str) -> Column:
    """Length in UTF-16 code units, the unit of ``minlength``/``maxlength``.

    Characters beyond U+FFFF count twice, unlike ``length`` which counts code points.
    """
    return (F.octet_length(F.encode(col_of(c), "UTF-16BE")) / 2).cast("bigint")


def is_js_whitespace_only(c: Column | str) -> Column:
    """True for a non-empty value made only of JavaScript white space."""
    c = col_of(c)
    return (c != F.lit("")) & (js_trim(c) == F.lit(""))


def has_line_break(c: Column | str) -> Column:
    return col_of(c).rlike(r"[\r\n]")


def remove_line_breaks(c: Column | str) -> Column:
    """Drop every CR and LF, as a single-line input control does."""
    return F.translate(col_of(c), "\r\n", "")


def normalize_newlines(c: Column | str) -> Column:
    """CR LF and lone CR become LF, as a textarea's value does."""
    return F.replace(F.replace(col_of(c), F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(c: Column | str) -> Column:
    """Start of the UTC hour of a timestamp."""
    micros = F.floor(F.unix_micros(col_of(c)) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    return F.timestamp_micros(micros)


def utc_month(c: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_day(c), "month")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional seconds from ``earlier`` to ``later`` (negative if reversed)."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)
