"""Parsing of raw extract text into typed values, as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from gudang.functions.text import _col, trim_ws

# Wide enough for any store id, quantity or rupiah amount seen in extracts.
_NUMBER = "decimal(38,10)"

# Null tokens of the CSV reader used by the original loaders.
NULL_TOKENS = ("NA", "N/A", "NULL", "nan")


def parse_number(c) -> Column:
    """Trimmed text as a decimal of ten places; unparseable text is null.

    Of longer fractions the last place only says whether anything but zeros
    follows, so that later rounding happens once and to the right side.
    """
    t = trim_ws(c)
    shortened = F.regexp_replace(t, r"(\.[0-9]{9})[0-9]*[1-9][0-9]*$", "$11")
    # A point and ten places take eleven characters.
    return F.when(F.length(t) > 10, shortened).otherwise(t).try_cast(_NUMBER)


def parse_sale_date(c) -> Column:
    """``day/month/yyyy`` with one or two digits for day and month, else null.

    ISO text and impossible dates such as ``31/02/2026`` give null.
    """
    t = trim_ws(c)
    month = F.substring_index(F.substring_index(t, "/", 2), "/", -1)
    # A cast of ISO text is much cheaper than a date pattern.
    iso = F.concat(F.right(t, F.lit(4)), F.lit("-"), month, F.lit("-"), F.substring_index(t, "/", 1))
    return F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), iso.try_cast("date"))


def parse_store_id(c) -> Column:
    """Store id as a number truncated toward zero (``12.0`` and ``12.9`` give 12)."""
    return parse_number(c).try_cast("int")


def parse_quantity(c) -> Column:
    """Quantity rounded half-even to a whole number; bad or null gives 0."""
    return F.coalesce(F.bround(parse_number(c), 0).try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_revenue(c) -> Column:
    """Rupiah amount rounded half-even to cents; bad or null gives 0.

    Thousands separators (``1,234,000``) are not a number here, so they give 0.
    """
    return F.coalesce(
        F.bround(parse_number(c), 2).try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)")
    )


def file_name_only(c) -> Column:
    """Drop any directory part of a path or URI."""
    return F.regexp_extract(_col(c), r"([^/\\]*)$", 1)


def date_in_file_name(c) -> Column:
    """Latest valid ``yyyyMMdd`` date among non-overlapping ``20dddddd`` matches.

    Only the file name is scanned, never the directory; invalid groups such
    as ``20261399`` are skipped; null when no valid date is found.
    """
    matches = F.regexp_extract_all(file_name_only(c), F.lit(r"20[0-9]{6}"), 0)
    return F.array_max(F.transform(matches, lambda m: F.try_to_date(m, "yyyyMMdd")))


def first_eight_digit_date(c) -> Column:
    """The first run of eight digits read as ``yyyyMMdd``; null if none or invalid."""
    digits = F.regexp_extract(_col(c), r"([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def null_tokens_to_null(c) -> Column:
    """Empty fields and the tokens NA, N/A, NULL and nan read as null."""
    c = _col(c)
    return F.when(~c.isin("", *NULL_TOKENS), c)


def parse_locale_number(c) -> Column:
    """Read a display number back from report text.

    With a comma, dots are grouping and the comma is the decimal mark;
    without one the text is read as written.  ``1.234,5`` gives 1234.5,
    ``1,234`` gives 1.234 and ``1.234.567`` gives null.
    """
    t = trim_ws(c)
    swapped = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    text = F.when(t.contains(","), swapped).otherwise(t)
    return F.when(t != "", text.try_cast("double"))


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
