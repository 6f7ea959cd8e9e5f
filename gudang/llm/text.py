"""Word rules that the text operators share, as Spark column expressions.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text in order, as an array of strings; never null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of every word of a text, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def crc32_remainder(key: Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key, written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def following(items: Column) -> Column:
    """An array without its first item, to be zipped with the array itself.

    A lambda that looks up neighbours by index instead can turn quadratic:
    when a filter moves below a projection, Spark computes the array anew
    for every item.
    """
    return F.slice(items, F.lit(2), F.greatest(F.size(items) - 1, F.lit(0)))
