"""Text rules for extract fields, as native Spark column expressions.

Every rule here runs inside whole-stage code generation (or as a
higher-order function for title case); none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip()/str.split() see it: the Unicode
# White_Space characters plus the ASCII information separators 0x1C-0x1F.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_RUN_WS = rf"{WHITE_SPACE_CLASS}+"
# Trimmed text without a match holds no white space but single spaces.
_MAY_HAVE_RUNS = r"[^ -~]|  "
# The same characters as a plain set, for the native (regex-free) edge trim.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN_BRAND = "UNKNOWN"
UNKNOWN_STORE = "UNKNOWN STORE"

# Canonical spellings of the well-known laptop brands, keyed by upper case.
BRAND_CANONICAL = {
    "LENOVO": "Lenovo",
    "ASUS": "Asus",
    "ACER": "Acer",
    "HP": "HP",
    "DELL": "Dell",
    "MSI": "MSI",
    "APPLE": "Apple",
    "AXIOO": "Axioo",
    "ADVAN": "Advan",
}

# Characters stripped from both ends of a brand token taken from a product name.
BRAND_TOKEN_PUNCTUATION = ".,;:()[]{}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip Unicode white space at both ends; inner runs stay.

    Text that begins and ends with a visible ASCII character, as most does, is
    told by two comparisons; only the rest is searched for white space.
    """
    c = _col(c)
    last = F.right(c, F.lit(1))
    bare = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITE_SPACE_CHARS)))


def collapse_ws(c) -> Column:
    """Trim, then turn every inner run of white space into one space."""
    t = trim_ws(c)
    return F.when(t.rlike(_MAY_HAVE_RUNS), F.regexp_replace(t, _RUN_WS, " ")).otherwise(t)


def blank_to_null(c) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def title_case(c) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Other characters are kept, so ``hewlett-PACKARD`` gives
    ``Hewlett-Packard`` and ``3com`` gives ``3Com`` (Spark's ``initcap``
    only looks at spaces).
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    titled = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    # One run of ASCII letters needs no splitting.
    return F.when(_col(c).rlike("^[A-Za-z]+$"), F.initcap(_col(c))).otherwise(F.array_join(titled, ""))


def _canonical_lookup(upper_text: Column) -> Column:
    pairs = []
    for k, v in {**BRAND_CANONICAL, "": UNKNOWN_BRAND, "NAN": UNKNOWN_BRAND}.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), upper_text)


def normalize_brand(c, collapsed: bool = False) -> Column:
    """Canonical brand name of a raw brand spelling.

    White space is collapsed; empty, null or ``nan`` (any case) give
    ``UNKNOWN``; the nine well-known brands get their canonical spelling;
    anything else is title-cased.  Applying it twice turns ``UNKNOWN`` into
    ``Unknown``, so it is applied exactly once per value.  Pass
    ``collapsed=True`` for a column already through ``collapse_ws`` (computed
    once in an earlier projection, the regex then runs once per row).
    """
    t = _col(c) if collapsed else collapse_ws(c)
    return F.coalesce(_canonical_lookup(F.upper(t)), title_case(t), F.lit(UNKNOWN_BRAND))


def extract_brand(c, collapsed: bool = False) -> Column:
    """Brand read from a stock product name.

    ``Macbook…`` is Apple; otherwise the token after a leading word
    ``Laptop`` (up to white space or ``/``), stripped of outer punctuation
    and normalised; any other shape is ``UNKNOWN``.
    """
    t = _col(c) if collapsed else collapse_ws(c)
    first = F.lower(F.left(t, F.lit(7)))
    # Plain string functions: the token is read several times per row.
    token = F.substring_index(F.substring_index(F.substring(t, 8, 1 << 30), " ", 1), "/", 1)
    return (
        F.when(first == "macbook", F.lit("Apple"))
        .when(first == "laptop ", normalize_brand(F.btrim(token, F.lit(BRAND_TOKEN_PUNCTUATION)), collapsed=True))
        .otherwise(F.lit(UNKNOWN_BRAND))
    )


def strip_category_prefix(c) -> Column:
    """Remove one leading ``<digits> - `` segment from a category label."""
    return F.regexp_replace(collapse_ws(c), r"^[0-9]+ - ", "")


def contains_keyword(c, keyword: str = "laptop") -> Column:
    """True when the text contains the keyword ignoring case; null is false."""
    return F.coalesce(F.lower(_col(c)).contains(keyword.lower()), F.lit(False))


def default_store_name(c) -> Column:
    """Blank or null store names become ``UNKNOWN STORE``."""
    return F.coalesce(blank_to_null(_col(c)), F.lit(UNKNOWN_STORE))


def normalized_name_key(c) -> Column:
    """Case- and spacing-insensitive comparison key for store names.

    Blank, null and ``unknown store`` give null, so they link nothing.
    """
    k = F.lower(collapse_ws(c))
    return F.when((k != "") & (k != UNKNOWN_STORE.lower()), k)
