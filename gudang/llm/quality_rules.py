"""Quality rules for documents: plain counts, and how much a text reads like trusted text.

The second part compares two multinomial models over hashed n-grams, one of
trusted documents and one of the raw corpus, and averages the logarithm of
their ratio over a text's n-grams.  Its n-grams are single words, and pairs
of words reduced to their shape, so that unseen words still tell shouting,
symbol noise and lists from prose.  Everything is a Spark column expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gudang.llm.text import following, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
# The largest share of words, in percent, that may stand in repeated three-word windows.
MAX_REPEATED = 50
# Hash cells of the two models; both fit in a constant of the plan.
CELLS = 8192
# The least mean log ratio (natural logarithm) of a document that is kept.
THRESHOLD = -0.5


def _split(documents: DataFrame, text: Column) -> DataFrame:
    """Add ``_words`` (strings), ``_hashes`` (one for each word) and ``_cells`` (the hash cell of every n-gram)."""
    shapes = words(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\p{L}\p{N}]+", "a"))
    both = documents.withColumn("_words", words(text)).withColumn("_shapes", F.transform(shapes, lambda w: F.xxhash64(w)))
    hashed = both.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    pairs = F.zip_with("_shapes", following(F.col("_shapes")), lambda w, after: F.xxhash64(w, after))
    cells = F.transform(F.concat("_hashes", pairs), lambda h: F.pmod(h, F.lit(CELLS)).cast("int"))
    return hashed.withColumn("_cells", cells).drop("_shapes")


def log_ratios(documents: DataFrame, trusted: Column, text: str = "text") -> list[float]:
    """For each hash cell the log ratio of its share in trusted documents to its share in all.

    Counts every n-gram of every document; only the ``CELLS`` totals come to
    the driver.  Half a count is added to every cell, so an empty table, or
    one without a trusted document, gives defined ratios.
    """
    own = documents.select(F.col(text).alias("_text"), F.coalesce(trusted, F.lit(False)).cast("int").alias("_trusted"))
    found = (
        _split(own, F.col("_text"))
        .select("_trusted", F.explode_outer("_cells").alias("cell"))
        .groupBy("cell")
        .agg(F.count("*").alias("all"), F.sum("_trusted").alias("trusted"))
        .where("cell is not null")
        .collect()
    )
    every, good = [0.5] * CELLS, [0.5] * CELLS
    for row in found:
        every[row["cell"]] += row["all"]
        good[row["cell"]] += row["trusted"]
    return [math.log(g / sum_good) - math.log(e / sum_every) for sum_good, sum_every in [(sum(good), sum(every))] for g, e in zip(good, every)]


def _counted(documents: DataFrame, text: Column) -> DataFrame:
    """Add the plain counts of each text to rows that ``_split`` made.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``;
    ``n_dup_lines``: lines with a word that equal an earlier line of the
    text; ``n_repeat_words``: words in three-word windows that the text has
    twice or more, the first ones included.
    """
    t = F.coalesce(text, F.lit(""))
    hashes = documents.withColumn("_lines", F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    size = F.size("_hashes")
    second = following(F.col("_hashes"))
    windows = F.zip_with(F.zip_with("_hashes", second, lambda x, y: F.xxhash64(x, y)), following(second), lambda xy, z: F.xxhash64(xy, z))
    # The last two words begin no window.  Most texts repeat none and need no sorting.
    whole = hashes.withColumn("_windows", F.slice(windows, F.lit(1), F.greatest(size - 2, F.lit(0))))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = whole.withColumn("_sorted", F.when(some, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), F.slice("_sorted", F.lit(1), F.size("_sorted") - 1))
    like_next = F.zip_with("_sorted", following(F.col("_sorted")), lambda x, y: F.struct(x["h"].alias("h"), x["i"].alias("i"), F.coalesce(x["h"] == y["h"], F.lit(False)).alias("next")))
    marked = F.zip_with(like_next, before, lambda x, y: F.when(x["next"] | F.coalesce(x["h"] == y["h"], F.lit(False)), x["i"]))
    repeated = F.filter(marked, lambda i: i.isNotNull())
    # In text order each repeated window adds the words that the one before it did not cover.
    covered = F.aggregate(
        F.sort_array(repeated),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    added = {
        "n_words": size,
        "word_chars": F.aggregate("_words", F.lit(0), lambda n, w: n + F.length(w)),
        "n_symbols": F.length(t) - F.length(F.regexp_replace(t, "[" + SYMBOLS.replace("&", r"\&") + "]+", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    return placed.withColumns({name: count.cast("long") for name, count in added.items()})


def judge(documents: DataFrame, ratios: list[float], text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Judge every document: ``doc_id``, the plain counts, ``base_failed``, ``log_ratio`` and ``kept``.

    A document fails the plain rules with fewer than ``MIN_WORDS`` words or
    more than ``MAX_REPEATED`` percent of them repeated.  Of the others those
    stay whose mean log ratio is at least ``threshold``.  Every row gets one
    verdict, the same in every run; a text without words has the ratio 0 and
    fails.  Other columns are ignored.
    """
    own = documents.select("doc_id", F.col(text).alias("_text"))
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    total = F.aggregate("_cells", F.lit(0.0), lambda so_far, cell: so_far + F.get(table, cell))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        _counted(_split(own, F.col("_text")), F.col("_text"))
        .withColumns({"base_failed": failed, "log_ratio": total / F.greatest(F.size("_cells"), F.lit(1))})
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "log_ratio", "kept")
    )
