"""Exact de-duplication of documents by naming their blocks.

Texts are cut into blocks of a fixed size.  Sorting brings equal blocks
together, and each distinct block is named by numbers: the place where it
occurs first.  Then adjacent names are paired, each distinct pair is named in
the same way, and so on until every text has one name.  Two texts have the
same name only if they are equal; no hash is trusted for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gudang.llm.text import lower_ascii
from gudang.session import work_folder

# Characters of a block.
BLOCK = 4096


def _name(parts: DataFrame, content: list[str]) -> DataFrame:
    """Replace ``content`` by ``name``, the first of the places that have this content."""
    first = F.min(F.struct("doc_id", "text_sha256", "place")).alias("name")
    names = parts.groupBy(*[F.col(c).alias(f"same_{c}") for c in content]).agg(first)
    # Only the second name of a pair can be missing, where a text has an odd number of them.
    equal = F.col(content[0]) == F.col(f"same_{content[0]}")
    for c in content[1:]:
        equal = equal & F.col(c).eqNullSafe(F.col(f"same_{c}"))
    return parts.join(names, equal).select("doc_id", "text_sha256", "place", "parts", "name")


def text_names(documents: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``identity`` of every distinct id and text.

    The number of rounds is the logarithm of the longest text's blocks.
    Texts of one block are done after the first; each round is written to the
    shared work folder, so that the next doesn't repeat it.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "text-names")
    lowered = documents.select("doc_id", lower_ascii(F.col(text)).alias("text"))
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    cut = lowered.select("doc_id", F.unhex(F.sha2("text", 256)).alias("text_sha256"), F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(blocks).alias("blocks"))
    parts = cut.select("doc_id", "text_sha256", F.size("blocks").alias("parts"), F.posexplode_outer("blocks").alias("place", "block"))
    named = _name(parts, ["block"])
    found, level = [], 0
    while True:
        named.write.parquet(f"{folder}/{level}")
        named = spark.read.parquet(f"{folder}/{level}")
        found.append(named.where("parts = 1").select("doc_id", "text_sha256", F.struct(F.lit(level).alias("level"), "name").alias("identity")))
        rest = named.where("parts > 1")
        if rest.isEmpty():
            break
        side = lambda k: F.max(F.when(F.col("place") % 2 == k, F.col("name")))
        half = F.floor(F.col("place") / 2).cast("int").alias("place")
        pairs = rest.groupBy("doc_id", "text_sha256", half, F.ceil(F.col("parts") / 2).cast("int").alias("parts")).agg(side(0).alias("left"), side(1).alias("right"))
        named = _name(pairs, ["left", "right"])
        level += 1
    names = found[0]
    for more in found[1:]:
        names = names.union(more)
    return names.distinct()


def copies(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every row with the group of equal texts it belongs to, and whether it stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (lower-case hex).  Texts are equal when they are identical
    after lower-casing A-Z; null counts as empty.  Of equal texts the row with
    the largest ``doc_id`` stays.  Of repeated rows with this id one stays.  A
    null ``doc_id`` is smaller than any other.  Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "copies")
    documents.select("doc_id", F.unhex(F.sha2(lower_ascii(F.col(text)), 256)).alias("text_sha256")).write.parquet(f"{folder}/rows")
    repeat = F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy(F.lit(0)))
    rows = spark.read.parquet(f"{folder}/rows").withColumn("repeat", repeat)
    names = text_names(documents, text).select(F.col("doc_id").alias("named_id"), F.col("text_sha256").alias("named_sha256"), "identity")
    same = F.col("doc_id").eqNullSafe(F.col("named_id")) & (F.col("text_sha256") == F.col("named_sha256"))
    known = rows.join(names, same).select("doc_id", "text_sha256", "repeat", "identity")
    groups = known.groupBy("identity").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return known.join(groups, "identity").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
    )
