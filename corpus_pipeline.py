"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it kept and the folder of tables, and returns a
DataFrame; all but the last return rows like those of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gudang.llm import exact_dedup, jaccard_join, mixing, packing, quality_classifier
from gudang.llm.queries import tokenizer_file
from gudang.llm.text import lower_ascii, words
from gudang.session import store, work_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects.

    It learns from all labelled documents of the folder.  Null and empty
    texts have the score of a text without words.  Repeated rows share their
    fate, and columns stay as they are, whatever their names.
    """
    weights = quality_classifier.train(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality")
    scored = quality_classifier.score(docs.select("text", F.struct(*docs.columns).alias("document")), weights, columns=("document",))
    # Stored, so that Python functions get few texts at a time, whoever reads the result.
    return store(scored.where(F.col("score") >= quality_classifier.THRESHOLD).select("document.*"), f"{work_folder(spark, 'good')}/documents", batch_rows=250)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the largest id, of each group of texts that are equal but for the case of A-Z.

    Null counts as empty, and all such texts are one group.  Of rows that
    share the id too, the first by text stays, then by a hash of the row.
    """
    kept = exact_dedup.copies(docs).where("kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("sha"))
    hashed = [c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    rows = docs.select(
        F.struct(*docs.columns).alias("document"), F.col("doc_id").alias("id"), F.sha2(lower_ascii(F.col("text")), 256).alias("sha"),
        F.struct("text", F.xxhash64(*hashed)).alias("place"),
    )
    same = rows["id"].eqNullSafe(kept["id"]) & (rows["sha"] == kept["sha"])
    return rows.join(kept, same, "left_semi").groupBy("id", "sha").agg(F.min_by("document", "place").alias("document")).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of texts that share 80 percent of their five-word shingles.

    Texts without words and rows without an id resemble nothing and stay.
    """
    dropped = jaccard_join.similar_groups(docs, width=5, percent=80).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use documents as often as their source's share asks for, in training order.

    ``position`` is added, the time of each use; it replaces a column of that
    name.  Rows without a source are a source of their own.  Texts without
    words have their place in the order too, unless their source has no words.
    """
    sized = docs.select("source", F.size(words(F.col("text"))).cast("long").alias("size"), F.struct(*docs.columns).alias("document"))
    own = [F.col("document")[c].alias(c) for c in docs.columns if c.lower() != "position"]
    # Stored, so that the files of one shuffle of all texts are gone before the next begins.
    mixed = store(mixing.mix(sized), f"{work_folder(spark, 'mixed')}/documents")
    return mixing.in_training_order(mixed).select(*own, "position")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence; sequences are numbered in training order.

    Null and empty texts have one piece with only the end id.  Each use of a
    document is placed on its own.
    """
    return packing.pack(packing.token_pieces(docs, tokenizer_file(), position="position"), position="position")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the work folder and read again."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
