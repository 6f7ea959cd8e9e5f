"""Jobs over a folder of tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gudang.llm import exact_dedup, jaccard_join, language_id, language_model, line_dedup, manifest, mixing, packing, quality_classifier, quality_rules, token_files, vector_codes, warc
from gudang.llm.text import crc32_remainder, words
from gudang.session import store, work_folder

FOLDS = 5
LANGUAGE_FOLDS = 4
# The end-of-document id of the tokenizer below.
SEPARATOR = 49407
CAPTURE_DATE = "2024-01-01T00:00:00Z"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of documents that near copies link it to."""
    return jaccard_join.similar_groups(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its log probability, by a model learnt from four fifths of the corpus."""
    return language_model.score_documents(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality score; a fifth of the labels is never learnt from."""
    documents = _table(spark, tables_dir, "documents")
    held_out = crc32_remainder(F.col("doc_id"), FOLDS) == 0
    weights = quality_classifier.train(documents, _table(spark, tables_dir, "labels").where(~held_out), "quality")
    predicted = (F.col("score") >= quality_classifier.THRESHOLD).cast("int")
    return quality_classifier.score(documents, weights).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its plain counts and the verdict of the quality rules.

    Trusted text is that of all documents that are labelled as good.
    """
    documents = _table(spark, tables_dir, "documents")
    good = _table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct().withColumn("good", F.lit(True))
    # A hash join of even parts at every size; the table of labels grows with the corpus.
    marked = documents.select("doc_id", "text").join(good.hint("shuffle_hash"), "doc_id", "left")
    return quality_rules.judge(documents, quality_rules.log_ratios(marked, F.col("good")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has too."""
    return line_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_dedup.copies(_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, counted in flat token files of the whole corpus."""
    folder = work_folder(spark, "token-files")
    written = token_files.write_token_files(_table(spark, tables_dir, "documents"), f"{folder}/tokens", tokenizer_file(), SEPARATOR)
    written.write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    return places.join(token_files.count_tokens(places, f"{folder}/tokens", SEPARATOR), ["file", "place"]).select("doc_id", "file", "place", "n_tokens")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from compressed web archives of all pages."""
    folder = work_folder(spark, "archives")
    warc.write_pages(_table(spark, tables_dir, "pages"), f"{folder}/warc", CAPTURE_DATE).write.parquet(f"{folder}/list")
    records = warc.read_archives(spark.read.parquet(f"{folder}/list"), f"{folder}/warc", payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack(packing.token_pieces(_table(spark, tables_dir, "documents"), tokenizer_file()))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how much of it the training mix takes, and when.

    The mix is put in training order and stored; what it takes of a document
    is counted there.
    """
    folder = work_folder(spark, "mixture")
    documents = _table(spark, tables_dir, "documents").select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    # Rows are told apart by a number of their own, as ids may repeat.
    mixed = store(mixing.mix(documents).drop("taken").withColumn("row", F.monotonically_increasing_id()), f"{folder}/documents")
    training = store(mixing.in_training_order(mixed.select("row", "size", "positions")), f"{folder}/training")
    used = training.groupBy("row").agg(F.sum("size").alias("taken"), F.sort_array(F.collect_list("position")).alias("times"))
    return mixed.join(used, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source",
        F.coalesce("times", F.array().cast("array<double>")).alias("positions"),
    )


def vector_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete vector with its short code, its error, and the error of all vectors with its label."""
    vectors = _table(spark, tables_dir, "embeddings")
    codebooks = vector_codes.learn_codebooks(vectors)
    path = f"{work_folder(spark, 'vector-codes')}/codes"
    vector_codes.encode(vectors, codebooks, columns=("vec_id", "label")).write.parquet(path)
    coded = spark.read.parquet(path)
    errors = coded.groupBy(F.col("label").alias("name")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("name"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256")
    )


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its proof in a manifest of the corpus; an audit alters the length of one in seven."""
    longer = F.when(manifest.altered(F.col("doc_id")), F.col("n_chars").cast("long") + 1).otherwise(F.col("n_chars").cast("long"))
    return manifest.prove(_table(spark, tables_dir, "documents"), "lang", ["doc_id", "source", "lang", "n_chars", "text"], {"n_chars": longer})


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its predicted language; a quarter of the documents is never learnt from."""
    documents = _table(spark, tables_dir, "documents")
    held_out = crc32_remainder(F.col("doc_id"), LANGUAGE_FOLDS) == 2
    learnt = language_id.train(documents.where(~held_out))
    return language_id.identify(documents, *learnt).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
