import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from gudang.llm import language_model, quality_classifier
from gudang.llm.text import crc32_remainder
from tests.conftest import data_dir
from tests.llm.text_rules import lower_ascii, words


def test_language_model_counts_and_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 5000)
    monkeypatch.setattr(language_model, "BUCKET_KEYS", 30_000)
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(10**6, None), (10**6 + 1, ""), (10**6 + 1, ""), (None, "the Word")], docs.schema))
    rows = docs.collect()
    tokens = lambda t: [*words(lower_ascii(t)), None]
    held = lambda k: zlib.crc32(str("" if k is None else k).encode()) % 5 == 1
    counts = Counter(t for r in rows if not held(r.doc_id) for t in tokens(r.text))
    n, v = sum(counts.values()), len(counts)
    want = sorted(
        (str(r.doc_id), held(r.doc_id), len(t), sum(counts[w] > 0 for w in t), n, round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t), 6))
        for r in rows for t in [tokens(r.text)]
    )
    got = language_model.score_documents(docs).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert language_model.score_documents(docs.limit(0)).count() == 0


def test_language_model_reads_few_chunks_together(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 10)
    monkeypatch.setattr(language_model, "work_folder", lambda spark, purpose: str(tmp_path))
    docs = spark.range(60).coalesce(1).select(F.col("id").alias("doc_id"), F.lit("a few words that fill one chunk by themselves").alias("text"))
    assert language_model.score_documents(docs).count() == 60
    groups = [f.metadata.row_group(i).num_rows for f in map(pq.ParquetFile, tmp_path.glob("c*/*.parquet")) for i in range(f.metadata.num_row_groups)]
    assert sum(groups) > 120 and max(groups) <= 4


def test_weights_follow_what_explains_the_tokens():
    w = language_model.learn_weights([(3, 0.5, 0.01, 1e-4, 9000), (3, 0.0, 0.01, 1e-4, 1000), (0, 0.0, 0.0, 1e-4, 500)])
    assert np.allclose(w.sum(1), 1) and (w > 0).all()
    assert w[3][0] == pytest.approx(0.88, abs=0.03) and w[0][2] > 0.9


def test_classifier_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    unseen = crc32_remainder(F.col("doc_id"), 5) == 0
    weights = quality_classifier.train(docs, labels.where(~unseen), "quality")
    scored = quality_classifier.score(docs.join(labels.where(unseen), "doc_id"), weights, columns=("doc_id", "quality", "text")).collect()
    right = sum((r.score >= quality_classifier.THRESHOLD) == (r.quality == 1) for r in scored)
    assert right / len(scored) > 0.95


def test_classifier_on_odd_rows(spark):
    """Made-up labels: null texts, labels of other values and labels of missing documents."""
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([None, "", "good words here", "BAD!! $$$", "good words", "BAD!!"])], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(0, 1), (2, 1), (3, 0), (4, None), (5, 7), (99, 0)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality_classifier.score(docs, quality_classifier.train(docs, labels, "quality")).collect()}
    assert len(got) == 6 and got[0] == got[1] and got[2] > got[3]
    assert {r.score for r in quality_classifier.score(docs, quality_classifier.train(docs, labels.limit(0), "quality")).collect()} == {0.5}
