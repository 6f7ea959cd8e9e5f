from collections import Counter

from pyspark.sql import functions as F

from gudang.llm import quality_rules, queries
from tests.conftest import data_dir
from tests.llm.text_rules import words


def counts(text):
    text = text or ""
    w = words(text)
    windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if words(line)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_python(spark):
    made = ["", None, " \n\n", "a", "a b", "a b c", "a b c a b c", "x a b c y a b c a b c", "a a a a", "é|é <b>\nü\n\nü\n ü", "a b c d e " * 30, "👍 # 👍\n#"]
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(made)], "doc_id long, text string"))
    got = quality_rules.judge(docs, [0.0] * quality_rules.CELLS).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id]), r.doc_id


def test_verdicts(spark):
    """Made-up texts: prose like the trusted text stays; shouting, short and repetitive texts go."""
    prose = " ".join(f"Word{i} and other{i}, of it{i}." for i in range(30))
    noise = " ".join(f"WORD{i}!! $$$ BUY{i}%%" for i in range(40))
    rows = [(1, prose, "x"), (2, noise, "x"), (3, "too short", "x"), (4, "a b c " * 50, "x"), (5, None, "x"), (1, prose, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    ratios = quality_rules.log_ratios(docs, F.col("doc_id") == 1)
    got = sorted((r.doc_id, r.base_failed, r.kept) for r in quality_rules.judge(docs, ratios).collect())
    assert got == [(1, False, True), (1, False, True), (2, False, False), (3, True, False), (4, True, False), (5, True, False)]
    assert quality_rules.judge(docs.limit(0), quality_rules.log_ratios(docs.limit(0), F.lit(True))).count() == 0


def test_all_good_documents_are_trusted(spark, tmp_path, monkeypatch):
    """Made-up documents, all labelled as good, some twice."""
    ids, trusted = spark.range(60_000).withColumnRenamed("id", "doc_id"), []
    ids.withColumn("text", F.lit("a b c")).write.parquet(f"{tmp_path}/documents.parquet")
    ids.union(ids.limit(5)).withColumn("quality", F.lit(1)).write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(quality_rules, "log_ratios", lambda marked, good: trusted.append(marked.where(good).count()) or [0.0] * quality_rules.CELLS)
    assert queries.quality_rule_verdicts(spark, str(tmp_path)).count() == 60_000
    assert trusted == [60_000]
